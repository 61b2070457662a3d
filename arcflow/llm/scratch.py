"""Tables that cut lineage: written once to the shared folder and read back."""

from arcflow.session import materialised

__all__ = ["materialised"]
