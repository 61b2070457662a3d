"""Column expressions shared by the operators (all JVM-side built-ins)."""

from arcflow.functions.checked import checked_product, checked_sum
from arcflow.functions.ids import INT32_MAX, INT32_MIN, INT64_MAX, below_cap, is_wide_id

__all__ = [
    "INT32_MAX",
    "INT32_MIN",
    "INT64_MAX",
    "below_cap",
    "checked_product",
    "checked_sum",
    "is_wide_id",
]
