"""Predicates on vertex ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
INT64_MAX = 2**63 - 1

# Default id caps of the capped jobs: the triangle job, the capped edge count
# and the capped two-hop listing.
TRIANGLE_JOB_CAP = 30000
EDGE_JOB_CAP = 62500
TWO_HOP_JOB_CAP = 100000


def below_cap(cap, *cols: str) -> Column:
    """True when every named id is strictly below ``cap`` (no lower bound)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) < F.lit(cap).cast("bigint"))
    return cond


def is_wide_id(col: Column) -> Column:
    """True for ids outside the signed 32-bit range."""
    return (col < F.lit(INT32_MIN)) | (col > F.lit(INT32_MAX))
