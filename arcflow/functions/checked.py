"""Exact 64-bit arithmetic that raises on overflow whatever the ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_product(a: Column, b: Column) -> Column:
    """``a * b`` as bigint; overflow is an error, never a wrap or a null."""
    p = F.try_multiply(a.cast("bigint"), b.cast("bigint"))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(p, F.raise_error(F.lit("bigint overflow in product")).cast("bigint"))
    )


def checked_sum(col: Column) -> Column:
    """Aggregate sum as bigint, 0 for no rows; overflow is an error."""
    s = F.try_sum(col.cast("bigint"))
    return F.when(
        F.count(col) == 0, F.lit(0).cast("bigint")
    ).otherwise(F.coalesce(s, F.raise_error(F.lit("bigint overflow in sum")).cast("bigint")))
