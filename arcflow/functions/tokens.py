"""Column expressions that split raw edge text into tokens and classify them.

A line splits into tokens at runs of ASCII space, tab, CR, LF or FF.  A token
splits at commas; it is an edge when it has at least two fields and each of the
first two is an optional sign and ASCII digits with a value inside signed 64
bits.  Later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between tokens: ASCII space, tab, CR, LF and FF.
TOKEN_SEPARATORS = r"[ \t\r\n\f]+"
# One id field: optional sign, then ASCII digits only (\z, not $, so a trailing
# line terminator cannot sneak through).
ID_FIELD = r"\A[+-]?[0-9]+\z"
# A strict CSV edge line: exactly two id fields and one comma, nothing else.
CSV_EDGE_LINE = r"\A[+-]?[0-9]+,[+-]?[0-9]+\z"

REASON_TOO_FEW = "too_few_fields"
REASON_RANGE = "out_of_range"
REASON_NOT_INT = "not_integer"


def line_tokens(line: Column) -> Column:
    """Array of the non-empty tokens of a line, in order."""
    return F.filter(F.split(line, TOKEN_SEPARATORS), lambda t: t != F.lit(""))


def token_fields(token: Column) -> Column:
    return F.split(token, ",", -1)


def has_second_field(token: Column) -> Column:
    """Whether anything but commas follows the first field."""
    return token.rlike(r"\A[^,]*,+[^,]")


def token_src(token: Column) -> Column:
    return F.element_at(token_fields(token), 1).try_cast("bigint")


def token_dst(token: Column) -> Column:
    return F.element_at(token_fields(token), 2).try_cast("bigint")


def token_reason(token: Column) -> Column:
    """Null for a valid edge token, else why it is malformed."""
    fields = token_fields(token)
    f1 = F.element_at(fields, 1)
    f2 = F.element_at(fields, 2)
    both_int = f1.rlike(ID_FIELD) & f2.rlike(ID_FIELD)
    return (
        F.when(F.size(fields) < 2, F.lit(REASON_TOO_FEW))
        .when(~both_int, F.lit(REASON_NOT_INT))
        .when(f1.try_cast("bigint").isNull() | f2.try_cast("bigint").isNull(), F.lit(REASON_RANGE))
    )
