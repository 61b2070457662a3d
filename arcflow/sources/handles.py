"""Edge text that names accounts by handle, resolved with the account directory."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.functions.tokens import ID_FIELD, REASON_NOT_INT, REASON_RANGE, REASON_TOO_FEW, line_tokens, token_fields

REASON_UNKNOWN = "unknown_handle"
REASON_AMBIGUOUS = "ambiguous_handle"
# A handle in more ends of edges than this is looked up without a shuffle.
COMMON = 200_000
SCHEMA = (
    "line_id bigint, file string, line_no bigint, token_no int, token string, "
    "src bigint, dst bigint, reason string, kind string"
)


def folded(handle: Column) -> Column:
    """A handle in the form that decides equality: A-Z equal a-z, and nothing else."""
    return F.translate(handle, string.ascii_uppercase, string.ascii_lowercase)


def directory(accounts: DataFrame) -> DataFrame:
    """``handle, account_id, owners`` from ``accounts (account_id, handle)``.

    ``owners`` is 2 for a handle of several accounts, whose id is then null.
    """
    ids = accounts.where("handle IS NOT NULL").groupBy(folded(F.col("handle")).alias("handle")).agg(
        F.min("account_id").alias("low"), F.max("account_id").alias("high")
    )
    alone = F.col("low") == F.col("high")
    return ids.select("handle", F.when(alone, F.col("low")).alias("account_id"), F.when(alone, 1).otherwise(2).alias("owners"))


def _looked_up(tokens: DataFrame, known: DataFrame, end: str, common: int) -> DataFrame:
    """``tokens`` with the account and the number of owners of the handle at ``end``, if any.

    Common handles are few, so all tasks get them.  Tokens that have one, or have no
    handle, take any place in the shuffle that looks up the others.
    """
    few = F.broadcast(known.where(F.col("times") > common).select(F.col("handle").alias(f"{end}_handle"), "account_id", "owners"))
    rest = known.where(F.col("times") <= common).select(
        F.col("handle").alias("key"), F.xxhash64("handle").alias("place"), F.col("account_id").alias("rest_id"), F.col("owners").alias("rest_owners")
    )
    asked = F.col(f"{end}_handle").isNotNull() & F.col("owners").isNull()
    # Hashes come first, because numbers sort faster than texts of which most are empty.
    place = F.when(asked, F.xxhash64(f"{end}_handle")).otherwise(F.xxhash64("line_id", "at"))
    tokens = tokens.join(few, f"{end}_handle", "left").withColumns(
        {"key": F.when(asked, F.col(f"{end}_handle")).otherwise(""), "place": place}
    )
    return (
        tokens.join(rest, ["place", "key"], "left")
        .withColumns({f"{end}_account": F.coalesce("account_id", "rest_id"), f"{end}_owners": F.coalesce("owners", "rest_owners")})
        .drop("key", "place", "account_id", "owners", "rest_id", "rest_owners")
    )


def resolve_edges(lines: DataFrame, accounts: DataFrame, common: int = COMMON) -> DataFrame:
    """One row per token of ``lines``: its location, ``src`` and ``dst``, or a ``reason``.

    Each end is a number or ``@`` and a handle.  The directory is cut down to the
    handles that occur before it meets the tokens, each once however common it is.
    Handles that occur more than ``common`` times are looked up apart from the others,
    so no task gets all tokens of one.
    """
    tokens = lines.select("line_id", "file", "line_no", F.posexplode(line_tokens(F.col("line"))).alias("at", "token"))
    fields = token_fields(F.col("token"))
    ends = {"src": F.try_element_at(fields, F.lit(1)), "dst": F.try_element_at(fields, F.lit(2))}
    named = {end: F.when(text.rlike(r"\A@(?s:.)"), folded(F.substr(text, F.lit(2)))) for end, text in ends.items()}
    tokens = tokens.select("*", *(text.alias(end) for end, text in ends.items()), *(h.alias(f"{end}_handle") for end, h in named.items()))
    used = tokens.select(F.explode(F.array("src_handle", "dst_handle")).alias("handle")).where("handle IS NOT NULL")
    known = directory(accounts).join(used.groupBy("handle").agg(F.count("*").alias("times")), "handle")
    for end in ends:
        tokens = _looked_up(tokens, known, end, common)

    def value(end: str) -> Column:
        return F.when(F.col(f"{end}_handle").isNotNull(), F.col(f"{end}_account")).otherwise(
            F.when(F.col(end).rlike(ID_FIELD), F.col(end).try_cast("bigint"))
        )

    def fault(end: str) -> Column:
        handle, owners = F.col(f"{end}_handle"), F.col(f"{end}_owners")
        return (
            F.when(handle.isNotNull(), F.when(owners.isNull(), REASON_UNKNOWN).when(owners > 1, REASON_AMBIGUOUS))
            .when(~F.col(end).rlike(ID_FIELD), REASON_NOT_INT)
            .when(F.col(end).try_cast("bigint").isNull(), REASON_RANGE)
        )

    reason = F.when(F.col("dst").isNull(), REASON_TOO_FEW).otherwise(F.coalesce(fault("src"), fault("dst")))
    return tokens.select(
        "line_id", "file", "line_no", (F.col("at") + 1).cast("int").alias("token_no"), "token",
        F.when(reason.isNull(), value("src")).alias("src"), F.when(reason.isNull(), value("dst")).alias("dst"), reason.alias("reason"),
    )


def load_handle_edges(lines: DataFrame, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Write resolved edges and the quarantine to the new folder ``out_dir``; return the edges.

    The table is partitioned by ``kind``: 'edge', or 'bad' for tokens that are malformed
    or name no single account, with their location and reason.
    """
    kind = F.when(F.col("reason").isNull(), "edge").otherwise("bad")
    resolve_edges(lines, accounts).withColumn("kind", kind).write.partitionBy("kind").parquet(out_dir)
    table = lines.sparkSession.read.schema(SCHEMA).parquet(out_dir)
    return table.where("kind = 'edge'").select("line_id", "file", "token_no", "src", "dst")
