"""Chat training examples: every assistant turn with all that precedes it.

An example is a prefix of its conversation whose last turn, the reply, is the
only trainable text.  All examples of a conversation share its formatted text,
which is stored once, turn by turn; an example is the number of characters it
takes of it and the range that carries loss.  So output grows with the
conversations and not with the square of their lengths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
# A turn reads "### role:\ntext</turn>\n"; inside role and text a backslash
# stands before each character that could begin such a mark.
TURN = re.compile(r"### ((?:\\.|[^\\:])*):\n((?:\\.|[^\\<])*)</turn>\n", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Format ``conversations (conv_id, turn, role, text)``, a row per turn.

    Returns ``conv_id, position, role, formatted, starts_at`` and, for assistant
    turns, ``example``: ``context_chars`` and ``loss_end``, the range of the
    conversation's formatted text that carries loss.  Rows are ordered by turn,
    then role and text; null roles and texts count as empty, and rows with a null
    ``conv_id`` form one conversation.  Further columns are not read.
    """
    rows = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    head = F.concat(F.lit("### "), _escaped(F.col("role")), F.lit(":\n"))
    body = _escaped(F.col("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = F.col("starts_at") + F.length(head)
    return (
        rows.withColumn("formatted", F.concat(head, body, F.lit("</turn>\n")))
        .withColumn("chars", F.length("formatted").cast("bigint"))
        .select("*", F.row_number().over(order).alias("position"), before.alias("starts_at"))
        .select(
            "conv_id",
            "position",
            "role",
            "formatted",
            "starts_at",
            F.when(
                F.col("role") == REPLY_ROLE,
                F.struct(begins.alias("context_chars"), (begins + F.length(body)).alias("loss_end")),
            ).alias("example"),
        )
    )


def expand_examples(turns: DataFrame) -> DataFrame:
    """Spell the examples out: ``conv_id, reply, position, formatted, trainable``.

    A row for every turn of every example; ``reply`` names the example by the
    position of its last turn, the only one that is trainable.  The result grows
    with the square of a conversation's length, so choose conversations first.
    """
    replies = turns.where("example IS NOT NULL").select(F.col("conv_id").alias("conv"), F.col("position").alias("reply"))
    return turns.join(replies, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("position") <= F.col("reply"))).select(
        "conv_id", "reply", "position", "formatted", (F.col("position") == F.col("reply")).alias("trainable")
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of formatted turns; raises if anything else is there."""
    out, at = [], 0
    while at < len(formatted):
        m = TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn at character {at}")
        out.append((ESCAPED.sub(r"\1", m[1]), ESCAPED.sub(r"\1", m[2])))
        at = m.end()
    return out


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, starts_at: int, example: dict | None) -> None:
        for role, text in parse_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        if example:
            masked = formatted[example["context_chars"] - starts_at : example["loss_end"] - starts_at]
            reply = ESCAPED.sub(r"\1", masked)
            self.loss_chars += len(reply)
            self.loss.update(reply.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and sum every conversation up in one row.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  A conversation streams through its task in order and is
    never held as a whole.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, formatted, starts_at, example in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Digest(conv_id)
                now.add(formatted, starts_at, example)
            yield batch_of(done)
        if now is not None:
            yield batch_of([now.row()])

    return (
        turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "position", "formatted", "starts_at", "example")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .select("conv_id", "formatted", "starts_at", "example")
        .mapInArrow(
            run,
            "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
        )
    )
