"""Mix sources to target weights along a curriculum, with DataFrame functions only.

Each source has a schedule of weights over the course of training.  Its integral is
the source's share of the mix, and the running integral says how many of its words
have been asked for at any point.  The source's documents are laid end to end in a
random order; turning the running integral around gives the point of training at
which each of them is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised

WORD = r"[^\x20\x09-\x0D]+"
# Documents that one running sum covers.
BUCKET_ROWS = 2_000

#: Points (progress, weight): progress rises from 0 to 1, weights are straight between.
Schedule = Sequence[tuple[float, float]]


def area(schedule: Schedule) -> float:
    """The weight of a whole schedule: its integral."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def _pieces(schedule: Schedule) -> Column:
    """The straight pieces of a schedule, each with the integral before it."""
    times, weights = zip(*schedule, strict=True)
    if times[0] != 0 or times[-1] != 1 or min(weights) < 0 or not area(schedule) > 0 or any(b <= a for a, b in zip(times, times[1:], strict=False)):
        raise ValueError(f"progress must rise from 0 to 1, with weights of at least 0 and not all 0: {schedule}")
    return F.array(
        *(
            F.struct(
                F.lit(float(t0)).alias("at"),
                F.lit(float(w0)).alias("weight"),
                F.lit((w1 - w0) / (t1 - t0)).alias("slope"),
                F.lit(float(area(schedule[: i + 1]))).alias("before"),
            )
            for i, ((t0, w0), (t1, w1)) in enumerate(zip(schedule, schedule[1:], strict=False))
        )
    )


def _due(pieces: Column, asked: Column) -> Column:
    """The progress at which the integral of a schedule reaches ``asked``."""
    piece = F.element_at(F.filter(pieces, lambda p: p["before"] <= asked), -1)
    rest = asked - piece["before"]
    # The root of slope / 2 * t^2 + weight * t = rest, in a form that holds for slope 0.
    root = F.sqrt(F.greatest(piece["weight"] ** 2 + 2 * piece["slope"] * rest, F.lit(0.0)))
    return F.least(piece["at"] + F.coalesce(F.try_divide(2 * rest, piece["weight"] + root), F.lit(0.0)), F.lit(1.0))


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], share: float, repeats: int) -> DataFrame:
    """How many words of each source the mix takes.

    ``sizes`` has ``source, documents, source_size``, with few enough sources for one
    task.  Sources in order of their code points, null last, take the schedules in
    turn.  They split ``share`` of all words by weight; where that is more than
    ``repeats`` times a source's words, the excess goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    weight = F.element_at(F.array(*(F.lit(float(area(s))) for s in schedules)), F.col("turn") + 1)
    most = (F.col("source_size") * repeats).cast("double")
    # Sources fill up in this order.  The common level is what the rest share, per
    # weight, when those before are full; it is highest at the first that is not.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "turn", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    return (
        sizes.withColumn("turn", turn)
        .withColumns({"weight": weight, "most": most})
        .withColumn("level", (total - full) / rest)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(Window.partitionBy())))
        .select("source", "documents", "source_size", "turn", "target")
    )


def mix(docs: DataFrame, schedules: Sequence[Schedule], share: float = 1.0, repeats: int = 2, seed: int = 0) -> DataFrame:
    """When, and how often, training takes each document of a mix of sources.

    ``docs`` has ``doc_id, source, text``; other columns are not read.  Returns a row
    per document, sorted by the point of training at which it is first due:

    * ``size`` and ``source_size``, the words of the document and of its source;
    * ``target``, the words that the mix takes from the source (``source_targets``);
    * ``taken``, the words that it takes from the document, repeats counted;
    * ``positions``, the progress (0 to 1) at which each copy is due.

    A source's documents are taken in a random order that depends on ``seed`` and
    ``doc_id`` only, all of them once before any is repeated.  The last one is cut
    where the target is reached, so every source meets its target to the word.
    Documents without text or words, and those not reached, have no position and
    come last.  A null source is a source.  Equal rows are separate documents.
    """
    all_pieces = F.array(*(_pieces(s) for s in schedules))
    place = F.xxhash64(F.lit(seed), "doc_id")
    sized = materialised(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"), place.alias("place")),
        "sizes",
    )
    sizes = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    targets = materialised(source_targets(sizes, schedules, share, repeats), "targets").withColumnRenamed("source", "of")
    # Running sums in two steps: over buckets of the random order, then inside each.
    buckets = F.ceil(F.col("documents") / BUCKET_ROWS)
    spread = F.pmod("place", F.lit(1 << 32))
    dealt = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumns(
        {"spread": spread, "bucket": F.floor(spread * buckets / F.lit(float(1 << 32)))}
    )
    key = [F.coalesce("of", F.lit("")), F.col("of").isNull(), F.col("bucket")]
    groups = dealt.groupBy("of", "bucket").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialised(
        groups.select(F.col("of").alias("o"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("offset")), "offsets"
    )
    inside = Window.partitionBy(*key).orderBy("spread", "place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    laid = dealt.join(offsets, F.col("of").eqNullSafe(F.col("o")) & (F.col("bucket") == F.col("b"))).withColumn("before", before)

    asked = F.round("target").cast("bigint")
    starts = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda copy: copy * F.col("source_size") + F.col("before"))
    taken = F.aggregate(
        starts, F.lit(0).cast("bigint"), lambda sum_, start: sum_ + F.greatest(F.least(asked - start, F.col("size")), F.lit(0))
    )
    begun = F.filter(starts, lambda start: (start < asked) & (F.col("size") > 0))
    pieces = F.element_at(all_pieces, F.col("turn") + 1)
    weight = F.element_at(F.array(*(F.lit(float(area(s))) for s in schedules)), F.col("turn") + 1)
    positions = F.transform(begun, lambda start: _due(pieces, start / asked * weight))
    placed = laid.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), positions.alias("positions"))
    return placed.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix in the order in which training reads them.

    One row for every copy that ``mix`` takes: ``position``, ``doc_id``, ``source`` and
    ``words``, how many words of the document to read.
    """
    copies = mixed.select("doc_id", "source", "size", "taken", F.posexplode("positions").alias("copy", "position"))
    words = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size"))
    return copies.select("position", "doc_id", "source", words.alias("words")).orderBy("position", "doc_id")
