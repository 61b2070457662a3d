"""Two-hop paths as text: the 'x,y,z' intermediate and labelled listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PATH_SCHEMA = "x bigint, y bigint, z bigint"
# Label written before every path of the two-hop listing job, then a TAB.
PATH_LABEL = "2HopPaths"
# A stored path line: three plain integer fields.
PATH_LINE = r"\A[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+\z"


def path_lines(paths: DataFrame) -> DataFrame:
    """Paths as headerless 'x,y,z' text (plain decimal, '-' for negatives)."""
    return paths.select(F.concat_ws(",", "x", "y", "z").alias("value"))


def labelled_path_lines(paths: DataFrame, label: str = PATH_LABEL) -> DataFrame:
    """Paths as 'label<TAB>x,y,z' text."""
    return paths.select(
        F.concat(F.lit(label + "\t"), F.concat_ws(",", "x", "y", "z")).alias("value")
    )


def write_paths(paths: DataFrame, out_dir: str) -> None:
    """Write 'x,y,z' lines; the folder must not exist yet."""
    path_lines(paths).write.mode("errorifexists").text(out_dir)


def write_labelled_paths(paths: DataFrame, out_dir: str, label: str = PATH_LABEL) -> int:
    """Write 'label<TAB>x,y,z' lines and return how many, counted in the same pass."""
    obs = Observation("labelled_paths")
    lines = labelled_path_lines(paths, label).observe(obs, F.count(F.lit(1)).alias("lines"))
    lines.write.mode("errorifexists").text(out_dir)
    return int(obs.get["lines"])


def read_paths(spark: SparkSession, path: str) -> DataFrame:
    """Read 'x,y,z' lines back; a line that is not three integers fails the read."""
    raw = spark.read.schema("value string").text(path)
    parts = F.split(F.col("value"), ",", -1)
    x, y, z = (F.element_at(parts, i).try_cast("bigint") for i in (1, 2, 3))
    bad = ~F.col("value").rlike(PATH_LINE) | x.isNull() | y.isNull() | z.isNull()
    check = F.when(
        bad, F.raise_error(F.concat(F.lit("malformed path line '"), F.col("value"), F.lit("'"))).cast("boolean")
    ).otherwise(F.lit(True))
    return raw.where(check).select(x.alias("x"), y.alias("y"), z.alias("z"))
