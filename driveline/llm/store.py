"""Shared working storage and distributed running totals for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driveline.session import new_run_dir

#: A word is a run of characters other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder on shared storage and read back.

    Cuts the lineage, survives lost executors, and gives Catalyst the true size
    of the table, so that later joins broadcast it only when it is small.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame, out: str) -> DataFrame:
    """Add ``out``: how far down its table each row stands, from 0 to below 1, in the order in which the rows were written.

    ``df`` must have been read from Parquet files. The offsets come from one row
    for each file.
    """
    file = df.metadataColumn("_metadata")
    rows = df.select("*", file["file_path"].alias("_file"), file["row_index"].alias("_index"))
    files = rows.groupBy(F.col("_file").alias("_name")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_name").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("_name", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    offsets = written(offsets, "file_rows")  # of known size, so that rows needn't be shuffled to meet it
    place = (F.col("_before") + F.col("_index")) / F.col("_all")
    return rows.join(offsets, F.col("_file") == F.col("_name")).select(*df.columns, place.alias(out))


def open_folder(uri: str):
    """(filesystem, path) of a folder that every executor can reach, from its URI."""
    from pyarrow import fs

    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    scheme, rest = uri.split("://", 1)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{rest}")


def running_total(df: DataFrame, group: list[str], spread: str, order: list[str], weight: Column, out: str, parts: int) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before this one in its group.

    Rows are ordered by ``spread`` (a double in [0, 1), evenly spread), then by
    ``order``. Each group is cut into ``parts`` ranges of ``spread``; a window
    runs inside each range, and the ranges' own totals supply the offsets, so a
    group that holds most rows is still summed by many tasks.
    """
    cut = df.withColumn("_part", F.floor(F.col(spread) * F.lit(parts)).cast("int")).withColumn("_weight", weight)
    totals = cut.groupBy(*group, "_part").agg(F.sum("_weight").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
        F.col("_part").alias("_p"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*group, "_part").orderBy(spread, *order).rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumn("_local", F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return local.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_local")).alias(out))


def spot(*columns: Column) -> Column:
    """A repeatable, evenly spread double in [0, 1) from the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))
