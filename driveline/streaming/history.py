"""Batch-keyed history of snapshot rows, the shared state of the snapshot streams.

Each batch's rows, reduced to one per disk and day, are written under
``batch=<id>``, sorted by day within each file. The history as of a batch is
every folder with a smaller id; reading it for a few days skips the files and
pages that hold only other days. A folder for each day would take a file for
each day and task, mostly tiny ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.schema import DATE, KEY
from driveline.sources import stores
from driveline.sources.snapshots import FILE_PATH, LOADED_AT, latest_per_disk_day, name_flags, read_named_rows

BATCH = "batch"


def write_batch(rows: DataFrame, history: str, batch_id: int, smart: list[str]) -> None:
    """Store one batch's deduplicated rows (replacing a half-written attempt of the same batch)."""
    ordered = name_flags(rows.drop("file_date"), smart).sortWithinPartitions(DATE, KEY)
    write_part(ordered, history, batch_id)


def write_part(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store what one batch adds to ``table``, replacing an earlier attempt of the same batch."""
    rows.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def read_before(spark: SparkSession, history: str, batch_id: int, days: list | None = None) -> DataFrame | None:
    """History rows of batches before ``batch_id`` (optionally only ``days``), or None when empty."""
    if not stores.exists(spark, history):
        return None
    df = spark.read.parquet(history).where(F.col(BATCH) < batch_id)
    if days is not None:
        df = df.where(F.col(DATE).isin(days))
    return df.drop(BATCH)


def classify(batch_rows: DataFrame, earlier: DataFrame | None, smart: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch's winning rows into keys never seen before and keys whose stored row they replace.

    A batch row that loses to a stored copy (an older load arriving late)
    changes nothing and is in neither.
    """
    keys = batch_rows.select(KEY, DATE, LOADED_AT, FILE_PATH)
    if earlier is None:
        return batch_rows, batch_rows.limit(0)
    stored = earlier.groupBy(KEY, DATE).agg(F.max(F.struct(LOADED_AT, FILE_PATH)).alias("_s"))
    j = keys.join(stored, [KEY, DATE], "left")
    fresh = j.where(F.col("_s").isNull()).select(KEY, DATE)
    wins = j.where(
        F.col("_s").isNotNull() & (F.struct(F.col(LOADED_AT), F.col(FILE_PATH)) > F.col("_s"))
    ).select(KEY, DATE)
    return batch_rows.join(fresh, [KEY, DATE], "left_semi"), batch_rows.join(wins, [KEY, DATE], "left_semi")


def current_rows(
    spark: SparkSession, history: str, through_batch: int, smart: list[str], days=None, after=None
) -> DataFrame:
    """History through ``through_batch`` with one row per disk and day (latest load wins).

    ``days`` keeps only those days; ``after`` only days after it (both skip files of other days).
    """
    df = read_named_rows(spark, history, smart)[0].where(F.col(BATCH) <= through_batch)
    if days is not None:
        df = df.where(F.col(DATE).isin(days))
    if after is not None:
        df = df.where(F.col(DATE) > F.lit(after))
    return latest_per_disk_day(df.drop(BATCH), smart)
