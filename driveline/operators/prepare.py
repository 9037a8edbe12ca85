"""Training-row preparation: null profile, sparse-column rule, categories, duplicates, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driveline.schema import CAPACITY, KEY, LABEL, MODEL

SPARSE_THRESHOLD = 0.5
MISSING = "missing"


def _is_missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame, threshold: float = SPARSE_THRESHOLD, exclude: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Null count and fraction per column (NaN counts as null) and whether the sparse rule keeps it.

    One aggregation over the table, then the single result row is unpivoted.
    """
    cols = [c for c in df.columns if c not in exclude]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(_is_missing(df, c), 1)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]
    )
    rows = counts.select("_rows", F.explode(pairs).alias("_p"))
    fraction = F.col("_p.null_count").cast("double") / F.col("_rows").cast("double")
    return rows.select(
        F.col("_p.column_name").alias("column_name"),
        F.col("_p.null_count").cast("bigint").alias("null_count"),
        fraction.alias("null_fraction"),
        (fraction < F.lit(float(threshold))).alias("kept"),
    )


def kept_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD, exclude: tuple[str, ...] = (KEY,)) -> list[str]:
    """Columns whose null fraction is strictly below ``threshold``, in input order.

    Collects the profile: one row per column.
    """
    kept = {r["column_name"] for r in null_profile(df, threshold, exclude).where("kept").collect()}
    return [c for c in df.columns if c in kept]


def as_category(c: str):
    """Text category with 'missing' for null; numbers become their decimal digits."""
    return F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c)


def prepare_training_rows(df: DataFrame, threshold: float = SPARSE_THRESHOLD, kept: list[str] | None = None) -> DataFrame:
    """Drop serial_number and sparse columns, fill categories, remove rows equal in every column."""
    kept = kept if kept is not None else kept_columns(df, threshold)
    lead = [c for c in (MODEL, CAPACITY, LABEL) if c in kept]
    rest = [c for c in kept if c not in (MODEL, CAPACITY, LABEL, KEY)]
    cols = [as_category(c) if c in (MODEL, CAPACITY) else F.col(c) for c in lead] + [F.col(c) for c in rest]
    return df.select(*cols).dropDuplicates()


def label_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per non-null label value, most frequent first, ties by value."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).cast("bigint").alias("label_count"))
        .orderBy(F.col("label_count").desc(), F.col(label).asc())
    )


def hash_fraction(key: str, seed: int):
    """A number in [0, 1) decided by ``key`` and ``seed`` only."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def train_test_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, key: str = KEY) -> DataFrame:
    """Rows with ``split`` 'train' or 'test', decided by key and seed: stable for any partitioning."""
    side = F.when(hash_fraction(key, seed) < F.lit(float(test_fraction)), F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn("split", side)
