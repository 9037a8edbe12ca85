"""Jobs that profile and prepare the training table for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driveline.operators.category_codes import balanced_rows, encode_by_label, label_means
from driveline.operators import prepare as pr
from driveline.plans.sql_snapshots import SMART_COLUMNS
from driveline.session import new_run_dir
from driveline.sources.tables import load

_PROFILED = [("model", False), ("capacity_bytes", False), ("hard_live_cost", False)] + [
    (c, c.endswith("_normalized")) for c in SMART_COLUMNS
]

# DuckDB statement of the null profile (threshold 0.5); NaN counts as null in double columns.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{f" OR isnan({c})" if dbl else ""}) AS null_count,
       count(*) FILTER (WHERE {c} IS NULL{f" OR isnan({c})" if dbl else ""}) / count(*)::DOUBLE AS null_fraction,
       count(*) FILTER (WHERE {c} IS NULL{f" OR isnan({c})" if dbl else ""}) / count(*)::DOUBLE < 0.5 AS kept
FROM training_disks"""
    for c, dbl in _PROFILED
)

# SMART columns the sparse rule keeps in the delivered training table: all but smart_188.
_KEPT_SMART = [c for c in SMART_COLUMNS if not c.startswith("smart_188_")]

# DuckDB statement of the model-ready rows of the delivered training table.
PREPARE_TRAINING_ROWS_SQL = f"""SELECT DISTINCT coalesce(model, 'missing') AS model,
       coalesce(CAST(capacity_bytes AS VARCHAR), 'missing') AS capacity_bytes, hard_live_cost,
       {", ".join(_KEPT_SMART)}
FROM training_disks"""

# DuckDB statement of the label frequencies.
LABEL_DISTRIBUTION_SQL = """SELECT hard_live_cost, count(*) AS label_count FROM training_disks
WHERE hard_live_cost IS NOT NULL GROUP BY hard_live_cost ORDER BY label_count DESC, hard_live_cost"""


def null_profile_job(spark: SparkSession, tables_dir: str, threshold: float = pr.SPARSE_THRESHOLD) -> DataFrame:
    """Null count and fraction per training-table column and whether the sparse-column rule keeps it."""
    return pr.null_profile(load(spark, tables_dir, "training_disks"), threshold)


def prepare_training_rows_job(spark: SparkSession, tables_dir: str, threshold: float = pr.SPARSE_THRESHOLD) -> DataFrame:
    """Model-ready training rows."""
    return pr.prepare_training_rows(load(spark, tables_dir, "training_disks"), threshold)


def label_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each lifetime label, most frequent first."""
    return pr.label_distribution(load(spark, tables_dir, "training_disks"))


def train_test_split_job(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the training table by serial number."""
    table = load(spark, tables_dir, "training_disks")
    return pr.train_test_split(table, test_fraction, seed).select("serial_number", "split")


def encode_models_by_label_job(spark: SparkSession, tables_dir: str, means_path: str | None = None) -> DataFrame:
    """Each labelled training row with its model as the mean lifetime of earlier rows; the means over all rows are stored."""
    table = load(spark, tables_dir, "training_disks")
    label_means(table).write.mode("overwrite").parquet(means_path or new_run_dir(spark, "model_label_means"))
    return encode_by_label(table)


def balanced_training_table_job(spark: SparkSession, tables_dir: str, ratio: float = 1.0, out_path: str | None = None) -> DataFrame:
    """The training table with at most ``ratio`` long-lived disks for each other one; written and read back."""
    out_path = out_path or new_run_dir(spark, "balanced_training_table")
    balanced_rows(load(spark, tables_dir, "training_disks"), ratio).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
