"""Load the delivered fleet tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = [
    "drive_days",
    "day_files",
    "training_disks",
    "holdout_disks",
    "submission_rows",
    "episode_log",
    "disk_predictions",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
