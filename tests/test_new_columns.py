"""Stored tables keep working when later day files bring a SMART column that they lack."""

import contextlib
import io

from pyspark.sql import functions as F
from driveline.plans import lifetimes
from driveline.sources.snapshots import snapshot_rows_internal
from tests.fleet_fixtures import DAYS, label_fleet

NEW = ["smart_5_normalized", "smart_9_raw"]


def drifting_fleet(spark):
    """The first two days' files lack two columns, one of them first in order; the early tables don't have them at all."""
    drive_days, day_files = label_fleet(spark)
    early = F.col("file_name") <= f"{DAYS[1]}.csv"
    header = F.when(early, F.array_except("header", F.array(*map(F.lit, NEW)))).otherwise(F.col("header"))
    day_files = day_files.withColumn("header", header)
    return drive_days, day_files, drive_days.where(F.col("date") <= DAYS[1]).drop(*NEW), day_files.where(early)


def write_tables(spark, folder, drive_days, day_files):
    drive_days.write.parquet(f"{folder}/drive_days.parquet")
    day_files.write.parquet(f"{folder}/day_files.parquet")
    return folder


def test_episodes_read_no_smart_column(spark, small_tables):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        lifetimes.failure_episodes_job(spark, small_tables).explain(mode="formatted")
    assert "smart_" not in out.getvalue().replace("_smart_present", "")
