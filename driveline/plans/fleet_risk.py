"""Jobs on the fleet in service: each disk's chance to fail, and the replacements to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driveline.functions import failure_flag
from driveline.functions.columns import HORIZON_LABELS
from driveline.models import regression as rg
from driveline.models import remaining_life as rl
from driveline.operators.separation import separation
from driveline.plans.forecast import write_forecast
from driveline.plans.snapshots import snapshot_rows_and_columns
from driveline.plans.sql_snapshots import SMART_COLUMNS, snapshot_rows_cte
from driveline.schema import DATE, FAILURE, KEY
from driveline.session import new_run_dir

_READINGS = "\n  UNION ALL ".join(f"SELECT '{c}' AS smart_column, CAST({c} AS DOUBLE) AS value, warning FROM seen" for c in SMART_COLUMNS)

# DuckDB statement of the readings before failures: pairs counted from running totals over each column's sorted values.
READINGS_BEFORE_FAILURE_SQL = f"""WITH {snapshot_rows_cte()},
seen AS (SELECT s.*, EXISTS (SELECT 1 FROM snap f WHERE f.serial_number = s.serial_number AND f.failure = 1
                             AND f.date > s.date AND f.date <= s.date + 90) AS warning
         FROM snap s WHERE s.failure IS DISTINCT FROM 1 AND s.date <= (SELECT max(date) FROM snap) - 90),
readings AS ({_READINGS}),
counts AS (SELECT smart_column, value, count(*) FILTER (warning) AS w, count(*) FILTER (NOT warning) AS o
           FROM readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
running AS (SELECT *, sum(o) OVER (PARTITION BY smart_column ORDER BY value) - o AS less FROM counts)
SELECT n.smart_column, CAST(coalesce(sum(w), 0) AS BIGINT) AS warning_rows, CAST(coalesce(sum(o), 0) AS BIGINT) AS other_rows,
       sum(w * (less + o / 2)) / nullif(CAST(sum(w) AS DOUBLE) * sum(o), 0) AS separation
FROM (SELECT DISTINCT unnest({SMART_COLUMNS}) AS smart_column) n LEFT JOIN running USING (smart_column) GROUP BY n.smart_column"""


def remaining_life(rows: DataFrame, smart: list[str], out_dir: str) -> DataFrame:
    """Chances of the disks in service on the last day of ``rows``, learned from all of ``rows``; model and chances are
    written under ``out_dir``."""
    spark = rows.sparkSession
    rows.select(*[c for c in rows.columns if c != "_smart_present"]).write.parquet(f"{out_dir}/snapshots")
    rows = spark.read.parquet(f"{out_dir}/snapshots")  # read several times from here on
    model = rl.fit_failure_rates(rows, smart)
    if model:
        rg.save_model(model, f"{out_dir}/model")
    today = rows.where((F.col(DATE) == rows.select(F.max(DATE)).scalar()) & ~failure_flag(FAILURE))
    rl.failure_chances(model, today).write.parquet(f"{out_dir}/chances")
    return spark.read.parquet(f"{out_dir}/chances")


def predict_remaining_life_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each disk now in service with its chance of failing within 3, 6, 9 and 12 months."""
    return remaining_life(*snapshot_rows_and_columns(spark, tables_dir), out_dir or new_run_dir(spark, "remaining_life"))


def forecast_current_fleet_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replacements to expect per capacity, model and three-month horizon, written as CSV."""
    out_dir = out_dir or new_run_dir(spark, "current_fleet")
    forecast = rl.expected_failures(predict_remaining_life_job(spark, tables_dir, out_dir), HORIZON_LABELS[: len(rl.HORIZONS)])
    write_forecast(forecast, f"{out_dir}/forecast")
    return forecast


def readings_before_failure(rows: DataFrame, smart: list[str], days: int = 90) -> DataFrame:
    """Per SMART column, how often a disk that fails within ``days`` reads higher than one that doesn't.

    Only healthy rows at least ``days`` before the last day count, as only their
    future is known. A separation near 0.5 says nothing; one near 1 or 0 warns.
    """
    later = Window.partitionBy(KEY).orderBy(DATE).rowsBetween(1, Window.unboundedFollowing)
    next_failure = F.min(F.when(failure_flag(FAILURE), F.col(DATE))).over(later)
    warning = F.coalesce(F.datediff(next_failure, DATE) <= days, F.lit(False))
    known = F.col(DATE) <= F.date_sub(rows.select(F.max(DATE)).scalar(), days)
    seen = rows.select(KEY, DATE, FAILURE, *smart).withColumn("_warning", warning).where(~failure_flag(FAILURE) & known)
    found = separation(seen, smart, "_warning")
    return found.toDF("smart_column", "warning_rows", "other_rows", "separation")


def readings_before_failure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which SMART readings warn of a failure within three months."""
    return readings_before_failure(*snapshot_rows_and_columns(spark, tables_dir))
