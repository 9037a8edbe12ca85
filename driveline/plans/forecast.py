"""Forecast jobs over stored per-disk predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driveline.operators import forecast as fc
from driveline.session import new_run_dir
from driveline.sources.csv_days import write_csv_table
from driveline.sources.tables import load

_BUCKET = """CASE WHEN m IS NULL OR isnan(m) THEN 5 WHEN m <= 3 THEN 1 WHEN m <= 6 THEN 2
                 WHEN m <= 9 THEN 3 WHEN m <= 12 THEN 4 ELSE 5 END"""
_LABEL = """CASE k WHEN 1 THEN '0-3 месяца' WHEN 2 THEN '4-6 месяцев' WHEN 3 THEN '7-9 месяцев'
                  WHEN 4 THEN '10-12 месяцев' ELSE 'Более 12 месяцев' END"""

# DuckDB statement of the horizon buckets.
HORIZON_BUCKETS_SQL = f"""WITH b AS (SELECT *, predicted_days_to_failure / 30.0 AS m FROM disk_predictions),
o AS (SELECT *, {_BUCKET} AS k FROM b)
SELECT serial_number, model, capacity_bytes, predicted_days_to_failure, m AS predicted_months_to_failure,
       {_LABEL} AS time_interval, CAST(k AS INTEGER) AS interval_order FROM o"""

# DuckDB statement of the fleet forecast.
FLEET_FORECAST_SQL = f"""WITH b AS (SELECT *, predicted_days_to_failure / 30.0 AS m FROM disk_predictions),
o AS (SELECT *, {_BUCKET} AS k FROM b)
SELECT capacity_bytes, model, {_LABEL} AS time_interval, count(*) AS disk_count
FROM o WHERE k < 5 AND model IS NOT NULL AND capacity_bytes IS NOT NULL
GROUP BY capacity_bytes, model, k ORDER BY k, capacity_bytes, model"""

# DuckDB statement of the forecast by whole terabytes.
FLEET_FORECAST_BY_TERABYTES_SQL = f"""WITH b AS (SELECT *, predicted_days_to_failure / 30.0 AS m,
                   CAST(floor(capacity_bytes / 1e12) AS BIGINT) AS capacity_tb FROM disk_predictions),
o AS (SELECT *, {_BUCKET} AS k FROM b)
SELECT capacity_tb, model, {_LABEL} AS time_interval, count(*) AS disk_count
FROM o WHERE k < 5 AND model IS NOT NULL AND capacity_bytes IS NOT NULL
GROUP BY capacity_tb, model, k ORDER BY k, capacity_tb, model"""

# DuckDB statement of the forecast by vendor family.
FLEET_FORECAST_BY_MODEL_FAMILY_SQL = f"""WITH b AS (SELECT *, predicted_days_to_failure / 30.0 AS m,
                   upper(regexp_extract(model, '^ *([A-Za-z]+)', 1)) AS model_family FROM disk_predictions),
o AS (SELECT *, {_BUCKET} AS k FROM b)
SELECT model_family, {_LABEL} AS time_interval, count(*) AS disk_count
FROM o WHERE k < 5 AND model IS NOT NULL AND capacity_bytes IS NOT NULL
GROUP BY model_family, k ORDER BY k, model_family"""

# DuckDB statement of the negative-prediction check.
NEGATIVE_PREDICTION_COUNT_SQL = """SELECT count(*) FILTER (WHERE predicted_days_to_failure < 0
                                            AND NOT isnan(predicted_days_to_failure)) AS negative_count,
       count(*) AS total_count FROM disk_predictions"""


def horizon_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored prediction with its replacement horizon."""
    return fc.horizon_buckets(load(spark, tables_dir, "disk_predictions"))


def write_forecast(forecast: DataFrame, path: str) -> None:
    """Write the forecast as one headered CSV file without an index column.

    The forecast is bounded by capacities x models x 4 rows, so one file is fine.
    """
    write_csv_table(forecast, path, single_file=True)


def fleet_forecast_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Disk counts per capacity, model and horizon within a year, written as CSV."""
    forecast = fc.fleet_forecast(load(spark, tables_dir, "disk_predictions"))
    write_forecast(forecast, out_path or new_run_dir(spark, "fleet_forecast"))
    return forecast


def fleet_forecast_by_terabytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk counts per whole terabytes, model and horizon within a year."""
    return fc.fleet_forecast(load(spark, tables_dir, "disk_predictions"), by_terabytes=True)


def fleet_forecast_by_model_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk counts per vendor family and horizon within a year, for spares ordered per vendor."""
    return fc.forecast_by_family(load(spark, tables_dir, "disk_predictions"))


def negative_prediction_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions below zero, and all stored predictions."""
    return fc.negative_prediction_count(load(spark, tables_dir, "disk_predictions"))
