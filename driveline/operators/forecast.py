"""Replacement forecast: per-disk predictions into counts per capacity, model and horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driveline.functions import capacity_terabytes, horizon_label, horizon_order, months_from_days
from driveline.schema import CAPACITY, MODEL

PREDICTION = "predicted_days_to_failure"
BEYOND_YEAR = 5


def horizon_buckets(predictions: DataFrame) -> DataFrame:
    """Every prediction row with its months, horizon label and horizon ordinal."""
    months = months_from_days(PREDICTION)
    return predictions.select(
        "serial_number", MODEL, CAPACITY, PREDICTION,
        months.alias("predicted_months_to_failure"),
        horizon_label(horizon_order(months)).alias("time_interval"),
        horizon_order(months).cast("int").alias("interval_order"),
    )


def fleet_forecast(predictions: DataFrame, by_terabytes: bool = False) -> DataFrame:
    """Row counts per capacity, model and horizon within a year, ordered by horizon, capacity, model.

    Rows beyond 12 months (NaN and null included) and rows with a null model or
    capacity are dropped; empty groups are absent. The grouping runs with
    map-side partial counts, and the output is bounded by capacities x models x 4.
    """
    order = horizon_order(months_from_days(PREDICTION))
    cap_name = "capacity_tb" if by_terabytes else CAPACITY
    cap = capacity_terabytes(CAPACITY) if by_terabytes else F.col(CAPACITY)
    rows = predictions.where(F.col(MODEL).isNotNull() & F.col(CAPACITY).isNotNull()).select(
        cap.alias(cap_name), F.col(MODEL), order.alias("_order")
    )
    counts = rows.where(F.col("_order") < BEYOND_YEAR).groupBy(cap_name, MODEL, "_order").agg(
        F.count(F.lit(1)).alias("disk_count")
    )
    return counts.orderBy("_order", cap_name, MODEL).select(
        F.col(cap_name).cast("bigint").alias(cap_name),
        MODEL,
        horizon_label("_order").alias("time_interval"),
        F.col("disk_count").cast("bigint").alias("disk_count"),
    )


def forecast_by_family(predictions: DataFrame) -> DataFrame:
    """Row counts per vendor family and horizon within a year, ordered by horizon and family.

    The family is the run of letters that a model name starts with, in upper
    case. The same rows count as in :func:`fleet_forecast`.
    """
    family = F.upper(F.regexp_extract(MODEL, "^ *([A-Za-z]+)", 1)).alias("model_family")
    order = horizon_order(months_from_days(PREDICTION)).alias("_order")
    rows = predictions.where(F.col(MODEL).isNotNull() & F.col(CAPACITY).isNotNull()).select(family, order)
    counts = rows.where(F.col("_order") < BEYOND_YEAR).groupBy("model_family", "_order").count()
    return counts.orderBy("_order", "model_family").select(
        "model_family", horizon_label("_order").alias("time_interval"), F.col("count").alias("disk_count")
    )


def negative_prediction_count(predictions: DataFrame) -> DataFrame:
    """Rows predicted below zero (NaN and null are not), and all rows."""
    p = F.col(PREDICTION)
    return predictions.agg(
        F.count(F.when(p.isNotNull() & ~F.isnan(p) & (p < 0), 1)).cast("bigint").alias("negative_count"),
        F.count(F.lit(1)).cast("bigint").alias("total_count"),
    )
