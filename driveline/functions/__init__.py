"""Column expressions used across the fleet jobs (all JVM-side, no Python UDF)."""

from driveline.functions.columns import (
    HORIZON_LABELS,
    capacity_terabytes,
    date_from_file_name,
    failure_flag,
    horizon_label,
    horizon_order,
    lifetime_days,
    months_from_days,
    parse_log_time,
)

__all__ = [
    "HORIZON_LABELS",
    "capacity_terabytes",
    "date_from_file_name",
    "failure_flag",
    "horizon_label",
    "horizon_order",
    "lifetime_days",
    "months_from_days",
    "parse_log_time",
]
