"""Scalar column expressions.

Each function returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement-horizon bucket labels, in time order: 0-3, 4-6, 7-9, 10-12 and
# over 12 months. These exact strings are the fleet forecast's published labels.
HORIZON_LABELS = ["0-3 месяца", "4-6 месяцев", "7-9 месяцев", "10-12 месяцев", "Более 12 месяцев"]

# Inclusive upper bounds, in months of 30 days, of the first four buckets.
HORIZON_BOUNDS_MONTHS = [3, 6, 9, 12]

DAYS_PER_MONTH = 30

# Format of the timestamps stored as text in the episode log.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DAY_FILE_NAME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_file_name(name) -> Column:
    """Date of a file named exactly ``YYYY-MM-DD.csv`` that is a real calendar day, else null."""
    name = _col(name)
    parsed = F.try_to_timestamp(F.substring(name, 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    return F.when(name.rlike(_DAY_FILE_NAME), parsed)


def failure_flag(failure) -> Column:
    """True only when the failure value is 1; 0 and null are healthy."""
    return F.coalesce(_col(failure) == F.lit(1), F.lit(False))


def parse_log_time(text) -> Column:
    """Timestamp from ``YYYY-MM-DD HH:MM:SS`` text; null when the text does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(LOG_TIME_FORMAT))


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def lifetime_days(start_ts, failure_ts) -> Column:
    """Days from start to failure as a double, counting the time of day.

    Built from calendar fields, so the result does not depend on the session
    time zone or on daylight-saving shifts.
    """
    s, f = _col(start_ts), _col(failure_ts)
    whole = F.datediff(F.to_date(f), F.to_date(s)).cast("double")
    return whole + (_seconds_of_day(f) - _seconds_of_day(s)).cast("double") / F.lit(86400.0)


def months_from_days(days) -> Column:
    """True division by 30: the forecast's notion of a month."""
    return _col(days).cast("double") / F.lit(float(DAYS_PER_MONTH))


def horizon_order(months) -> Column:
    """Bucket ordinal 1..5; upper bounds are inclusive, negatives go to 1, NaN and null to 5."""
    m = _col(months)
    expr = F.when(m.isNull() | F.isnan(m), F.lit(5))
    for i, bound in enumerate(HORIZON_BOUNDS_MONTHS, start=1):
        expr = expr.when(m <= F.lit(float(bound)), F.lit(i))
    return expr.otherwise(F.lit(5))


def horizon_label(order) -> Column:
    """Label of a bucket ordinal."""
    o = _col(order)
    expr = None
    for i, label in enumerate(HORIZON_LABELS, start=1):
        expr = F.when(o == i, F.lit(label)) if expr is None else expr.when(o == i, F.lit(label))
    return expr


def capacity_terabytes(capacity) -> Column:
    """Whole decimal terabytes, rounded down exactly in integers (-1 gives -1)."""
    c = _col(capacity).cast("bigint")
    tb = F.lit(10**12)
    return ((c - F.pmod(c, tb)) / tb).cast("bigint")
