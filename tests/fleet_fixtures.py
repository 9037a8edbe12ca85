"""Small hand-made fleets, built as DataFrames inside the tests.

All serials, models and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

SMART = ["smart_5_normalized", "smart_9_normalized", "smart_5_raw", "smart_9_raw"]
HEADER = ["date", "serial_number", "model", "capacity_bytes", "failure", *SMART]

DAYS = [dt.date(2023, 1, d) for d in range(1, 5)]

# Failure value per disk and day (None = no row that day), with the disk's model.
LABEL_CASES = {
    "A": ("X", [0, 0, 0, 0]),
    "B": ("X", [0, 0, 1, None]),
    "C": ("X", [1, None, 0, None]),
    "D": ("Y", [None, None, None, 0]),
    "E": ("Y", [0, 1, 0, 1]),
    "F": ("Y", [None, 0, 0, 1]),
    "G": ("Y", [0, 1, 1, None]),
}

EXPECTED_LABELS = {"A": 2003, "B": 2, "C": 2, "E": 2, "F": 2, "G": 1}
EXPECTED_EPISODES = {
    ("B", DAYS[0], DAYS[2]),
    ("E", DAYS[0], DAYS[1]),
    ("E", DAYS[2], DAYS[3]),
    ("F", DAYS[1], DAYS[3]),
    ("G", DAYS[0], DAYS[1]),
}

DRIVE_DAYS_SCHEMA = (
    "date DATE, serial_number STRING, model STRING, capacity_bytes BIGINT, failure INT, "
    "smart_5_normalized DOUBLE, smart_9_normalized DOUBLE, smart_5_raw BIGINT, smart_9_raw BIGINT, "
    "file_path STRING, loaded_at TIMESTAMP"
)
DAY_FILES_SCHEMA = (
    "file_path STRING, file_name STRING, folder STRING, size_bytes BIGINT, modified_at TIMESTAMP, header ARRAY<STRING>"
)


def day_path(day: dt.date, folder: str = "fleet/data_Q1_2023") -> str:
    return f"{folder}/{day.isoformat()}.csv"


def loaded(day: dt.date, hour: int = 3) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(hour))


def label_fleet(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """drive_days and day_files for the hand-worked label and episode cases."""
    rows = []
    for serial, (model, flags) in LABEL_CASES.items():
        for day, f in zip(DAYS, flags):
            if f is not None:
                rows.append((day, serial, model, 4_000_000_000_000, f, 100.0, 90.0, 1, day.day * 24, day_path(day), loaded(day)))
    files = [(day_path(d), f"{d.isoformat()}.csv", "fleet/data_Q1_2023", 100, loaded(d), HEADER) for d in DAYS]
    return spark.createDataFrame(rows, DRIVE_DAYS_SCHEMA), spark.createDataFrame(files, DAY_FILES_SCHEMA)
