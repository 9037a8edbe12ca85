from pyspark.sql import functions as F

from driveline.plans.snapshots import compact, merge_day_files, read_compacted
from driveline.sources import snapshots as snap
from tests.fleet_fixtures import DAY_FILES_SCHEMA, DAYS, DRIVE_DAYS_SCHEMA, HEADER, day_path, loaded
from tests.helpers import bag_of


def _dirty(spark):
    no_failure = [c for c in HEADER if c != "failure"]
    d0, d1 = DAYS[0], DAYS[1]
    files = [
        (day_path(d0), f"{d0}.csv", "fleet/data_Q1_2023", 1, loaded(d0), HEADER),
        (day_path(d1), f"{d1}.csv", "fleet/data_Q1_2023", 1, loaded(d1), no_failure),
        (f"fleet/data_Q1_2023/{d0}.csv.partial", f"{d0}.csv.partial", "fleet/data_Q1_2023", 1, loaded(d0), HEADER),
        (f"fleet/data_Q1_2023/{d0} (1).csv", f"{d0} (1).csv", "fleet/data_Q1_2023", 1, loaded(d0, 9), HEADER),
        (f"fleet/data_Q1_2023/late/{d1}.csv", f"{d1}.csv", "fleet/data_Q1_2023/late", 1, loaded(d1), HEADER),
        ("fleet/data_Q1_2023/README.txt", "README.txt", "fleet/data_Q1_2023", 1, loaded(d0), None),
    ]
    rows = [
        (d0, "A", "M", 1, 0, 1.0, 1.0, 1, 1, day_path(d0), loaded(d0)),
        (d0, "A", "M", 1, 0, 1.0, 1.0, 1, 1, day_path(d0), loaded(d0)),  # exact copy
        (d0, "A", "M", 1, 0, 2.0, 1.0, 1, 1, f"fleet/data_Q1_2023/{d0} (1).csv", loaded(d0, 9)),  # re-delivered, later
        (d0, "B", "M", 1, 0, 1.0, 1.0, 1, 1, f"fleet/data_Q1_2023/{d0}.csv.partial", loaded(d0)),
        (d1, "A", "M", 1, None, 1.0, 1.0, 1, 1, day_path(d1), loaded(d1)),
        (d1, "C", "M", 1, 1, 1.0, 1.0, 1, 1, f"fleet/data_Q1_2023/late/{d1}.csv", loaded(d1)),
        (d1, "D", "M", 1, 0, 1.0, 1.0, 1, 1, "fleet/elsewhere/x.csv", loaded(d1)),
    ]
    return spark.createDataFrame(rows, DRIVE_DAYS_SCHEMA), spark.createDataFrame(files, DAY_FILES_SCHEMA)


def test_tree_reader_rules(spark):
    drive_days, day_files = _dirty(spark)
    got = snap.read_snapshot_tree(drive_days, day_files).collect()
    assert {(r.serial_number, r.date) for r in got} == {("A", DAYS[0]), ("C", DAYS[1])}
    a = next(r for r in got if r.serial_number == "A")
    assert a.smart_5_normalized == 2.0 and a.file_path.endswith("(1).csv")


def test_folder_reader_skips_subfolders(spark):
    drive_days, day_files = _dirty(spark)
    got = snap.read_snapshots(drive_days, day_files, "fleet/data_Q1_2023").collect()
    assert {r.serial_number for r in got} == {"A"}


def test_rejected_files_are_listed(spark):
    _, day_files = _dirty(spark)
    assert [r.file_path for r in snap.rejected_files(day_files).collect()] == [day_path(DAYS[1])]


def test_failure_log_is_dated_by_name(spark):
    drive_days, day_files = _dirty(spark)
    got = snap.read_failure_log(drive_days, day_files).collect()
    assert sorted((r.serial_number, r.failed) for r in got) == [("A", False), ("A", False), ("C", True)]


def test_file_audit(spark):
    drive_days, day_files = _dirty(spark)
    got = {r.file_path: r for r in snap.snapshot_file_audit(day_files, drive_days).collect()}
    assert got[day_path(DAYS[0])].row_count == 2 and got[day_path(DAYS[0])].accepted
    assert got[f"fleet/data_Q1_2023/{DAYS[0]} (1).csv"].file_date is None
    assert not got["fleet/data_Q1_2023/README.txt"].is_csv and got["fleet/data_Q1_2023/README.txt"].smart_columns == 0
    assert not got[day_path(DAYS[1])].has_required


def test_compact_since_rewrites_only_later_days(spark, scratch):
    drive_days, day_files = _dirty(spark)
    path = scratch + "/compact"
    full = bag_of(compact(spark, drive_days, day_files, path).collect())
    assert bag_of(compact(spark, drive_days, day_files, path, since=DAYS[1]).collect()) == full
    assert bag_of(compact(spark, drive_days, day_files, path, since=DAYS[1]).collect()) == full
    assert bag_of(read_compacted(spark, path).where(F.col("date") == F.lit(DAYS[0])).collect()) == [
        r for r in full if r[0] == DAYS[0].isoformat()
    ]


def test_merge_two_days_suffixes_clashes(spark):
    drive_days, day_files = _dirty(spark)
    merged = merge_day_files(drive_days, day_files, day_path(DAYS[0]), f"fleet/data_Q1_2023/late/{DAYS[1]}.csv")
    assert "failure_dup" in merged.columns and "smart_5_raw_dup" in merged.columns
    assert {r.serial_number for r in merged.collect()} == {"A", "C"}
