import datetime as dt


from driveline.functions import (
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


def test_horizon_bounds_are_inclusive(spark):
    cases = [(-5.0, 1), (0.0, 1), (90.0, 1), (90.01, 2), (180.0, 2), (180.01, 3), (270.0, 3), (270.01, 4),
             (360.0, 4), (360.01, 5), (float("nan"), 5), (None, 5)]
    df = spark.createDataFrame([(c[0],) for c in cases], "d DOUBLE")
    m = months_from_days("d")
    got = [(r[0], r[1], r[2]) for r in df.select("d", horizon_order(m), horizon_label(horizon_order(m))).collect()]
    for (d, want), (_, order, label) in zip(cases, got):
        assert order == want, d
        assert label == HORIZON_LABELS[want - 1]


def test_capacity_terabytes_rounds_down(spark):
    df = spark.createDataFrame([(-1,), (960197124096,), (4000787030016,), (12000000000000,), (None,)], "c BIGINT")
    assert [r[0] for r in df.select(capacity_terabytes("c")).collect()] == [-1, 0, 4, 12, None]


def test_date_from_file_name(spark):
    names = ["2023-01-05.csv", "2023-05-08 (1).csv", "2023-02-13.csv.partial", "2023-02-30.csv", "README.txt", "2023-1-5.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(date_from_file_name("n")).collect()]
    assert got == [dt.date(2023, 1, 5), None, None, None, None, None]


def test_failure_flag_only_one(spark):
    df = spark.createDataFrame([(1,), (0,), (None,), (2,)], "f INT")
    assert [r[0] for r in df.select(failure_flag("f")).collect()] == [True, False, False, False]


def test_lifetime_days_from_log_text(spark):
    df = spark.createDataFrame(
        [("2021-01-04 00:00:00", "2021-02-18 00:00:00"), ("2021-01-04 00:00:00", "2021-01-04 12:00:00"),
         ("bad", "2021-01-04 00:00:00")],
        "s STRING, f STRING",
    )
    got = [r[0] for r in df.select(lifetime_days(parse_log_time("s"), parse_log_time("f"))).collect()]
    assert got == [45.0, 0.5, None]
