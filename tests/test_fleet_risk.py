"""Chances to fail, on a made-up fleet whose readings warn of failures."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from driveline.functions.columns import HORIZON_LABELS
from driveline.models import remaining_life as rl
from driveline.operators.separation import separation
from driveline.plans.fleet_risk import readings_before_failure, remaining_life

SCHEMA = "date DATE, serial_number STRING, model STRING, capacity_bytes BIGINT, failure INT, smart_5_raw BIGINT, smart_9_raw BIGINT"
SMART = ["smart_5_raw", "smart_9_raw"]
START = dt.date(2023, 1, 1)


def fleet(spark, disks=500, days=200):
    """About a third of the disks fail, and their sectors (smart_5) rise in the 40 days before."""
    rng, rows = random.Random(8), []
    for s in range(disks):
        end = rng.randrange(10, 600)
        for d in range(0, min(end + 1, days), 2 if end % 2 == 0 else 1):
            warned = max(0, 40 - (end - d)) * 10
            rows.append((START + dt.timedelta(days=d), f"S{s}", None if s % 50 == 0 else f"M{s % 3}", 4, int(d == end), warned, d))
    return spark.createDataFrame(rows, SCHEMA)


def test_chances_rank_and_count_the_failures_that_follow(spark, scratch):
    rows = fleet(spark).cache()
    cut = START + dt.timedelta(days=108)
    got = remaining_life(rows.where(F.col("date") <= F.lit(cut)), SMART, scratch).collect()
    later = {r[0] for r in rows.where((F.col("date") > F.lit(cut)) & (F.col("failure") == 1) & (F.col("date") <= F.lit(cut + dt.timedelta(days=90)))).select("serial_number").collect()}
    there = {r[0] for r in rows.where((F.col("date") == F.lit(cut)) & (F.col("failure") == 0)).select("serial_number").collect()}
    assert {r.serial_number for r in got} == there and len(got) == len(there)
    assert all(0 <= r.chance_90 <= r.chance_180 <= r.chance_270 <= r.chance_360 <= 1 for r in got)
    failing = later & there
    riskiest = sorted(got, key=lambda r: -r.chance_90)[: len(got) // 10]
    assert len(failing) >= 20 and len({r.serial_number for r in riskiest} & failing) >= 0.3 * len(failing)
    assert 0.5 * len(failing) <= sum(r.chance_90 for r in got) <= 2 * len(failing)


def test_observed_months_of_each_look(spark):
    days = [(START + dt.timedelta(days=d), "A", "M", 4, int(d == 70), 1, d) for d in range(71)]
    seen = rl.looks(spark.createDataFrame(days, SCHEMA)).cache()
    assert 6 <= seen.count() <= 8 and {r._failed for r in seen.collect()} == {1}
    for r in rl.months_ahead(seen).collect():
        assert r._exposed == min(30, r._days - r.days_ahead) and r._rate * r._exposed == pytest.approx(float(r._days - r.days_ahead <= 30))


def test_the_farthest_month_takes_in_all_later_ones(spark):
    seen = spark.createDataFrame([("a", 100, 1), ("b", 100, 0), ("c", 20, 1), ("d", 31, 1)], "disk STRING, _days INT, _failed INT")
    sums = [F.sum("_exposed").alias("days"), F.sum(F.col("_exposed") * F.col("_rate")).alias("failures")]
    each = rl.months_ahead(seen).withColumn(rl.AHEAD, F.least(rl.AHEAD, F.lit(30))).groupBy("disk", rl.AHEAD).agg(*sums)
    together = rl.months_ahead(seen, 30)
    assert together.count() == 7 == each.count()
    assert {tuple(r) for r in together.groupBy("disk", rl.AHEAD).agg(*sums).collect()} == {tuple(r) for r in each.collect()}


def test_the_forest_reads_few_partitions_and_one_row_for_all_far_months(spark, monkeypatch):
    fitted = []
    fit = rl.RandomForestRegressor.fit
    monkeypatch.setattr(rl.RandomForestRegressor, "fit", lambda self, df: fitted.append((df.rdd.getNumPartitions(), df.count())) or fit(self, df))
    rows = fleet(spark, disks=40).repartition(8)
    assert rl.fit_failure_rates(rows, SMART, trees=2, depth=2)
    every_month = rl.months_ahead(rl.looks(rows)).count()
    assert fitted[0][0] == 1 and fitted[0][1] < 0.9 * every_month


def test_a_fleet_without_history_has_no_chances_to_fail(spark, scratch):
    rows = fleet(spark, disks=5, days=1)
    got = remaining_life(rows, SMART, scratch + "/one")
    assert got.count() == 5 and {r.chance_360 for r in got.collect()} == {0.0}
    assert remaining_life(rows.limit(0), SMART, scratch + "/none").count() == 0


def test_expected_failures_sum_the_chances_of_each_interval(spark):
    chances = [("a", "M", 4, 0.1, 0.2, 0.4, 0.5), ("b", "M", 4, 0.3, 0.3, 0.3, 0.9), ("c", None, 4, 1.0, 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(chances, "serial_number STRING, model STRING, capacity_bytes BIGINT, chance_90 DOUBLE, chance_180 DOUBLE, chance_270 DOUBLE, chance_360 DOUBLE")
    got = rl.expected_failures(table, HORIZON_LABELS[:4]).collect()
    assert [r.time_interval for r in got] == HORIZON_LABELS[:4] and {r.disks_in_service for r in got} == {2}
    assert [r.expected_failures for r in got] == pytest.approx([0.4, 0.1, 0.2, 0.7])


def test_separation_equals_a_count_of_all_pairs(spark):
    rng, big = random.Random(4), 2**60
    pick = lambda: rng.choice([None, 0, -1, 5, 5, 7, big, big + 1])
    rows = [(rng.random() < 0.3, pick(), rng.choice([None, float("nan"), 0.0, -0.0, 1.5, float("inf")]), None) for _ in range(300)]
    table = spark.createDataFrame(rows, "hot BOOLEAN, a BIGINT, b DOUBLE, c BIGINT").repartition(5)
    got = {r.name: (r.marked, r.others, r.separation) for r in separation(table, ["a", "b", "c"], "hot").collect()}
    for i, name in enumerate("ab", start=1):
        hot, cold = ([r[i] for r in rows if r[0] == kind and r[i] is not None and r[i] == r[i]] for kind in (True, False))
        won = sum((x > y) + (x == y) / 2 for x in hot for y in cold)
        assert got[name] == (len(hot), len(cold), pytest.approx(won / len(hot) / len(cold)))
    assert got["c"] == (0, 0, None)


def test_rising_sectors_warn_of_failures(spark):
    rows = fleet(spark, disks=150)
    got = {r.smart_column: r for r in readings_before_failure(rows, SMART).collect()}
    assert got["smart_5_raw"].separation > 0.6 and got["smart_5_raw"].warning_rows > 0
    assert {(r.warning_rows, r.separation) for r in readings_before_failure(rows.limit(0), SMART).collect()} == {(0, None)}
