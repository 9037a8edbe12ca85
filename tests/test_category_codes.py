"""Category codes and balanced sampling against plain loops."""

import random

import pytest

from driveline.operators import category_codes as cc

SCHEMA = "serial_number STRING, model STRING, hard_live_cost BIGINT"


def made_up(seed=1, n=300):
    rng = random.Random(seed)
    return [(f"S{i}", rng.choice(["A", "A", "A ", "B", None]), rng.choice([None, *range(0, 3_000, 7)])) for i in range(n)]


@pytest.mark.parametrize("block", [7, 10_000])
def test_codes_are_means_of_earlier_rows(spark, monkeypatch, block):
    monkeypatch.setattr(cc, "BLOCK_ROWS", block)
    rows = made_up()
    got = sorted(cc.encode_by_label(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.position)
    assert sorted((r[0], r[1], r[2]) for r in got if r[1]) == sorted(r for r in rows if r[1] and r[2] is not None)
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    for i, r in enumerate(got):
        same = [x.hard_live_cost for x in got[:i] if x.model == r.model] or [x.hard_live_cost for x in got[:i]]
        assert r.model_code == (pytest.approx(sum(same) / len(same)) if same else None)
    again = cc.encode_by_label(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3))
    assert {(r[0], r.position) for r in again.collect()} == {(r[0], r.position) for r in got}


def test_greater_ratio_keeps_more_of_the_long_lived(spark):
    table = spark.createDataFrame(made_up(), SCHEMA)
    short = {r[0] for r in table.where("hard_live_cost <= 730").collect()}
    long = table.where("hard_live_cost > 730").count()
    before = set()
    for ratio in (0, 0.5, 1, 100):
        rows = [r[0] for r in cc.balanced_rows(table, ratio).collect()]
        assert len(rows) == len(set(rows)) == len(short) + min(long, int(ratio * len(short))) and before | short <= set(rows)
        before = set(rows)
