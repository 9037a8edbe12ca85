import random
import re

import pytest
from pyspark.sql import functions as F
from driveline.models import learners as lrn
from driveline.models import regression as rg
from driveline.models.features import  encoder, feature_spec
from driveline.operators.prepare import train_test_split

SCHEMA = (
    "serial_number STRING, model STRING, capacity_bytes BIGINT, hard_live_cost BIGINT, "
    "smart_5_raw BIGINT, smart_9_raw BIGINT, smart_194_normalized DOUBLE, smart_188_raw BIGINT"
)


def planted(spark, n=400, seed=1, noise_only=False):
    """A made-up training table whose label depends on age, sectors and model (or on nothing)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        model = rnd.choice(["A", "B", "C", None])
        age = rnd.randint(10, 900)
        sectors = rnd.randint(0, 50)
        label = rnd.randint(1, 3000) if noise_only else int(50 + 2 * age - 10 * sectors + (400 if model == "A" else 0) + rnd.gauss(0, 20))
        rows.append((f"S{i}", model, rnd.choice([4, 8, None]), None if i % 50 == 0 else label,
                     sectors, age, None if rnd.random() < 0.1 else rnd.random(), None if rnd.random() < 0.8 else 1))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "lifetime")
    table = planted(spark)
    return table, path, rg.fit_lifetime_model(table, path)


def test_fit_beats_median_and_ranks(fitted):
    table, _, result = fitted
    board = result.leaderboard.orderBy("rank").collect()
    assert len({r.model_name for r in board}) >= 2
    assert [r.rank for r in board] == list(range(1, len(board) + 1))
    assert board[0].val_mae == min(r.val_mae for r in board)
    assert board[0].val_mae < result.baseline_mae
    assert "smart_188_raw" not in result.spec.numeric and "serial_number" not in result.spec.columns


def test_saved_model_scores_identically(spark, fitted):
    table, path, result = fitted
    again = rg.load_model(path)
    a = rg.predict_disks(result.best, table).orderBy("serial_number").collect()
    b = rg.predict_disks(again, table).orderBy("serial_number").collect()
    assert a == b and len(a) == table.count()


def test_unseen_and_null_categories_score(spark, fitted):
    _, path, _ = fitted
    rows = spark.createDataFrame([("N1", "never-seen", 99, None, 1, 300, 0.5, None), ("N2", None, None, None, None, None, None, None)], SCHEMA)
    got = rg.predict_disks(rg.load_model(path), rows).collect()
    assert len(got) == 2 and all(r.predicted_days_to_failure is not None for r in got)


def test_split_is_stable_across_partitionings(spark):
    table = planted(spark, n=1000)
    a = {r.serial_number: r.split for r in train_test_split(table).collect()}
    b = {r.serial_number: r.split for r in train_test_split(table.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 3 * (0.16 / len(a)) ** 0.5


def _encoded(table):
    enc = encoder(feature_spec(table)).fit(table)
    return enc, enc.transform(table.where(F.col("hard_live_cost").isNotNull())).cache()


def test_metrics_laws(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (10.0, 4.0)], "prediction DOUBLE, hard_live_cost DOUBLE")
    m = rg.regression_metrics(df)
    assert m["rows"] == 3 and abs(m["mae"] - 7 / 3) < 1e-12 and m["rmse"] >= m["mae"]


def planted_features(spark, seed=1):
    table = planted(spark, seed=seed).where("hard_live_cost IS NOT NULL")
    enc = encoder(feature_spec(table)).fit(table)
    return enc.transform(table)


def _splits(tree, feature):
    """Thresholds at which a tree splits ``feature``."""
    return set(re.findall(rf"feature {feature} <= (\S+?)\)", tree.toDebugString))


def test_extra_trees_split_at_random_points(spark):
    rows = planted_features(spark)
    (model,) = rg.fit_learner(lrn.extra_trees(trees=10, depth=6), rows, 4)
    first, second = ({s for f in range(2, 5) for s in _splits(t, f)} for t in (model.trees[0], model.trees[-1]))
    assert first and second and first != second
    assert model.getNumTrees == 10
    scored = rg.regression_metrics(model.transform(rows))
    assert scored["mae"] < 0.5 * rg.constant_mae(rows, rg.median_of(rows, "hard_live_cost"))


def test_time_budget_keeps_one_candidate(spark):
    table = planted(spark, n=120)
    result = rg.fit_lifetime_model(table, time_limit=0.0)
    assert result.leaderboard.count() >= 1
