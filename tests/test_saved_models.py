"""Models that are stored and loaded again, the backtest, and row numbers of repeated rows."""
from driveline.models import learners as lrn
from driveline.models import regression as rg
from driveline.models.features import encoder, feature_spec
from driveline.plans import modeling
from driveline.sources.tables import load
from tests.test_models import planted

LABEL = "hard_live_cost"
SMALL = [lrn.linear(), lrn.random_forest("forest", trees=5, depth=4)]


def test_saved_candidates_are_ranked_on_supplied_rows(spark, scratch):
    table = planted(spark, n=300)
    fit = rg.fit_lifetime_model(table, candidates=SMALL, candidates_path=scratch + "/c")
    supplied = planted(spark, n=100, seed=9)
    once = rg.rank_saved_models(spark, scratch + "/c", supplied).collect()
    twice = rg.rank_saved_models(spark, scratch + "/c", supplied.unionByName(supplied)).collect()
    assert [r["rank"] for r in once] == [1, 2] and [r.test_mae for r in once] == sorted(r.test_mae for r in once)
    assert {(r.model_name, r.val_mae) for r in once} == {(r.model_name, r.val_mae) for r in fit.leaderboard.collect()}
    for a, b in zip(once, twice, strict=True):
        assert a.test_rows == 98 and b.test_rows == 196
        assert a.model_name == b.model_name and abs(a.test_mae - b.test_mae) < 1e-6
    assert once[0].test_mae < rg.constant_mae(supplied, rg.median_of(table, LABEL))


def test_backtest_counts_disks_and_later_failures(spark, small_tables, scratch, monkeypatch):
    monkeypatch.setattr(rg, "default_candidates", lambda: SMALL)
    rows, smart = modeling.snapshot_rows_and_columns(spark, small_tables)
    got = modeling.backtest(rows, smart, scratch + "/b").orderBy("tenth").collect()
    days = sorted(r[0] for r in rows.select("date").distinct().collect())
    cut = max(d for d in days if (days[-1] - d).days >= 90)
    plain = rows.select("serial_number", "date", "failure").collect()
    scored = {r.serial_number for r in plain if r.date == cut and r.failure != 1}
    failed = {r.serial_number for r in plain if r.date > cut and r.failure == 1}
    sizes = [r.disks for r in got]
    assert sum(sizes) == len(scored) and sizes == sorted(sizes, reverse=True) and max(sizes) - min(sizes) <= 1
    assert sum(r.failed_disks for r in got) == len(scored & failed)
    assert [r.mean_prediction for r in got] == sorted(r.mean_prediction for r in got)
    assert modeling.backtest(rows.limit(0), smart, scratch + "/none").count() == 0


def test_rows_with_nulls_in_other_columns_have_other_keys(spark):
    rows = spark.createDataFrame([("a", "m", 1, None, 5), ("b", "m", 1, 5, None)], f"serial_number STRING, model STRING, {LABEL} BIGINT, x BIGINT, y BIGINT")
    assert modeling.experiment_rows(rows).select("serial_number").distinct().count() == 2


def test_a_missing_model_is_told_from_a_stored_one(spark, small_tables, scratch):
    table = load(spark, small_tables, "training_disks")
    assert not modeling.model_saved(spark, scratch + "/m")
    rg.save_model(encoder(feature_spec(table)).fit(table), scratch + "/m")
    assert modeling.model_saved(spark, scratch + "/m")
