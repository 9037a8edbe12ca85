"""Model jobs on the delivered sf0.01 tables: quality against baselines and the forecast laws."""

import pytest
from pyspark.sql import functions as F

from driveline.models import regression as rg
from driveline.plans import modeling
from driveline.plans.snapshots import read_snapshot_tree_job
from driveline.sources.csv_days import write_csv_table
from driveline.sources.tables import load
from tests.helpers import bag_of


@pytest.fixture(scope="module")
def model_path(spark, mid_tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lifetime") / "model")
    board = modeling.fit_lifetime_model_job(spark, mid_tables, model_path=path).collect()
    assert {r.rank for r in board} == set(range(1, len(board) + 1))
    return path


def test_training_rows_beat_median(spark, mid_tables, model_path):
    table = load(spark, mid_tables, "training_disks").where(F.col("hard_live_cost").isNotNull())
    preds = rg.load_model(model_path).transform(table)
    mae = rg.regression_metrics(preds)["mae"]
    assert mae < rg.constant_mae(table, rg.median_of(table, "hard_live_cost"))


def test_predict_disks_scores_every_snapshot_row(spark, mid_tables, model_path, scratch):
    preds = modeling.predict_disks_job(spark, mid_tables, model_path=model_path, out_path=scratch + "/p")
    assert preds.columns == ["serial_number", "model", "capacity_bytes", "predicted_days_to_failure"]
    assert preds.count() == read_snapshot_tree_job(spark, mid_tables).count()


def test_predict_and_forecast_law(spark, mid_tables, model_path, scratch):
    forecast = modeling.predict_and_forecast_job(spark, mid_tables, model_path=model_path, out_dir=scratch)
    rows = read_snapshot_tree_job(spark, mid_tables)
    last = rows.agg(F.max("date")).first()[0]
    disks = rows.where(F.col("date") == last).select("serial_number").distinct().count()
    assert (forecast.agg(F.sum("disk_count")).first()[0] or 0) <= disks


def test_fit_predict_law(spark, mid_tables, scratch):
    forecast = modeling.fit_predict_job(spark, mid_tables, out_dir=scratch)
    preds = spark.read.parquet(scratch + "/disk_predictions")
    holdout = load(spark, mid_tables, "holdout_disks")
    assert preds.count() == holdout.count()
    p = F.col("predicted_days_to_failure")
    within = preds.where(F.col("model").isNotNull() & F.col("capacity_bytes").isNotNull() & ~F.isnan(p) & (p <= 360)).count()
    assert (forecast.agg(F.sum("disk_count")).first()[0] or 0) == within
    assert spark.read.parquet(scratch + "/leaderboard").count() >= 2


def test_holdout_evaluation(spark, mid_tables):
    row = modeling.holdout_evaluation_job(spark, mid_tables).first()
    assert row.rmse >= row.mae and row.mae < row.baseline_mae and row.test_rows > 0


def test_model_families_beat_label_spread(spark, mid_tables, scratch):
    board = modeling.fit_model_families_job(spark, mid_tables, models_dir=scratch + "/families").collect()
    assert {r.family for r in board} == {"linear", "boosted", "random_forest", "extra_trees"}
    assert sum(r.family == "boosted" for r in board) == 3
    std = load(spark, mid_tables, "training_disks").agg(F.stddev("hard_live_cost")).first()[0]
    assert min(r.val_rmse for r in board) < std
    assert [r.rank for r in sorted(board, key=lambda r: r.rank)] == list(range(1, len(board) + 1))


def test_csv_tables_give_the_forecast_of_their_parquet_twins(spark, small_tables, scratch):
    for name in ("training_disks", "holdout_disks"):
        write_csv_table(load(spark, small_tables, name), f"{scratch}/{name}")
    modeling.fit_predict_csv(spark, f"{scratch}/training_disks", f"{scratch}/holdout_disks", scratch + "/a")
    modeling.fit_predict_job(spark, small_tables, scratch + "/b")
    a, b = (spark.read.parquet(f"{scratch}/{x}/disk_predictions") for x in "ab")
    assert a.count() == b.count() > 0 and bag_of(a.select("serial_number", "model").collect()) == bag_of(b.select("serial_number", "model").collect())
