"""Model jobs: fit, score, forecast, evaluate.

The lifetime model learns ``hard_live_cost``: total observed life plus the
survivor bonus. Scores keep the historical column name
``predicted_days_to_failure`` although they estimate total life, not days
remaining; they are not clamped and may be negative.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.models import ensemble as en
from driveline.models import learners as lrn
from driveline.models import regression as rg
from driveline.models.features import LINEAR_FEATURES, TREE_FEATURES, category_slots, encoder, feature_spec
from driveline.models.trees import boost_from_median
from driveline.functions import failure_flag
from driveline.operators import forecast as fc
from driveline.operators.prepare import prepare_training_rows, train_test_split
from driveline.operators.ranking import global_row_numbers
from driveline.plans.forecast import write_forecast
from driveline.plans.snapshots import read_snapshot_tree_job, snapshot_rows_and_columns
from driveline.plans.training import build_training_table
from driveline.schema import DATE, FAILURE, KEY, LABEL
from driveline.session import checkpoint_dir, new_run_dir, stable_dir
from driveline.sources import stores
from driveline.sources.csv_days import read_csv_table
from driveline.sources.tables import load


def saved_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the lifetime model trained on ``tables_dir``'s training table is kept."""
    return stable_dir(spark, "models", tables_dir.rstrip("/"), "lifetime")


def fit_lifetime_model_job(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, time_limit: float | None = None
) -> DataFrame:
    """Train candidates, rank by validation MAE, save the best; returns the leaderboard."""
    model_path = model_path or saved_model_path(spark, tables_dir)
    result = rg.fit_lifetime_model(load(spark, tables_dir, "training_disks"), model_path, time_limit=time_limit)
    return result.leaderboard


def ensure_model(spark: SparkSession, tables_dir: str, model_path: str | None = None):
    """The saved lifetime model, trained first if none is stored yet."""
    model_path = model_path or saved_model_path(spark, tables_dir)
    if not model_saved(spark, model_path):
        fit_lifetime_model_job(spark, tables_dir, model_path)
    return rg.load_model(model_path)


def model_saved(spark: SparkSession, path: str) -> bool:
    """True if a model is stored at ``path``; storage errors are raised, so that they never lead to a new training."""
    try:
        spark.read.text(f"{path}/metadata")
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def predict_disks_job(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, out_path: str | None = None
) -> DataFrame:
    """Score every snapshot row with the saved model; the four-column predictions, written and read back."""
    model = ensure_model(spark, tables_dir, model_path)
    preds = rg.predict_disks(model, read_snapshot_tree_job(spark, tables_dir))
    out_path = out_path or new_run_dir(spark, "disk_predictions")
    preds.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def predict_and_forecast_job(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score the latest day's snapshot and roll the scores into the replacement forecast."""
    model = ensure_model(spark, tables_dir, model_path)
    rows = read_snapshot_tree_job(spark, tables_dir)
    last = rows.agg(F.max(DATE)).first()[0]
    current = rows.where(F.col(DATE) == F.lit(last))
    out_dir = out_dir or new_run_dir(spark, "predict_and_forecast")
    rg.predict_disks(model, current).write.mode("overwrite").parquet(out_dir + "/disk_predictions")
    forecast = fc.fleet_forecast(spark.read.parquet(out_dir + "/disk_predictions"))
    write_forecast(forecast, out_dir + "/fleet_forecast")
    return forecast


def fit_predict(training: DataFrame, disks: DataFrame, out_dir: str) -> DataFrame:
    """Train on ``training``, score ``disks`` and return the fleet forecast; model, ranking, scores and forecast are
    written under ``out_dir``."""
    result = rg.fit_lifetime_model(training, out_dir + "/model")
    result.leaderboard.write.mode("overwrite").parquet(out_dir + "/leaderboard")
    rg.predict_disks(result.best, disks).write.mode("overwrite").parquet(out_dir + "/disk_predictions")
    forecast = fc.fleet_forecast(training.sparkSession.read.parquet(out_dir + "/disk_predictions"))
    write_forecast(forecast, out_dir + "/fleet_forecast")
    return forecast


def fit_predict_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the training table, score the holdout disks, return the forecast; all outputs written."""
    training, holdout = (load(spark, tables_dir, name) for name in ("training_disks", "holdout_disks"))
    return fit_predict(training, holdout, out_dir or new_run_dir(spark, "fit_predict"))


def fit_predict_csv(spark: SparkSession, training_csv: str, disks_csv: str, out_dir: str) -> DataFrame:
    """:func:`fit_predict` for a training table and disks exported as CSV files with a header."""
    return fit_predict(read_csv_table(spark, training_csv), read_csv_table(spark, disks_csv), out_dir)


def _split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42):
    table = load(spark, tables_dir, "training_disks")
    labeled = train_test_split(table.where(F.col(LABEL).isNotNull()), test_fraction, seed)
    return table, labeled.where(F.col("split") == "train").drop("split"), labeled.where(F.col("split") == "test").drop("split")


def holdout_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on four fifths of the labelled training rows; MAE and RMSE on the held-out fifth."""
    _, train, test = _split(spark, tables_dir)
    result = rg.fit_lifetime_model(train)
    m = rg.regression_metrics(result.best.transform(test))
    baseline = rg.constant_mae(test, rg.median_of(train, LABEL))
    return spark.createDataFrame(
        [(m["rows"], m["mae"], m["rmse"], baseline)], "test_rows BIGINT, mae DOUBLE, rmse DOUBLE, baseline_mae DOUBLE"
    )


def leaderboard_on_supplied_rows_job(
    spark: SparkSession, tables_dir: str, supplied: DataFrame | None = None, candidates_path: str | None = None
) -> DataFrame:
    """Rank all saved candidate models by their error on ``supplied`` labelled rows.

    The candidates are trained on four fifths of the training table if
    ``candidates_path`` holds none yet; the other fifth is supplied by default.
    """
    _, train, test = _split(spark, tables_dir)
    candidates_path = candidates_path or new_run_dir(spark, "lifetime_candidates")
    if not stores.exists(spark, f"{candidates_path}/leaderboard"):
        rg.fit_lifetime_model(train, candidates_path=candidates_path)
    return rg.rank_saved_models(spark, candidates_path, test if supplied is None else supplied)


def backtest(rows: DataFrame, smart: list[str], out_dir: str, days: int = 90) -> DataFrame:
    """Per tenth of the disks in service on a past day, by predicted lifetime: how many failed afterwards.

    The day is the latest one at least ``days`` before the last. The model is
    trained on the training table as of that day and scores that day's rows of
    disks that had not failed on it. Tenth 1 has the lowest predictions.
    Writes the training table and the scores under ``out_dir``; no rows, or none
    that old, give an empty result.
    """
    spark, schema = rows.sparkSession, "tenth INT, disks BIGINT, failed_disks BIGINT, mean_prediction DOUBLE"
    last = rows.agg(F.max(DATE)).first()[0]
    cut = None if last is None else rows.where(F.col(DATE) <= F.date_sub(F.lit(last), days)).agg(F.max(DATE)).first()[0]
    if cut is None:
        return spark.createDataFrame([], schema)
    known = rows.where(F.col(DATE) <= F.lit(cut))
    build_training_table(known, smart).write.parquet(f"{out_dir}/training_table")
    model = rg.fit_lifetime_model(spark.read.parquet(f"{out_dir}/training_table")).best
    in_service = known.where((F.col(DATE) == F.lit(cut)) & ~failure_flag(FAILURE))
    rg.predict_disks(model, in_service).write.parquet(f"{out_dir}/disk_predictions")
    scored = spark.read.parquet(f"{out_dir}/disk_predictions").select(KEY, F.col("predicted_days_to_failure").alias("prediction"))
    placed = global_row_numbers(scored, [F.col("prediction").asc(), F.col(KEY).asc()], "place", "total")
    size, larger = F.floor(F.col("total") / 10), F.col("total") % 10  # the first tenths take one disk more
    before, in_larger = F.col("place") - 1, larger * (size + 1)
    tenth = F.when(before < in_larger, F.floor(before / (size + 1))).otherwise(larger + F.floor((before - in_larger) / F.greatest(size, F.lit(1))))
    failed = rows.where((F.col(DATE) > F.lit(cut)) & failure_flag(FAILURE)).select(KEY, F.lit(1).alias("failed")).distinct()
    return placed.join(failed, KEY, "left").groupBy((tenth + 1).cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("disks"), F.count("failed").alias("failed_disks"), F.avg("prediction").alias("mean_prediction")
    )


def backtest_lifetime_model_job(spark: SparkSession, tables_dir: str, days: int = 90, out_dir: str | None = None) -> DataFrame:
    """Train on the fleet as known ``days`` ago and compare its scores with the failures that followed."""
    rows, smart = snapshot_rows_and_columns(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "backtest")
    rows.write.parquet(f"{out_dir}/snapshots")  # read several times from here on
    return backtest(spark.read.parquet(f"{out_dir}/snapshots"), smart, out_dir, days)


def fit_boosted_trees_job(
    spark: SparkSession,
    tables_dir: str,
    rounds: int = 100,
    rate: float = 0.1,
    depth: int = 12,
    patience: int = 50,
    model_path: str | None = None,
) -> DataFrame:
    """Absolute-loss boosted trees from the median on, stopped early on the 80/20 split's test side.

    The label is centred on its median and scaled by its mean deviation, so that
    a step of ``rate`` is a tenth of the usual distance to the median.
    """
    table, train, test = _split(spark, tables_dir)
    enc = encoder(feature_spec(table)).fit(train)
    center, baseline = rg.median_of(train, LABEL), rg.constant_mae(test, rg.median_of(train, LABEL))
    spread = rg.constant_mae(train, center) or 1.0
    scaled = ((F.col(LABEL) - F.lit(center)) / F.lit(spread)).alias("_label_scaled")
    train_enc, test_enc = (enc.transform(x).select("*", scaled).cache() for x in (train, test))
    model, _ = boost_from_median(
        train_enc, test_enc, TREE_FEATURES, "_label_scaled", rounds, rate, depth, patience, max(32, category_slots(enc)), lrn.SEED
    )
    stages = [model.setFeaturesCol(TREE_FEATURES).setPredictionCol(rg.RAW_PREDICTION), rg.days_again(center, spread)]
    train_m = rg.regression_metrics(rg.apply_stages(stages, train_enc))
    val_m = rg.regression_metrics(rg.apply_stages(stages, test_enc))
    rg.save_model(PipelineModel(stages=list(enc.stages) + stages), model_path or new_run_dir(spark, "boosted_trees"))
    train_enc.unpersist()
    test_enc.unpersist()
    return spark.createDataFrame(
        [(int(model.getNumTrees), train_m["mae"], val_m["mae"], baseline)],
        "rounds_used INT, train_mae DOUBLE, val_mae DOUBLE, baseline_mae DOUBLE",
    )


def encode_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as model input: serial, label and the encoded feature array."""
    table = load(spark, tables_dir, "training_disks")
    enc = encoder(feature_spec(table)).fit(table)
    return enc.transform(table).select(KEY, LABEL, vector_to_array(TREE_FEATURES).alias("features"))


def experiment_rows(table: DataFrame) -> DataFrame:
    """Training rows as the experiment prepares them: serial dropped, categories filled,
    rows equal in every column removed, null labels left out; a hash of the row serves as its key."""
    prepared = prepare_training_rows(table, kept=[c for c in table.columns if c != KEY])
    prepared = prepared.where(F.col(LABEL).isNotNull())
    row = F.to_json(F.struct(*prepared.columns), {"ignoreNullFields": "false"})  # a null is told from a missing value
    return prepared.withColumn(KEY, F.sha2(row, 256))


def fit_model_families_job(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """One regressor per allowed family, ranked by validation RMSE; every ranked model saved."""
    rows = experiment_rows(load(spark, tables_dir, "training_disks"))
    split = train_test_split(rows, 0.2, 7)
    train = split.where(F.col("split") == "train").drop("split")
    val = split.where(F.col("split") == "test").drop("split")
    spec = feature_spec(rows, drop_sparse=False)
    enc = encoder(spec).fit(train)
    checkpoint_dir(spark)
    train_enc, val_enc = (en.in_few_parts(enc.transform(x).select(LABEL, TREE_FEATURES, LINEAR_FEATURES)).cache() for x in (train, val))
    fitted = rg.fit_candidates(train_enc, val_enc, lrn.family_candidates(), category_slots(enc), "rmse")
    models_dir = models_dir or new_run_dir(spark, "model_families")
    for f in fitted:
        rg.save_model(PipelineModel(stages=list(enc.stages) + f.stages), f"{models_dir}/{f.learner.name}")
    train_enc.unpersist()
    val_enc.unpersist()
    return rg.leaderboard(spark, fitted, "val_rmse", with_family=True)
