"""Fitting, ranking, saving and scoring lifetime regressors.

A saved lifetime model is one ``PipelineModel``: the fitted encoder stages
followed by the fitted regressor (and, for scaled-label learners, a stage that
maps predictions back to days). Scoring is a plain ``transform``: no shuffle,
no Python in the row path.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.models.features import FeatureSpec, category_slots, encoder, feature_spec
from driveline.models.learners import Learner, default_candidates
from driveline.operators.prepare import train_test_split
from driveline.schema import CAPACITY, KEY, LABEL, MODEL

PREDICTION = "prediction"
RAW_PREDICTION = "_raw_prediction"
PARALLEL_FITS = 4


@dataclass
class FittedCandidate:
    learner: Learner
    stages: list  # fitted stages that follow the encoder
    score: float | None = None


def median_of(df: DataFrame, col: str) -> float:
    """Median of a column (one scalar; approximate with rank error 1e-4)."""
    return float(df.agg(F.percentile_approx(col, 0.5, 10_000)).first()[0])


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> dict:
    """Row count, MAE and RMSE of ``prediction`` against ``label`` in one aggregation."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    row = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")
    ).first()
    return {"rows": int(row["n"]), "mae": float(row["mae"]), "rmse": float(row["rmse"])}


def constant_mae(df: DataFrame, value: float, label: str = LABEL) -> float:
    return float(df.agg(F.avg(F.abs(F.col(label).cast("double") - F.lit(value)))).first()[0])


def fit_learner(
    learner: Learner, encoded: DataFrame, slots: int, label: str = LABEL, prediction: str = PREDICTION,
    validation_col: str | None = None,
) -> list:
    """Fit one learner on encoded rows; returns the stages to append after the encoder."""
    kw = {"featuresCol": learner.features, "labelCol": label, "predictionCol": prediction}
    if validation_col is not None:
        kw["validationIndicatorCol"] = validation_col
    if not learner.scaled_label:
        return [learner.build(category_slots=slots, **kw).fit(encoded)]
    fit_rows = encoded if validation_col is None else encoded.where(~F.col(validation_col))
    center = median_of(fit_rows, label)
    spread = float(fit_rows.agg(F.avg(F.abs(F.col(label) - F.lit(center)))).first()[0]) or 1.0
    scaled = encoded.withColumn("_label_scaled", (F.col(label) - F.lit(center)) / F.lit(spread))
    kw.update(labelCol="_label_scaled", predictionCol=RAW_PREDICTION)
    model = learner.build(category_slots=slots, **kw).fit(scaled)
    return [model, days_again(center, spread, prediction)]


def days_again(center: float, spread: float, prediction: str = PREDICTION) -> SQLTransformer:
    """The stage that turns predictions of a centred and scaled label back into days."""
    return SQLTransformer(statement=f"SELECT *, {RAW_PREDICTION} * {spread!r} + {center!r} AS `{prediction}` FROM __THIS__")


def apply_stages(stages: list, df: DataFrame) -> DataFrame:
    for s in stages:
        df = s.transform(df)
    return df


def fit_candidates(
    train_enc: DataFrame,
    val_enc: DataFrame,
    candidates: list[Learner],
    slots: int,
    metric: str = "mae",
    label: str = LABEL,
    time_limit: float | None = None,
) -> list[FittedCandidate]:
    """Fit candidates (several at once from driver threads) and score each on the validation rows.

    With ``time_limit`` (seconds), candidates not yet started when it runs out
    are skipped; the first candidate always runs, so there is always a best model.
    """
    started = time.monotonic()

    def run(indexed):
        i, learner = indexed
        if i > 0 and time_limit is not None and time.monotonic() - started > time_limit:
            return None
        stages = fit_learner(learner, train_enc, slots, label)
        score = regression_metrics(apply_stages(stages, val_enc), label)[metric]
        return FittedCandidate(learner, stages, score)

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fitted = [f for f in pool.map(run, list(enumerate(candidates))) if f is not None]
    return sorted(fitted, key=lambda f: (f.score, f.learner.name))


def leaderboard(spark: SparkSession, fitted: list[FittedCandidate], metric_col: str, with_family: bool = False) -> DataFrame:
    """Ranked candidates: one row per fitted model (a handful of rows)."""
    rows = []
    for rank, f in enumerate(fitted, start=1):
        row = [f.learner.name] + ([f.learner.family] if with_family else []) + [float(f.score), rank]
        rows.append(tuple(row))
    schema = "model_name STRING, " + ("family STRING, " if with_family else "") + f"{metric_col} DOUBLE, rank INT"
    return spark.createDataFrame(rows, schema)


@dataclass
class FitResult:
    leaderboard: DataFrame
    best: PipelineModel
    spec: FeatureSpec
    baseline_mae: float
    best_score: float


def fit_lifetime_model(
    table: DataFrame,
    model_path: str | None = None,
    candidates: list[Learner] | None = None,
    validation_fraction: float = 0.2,
    seed: int = 7,
    time_limit: float | None = None,
    candidates_path: str | None = None,
) -> FitResult:
    """Train candidates on the labelled rows of ``table``, rank by validation MAE, keep and save the best.

    With ``candidates_path`` every candidate is saved there with the leaderboard,
    for :func:`rank_saved_models`.

    The feature columns follow the sparse rule over the whole table; the label
    is never a feature. Validation rows are chosen by hashing serial_number.
    """
    spark = table.sparkSession
    spec = feature_spec(table)
    labeled = table.where(F.col(LABEL).isNotNull())
    split = train_test_split(labeled, validation_fraction, seed)
    train = split.where(F.col("split") == "train").drop("split")
    val = split.where(F.col("split") == "test").drop("split")
    enc = encoder(spec).fit(train)
    train_enc, val_enc = enc.transform(train).cache(), enc.transform(val).cache()
    slots = category_slots(enc)
    fitted = fit_candidates(train_enc, val_enc, candidates or default_candidates(), slots, "mae", time_limit=time_limit)
    best = PipelineModel(stages=list(enc.stages) + fitted[0].stages)
    baseline = constant_mae(val, median_of(train, LABEL))
    board = leaderboard(spark, fitted, "val_mae")
    if model_path:
        save_model(best, model_path)
    if candidates_path:
        for f in fitted:
            save_model(PipelineModel(stages=list(enc.stages) + f.stages), f"{candidates_path}/models/{f.learner.name}")
        board.write.mode("overwrite").parquet(f"{candidates_path}/leaderboard")
    train_enc.unpersist()
    val_enc.unpersist()
    return FitResult(board, best, spec, baseline, fitted[0].score)


def save_model(model: PipelineModel, path: str) -> None:
    """Save, replacing any model stored at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def rank_saved_models(spark: SparkSession, candidates_path: str, rows: DataFrame) -> DataFrame:
    """Saved candidates ranked by their mean absolute error on the labelled ones of ``rows``; nothing is fitted."""
    labelled = rows.where(F.col(LABEL).isNotNull())
    scores = []
    for saved in spark.read.parquet(f"{candidates_path}/leaderboard").collect():  # one row per candidate
        metrics = regression_metrics(load_model(f"{candidates_path}/models/{saved.model_name}").transform(labelled))
        scores.append((metrics["mae"], saved.model_name, saved.val_mae, metrics["rows"]))
    ranked = [(name, mae, val_mae, n, rank) for rank, (mae, name, val_mae, n) in enumerate(sorted(scores), start=1)]
    return spark.createDataFrame(ranked, "model_name STRING, test_mae DOUBLE, val_mae DOUBLE, test_rows BIGINT, rank INT")


def predict_disks(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Four-column per-disk predictions: the model's estimate of the lifetime label, unclamped."""
    scored = model.transform(rows)
    return scored.select(
        KEY, MODEL, CAPACITY, F.col(PREDICTION).cast("double").alias("predicted_days_to_failure")
    )
