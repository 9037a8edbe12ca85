"""Jobs that choose a final predictor: a blend, a number of stack levels, or the best within a time limit."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.models import ensemble as en
from driveline.models import learners as lrn
from driveline.models import regression as rg
from driveline.models.features import LINEAR_FEATURES, TREE_FEATURES, category_slots, encoder, feature_spec
from driveline.operators.prepare import train_test_split
from driveline.plans.modeling import experiment_rows
from driveline.schema import KEY, LABEL
from driveline.session import checkpoint_dir, new_run_dir
from driveline.sources.tables import load

BLEND_STEPS = 50


def blend_weights(products: list[list[float]], steps: int = BLEND_STEPS) -> list[float]:
    """Weights of the candidates whose weighted mean has a low squared error, never above the best single one's.

    ``products[i][j]`` is the mean product of the errors of candidates i and j,
    which is all that the error of a weighted mean depends on. Starting from the
    best candidate, each step adds the one that helps most, again if need be.
    """
    n = range(len(products))
    error = lambda picks: sum(products[i][j] for i in picks for j in picks) / len(picks) ** 2
    picks = best = [min(n, key=lambda i: products[i][i])]
    for _ in range(steps):
        picks = min((picks + [i] for i in n), key=error)
        best = min(best, picks, key=error)
    return [best.count(i) / len(best) for i in n]


def fit_blend(rows: DataFrame, learners: list[lrn.Learner], folds: int, model_path: str) -> list[tuple[str, float | None, float]]:
    """Blend ``learners`` by their predictions of rows they weren't fitted on; returns (name, weight, error) for each and 'blend'.

    The saved predictor holds the candidates with a weight, fitted on all ``rows``.
    """
    enc = encoder(feature_spec(rows, drop_sparse=False)).fit(rows)
    checkpoint_dir(rows.sparkSession)
    table = enc.transform(rows).select(KEY, LABEL, TREE_FEATURES, LINEAR_FEATURES)
    encoded, slots = en.in_few_parts(en.with_fold_columns(table, folds, 1, lrn.SEED)), category_slots(enc)
    bags = en.bag(learners, encoded, folds, 1, slots, lrn.SEED)
    encoded.cache()  # bagging has let go of it
    errors = encoded.select(KEY, LABEL)
    for i, b in enumerate(bags):
        errors = errors.join(b.oof.select(KEY, F.col("oof_prediction").alias(f"p{i}")), KEY)
    n = range(len(learners))
    off = [F.col(f"p{i}") - F.col(LABEL) for i in n]
    means = errors.agg(*[F.avg(off[i] * off[j]) for i in n for j in n]).first()
    products = [list(means[i * len(n) : (i + 1) * len(n)]) for i in n]
    weights = blend_weights(products)
    used = [i for i in n if weights[i] > 0]
    stages = [s for i in used for s in rg.fit_learner(learners[i], encoded, slots, prediction=f"_p{i}")]
    mean = SQLTransformer(statement=f"SELECT *, {' + '.join(f'{weights[i]!r} * _p{i}' for i in used)} AS {rg.PREDICTION} FROM __THIS__")
    rg.save_model(PipelineModel(stages=[*enc.stages, *stages, mean]), model_path)
    encoded.unpersist()
    blended = sum(weights[i] * weights[j] * products[i][j] for i in n for j in n)
    return [("blend", None, blended**0.5), *[(x.name, weights[i], products[i][i] ** 0.5) for i, x in enumerate(learners)]]


def fit_blended_model_job(spark: SparkSession, tables_dir: str, folds: int = 3, model_path: str | None = None) -> DataFrame:
    """Train candidates of all families, blend them, save the blend as one predictor; returns weights and errors."""
    rows = experiment_rows(load(spark, tables_dir, "training_disks"))
    found = fit_blend(rows, lrn.light_candidates(), folds, model_path or new_run_dir(spark, "blended_model"))
    # rounding aside, a blend of one candidate has that candidate's error: the blend comes first among equals
    ranked = sorted(found, key=lambda r: (round(r[2], 9), r[0] != "blend", r[0]))
    return spark.createDataFrame([(*r, i) for i, r in enumerate(ranked, 1)], "model_name STRING, weight DOUBLE, oof_rmse DOUBLE, rank INT")


def level_errors(stacked: en.Stack, test: DataFrame) -> list[tuple[int, float, float]]:
    """(levels, oof_rmse, test_rmse) of the best model of each level; ``test`` is encoded and took no part in any fit."""
    found = []
    for level, bags in enumerate(stacked.levels, 1):
        best = min(bags, key=lambda b: (b.oof_rmse, b.learner.name))
        scored = stacked.predict(test, level, best.learner.name, rg.PREDICTION)
        found.append((level, float(best.oof_rmse), rg.regression_metrics(scored)["rmse"]))
    return found


def fit_with_chosen_stack_levels_job(
    spark: SparkSession, tables_dir: str, max_levels: int = 3, folds: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Compare stacks of 1 to ``max_levels`` levels on held-out rows, then fit the best depth on all rows and save it."""
    rows = load(spark, tables_dir, "training_disks").where(F.col(LABEL).isNotNull())
    split = train_test_split(rows, 0.2, 42)
    train, test = (split.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    learners = [lrn.linear(), lrn.random_forest("random_forest", trees=20, depth=6)]

    def stacked(table: DataFrame, levels: int) -> tuple[en.Stack, PipelineModel]:
        enc = encoder(feature_spec(table)).fit(table)
        return en.stack(learners, enc.transform(table), levels, folds, 1, category_slots(enc)), enc

    trial, enc = stacked(train, max_levels)
    errors = level_errors(trial, enc.transform(test).cache())
    chosen = min(errors, key=lambda e: (e[2], e[0]))[0]
    en.save_stack(*stacked(rows, chosen), model_dir or new_run_dir(spark, "chosen_stack"))
    return spark.createDataFrame([(*e, e[0] == chosen) for e in errors], "levels INT, oof_rmse DOUBLE, test_rmse DOUBLE, chosen BOOLEAN")


def fit_until(
    train: DataFrame, held_out: DataFrame, learners: list[lrn.Learner], slots: int, time_limit: float | None, parallel: int = 2
) -> tuple[dict[str, str], list[rg.FittedCandidate]]:
    """Fit ``learners`` until ``time_limit`` seconds have passed; returns each one's status and the finished ones.

    Fits that still run then are ended through the tag that their Spark jobs
    carry, again and again until their threads have given up.
    """
    sc, status = train.sparkSession.sparkContext, {x.name: "not started" for x in learners}
    ends = time.monotonic() + (float("inf") if time_limit is None else time_limit)
    tag = f"fit-{time.time_ns()}"

    def run(learner: lrn.Learner) -> rg.FittedCandidate | None:
        if time.monotonic() >= ends:
            return None
        status[learner.name] = "stopped"
        sc.addJobTag(tag)
        try:
            stages = rg.fit_learner(learner, train, slots)
            score = rg.regression_metrics(rg.apply_stages(stages, held_out))["mae"]
        except Exception:
            if time.monotonic() < ends:  # not ended by the limit
                raise
            return None
        finally:
            sc.removeJobTag(tag)
        if time.monotonic() >= ends:
            return None
        status[learner.name] = "finished"
        return rg.FittedCandidate(learner, stages, score)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        running = [pool.submit(run, x) for x in learners]
        while not all(f.done() for f in running):
            time.sleep(0.1)
            if time.monotonic() >= ends:
                sc.cancelJobsWithTag(tag)
    return status, [f.result() for f in running if f.result()]


def fit_within_time_limit_job(
    spark: SparkSession, tables_dir: str, time_limit: float | None = 30, learners: list[lrn.Learner] | None = None, model_path: str | None = None
) -> DataFrame:
    """Train candidates for at most ``time_limit`` seconds, end those still running, and save the best finished one."""
    learners = learners or lrn.default_candidates()
    table = load(spark, tables_dir, "training_disks")
    split = train_test_split(table.where(F.col(LABEL).isNotNull()), 0.2, 7)
    train, held_out = (split.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    enc = encoder(feature_spec(table)).fit(train)
    train_enc, held_enc = enc.transform(train).cache(), enc.transform(held_out).cache()
    median = rg.median_of(train_enc, LABEL)
    constant = SQLTransformer(statement=f"SELECT *, {median!r} AS {rg.PREDICTION} FROM __THIS__")
    simplest = rg.FittedCandidate(lrn.Learner("median", "median", "", None), [constant], rg.constant_mae(held_enc, median))
    status, fitted = fit_until(train_enc, held_enc, learners, category_slots(enc), time_limit)
    ranked = sorted([simplest, *fitted], key=lambda f: (f.score, f.learner.name))
    rg.save_model(PipelineModel(stages=[*enc.stages, *ranked[0].stages]), model_path or new_run_dir(spark, "timed_model"))
    train_enc.unpersist()
    held_enc.unpersist()
    rows = [(f.learner.name, "finished", float(f.score), i) for i, f in enumerate(ranked, 1)]
    rows += [(name, s, None, None) for name, s in status.items() if s != "finished"]
    return spark.createDataFrame(rows, "model_name STRING, status STRING, val_mae DOUBLE, rank INT")
