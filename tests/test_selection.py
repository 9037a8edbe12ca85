"""Blends, stack depth and time limits."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from driveline.models import learners as lrn
from driveline.models import regression as rg
from driveline.models.features import category_slots, encoder, feature_spec
from driveline.plans import selection as sel
from driveline.plans.modeling import fit_model_families_job
from tests.test_models import planted


def test_blend_weights_never_lose_to_the_best_candidate():
    for seed in range(30):
        errors = np.random.default_rng(seed).standard_normal((200, 4)) * [1, 1.1, 2, 5] + seed % 3
        products = (errors.T @ errors / 200).tolist()
        weights = np.array(sel.blend_weights(products))
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert ((errors @ weights) ** 2).mean() <= min(products[i][i] for i in range(4)) + 1e-12


def test_saved_blend_scores_with_the_weighted_mean(spark, scratch):
    rows = planted(spark, n=200).where("hard_live_cost IS NOT NULL")
    learners = [lrn.linear(), lrn.random_forest(trees=5, depth=3)]
    found = {name: (weight, error) for name, weight, error in sel.fit_blend(rows, learners, 2, scratch + "/blend")}
    assert found["blend"][1] <= min(found["linear"][1], found["random_forest"][1]) + 1e-9
    scored = rg.load_model(scratch + "/blend").transform(rows)
    mean = sum(F.lit(w) * F.col(f"_p{i}") for i, w in enumerate((found["linear"][0], found["random_forest"][0])) if w)
    assert scored.where(F.abs(F.col("prediction") - mean) > 1e-6).isEmpty()


class Fitted(Exception):
    """Ends a job at its first fit, with the number of partitions that the fit reads."""


@pytest.mark.parametrize("job", ["blend", "families"])
def test_few_shuffled_rows_are_fitted_in_one_task(spark, scratch, monkeypatch, job):
    def fit(learner, encoded, *args, **kw):
        raise Fitted(encoded.rdd.getNumPartitions())

    monkeypatch.setattr(rg, "fit_learner", fit)
    rows = planted(spark, n=200).where("hard_live_cost IS NOT NULL").repartition(6)
    rows.write.parquet(scratch + "/training_disks.parquet")
    with pytest.raises(Fitted) as found:
        sel.fit_blend(rows, [lrn.linear()], 2, scratch + "/blend") if job == "blend" else fit_model_families_job(spark, scratch, scratch + "/models")
    assert found.value.args == (1,)


def test_running_fits_end_at_the_limit(spark):
    rows = planted(spark, n=300).where("hard_live_cost IS NOT NULL")
    enc = encoder(feature_spec(rows)).fit(rows)
    encoded = enc.transform(rows).cache()
    encoded.count()
    slow = [lrn.boosted(f"slow_{i}", rounds=2_000, depth=8) for i in range(3)]
    started = time.monotonic()
    status, fitted = sel.fit_until(encoded, encoded, [lrn.linear(), *slow], category_slots(enc), 15, parallel=2)
    assert time.monotonic() - started < 25
    assert status == {"linear": "finished", "slow_0": "stopped", "slow_1": "stopped", "slow_2": "not started"}
    assert [f.learner.name for f in fitted] == ["linear"]
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()
    status, fitted = sel.fit_until(encoded, encoded, [lrn.linear()], category_slots(enc), None)
    assert status == {"linear": "finished"} and len(fitted) == 1
