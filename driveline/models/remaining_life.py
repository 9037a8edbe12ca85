"""The chance that a disk in service fails within the next months, given its age and readings.

Disks that never failed say as much about life as those that did, so the model
learns failure rates, not lifetimes: every so many days of each disk's history
are a look at its readings, followed by months in which it failed, stayed healthy
or left. A forest estimates failures per day for each month ahead. Readings that
warn of a failure raise the rate of the first months only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driveline.functions import failure_flag
from driveline.models.ensemble import fit_tasks
from driveline.models.features import CATEGORIES, TREE_FEATURES, FeatureSpec, category_slots, encoder
from driveline.models.regression import PREDICTION
from driveline.operators.prepare import kept_columns
from driveline.schema import CAPACITY, DATE, FAILURE, KEY, MODEL

#: Days between two looks at a disk, and days in one month ahead.
LOOK_EVERY, MONTH = 10, 30
HORIZONS = (90, 180, 270, 360)
AHEAD = "days_ahead"


def looks(rows: DataFrame) -> DataFrame:
    """Healthy rows, every LOOK_EVERY days back from the disk's last one, with ``_days`` until its next failure or,
    if none was seen (``_failed`` is 0), its last day. Each window holds one disk's days."""
    later = Window.partitionBy(KEY).orderBy(DATE).rowsBetween(1, Window.unboundedFollowing)
    next_failure = F.min(F.when(failure_flag(FAILURE), F.col(DATE))).over(later)
    seen = rows.withColumn("_next", next_failure).withColumn("_last", F.max(DATE).over(Window.partitionBy(KEY)))
    turn = F.pmod(F.datediff("_last", DATE) - F.pmod(F.xxhash64(KEY), F.lit(LOOK_EVERY)), F.lit(LOOK_EVERY)) == 0
    healthy = seen.where(~failure_flag(FAILURE) & turn)
    days = healthy.withColumn("_days", F.datediff(F.coalesce("_next", "_last"), DATE)).withColumn("_failed", F.col("_next").isNotNull().cast("int"))
    return days.where("_days > 0").drop("_next", "_last")


def months_ahead(seen: DataFrame, farthest: int | None = None) -> DataFrame:
    """A row for each look and month ahead that was observed: ``_exposed`` days in service and ``_rate`` failures a day.

    The month that starts ``farthest`` days ahead takes in all later ones.
    """
    last = F.col("_days") - 1 if farthest is None else F.least(F.col("_days") - 1, F.lit(farthest))
    months = seen.withColumn(AHEAD, F.explode(F.sequence(F.lit(0), last, F.lit(MONTH))))
    left = F.col("_days") - F.col(AHEAD)
    exposed = F.when(F.col(AHEAD) == F.lit(farthest), left).otherwise(F.least(F.lit(MONTH), left)).cast("double")
    here = F.col("_failed") * (left <= F.col("_exposed")).cast("int")  # the failure ends the last month
    return months.withColumn("_exposed", exposed).withColumn("_rate", here / F.col("_exposed"))


def fit_failure_rates(rows: DataFrame, smart: list[str], trees: int = 60, depth: int = 8, seed: int = 42) -> PipelineModel | None:
    """The failure-rate model of all disks' histories in ``rows``; None if they hold no day followed by another.

    Months further ahead than half of what the history spans share one rate, so each look has one row for them.
    """
    seen = looks(rows).select(MODEL, CAPACITY, *smart, "_days", "_failed").cache()
    longest = seen.agg(F.max("_days")).first()[0]
    if longest is None:
        return None
    farthest = (longest - 1) // MONTH * MONTH // 2 // MONTH * MONTH
    nearer = SQLTransformer(statement=f"SELECT * EXCEPT ({AHEAD}), least({AHEAD}, {farthest}) AS {AHEAD} FROM __THIS__")
    numbers = [c for c in kept_columns(seen.select(*smart), 1.0) if c in smart]
    count = seen.agg(F.sum(F.ceil(F.least("_days", F.lit(farthest + 1)) / MONTH))).first()[0]
    known = months_ahead(seen, farthest).coalesce(fit_tasks(count, rows.sparkSession.sparkContext.defaultParallelism))
    enc = encoder(FeatureSpec(CATEGORIES, (*numbers, AHEAD))).fit(known)
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=20, maxBins=max(64, category_slots(enc)), seed=seed,
        featuresCol=TREE_FEATURES, labelCol="_rate", weightCol="_exposed", predictionCol=PREDICTION,
    )
    model = PipelineModel(stages=[nearer, *enc.stages, forest.fit(enc.transform(known))])
    seen.unpersist()
    return model


def failure_chances(model: PipelineModel | None, disks: DataFrame) -> DataFrame:
    """``disks`` (one row each) as serial number, model, capacity and the chance to fail within each of HORIZONS days."""
    months = disks.withColumn(AHEAD, F.explode(F.sequence(F.lit(0), F.lit(HORIZONS[-1] - 1), F.lit(MONTH)))).withColumn("_ahead", F.col(AHEAD))
    scored = model.transform(months) if model else months.withColumn(PREDICTION, F.lit(0.0))
    chances = [(1 - F.exp(-MONTH * F.sum(F.when(F.col("_ahead") < h, F.col(PREDICTION)).otherwise(0.0)))).alias(f"chance_{h}") for h in HORIZONS]
    return scored.groupBy(KEY, MODEL, CAPACITY).agg(*chances)


def expected_failures(chances: DataFrame, labels: list[str]) -> DataFrame:
    """Per capacity, model and horizon: disks in service and the failures to expect among them, in order of time."""
    ends = [F.lit(0.0), *[F.col(f"chance_{h}") for h in HORIZONS]]
    parts = [F.struct(F.lit(i).alias("_place"), F.lit(name).alias("time_interval"), (ends[i + 1] - ends[i]).alias("_chance")) for i, name in enumerate(labels)]
    known = chances.where(F.col(MODEL).isNotNull() & F.col(CAPACITY).isNotNull()).select(CAPACITY, MODEL, F.inline(F.array(*parts)))
    sums = known.groupBy(CAPACITY, MODEL, "_place", "time_interval").agg(F.count(F.lit(1)).alias("disks_in_service"), F.sum("_chance").alias("expected_failures"))
    return sums.orderBy("_place", CAPACITY, MODEL).drop("_place")
