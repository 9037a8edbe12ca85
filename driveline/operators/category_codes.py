"""Categories as numbers, without a row's own label in its features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driveline.operators.ranking import global_row_numbers
from driveline.schema import KEY, LABEL, MODEL

#: Consecutive positions that one window task sums.
BLOCK_ROWS = 10_000


def _earlier(rows: DataFrame, group: list[str], name: str) -> DataFrame:
    """Add ``name``: sum and count of the labels at lower positions among rows with equal ``group``.

    Sums run inside blocks of positions; the blocks' own totals supply the rest,
    so a category with most of the rows is still summed by many tasks.
    """
    totals = rows.groupBy(*group, "_block").agg(F.sum(LABEL).alias("_s"), F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda s, c, w: F.struct(F.coalesce(F.sum(s).over(w), F.lit(0)).alias("s"), F.coalesce(F.sum(c).over(w), F.lit(0)).alias("c"))
    starts = totals.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(group)], F.col("_block").alias("_b"), sums("_s", "_c", before).alias("_start"))
    inside = Window.partitionBy(*group, "_block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", sums(LABEL, F.lit(1), inside))
    same: Column = F.col("_block") == F.col("_b")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_{i}"))
    total = F.struct((F.col("_start.s") + F.col("_local.s")).alias("s"), (F.col("_start.c") + F.col("_local.c")).alias("c"))
    return local.join(starts, same).select(*rows.columns, total.alias(name))


def encode_by_label(table: DataFrame, seed: int = 42) -> DataFrame:
    """(serial_number, model, hard_live_cost, position, model_code) for the labelled rows of ``table``.

    Rows stand in a random order that only the serial number and ``seed`` decide.
    ``model_code`` is the mean label of earlier rows of the same model, or of all
    earlier rows if there is none; the first row has no code. A null model is a
    category of its own.
    """
    rows = table.where(F.col(LABEL).isNotNull()).select(KEY, MODEL, LABEL, F.xxhash64(F.lit(seed), KEY).alias("_h"))
    placed = global_row_numbers(rows, [F.col("_h").asc(), F.col(KEY).asc()], "position").drop("_h")
    placed = placed.withColumn("_block", F.floor(F.col("position") / BLOCK_ROWS))
    known = _earlier(_earlier(placed, [MODEL], "_model"), [], "_all")
    mean = lambda c: F.when(F.col(f"{c}.c") > 0, F.col(f"{c}.s") / F.col(f"{c}.c"))
    return known.select(KEY, MODEL, LABEL, "position", F.coalesce(mean("_model"), mean("_all")).alias("model_code"))


def label_means(table: DataFrame) -> DataFrame:
    """(model, model_code): the mean label of each model over all labelled rows, for scoring new disks."""
    return table.where(F.col(LABEL).isNotNull()).groupBy(MODEL).agg(F.avg(LABEL).alias("model_code"))


def balanced_rows(table: DataFrame, ratio: float = 1.0, long_lived: int = 730, seed: int = 42) -> DataFrame:
    """All labelled disks that lived up to ``long_lived`` days, and ``ratio`` times as many of the others at most.

    Which of the others stay depends on their serial number and ``seed`` only; a
    greater ratio keeps every row that a smaller one keeps.
    """
    others = table.where(F.col(LABEL) > long_lived)
    order = others.select(KEY, F.xxhash64(F.lit(seed), KEY).alias("_h"))
    placed = global_row_numbers(order, [F.col("_h").asc(), F.col(KEY).asc()], "_place")
    short = table.where(F.col(LABEL) <= long_lived)
    wanted = F.floor(short.select(F.count(F.lit(1))).scalar() * F.lit(float(ratio)))
    return short.unionByName(others.join(placed.where(F.col("_place") <= wanted).select(KEY), KEY, "left_semi"))
