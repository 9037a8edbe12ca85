"""How well one reading alone tells two kinds of rows apart.

The measure is the share of pairs, one row of each kind, in which the marked
row's value is the greater one; equal values count one half. Pairs are never
formed: rows are counted per value, and running totals over the sorted values
give the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driveline.session import checkpoint_dir


def _value_counts(rows: DataFrame, columns: list[str], mark: str) -> DataFrame:
    """(name, value, exact, marked, others) for each value of each column; ``exact`` tells integers apart that are equal as doubles."""
    whole = {f.name for f in rows.schema if isinstance(f.dataType, T.IntegralType)}
    entries = [
        F.struct(
            F.lit(c).alias("name"),
            F.col(c).cast("double").alias("value"),
            (F.col(c).cast("bigint") if c in whole else F.lit(0).cast("bigint")).alias("exact"),
        )
        for c in columns
    ]
    values = rows.select(mark, F.inline(F.array(*entries))).where("value IS NOT NULL AND NOT isnan(value)")
    return values.groupBy("name", "value", "exact").agg(F.count_if(mark).alias("marked"), F.count_if(~F.col(mark)).alias("others"))


def separation(rows: DataFrame, columns: list[str], mark: str) -> DataFrame:
    """(name, marked, others, separation) for each of ``columns``; ``mark`` is a boolean column without nulls.

    Nulls and NaN are no values. A column without pairs has a null separation.
    The distinct values are range-partitioned, so a reading with very many
    values is spread over many tasks; the table is checkpointed to keep the
    ranges fixed if a task is retried.
    """
    checkpoint_dir(rows.sparkSession)
    order = ["name", "value", "exact"]
    counts = _value_counts(rows, columns, mark).repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    below = Window.partitionBy("name", "part").orderBy("value", "exact").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("below", F.coalesce(F.sum("others").over(below), F.lit(0)))
    won = F.sum(F.col("marked").cast("double") * (F.col("below") + F.col("others") / 2))
    parts = inside.groupBy("name", "part").agg(F.sum("marked").alias("marked"), F.sum("others").alias("others"), won.alias("won"))
    # a row for each column and range from here on
    earlier = F.coalesce(F.sum("others").over(Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    greater = F.sum(F.col("won") + F.col("marked").cast("double") * F.col("earlier"))
    pairs = F.sum("marked").cast("double") * F.sum("others")
    found = parts.withColumn("earlier", earlier).groupBy("name").agg(
        F.sum("marked").alias("marked"), F.sum("others").alias("others"), F.try_divide(greater, pairs).alias("separation")
    )
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "name STRING")
    zero = F.lit(0).cast("bigint")
    return names.join(found, "name", "left").select("name", F.coalesce("marked", zero).alias("marked"), F.coalesce("others", zero).alias("others"), "separation")
