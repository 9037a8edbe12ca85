"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of equal slots. Golden-ratio points, which cover [0, 1) more
evenly than random draws, are mapped through the sources' cumulative shares, so
any stretch of the mix holds each source in proportion. Slot k of a source takes
block k of the source's shuffled words; a source that must give more words than
it has starts over, at most ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driveline.llm.store import WORD, running_total, spot, written
from driveline.sources.tables import load

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: The mix is cut into about this many slots, of 1 to MAX_BLOCK_WORDS words.
SLOTS = 131_072
MAX_BLOCK_WORDS = 65_536
#: Rows that one window task sums.
PART_ROWS = 4_000
#: Cells of [0, 1) in which points meet the sources' shares.
CELLS = 1_024
GOLDEN = 0.6180339887498949
GOLDEN_2_20 = 0.6180339887498949 * 2**20 % 1


def cyclic_weight(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> Column:
    """Weights dealt to sources in code-point order, null last, starting over after the last weight."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): words that each source gives.

    Targets share the total size by weight. A source gives at most
    ``max_repeats`` times its size; what it can't give is reshared among the
    others. Seen in order of capacity per weight, the sources at their limit
    come first, so running sums find them without iterating. ``sizes`` has one
    row per source; the windows run over those few rows only.
    """
    ranked = sizes.withColumn("_w", cyclic_weight(sizes, weights)).withColumn("_cap", F.col("source_size") * max_repeats)
    order = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    level = left / F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    leveled = ranked.withColumn("_level", level).withColumn("_full", F.col("_cap") / F.col("_w") <= F.col("_level"))
    first_open = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)  # levels fall from there on
    return leveled.select(
        "source",
        "source_size",
        F.when(F.col("_full"), F.col("_cap").cast("double")).otherwise(first_open * F.col("_w")).alias("target"),
    )


def slot_schedule(targets: DataFrame, slots: int, block: int) -> DataFrame:
    """(source, block, slot): which block of which source each slot of the mix takes.

    Point i is the fraction of i times the golden ratio; the source whose share
    of [0, 1) holds it takes slot i. Slots are ranked per source. Where the
    points give a source fewer slots than its target needs, the missing ones
    close the mix; slots beyond a target aren't used.
    """
    spark = targets.sparkSession
    shares = Window.orderBy(F.col("source").asc_nulls_last())
    total = F.sum("target").over(Window.partitionBy())
    bounds = targets.where("target > 0").select(
        "source",
        (F.sum("target").over(shares.rowsBetween(Window.unboundedPreceding, 0)) / total).alias("_high"),
        F.coalesce(F.sum("target").over(shares.rowsBetween(Window.unboundedPreceding, -1)) / total, F.lit(0.0)).alias("_low"),
        F.ceil(F.round("target") / block).alias("_blocks"),
    )
    cells = bounds.withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_low") * CELLS), F.floor(F.col("_high") * CELLS))))
    high, low = F.floor(F.col("id") / (1 << 20)), F.col("id") % (1 << 20)
    points = spark.range(slots).select(F.col("id").alias("slot"), ((high * GOLDEN_2_20 + low * GOLDEN + 0.5) % 1.0).alias("_at"))
    points = points.withColumn("_cell", F.floor(F.col("_at") * CELLS))
    taken = points.join(cells, "_cell").where("_at >= _low and _at < _high")
    parts = max(1, slots // PART_ROWS)
    taken = taken.select("source", "slot", "_blocks", (F.col("slot") / F.lit(float(slots))).alias("_spread"))
    ranked = running_total(taken, ["source"], "_spread", ["slot"], F.lit(1), "block", parts)
    ranked = written(ranked.select("source", "block", "slot", "_blocks"), "mix_slots")
    given = ranked.groupBy("source").agg(F.count(F.lit(1)).alias("_given")).withColumnRenamed("source", "_source")
    short = bounds.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("_given", F.coalesce("_given", F.lit(0)))
    closing = short.where("_given < _blocks").select("source", "_given", F.explode(F.sequence(F.col("_given"), F.col("_blocks") - 1)).alias("block"))
    closing = closing.select("source", "block", (F.lit(slots) + F.col("block") - F.col("_given")).alias("slot"))
    return ranked.where("block < _blocks").select("source", "block", "slot").unionByName(closing)


def measured(docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, size, spread): one small row per document, written once."""
    return written(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            docs["source"].cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            spot(docs["doc_id"], docs["text"]).alias("spread"),
        ),
        "mix_sizes",
    )


def mix_schedule(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(slot, source, block, row, doc_id, size, turn, words): the words of each document that each slot takes.

    ``sized`` comes from :func:`measured`. A source's documents follow one
    another in a fixed shuffled order, again and again up to its target, and
    this run of words is cut into equal blocks. Long documents spread over
    several blocks, and short ones share a block. ``turn`` counts from 0 how
    often the source has started over.
    """
    rows, words = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = min(MAX_BLOCK_WORDS, max(1, -(-words // SLOTS)))
    slots = -(-words // block)
    placed = running_total(sized.where("size > 0"), ["source"], "spread", ["doc_id", "size", "row"], F.col("size"), "_start", max(1, rows // PART_ROWS))
    goal = targets.select(F.col("source").alias("_source"), F.col("source_size"), F.round("target").cast("long").alias("_goal"))
    placed = placed.join(goal, F.col("source").eqNullSafe(F.col("_source"))).where("_start < _goal")
    passes = F.sequence(F.lit(0), F.floor((F.col("_goal") - 1 - F.col("_start")) / F.col("source_size")))
    runs = placed.withColumn("_pass", F.explode(passes)).withColumn("_from", F.col("_start") + F.col("_pass") * F.col("source_size"))
    runs = runs.withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_goal")))
    pieces = runs.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_from") / block), F.floor((F.col("_to") - 1) / block))))
    words_here = F.least("_to", (F.col("_block") + 1) * block) - F.greatest("_from", F.col("_block") * block)
    pieces = pieces.select("_source", "_block", "row", "doc_id", "size", F.col("_pass").alias("turn"), words_here.alias("words"))
    schedule = slot_schedule(targets, slots, block)
    return pieces.join(schedule, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_block") == F.col("block"))).drop("_source", "_block")


def mix_turns(docs: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """:func:`mix_sources` with ``slots`` in place of ``slot``: where each turn of the document begins, null for turns that don't come."""
    sized = measured(docs)
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mix_targets")
    begins = F.array(*[F.min(F.when(F.col("turn") == n, F.col("slot"))) for n in range(max_repeats)])
    taken = mix_schedule(sized, targets).groupBy("row").agg(F.sum("words").alias("taken"), begins.alias("slots"))
    goal = targets.withColumnRenamed("source", "_source")
    return (
        sized.join(goal, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "row", "left")
        .select("doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "slots")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, size, source, source_size, target, taken, slot) per document: the words that the mix takes of it, and from where on.

    ``docs`` needs doc_id, text and source; other columns are ignored. A null or
    empty text has size 0 and is never taken; null sources form one source;
    repeated rows count each by itself; an empty table gives an empty one.
    ``slot`` is the document's first place in the mix, null if it isn't taken.
    """
    return mix_turns(docs, weights, max_repeats).withColumn("slot", F.col("slots")[0]).drop("slots")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with their own columns and in its order: one row for each time that the mix takes a document.

    Partitions, and so the files that they are written to, follow one another
    in the mix, and any stretch of them holds the sources in proportion. A
    document that a source's target cuts off is taken whole. Rows that share a
    doc_id share their words evenly. Documents without words (a null, empty or
    blank text) are left out; an empty table gives an empty one.
    """
    times = F.ceil(F.sum("taken") / F.sum("size")).cast("int")
    begins = F.array(*[F.min(F.col("slots")[n]) for n in range(MAX_REPEATS)])
    taken = mix_turns(docs, WEIGHTS, MAX_REPEATS).where("size > 0").groupBy("doc_id").agg(times.alias("times"), begins.alias("slots"))
    turns = written(taken.where("times > 0").select(F.col("doc_id").alias("_doc_id"), F.explode(F.slice("slots", 1, F.col("times"))).alias("_slot")), "mix_turns")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = turns.agg(F.coalesce(F.max("_slot"), F.lit(0)) + 1).first()[0]
    mixed = docs.join(turns, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    # slots hold equal numbers of words, so equal ranges of them make even partitions without sampling the texts
    ranges = mixed.repartitionById(parts, F.floor(F.col("_slot") * parts / end).cast("int"))
    return ranges.sortWithinPartitions("_slot", "_doc_id").select(*docs.columns)


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source, sources weighing 5, 2 and 1 in turn."""
    return mix_sources(load(spark, tables_dir, "documents"))
