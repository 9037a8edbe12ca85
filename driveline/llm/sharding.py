"""Cutting a corpus into shards of near equal bytes without parting equal texts.

Documents with the same text form a group that stays whole. Groups lie in the
order of their text's hash, and each shard takes a stretch of that order such
that the largest shard is as small as it can be: a binary search finds the
smallest capacity with which greedily filled shards hold everything. A shard is
a range of hashes, so a document finds its own by comparing its hash with a few
bounds, however often its text occurs.

The search needs sizes only near the places where a cut can fall. It starts with
the sizes of wide ranges of hashes and splits those further in which a cut may
lie, until the capacity is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.llm.store import running_total, spot, written
from driveline.sources.tables import load

SHARDS = 40
#: Bytes that a document takes beside its text.
ROW_BYTES = 16
#: The first look has 2^FIRST_BITS ranges of hashes; each later one splits a range into 2^MORE_BITS.
FIRST_BITS, MORE_BITS = 14, 5
#: Rows that one task numbers.
PART_ROWS = 4_000


class Ranges:
    """Ranges of hashes in ascending order: (first hash, size, number of groups)."""

    def __init__(self, rows: list[tuple[int, int, int]]):
        self.rows = sorted(rows)
        self.before = [0]  # size of all ranges before each, and of all
        for _, size, _ in self.rows:
            self.before.append(self.before[-1] + size)
        self.total = self.before[-1]

    def ends(self, capacity: int, shards: int, hidden: bool) -> list[int]:
        """Where greedily filled shards end, as sizes from the start.

        Shards end between two ranges. With ``hidden`` they also end inside a
        range of several groups, as late as the capacity allows; the true ends
        lie between both answers.
        """
        at, found = 0, []
        for _ in range(shards):
            i = bisect_right(self.before, at + capacity) - 1
            at = at + capacity if hidden and i < len(self.rows) and self.rows[i][2] > 1 else self.before[i]
            found.append(at)
        return found

    def capacity(self, shards: int, least: int, hidden: bool) -> int:
        """The smallest capacity from ``least`` on with which the shards hold everything."""
        return least + bisect_left(range(least, self.total), True, key=lambda c: self.ends(c, shards, hidden)[-1] >= self.total)

    def open_at(self, low: list[int], high: list[int]) -> set[int]:
        """Numbers of the ranges of several groups in which an end between ``low`` and ``high`` may lie."""
        spans = ((bisect_right(self.before, a) - 1, bisect_left(self.before, b)) for a, b in zip(low, high, strict=True))
        return {i for a, b in spans for i in range(a, min(b, len(self.rows))) if self.rows[i][2] > 1}

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """The first hash of each shard but the first: cuts nearest to even shares with which no shard exceeds ``capacity``."""
        least = [self.total]  # the earliest end that leaves no more than 0, 1, 2, ... further shards can hold
        for _ in range(shards - 1):
            least.append(self.before[bisect_left(self.before, least[-1] - capacity)])
        at, cuts = 0, []
        for left in range(shards - 1, 0, -1):
            even = at + (self.total - at) / (left + 1)
            i = bisect_left(self.before, even)
            near = min(self.before[max(0, i - 1) : i + 1], key=lambda x: abs(x - even))
            at = min(max(near, least[left]), self.before[bisect_right(self.before, at + capacity) - 1])
            i = bisect_left(self.before, at)
            if i < len(self.rows):
                cuts.append(self.rows[i][0])
        return cuts


def hash_ranges(groups: DataFrame, bits: int) -> list[tuple[int, int, int]]:
    """(first hash, size, number of groups) for the ranges of hashes that share their first ``bits`` bits."""
    first = F.shiftleft(F.shiftright("hash", 64 - bits), 64 - bits).alias("first")
    return [tuple(r) for r in groups.groupBy(first).agg(F.sum("size"), F.count(F.lit(1))).collect()]


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of each shard but the first, for ``groups`` (hash, size) in the order of their hash.

    No other cuts between groups make the largest shard smaller. What reaches the
    driver is a few sizes for each possible cut, whatever the number of groups.
    """
    bits = FIRST_BITS
    ranges = Ranges(hash_ranges(groups, bits))
    largest = groups.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    low = max(largest, -(-ranges.total // shards))
    while True:
        low, high = ranges.capacity(shards, low, hidden=True), ranges.capacity(shards, low, hidden=False)
        split = ranges.open_at(ranges.ends(low, shards, hidden=False), ranges.ends(high, shards, hidden=True)) if low < high else set()
        if not split or bits == 64:
            return ranges.even_cuts(high, shards)
        wanted = groups.sparkSession.range(1).select(F.explode(F.lit([ranges.rows[i][0] for i in split])).alias("_first"))
        # ranges near the possible cuts: their number doesn't grow with the groups
        near = groups.join(F.broadcast(wanted), F.shiftleft(F.shiftright("hash", 64 - bits), 64 - bits) == F.col("_first"))
        bits = min(64, bits + MORE_BITS)
        ranges = Ranges([r for i, r in enumerate(ranges.rows) if i not in split] + hash_ranges(near, bits))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for each of ``docs`` (doc_id, text).

    ``size`` is the text's bytes in UTF-8 and ROW_BYTES more; a null text counts
    as an empty one. Equal texts share a shard. A text whose copies outweigh an
    even share of what is left gets a shard of its own, and the others are cut
    evenly among the rest. ``slot`` numbers a shard's documents from 0. Repeated
    rows have a slot each; other columns are ignored; an empty table gives an
    empty one.
    """
    data = F.coalesce(docs["text"].cast("binary"), F.lit(b""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(data) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("hash"), spot(docs["doc_id"], data).alias("spread"),
    )
    rows = written(rows, "shard_rows")
    groups = written(rows.groupBy("hash").agg(F.sum("size").alias("size")), "shard_groups")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    alone = []
    for r in groups.orderBy(F.desc("size"), "hash").limit(shards - 1).collect():
        if r["size"] * (shards - len(alone)) <= total:
            break
        alone.append(r["hash"])
        total -= r["size"]
    cuts = minimax_cuts(groups.where(~F.col("hash").isin(alone)) if alone else groups, shards - len(alone))
    shard = sum(((F.col("hash") >= cut).cast("int") for cut in cuts), F.lit(0))
    for i, h in enumerate(alone, start=1):
        shard = F.when(F.col("hash") == h, shards - i).otherwise(shard)
    placed = running_total(rows.withColumn("shard", shard), ["shard"], "spread", ["doc_id", "row"], F.lit(1), "slot", max(1, count // PART_ROWS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes."""
    return shard_documents(load(spark, tables_dir, "documents"))
