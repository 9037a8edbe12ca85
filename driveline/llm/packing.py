"""Packing documents for training: optimal length buckets.

Sequences in a batch are padded to one length. Dynamic programming over the
histogram of all lengths picks the bucket bounds with the least padding, and
batches with a fixed token budget are then filled inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.llm.store import running_total, spot, with_place, written
from driveline.llm.tokens import token_counts, tokenizer_file
from driveline.sources.tables import load

#: Longest sequence; longer documents are cut into pieces of this many tokens and a rest.
CONTEXT = 4_096
BUCKETS = 16
BATCH_TOKENS = 65_536
PART_ROWS = 4_000


def bucket_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """The bucket lengths, ascending, that pad the histogram's sequences least; a sequence goes to the first bucket that holds it."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), dtype=np.int64)
    rows = np.cumsum([0, *(histogram[n] for n in lengths.tolist())])
    # cost[j]: padded tokens of the first j lengths; the last bucket ends at length j and begins after the i-th
    cost, cuts = np.concatenate([[0.0], lengths * rows[1:].astype(float)]), []
    for _ in range(min(buckets, lengths.size) - 1):
        best, cut = cost.copy(), np.zeros(lengths.size + 1, dtype=np.int64)
        for j in range(1, lengths.size + 1):
            total = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j]).astype(float)
            cut[j] = int(total.argmin())
            best[j] = total[cut[j]]
        cost = best
        cuts.append(cut)
    bounds, j = [], lengths.size
    for cut in reversed(cuts):
        if j > 0:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    if j > 0:
        bounds.append(int(lengths[j - 1]))
    return sorted(bounds)


def pack(
    lengths: DataFrame, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, order: str | None = None
) -> DataFrame:
    """(doc_id, first_token, n_tokens, padded_to, batch, place) for every piece of every document.

    ``lengths`` has doc_id and n_tokens. Each batch holds as many sequences of
    its bucket as ``batch_tokens`` allows, one at least; only a bucket's last
    batch can be short. Documents are shuffled, or follow one another by the
    column ``order``, evenly spread from 0 to below 1. Documents without tokens (null or 0) have no piece; rows
    that repeat are packed each by itself; other columns are ignored.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(context).cast("long")))
    pieces = lengths.where("n_tokens > 0").select(F.monotonically_increasing_id().alias("_row"), "doc_id", "n_tokens", starts.alias("first_token"), (F.col(order) if order else F.lit(None).cast("double")).alias("_order"))
    pieces = written(pieces.withColumn("n_tokens", F.least(F.lit(context), F.col("n_tokens") - F.col("first_token"))), "pack_pieces")
    # at most `context` rows, whatever the number of documents
    histogram = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    bounds = bucket_bounds(histogram, buckets) or [context]
    padded = F.coalesce(*[F.when(F.col("n_tokens") <= b, F.lit(b)) for b in bounds])
    placed = pieces.withColumn("padded_to", padded).withColumn("_spread", F.coalesce("_order", spot(F.col("doc_id"), F.col("first_token"), F.col("_row"))))
    parts = max(1, sum(histogram.values()) // PART_ROWS)
    numbered = running_total(placed, ["padded_to"], "_spread", ["doc_id", "first_token", "_row"], F.lit(1), "_number", parts)
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_to")))
    batch = F.concat_ws("-", "padded_to", F.floor(F.col("_number") / per_batch))
    return numbered.select("doc_id", "first_token", "n_tokens", "padded_to", batch.alias("batch"), (F.col("_number") % per_batch).cast("int").alias("place"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """:func:`pack` for documents (doc_id, text), their lengths counted in the tokenizer's ids."""
    return pack(docs.select("doc_id", token_counts(docs["text"], tokenizer).alias("n_tokens")))


def pack_in_order(docs: DataFrame, tokenizer: str) -> DataFrame:
    """:func:`pack_documents` for documents read from Parquet files, which keep the order of the files inside each bucket.

    The batches of a mixed corpus thus hold its sources in the mix's proportions.
    """
    placed = with_place(docs.select("doc_id", "text"), "_place")
    return pack(placed.select("doc_id", token_counts(F.col("text"), tokenizer).alias("n_tokens"), "_place"), order="_place")


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the whole corpus into batches of 65,536 tokens."""
    return pack_documents(load(spark, tables_dir, "documents"), tokenizer or tokenizer_file())
