"""SimHash near-dedup with BK-trees.

Documents with similar word shingles have 64-bit fingerprints that differ in few
bits. Fingerprints within ``radius`` bits are linked, and linked documents form
a group. Two fingerprints within 2 bits agree on at least two of four 16-bit
blocks, so each is dealt to a shard for each pair of blocks; inside a shard a
BK-tree (children keyed by their distance to the parent) follows only the edges
that the radius allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.llm.components import connected_components
from driveline.llm.store import written
from driveline.sources.tables import load

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Fingerprints of a shard that one tree takes; larger shards are cut, and every two cuts meet in a tree.
TREE_SIZE = 2_048
BLOCK_BITS = 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; a bit is set if it is set in over half their hashes.

    A to Z are lower-cased. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    ones, total = np.zeros(64, dtype=np.int64), len(words) - shingle + 1
    for start in range(0, total, 50_000):
        part = words[start : start + 50_000 + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(texts: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint column of ``texts``, as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], dtype=np.uint64).view(np.int64))

    return of(texts)


def tree_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """(position, smallest position linked with it) for the codes that codes within ``radius`` bits connect.

    A star of links for each group: as many as there are codes, however dense the group is.
    """
    children: list[dict[int, int]] = [{}]
    head = list(range(len(codes)))

    def top(i: int) -> int:
        while head[i] != i:
            head[i] = i = head[head[i]]
        return i

    for new in range(1, len(codes)):
        code, group, stack = codes[new], new, [0]
        while stack:
            at = stack.pop()
            distance = (code ^ codes[at]).bit_count()
            if distance <= radius:
                near = top(at)
                if near != group:
                    near, group = max(near, group), min(near, group)
                    head[near] = group
            below = children[at]
            if below:
                stack.extend(below[d] for d in range(distance - radius, distance + radius + 1) if d in below)
        at = 0
        while (d := (code ^ codes[at]).bit_count()) in children[at]:
            at = children[at][d]
        children[at][d] = new
        children.append({})
    return [(i, top(i)) for i in range(len(codes)) if top(i) != i]


def near_codes(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``codes`` (code, distinct) within ``radius`` bits, directly or through others."""
    blocks = radius + 2
    bits = 64 // blocks
    ends = [(i * bits, 64 if i == blocks - 1 else (i + 1) * bits) for i in range(blocks)]
    masks = [sum(1 << b for b in range(*e)) for e in ends]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    shards = [F.struct(F.lit(n).alias("blocks"), F.col("code").bitwiseAND(F.lit(signed(masks[i] | masks[j]))).alias("value")) for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    dealt = codes.select("code", F.explode(F.array(*shards)).alias("shard")).select("code", "shard.*")
    sizes = dealt.groupBy("blocks", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cuts = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    met = dealt.join(sizes, ["blocks", "value"]).select("code", "blocks", "value", cuts.alias("cuts"), F.pmod(F.xxhash64("code"), cuts).cast("int").alias("cut"))
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    met = met.withColumn("other", other).select("code", "blocks", "value", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"))
    key = ["blocks", "value", "low", "high"]
    sorted_shards = met.repartition(*key).sortWithinPartitions(*key, "code")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(shard: pd.DataFrame) -> pd.DataFrame:
            values = shard[key].to_numpy()
            starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)]).tolist()
            code, out = shard["code"].to_numpy(), []
            plain = code.view(np.uint64).tolist()
            for a, b in zip(starts, [*starts[1:], len(plain)], strict=True):
                if b - a == 2:
                    if (plain[a] ^ plain[a + 1]).bit_count() <= radius:
                        out.append((a + 1, a))
                elif b - a > 2:
                    out += [(a + i, a + j) for i, j in tree_links(plain[a:b], radius)]
            found = np.array(out, dtype=np.int64).reshape(-1, 2)
            return pd.DataFrame({"a": code[found[:, 0]], "b": code[found[:, 1]]})

        rest = None
        for batch in batches:
            if batch.empty:
                continue
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[key] == rows[key].iloc[-1]).all(axis=1)  # its shard may go on in the next batch
            rest = rows[last]
            if not last.all():
                yield links(rows[~last])
        if rest is not None:
            yield links(rest)

    return sorted_shards.mapInPandas(run, "a long, b long")


def row_keys() -> list[Column]:
    """Two hashes that name a document by its doc_id and text, also where ids are null or repeat."""
    return [F.xxhash64(F.lit(n), "doc_id", "text").alias(f"key{n}") for n in (1, 2)]


def grouped(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> tuple[DataFrame, DataFrame]:
    """(doc_id, code) of each document, and (code, first) of each distinct fingerprint.

    ``first`` is the document of the fingerprint's group with the smallest
    doc_id, nulls last, as a struct with its keys.
    """
    prints = written(docs.select("doc_id", *row_keys(), fingerprints(docs["text"], shingle).alias("code")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key1", "key2")).alias("first")
    codes = written(prints.groupBy("code").agg(first), "distinct_fingerprints")
    groups = connected_components(near_codes(codes, radius))
    headed = codes.join(groups.withColumnRenamed("node", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
    firsts = headed.groupBy("component").agg(F.min("first").alias("first"))
    return prints.select("doc_id", "code"), written(headed.drop("first").join(firsts, "component").select("code", "first"), "fingerprint_groups")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document; ``component_id`` is the smallest doc_id of its group.

    ``docs`` needs doc_id and text; other columns are ignored. Null and blank
    texts have fingerprint 0 and link like any other. Copies share a
    fingerprint, so only distinct fingerprints are compared. A group without any
    doc_id has a null component_id; an empty table gives an empty one.
    """
    prints, groups = grouped(docs, shingle, radius)
    return prints.join(groups, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id, nulls last.

    Null, empty and blank texts are one group. Repeated rows leave one; other
    columns may have any name; an empty table gives an empty one.
    """
    kept = grouped(docs)[1].select("first.key1", "first.key2").distinct()
    keyed = docs.select(F.struct("*").alias("row"), *row_keys())
    return keyed.join(kept, ["key1", "key2"]).dropDuplicates(["key1", "key2"]).select("row.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(load(spark, tables_dir, "documents"))
