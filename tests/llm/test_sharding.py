"""Shards against an exhaustive search for the smallest largest shard."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import lru_cache

import pytest

from driveline.llm import sharding
from tests.llm.odd_rows import odd_docs


def smallest_largest(sizes, shards):
    """The least possible size of the largest of ``shards`` stretches, by trying every cut."""

    @lru_cache(None)
    def best(start, left):
        if left == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(max(sum(sizes[start:end]), best(end, left - 1)) for end in range(start, len(sizes) + 1))

    return best(0, shards)


@pytest.mark.parametrize("seed", range(4))
def test_cuts_make_the_largest_shard_as_small_as_possible(spark, seed, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)  # so that a few rows need several looks
    monkeypatch.setattr(sharding, "MORE_BITS", 3)
    rng = random.Random(seed)
    groups = sorted((rng.getrandbits(64) - 2**63, rng.choice((1, 5, 20, rng.randrange(1, 300)))) for _ in range(40))
    shards = rng.randrange(2, 9)
    cuts = sharding.minimax_cuts(spark.createDataFrame(groups, "hash long, size long"), shards)
    filled = defaultdict(int)
    for h, size in groups:
        filled[sum(h >= c for c in cuts)] += size
    assert max(filled) < shards and max(filled.values()) == smallest_largest(tuple(s for _, s in groups), shards)


def test_every_document_has_one_place(spark):
    docs = odd_docs(spark)
    got, texts = sharding.shard_documents(docs, 7).collect(), defaultdict(list)
    for r in docs.collect():
        data = (r.text or "").encode()
        texts[r.doc_id, len(data) + 16, zlib.crc32(data)].append(r.text or "")
    assert len(got) == docs.count() and {(r.doc_id, r.size, r.text_crc32) for r in got} == set(texts)
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shard_of[texts[r.doc_id, r.size, r.text_crc32][0]].add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values()) and set(slots) <= set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)}
    assert sorted(map(repr, sharding.shard_documents(docs.repartition(3), 7).select("doc_id", "shard").collect())) == sorted(repr(r) for r in sharding.shard_documents(docs, 7).select("doc_id", "shard").collect())


def test_copies_of_one_text_fill_a_shard_and_the_rest_is_even(spark):
    rows = [(i, "copied " * 20 if i % 3 == 0 else f"text number {i:05d}") for i in range(3_000)]
    bytes_of = defaultdict(int)
    for r in sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect():
        bytes_of[r.shard] += r.size
    whole, *others = sorted(bytes_of.values(), reverse=True)
    assert whole == 1_000 * (140 + 16) and max(others) - min(others) <= 2 * 33


def test_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, text string")
    assert {(r.doc_id, r.slot) for r in sharding.shard_documents(docs).collect()} == {(1, 0), (2, 0), (3, 0)}
    assert sharding.shard_documents(docs.limit(0)).count() == 0
