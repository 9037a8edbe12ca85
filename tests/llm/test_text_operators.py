"""Quality rules, near duplicates, token shards and packing against plain loops."""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from driveline.llm import packing, quality, simhash, tokens
from driveline.llm.components import connected_components
from driveline.llm.perfect_hash import PerfectHash, build
from tests.llm.odd_rows import odd_docs, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    covered = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    dups = sum(x in lines[:i] for i, x in enumerate(lines)) if len(lines) < 500 else len(lines) - len(set(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(covered)


def test_quality_counts_equal_plain_counts(spark):
    docs = odd_docs(spark)
    got = Counter((r.doc_id, *r[3:8]) for r in quality.compression_bands(docs.select("doc_id", "source", "size", "text")).collect())
    assert got == Counter((r.doc_id, *plain_counts(r.text)) for r in docs.collect())


@given(st.lists(st.sampled_from("ab"), max_size=60))
@settings(max_examples=200, deadline=None)
def test_repeated_words_on_few_letters(letters):
    assert quality.repeated_words([x.encode() for x in letters]) == plain_counts(" ".join(letters))[4]


def test_good_documents_keep_their_columns(spark):
    docs = odd_docs(spark)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert odd_texts()[5] in texts and odd_texts()[13] not in texts and None not in texts


def compress(data):
    return zstandard.ZstdCompressor(level=quality.LEVEL).compress(data)


@pytest.mark.parametrize("size", [1_600, 3_000, 4_097, 10_000, 100_000])
def test_encoded_documents_are_rejected(size):
    # made up for the test: random bytes as mail attachments are written
    encoded = base64.encodebytes(np.random.default_rng(size).bytes(size)).decode()[:size]
    *_, base_failed, kept = quality.judge(encoded, compress)
    assert not base_failed and not kept


@pytest.mark.parametrize("size", [700, 1_100, 2_100, 5_000, 40_000])
def test_dense_scripts_are_kept(size):
    # made up for the test: characters of three bytes, as unevenly used as in Chinese, with a blank after every sixth
    rng = np.random.default_rng(size)
    common = 1 / np.arange(3, 1_503)
    letters = [chr(0x4E00 + 5 * i) for i in rng.choice(1_500, size // 3, p=common / common.sum())]
    text = " ".join("".join(letters[i : i + 6]) for i in range(0, len(letters), 6))
    assert quality.judge(text, compress)[-1]


@pytest.mark.parametrize("over", [1, 5, 40, 200])
@pytest.mark.parametrize("chunks", [1, 2])
def test_a_short_last_chunk_does_not_reject(chunks, over):
    text = odd_texts()[14][: chunks * quality.CHUNK_BYTES + over - 1] + "x"
    assert quality.judge(text, compress)[-1]
    repetitive_end = text[:-over] + "x" * over
    assert quality.judge(repetitive_end, compress)[-1]


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_groups(nodes, linked):
    head = {n: n for n in nodes}
    ordered = sorted(nodes)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(ordered):
            for b in ordered[i + 1 :]:
                if linked(a, b) and head[a] != head[b]:
                    head[a] = head[b] = min(head[a], head[b])
                    changed = True
    return head


def test_near_duplicates_equal_plain_groups(spark):
    docs = odd_docs(spark)
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    head = plain_groups(set(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    first = defaultdict(list)
    for r, p in zip(rows, prints, strict=True):
        if r.doc_id is not None:
            first[head[p]].append(r.doc_id)
    want = Counter((r.doc_id, f"{p:016x}", min(first.get(head[p], [None]))) for r, p in zip(rows, prints, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    kept = simhash.keep_one(docs.withColumnsRenamed({"size": "key1", "verdict": "row"}))
    assert kept.columns == ["doc_id", "text", "source", "key1", "row"]
    unnamed = len({head[p] for p in prints}) - len(first)
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted([-1] * unnamed + [min(x) or -1 for x in first.values()])


def test_dense_shards_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 10)
    rng = np.random.default_rng(3)
    codes = {0}
    for _ in range(150):  # a dense group, and strangers
        near = rng.choice(list(codes)).item() ^ (1 << int(rng.integers(12))) ^ (1 << int(rng.integers(12)))
        codes |= {near, int(rng.integers(1 << 62))}
    links = simhash.near_codes(spark.createDataFrame([(c,) for c in codes], "code long"))
    groups = {r.node: r.component for r in connected_components(links).collect()}
    head = plain_groups(codes, lambda a, b: (a ^ b).bit_count() <= 2)
    got, want = defaultdict(set), defaultdict(set)
    for c in codes:
        got[groups.get(c, c)].add(c)
        want[head[c]].add(c)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.range(1).selectExpr("1000L", "1001L"))
    found = connected_components(chain).collect()
    assert len({r.component for r in found if r.node <= 300}) == 1 and len({r.component for r in found}) == 2 and len(found) == 303


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 2**64, (2, 5_000), dtype=np.uint64)
    table = PerfectHash(build(first, second))
    assert sorted(table.numbers(first, second)) == list(range(5_000))


def test_token_shards_round_trip(spark):
    from tokenizers import Tokenizer

    docs, file = odd_docs(spark), tokens.tokenizer_file()
    plain = Tokenizer.from_file(file)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    want, at = [], 0
    for r in rows:
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [2]
        want.append((r.doc_id, at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        at += len(ids)
    got = tokens.token_shards(docs, file).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got), key=lambda x: x[1]) == want


def test_index_turns_unknown_keys_away(spark):
    from driveline.session import new_run_dir
    from driveline.llm.store import open_folder

    folder = new_run_dir(spark, "token_files")
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    rows = tokens.write_ids(odd_docs(spark).where("doc_id is not null"), folder, tokens.tokenizer_file())
    keys = spark.createDataFrame([(0, 0), (1, 0), (10**12, 0), (15, 1)], "doc_id long, copy long")
    assert sorted((r.doc_id, r.copy) for r in tokens.find(keys, tokens.write_index(rows, folder), folder).collect()) == [(0, 0), (15, 1)]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), min_size=1, max_size=7), st.integers(1, 4))
@settings(max_examples=100, deadline=None)
def test_bucket_bounds_pad_least(histogram, buckets):
    from itertools import combinations

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= length) for length, n in histogram.items())

    top = max(histogram)
    best = min(padded([*c, top]) for k in range(buckets) for c in combinations(sorted(set(histogram) - {top}), min(k, len(histogram) - 1)))
    bounds = packing.bucket_bounds(histogram, buckets)
    assert len(bounds) <= buckets and padded(bounds) == best


def test_packing_covers_every_token_within_its_budget(spark, monkeypatch):
    lengths = [None, 0, 1, 7, 7, 7, 100, 4_000, 65, 33, 12, *range(1, 90)]
    table = spark.createDataFrame([(i // 2, n, 5) for i, n in enumerate(lengths)], "doc_id long, n_tokens long, place int")
    got = packing.pack(table, context=64, buckets=4, batch_tokens=256).collect()
    assert sum(r.n_tokens for r in got) == sum(n or 0 for n in lengths)
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.padded_to <= 64
        batches[r.batch].append(r)
    short = Counter()
    for rows in batches.values():
        assert len({r.padded_to for r in rows}) == 1 and rows[0].padded_to * len(rows) <= 256
        assert sorted(r.place for r in rows) == list(range(len(rows)))
        short[rows[0].padded_to] += len(rows) < 256 // rows[0].padded_to
    assert max(short.values()) <= 1


@pytest.mark.parametrize("job", [quality.compression_bands, simhash.near_duplicates, simhash.keep_one, lambda d: tokens.token_shards(d, tokens.tokenizer_file()), lambda d: packing.pack_documents(d, tokens.tokenizer_file())])
def test_empty_tables(spark, job):
    assert job(odd_docs(spark).limit(0)).count() == 0


@given(st.lists(st.text(st.sampled_from("aBcdÉé́ΣİÅ.,!?;:'s <|>1\n\t 中"), max_size=12), max_size=4))
@settings(max_examples=400, deadline=None)
def test_encoder_equals_the_tokenizer(texts):
    encoder = tokens.WordEncoder.of(tokens.tokenizer_file())
    for text in [*texts, " ".join(texts)]:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
