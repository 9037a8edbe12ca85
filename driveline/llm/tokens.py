"""Token-id shards with a keyed index.

Documents are encoded with a public tokenizer and written in key order as raw
little-endian ids, one file for each range of keys. Beside them lies an index: a
minimal perfect hash maps each document key to a slot with a fingerprint, the
shard, the offset and the length. A lookup costs a few probes and one read,
whatever the number of documents, and the index stores no keys.

Files (all integers little-endian):

- ``ids-*.bin``: ids, 2 bytes each if the vocabulary has at most 65,536 entries, else 4;
- ``keys-*.npz``: arrays ``levels`` (level sizes), ``bits`` (packed bitmaps),
  ``prints``, ``shards``, ``starts`` and ``counts``, the last four by slot.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driveline.llm.perfect_hash import PerfectHash, build
from driveline.llm.store import open_folder, written
from driveline.session import new_run_dir
from driveline.sources.tables import load

#: Words whose ids, or only their number, a worker remembers at least; at twice as many it forgets those that it met longest ago.
REMEMBERED_IDS, REMEMBERED_COUNTS = 500_000, 1_000_000
#: Marks that may end a word.
MARKS = ".,;:!?"
KEYS_PER_INDEX = 200_000
END_ID = 2
VOCABULARY = "word_bpe_49k.json"


#: Byte-level vocabularies write bytes as characters: printable ones as themselves, the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in PRINTABLE)}


class Remembered(dict):
    """What ``find`` returns for a word, worked out when the word is first looked up."""

    def __init__(self, find: Callable[[str], object], words: int):
        self.find, self.words, self.older = find, words, {}

    def __missing__(self, word: str):
        found = self.older.get(word)
        self[word] = found = self.find(word) if found is None else found
        return found

    def forget(self) -> None:
        """Past ``words`` words, keep only those and the ones looked up from now on."""
        if len(self) > self.words:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that lower-cases and never joins words across a blank or line end.

    Each distinct word is encoded once by the tokenizers library and remembered,
    which is much faster on text than encoding every occurrence.
    """

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.known = Remembered(lambda w: array(self.code, self.ids(w)).tobytes(), REMEMBERED_IDS)
        self.counts = Remembered(lambda w: len(self.ids(w)), REMEMBERED_COUNTS)

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """One encoder for each worker process and file, kept between tasks."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def ids(self, word: str) -> list[int]:
        """The ids of one word.

        The tokenizer lower-cases and parts letters from marks. Words of letters,
        with or without a mark at their end, need nothing else and go straight to its model.
        """
        letters, mark = (word[:-1], word[-1:]) if word[-1:] in MARKS else (word, "")
        small = letters.lower()
        # a dotted capital I leaves a loose dot, and sigma's lower case depends on its place
        if not (letters.isalpha() and small.isalpha()) or "\u03a3" in letters:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        plain = small if small.isascii() else normalize("NFC", small).encode().decode("latin-1").translate(BYTE_SIGNS)
        return [x.id for part in (plain, mark) if part for x in self.model.tokenize(part)]

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text as raw bytes of ``dtype``, without special tokens."""
        self.known.forget()
        return b"".join(map(self.known.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def count(self, text: str | None) -> int:
        """The number of ids of the whole text."""
        self.counts.forget()
        return sum(map(self.counts.__getitem__, (text or "").replace("\n", " ").split(" ")))


def tokenizer_file(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the shards of ``docs`` (doc_id, text); return (doc_id, copy, shard, part, offset, n_tokens) per document.

    Documents are in ascending doc_id order, nulls first; ``copy`` numbers rows
    that share a doc_id. Every document ends with ``end_id``; a null text has
    nothing else. A task that runs twice writes a second file that nothing
    refers to, so the returned table always names whole shards.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        store, path = open_folder(folder)
        shard, last, copy, at, out = f"ids-{uuid.uuid4().hex}.bin", object(), 0, 0, None
        for batch in batches:
            ids, copies, offsets, counts = batch.column(0).to_pylist(), [], [], []
            out = out or store.open_output_stream(f"{path}/{shard}")
            for key, text in zip(ids, batch.column(1), strict=True):
                copy, last = (copy + 1 if key == last else 0), key
                found = encoder.encode(text.as_py()) + end
                out.write(found)
                n = len(found) // encoder.dtype.itemsize
                copies.append(copy), offsets.append(at), counts.append(n)
                at += n
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(copies, pa.int64()), pa.array([shard] * n, pa.string()), batch.column(2), pa.array(offsets, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "copy", "shard", "part", "offset", "n_tokens"],
            )
        if out:
            out.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = ordered.withColumn("part", F.spark_partition_id())
    return written(parts.mapInArrow(run, f"doc_id {kind}, copy long, shard string, part int, offset long, n_tokens long"), "token_rows")


def hashed(keys: DataFrame, indexes: int) -> DataFrame:
    """``keys`` (doc_id, copy, ...) with two hashes of the key and the index part it belongs to."""
    first, second = (F.xxhash64(F.lit(seed), F.col("doc_id").isNull(), "doc_id", "copy") for seed in (1, 2))
    return keys.withColumns({"first": first, "second": second, "index": F.pmod(second, F.lit(indexes)).cast("int")})


def write_index(rows: DataFrame, folder: str) -> DataFrame:
    """Write the index over the rows of :func:`write_ids`; return (index, file, shards, indexes), a row for each part."""
    count = rows.count()
    indexes = max(1, -(-count // KEYS_PER_INDEX))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        first, second = part["first"].to_numpy().view(np.uint64), part["second"].to_numpy().view(np.uint64)
        levels = build(first, second)
        slots = PerfectHash(levels).numbers(first, second)
        names, shards = np.unique(part["shard"].to_numpy(dtype=str), return_inverse=True)
        arrays = {"prints": (first >> np.uint64(32)).astype("<u4"), "shards": shards.astype("<u4"), "starts": part["offset"].to_numpy("<i8"), "counts": part["n_tokens"].to_numpy("<i8")}
        by_slot = np.empty_like(slots)
        by_slot[slots] = np.arange(slots.size)
        data = io.BytesIO()
        np.savez(data, levels=[x.size for x in levels], bits=np.packbits(np.concatenate(levels)), **{k: v[by_slot] for k, v in arrays.items()})
        store, path = open_folder(folder)
        name = f"keys-{uuid.uuid4().hex}.npz"
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(data.getvalue())
        return pd.DataFrame({"index": [part["index"].iloc[0]], "file": [name], "shards": [names.tolist()], "indexes": [indexes]})

    keyed = hashed(rows.select("doc_id", "copy", "shard", "offset", "n_tokens"), indexes).drop("doc_id", "copy")
    return written(keyed.groupBy("index").applyInPandas(run, "index int, file string, shards array<string>, indexes int"), "token_index")


def find(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, copy, shard, offset, n_tokens) of each of ``keys`` (doc_id, copy) that the index holds.

    Keys meet the part of the index that their hash names; the fingerprint
    turns away keys that were never written (all but about one in four billion).
    """
    parts = index.agg(F.coalesce(F.max("indexes"), F.lit(1))).first()[0]
    wanted = hashed(keys.select("doc_id", "copy"), parts)
    kind = keys.schema["doc_id"].dataType.simpleString()

    def run(asked: pd.DataFrame, files: pd.DataFrame) -> pd.DataFrame:
        names = ["doc_id", "copy", "shard", "offset", "n_tokens"]
        if asked.empty or files.empty:
            return pd.DataFrame({c: [] for c in names})
        store, path = open_folder(folder)
        with store.open_input_file(f"{path}/{files['file'].iloc[0]}") as f:
            kept = np.load(io.BytesIO(f.read()))
        sizes = kept["levels"]
        bits = np.unpackbits(kept["bits"])[: sizes.sum()].astype(bool)
        table = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]))
        first, second = asked["first"].to_numpy().view(np.uint64), asked["second"].to_numpy().view(np.uint64)
        slots = table.numbers(first, second)
        held = (slots >= 0) & (kept["prints"][slots] == (first >> np.uint64(32)).astype("<u4"))
        asked, slots = asked[held], slots[held]
        shards = np.array(list(files["shards"].iloc[0]), dtype=object)[kept["shards"][slots]]
        return pd.DataFrame({"doc_id": asked["doc_id"], "copy": asked["copy"], "shard": shards, "offset": kept["starts"][slots], "n_tokens": kept["counts"][slots]})

    pairs = wanted.groupBy("index").cogroup(index.groupBy("index"))
    return pairs.applyInPandas(run, f"doc_id {kind}, copy long, shard string, offset long, n_tokens long")


def read_ids(places: DataFrame, folder: str, width: int, shards: int) -> DataFrame:
    """``places`` with ``ids``, the raw bytes read by as many tasks as there are shards; ``width`` is the bytes of an id."""
    near = places.repartition(max(1, shards), "shard").sortWithinPartitions("shard", "offset")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in places.schema), "ids binary"])
    shard, offset, count = (places.columns.index(c) for c in ("shard", "offset", "n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                found = []
                for at, o, n in zip(*(part.column(i).to_pylist() for i in (shard, offset, count)), strict=True):
                    if at != name:
                        name, file = at, store.open_input_file(f"{path}/{at}")
                    file.seek(o * width)
                    found.append(file.read(n * width))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, "ids"])

    return near.mapInArrow(run, schema)


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series, width: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return pd.Series([zlib.crc32(np.frombuffer(x, dtype=f"<u{w}").astype("<u4").tobytes()) for x, w in zip(ids, width, strict=True)], dtype="int64")


def token_counts(texts: Column, tokenizer: str) -> Column:
    """A column with the number of ids of each text."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = WordEncoder.of(tokenizer)
        return pd.Series([encoder.count(x) for x in texts], dtype="int64")

    # else Spark copies it into filters on the counts, and encodes each text again for them
    return count.asNondeterministic()(texts)


def token_shards(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs``, write shards and index, and return (doc_id, start, n_tokens, ids_crc32, shard, offset) read back from them.

    ``start`` counts the ids of all documents before this one. Rows that share a
    doc_id follow one another; extra columns are ignored; an empty table gives
    an empty one.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token_files")
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    width = WordEncoder.of(tokenizer).dtype.itemsize
    rows = write_ids(docs, folder, tokenizer, end_id)
    index = write_index(rows, folder)
    # a row for each shard: bounded by the tasks of the write
    shards = written(rows.groupBy("shard", "part").agg(F.sum("n_tokens").alias("n")), "token_shards")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    read = read_ids(find(rows, index, folder), folder, width, shards.count())
    checked = read.select("doc_id", "shard", "offset", "n_tokens", ids_crc32("ids", F.lit(width)).alias("ids_crc32"))
    return checked.join(bases, "shard").select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "shard", "offset")


def token_shards_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as token ids, written to shards and read back by key."""
    return token_shards(load(spark, tables_dir, "documents"), tokenizer or tokenizer_file())
