"""Quality rules: compression bands.

Repetitive text compresses far below ordinary prose and random or encoded text
hardly at all. Each document is compressed whole and in fixed chunks with
zstandard; its ratio of compressed to plain bytes must lie inside a band that
depends on its length, since short texts compress less. Base rules on words,
symbols, repeated lines and repeated windows of words are counted beside it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driveline.sources.tables import load

#: (bytes up to which the band holds, lowest ratio, highest ratio). Texts under the first bound are not judged.
#: The highest ratios lie between dense prose and base64. Chinese, even with characters drawn at random by frequency,
#: measures at most 0.80 at 641 bytes, 0.71 at 2,100 and 0.66 from 10,000; base64 at least 0.81 at 768, 0.77 at 2,048 and
#: 0.75 at any length. Up to 640 bytes they overlap, and both pass.
BANDS = [
    (128, 0.0, float("inf")),
    (256, 0.40, 1.05),
    (512, 0.40, 1.00),
    (640, 0.40, 0.87),
    (768, 0.40, 0.805),
    (1_024, 0.40, 0.785),
    (2_048, 0.36, 0.765),
    (4_096, 0.36, 0.735),
    (16_384, 0.32, 0.72),
    (65_536, 0.27, 0.70),
    (float("inf"), 0.22, 0.70),
]
CHUNK_BYTES = 4_096
#: Share of a document's bytes whose chunks may lie outside their band.
BAD_CHUNKS = 0.3
#: zstandard level of every measured ratio; the bands belong to it.
LEVEL = 3
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

RESULT = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField(c, T.DoubleType()) for c in ("whole_ratio", "bad_chunks")]
    + [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
)
FIELDS = RESULT.names


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``window`` (a power of two) words that occurs twice or more, each word once."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.uint64, count=len(words))
    width = 1
    while width < window:  # number the pairs of half-windows; equal numbers mean equal words
        _, ids = np.unique((ids[:-width] << np.uint64(32)) | ids[width:], return_inverse=True)
        ids = ids.astype(np.uint64)
        width *= 2
        if ids.size and int(ids.max()) + 1 == ids.size:
            return 0
    twice = np.bincount(ids.astype(np.int64))[ids.astype(np.int64)] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[: twice.size] += twice
    edges[window : window + twice.size] -= twice
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def in_band(ratio: float, size: int) -> bool:
    low, high = next((low, high) for upto, low, high in BANDS if size <= upto)
    return low <= ratio <= high


def judge(text: str | None, compress) -> tuple:
    """Counts, ratios and verdict of one text; ``compress`` maps bytes to compressed bytes."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n, repeats = len(words), repeated_words(words)
    base_failed = n < 20 or 100 * repeats > 30 * n
    whole = len(compress(raw)) / len(raw) if raw else 0.0
    bad = 0.0
    if len(raw) > CHUNK_BYTES:
        chunks = [raw[i : i + CHUNK_BYTES] for i in range(0, len(raw), CHUNK_BYTES)]
        bad = sum(len(c) for c in chunks if not in_band(len(compress(c)) / len(c), len(c))) / len(raw)
    return (
        n,
        len(text) - sum(text.count(c) for c in SPACES),
        sum(text.count(c) for c in SYMBOLS),
        repeated_lines(text),
        repeats,
        whole,
        bad,
        base_failed,
        not base_failed and in_band(whole, len(raw)) and bad <= BAD_CHUNKS,
    )


@F.pandas_udf(RESULT)
def judged(texts: pd.Series) -> pd.DataFrame:
    """Counts, ratios and verdict of each text."""
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    return pd.DataFrame([judge(x, compress) for x in texts], columns=FIELDS)


def compression_bands(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the counts, ratios and verdict of each document's text.

    Runs in one pass without a shuffle. A null text counts as empty and fails;
    repeated rows are judged each by itself; an empty table gives an empty one.
    Input columns named like a result column are left out.
    """
    others = [docs[c] for c in docs.columns if c != text and c.lower() not in FIELDS]
    return docs.select(*others, judged(docs[text]).alias("_judged")).select(*others, "_judged.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns unchanged."""
    return docs.where(judged(docs["text"])["kept"])


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    return compression_bands(load(spark, tables_dir, "documents").select("doc_id", "text"))
