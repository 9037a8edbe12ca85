"""Grouping spelling variants: words that differ by one letter, and the common form of each.

Two words one edit apart share their first or their second half exactly. Words
are dealt to parts by the hash of their halves, so that such pairs always meet
in one of them, and each part is searched with an FM-index over its words and
one over the same words reversed. A search matches one half exactly and then
extends across the other, allowing one error. It tracks a range of the sorted
suffixes, so it costs steps for letters, not comparisons with words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.llm.store import written

#: Runs of letters in UTF-8: basic Latin, and Latin-1 from capital A with grave (U+00C0) on.
LETTERS = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+")
MIN_LETTERS, MIN_COUNT = 6, 5
#: A word is a variant of a near word that is at least this many times as frequent.
TIMES = 5
#: Words for each part of the search; each word is in up to four parts.
PART_WORDS = 25_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the whole ``text`` of all rows, A to Z read as lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(LETTERS.findall((text.as_py() or b"").lower()))  # bytes change from A to Z only
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixIndex:
    """An FM-index over words, each followed by a delimiter; patterns grow from their last letter to their first."""

    def __init__(self, words: list[str]):
        self.ends = np.cumsum([len(w) + 1 for w in words]) - 1  # where each word's delimiter stands
        self.codes = np.frombuffer("".join(f"{w}\0" for w in words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        self.size = self.codes.size
        rank = self.codes + len(words)
        rank[self.ends] = np.arange(len(words))
        width = 1
        while True:  # sort suffixes by their first 1, 2, 4, ... letters
            rank = np.unique(rank, return_inverse=True)[1]
            if rank.max() == self.size - 1:
                break
            after = np.concatenate([rank[width:], np.zeros(min(width, self.size), dtype=np.int64)])[: self.size]
            rank, width = rank * self.size + after, width * 2
        self.suffixes = np.empty_like(rank)
        self.suffixes[rank] = np.arange(self.size)
        self.before = self.codes[self.suffixes - 1]  # the letter before each suffix
        self.letters = np.unique(self.codes[self.codes > 0])
        self.by_letter = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.starts = np.flatnonzero(self.before == 0)  # suffixes that are whole words

    def extend(self, low: np.ndarray, high: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with ``letters`` followed by what the ranges low to high begin with."""
        first = letters * (self.size + 1)
        return np.searchsorted(self.by_letter, first + low), np.searchsorted(self.by_letter, first + high)

    def preceding(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, letter): letters that may precede the suffixes of each range; for wide ranges simply all letters."""
        wide = high - low > self.letters.size
        narrow = np.flatnonzero(~wide)
        counts = (high - low)[narrow]
        at = np.repeat(narrow, counts)
        rows = np.arange(at.size) - np.repeat(np.cumsum(counts) - counts, counts) + low[at]
        pairs = np.unique(at * (1 << 32) + self.before[rows])
        pairs = pairs[pairs % (1 << 32) > 0]
        wide = np.flatnonzero(wide)
        place = np.concatenate([pairs >> 32, np.repeat(wide, self.letters.size)])
        return place, np.concatenate([pairs % (1 << 32), np.tile(self.letters, wide.size)])

    def near(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(asked, found): numbers of words one edit apart, for ``asked`` words whose last ``exact`` letters must match."""
        lengths = np.diff(self.ends, prepend=-1) - 1
        # searches without an error so far: word, letters used, range; then those with one
        plain = np.stack([asked, np.zeros_like(asked), np.zeros_like(asked), np.full_like(asked, self.ends.size)])
        erring, exact_of, found = plain[:, :0], np.zeros(self.ends.size, dtype=np.int64), []
        exact_of[asked] = exact

        def use_letter(searches: np.ndarray) -> np.ndarray:
            word, used, low, high = searches[:, searches[1] < lengths[searches[0]]]
            low, high = self.extend(low, high, self.codes[self.ends[word] - 1 - used])
            return np.stack([word, used + 1, low, high])[:, low < high]

        while plain.size or erring.size:
            word, used, low, high = plain[:, plain[1] >= exact_of[plain[0]]]
            place, letter = self.preceding(low, high)
            new_low, new_high = self.extend(low[place], high[place], letter)
            more = np.stack([word[place], used[place], new_low, new_high])  # the other word has one letter more
            left = used[place] < lengths[word[place]]
            own = self.codes[self.ends[word[place]] - 1 - np.where(left, used[place], 0)]
            other = (more + np.array([[0], [1], [0], [0]]))[:, left & (letter != own)]  # or another letter
            fewer = np.stack([word, used + 1, low, high])[:, used < lengths[word]]  # or one less
            erring = np.concatenate([erring, more[:, new_low < new_high], other[:, other[2] < other[3]], fewer], axis=1)
            done = erring[1] == lengths[erring[0]]
            word, _, low, high = erring[:, done]
            at = np.searchsorted(self.starts, low)
            whole = at < np.searchsorted(self.starts, high)
            found.append(np.stack([word[whole], np.searchsorted(self.ends, self.suffixes[self.starts[at[whole]]])]))
            erring, plain = use_letter(erring[:, ~done]), use_letter(plain)
        word, other = np.concatenate(found, axis=1)
        pairs = np.unique(word * self.ends.size + other)
        return pairs // self.ends.size, pairs % self.ends.size


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) of two letters or more that are one edit apart."""
    parts = max(1, -(-words.count() // PART_WORDS))
    length = F.char_length("word")
    halves = []
    for change in (-1, 0, 1):  # a word one letter longer or shorter may cut its halves elsewhere
        first = F.floor((length + change) / 2).cast("int")
        last = (length + change).cast("int") - first
        asks = [F.lit(change == 0).alias("asks_first"), F.lit(False).alias("asks_last")]
        halves.append(F.struct(F.concat(F.lit("<"), F.left("word", first)).alias("half"), *asks))
        asks = [F.lit(False).alias("asks_first"), F.lit(change == 0).alias("asks_last")]
        halves.append(F.struct(F.concat(F.lit(">"), F.right("word", last)).alias("half"), *asks))
    dealt = words.select("word", "n", F.inline(F.array(*halves))).withColumn("part", F.pmod(F.xxhash64("half"), F.lit(parts)).cast("int"))
    dealt = dealt.groupBy("part", "word", "n").agg(F.max("asks_first").alias("asks_first"), F.max("asks_last").alias("asks_last"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.iloc[np.argsort([w[::-1] for w in part["word"]])]  # like words together, so that searches read near places
        names, counts = part["word"].to_numpy(dtype=object), part["n"].to_numpy()
        lengths = part["word"].str.len().to_numpy()
        found = []
        for column, turned, exact in (("asks_last", False, lengths - lengths // 2), ("asks_first", True, lengths // 2)):
            asked = np.flatnonzero(part[column].to_numpy(dtype=bool))
            index = SuffixIndex([w[::-1] for w in names] if turned else list(names))
            found.append(np.stack(index.near(asked, exact[asked])))
        word, near = np.concatenate(found, axis=1)
        return pd.DataFrame({"word": names[word], "near": names[near], "near_n": counts[near]})

    return dealt.groupBy("part").applyInPandas(search, "word string, near string, near_n long").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each of ``forms`` (word, form) leads when forms are followed to the last."""
    reached = written(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:  # each round doubles the steps taken
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        longer = written(reached.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("moved")), "spelling_roots")
        reached = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each frequent word in the texts of ``docs``.

    Words are runs of Latin letters, at least MIN_LETTERS long, that occur
    MIN_COUNT times or more. ``n_near`` counts the words one inserted, deleted or
    replaced letter away. ``form`` is the most frequent of them (of equals the
    first by code points) if it is TIMES as frequent as the word, else null;
    ``root`` is where following forms ends. Null and empty texts have no words;
    other columns are ignored; an empty table gives an empty one.
    """
    words = written(word_counts(docs).where((F.char_length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)), "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = words.join(near, "word", "left")
    common = -F.col("best.less") >= TIMES * F.col("n")
    judged = written(joined.select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n"),
    ), "spelling_forms")
    roots = follow_forms(judged.where("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
