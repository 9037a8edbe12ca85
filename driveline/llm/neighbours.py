"""Approximate nearest neighbours with a hash-prefix forest.

Each tree gives every vector a long hash string, one bit for each random
hyperplane, and keeps the strings in a sorted array. Vectors that share a
prefix lie side by side, and the longer the prefix, the nearer they tend to be.
A query descends to its longest matching prefix in every tree; then all trees
ascend together, one bit at a time, until the ranges hold enough candidates, or
all vectors.
The candidates are ranked by their exact distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driveline.llm.store import spot, written
from driveline.sources.tables import load

TREES = 64
BITS = 24
#: Vectors of one forest. Rows are dealt to forests at random, so each has its part of every region.
FOREST_ROWS = 16_384
#: Queries that one task answers.
QUERY_ROWS = 2_048
#: At first the trees ascend until their ranges hold this many entries for each vector of the forest. If that finds less
#: than RECALL of the true neighbours of TRIED queries, half as many again, and so on: clustered vectors need far fewer
#: entries than those without any structure.
ENTRIES, RECALL, TRIED = 0.25, 0.95, 64
#: Entries for each neighbour asked for, at least: in a small forest, ENTRIES alone would stop at a few near strings.
LEAST_ENTRIES = 40
SEED = 7


class Forest:
    """Sorted arrays of hash strings over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.trees, self.bits, self.size = trees, bits, len(vectors)
        self.planes = np.random.default_rng(SEED).standard_normal((trees, vectors.shape[1], bits))
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """One integer for each tree and vector; its highest bit is the first of the string."""
        weights = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ planes > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, enough: float, k: int):
        """For each query, the rows in its prefix ranges whose ``ids`` differ from its ``own``.

        The prefix is the longest at which all trees' ranges hold ``enough``
        entries and ``k`` such rows, or else empty, which finds the whole forest.
        Rows that share the whole string, as the query itself and its copies do
        in every tree, come on top of ``enough``.
        """
        hashes = self.hashes(queries)
        low = np.zeros((self.bits + 1, self.trees, len(queries)), dtype=np.int64)
        high = np.full_like(low, self.size)
        for left in range(self.bits):  # bits below the prefix
            for tree in range(self.trees):
                start = (hashes[tree] >> left) << left
                low[self.bits - left, tree] = np.searchsorted(self.sorted[tree], start)
                high[self.bits - left, tree] = np.searchsorted(self.sorted[tree], start + (1 << left))
        entries = (high - low).sum(axis=1)
        held = entries >= enough + np.minimum(entries[self.bits], self.trees * (k + 1))
        depth = np.where(held.any(axis=0), self.bits - held[::-1].argmax(axis=0), 0)
        for i, x in enumerate(depth):
            others, near = ids != own[i], np.empty(0, dtype=np.int64)
            for bits in range(x, -1, -1):
                found = np.zeros(self.size, dtype=bool)
                for tree in range(self.trees):
                    found[self.order[tree, low[bits, tree, i] : high[bits, tree, i]]] = True
                near = np.flatnonzero(found & others)
                if near.size >= k:
                    break
            yield near

    def enough(self, points: np.ndarray, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, entries: float, k: int) -> float:
        """The entries with which at least RECALL of the ``k`` nearest ``points`` are found, measured on the first TRIED queries."""
        true = []
        for query, i in zip(queries[:TRIED], own, strict=False):
            score = np.where(ids == i, np.inf, ((points - query) ** 2).sum(axis=1))
            true.append(np.argsort(score, kind="stable")[: min(k, int(np.isfinite(score).sum()))])
        while entries < self.trees * self.size:
            found = self.candidates(queries[:TRIED], own, ids, entries, k)
            if sum(np.isin(t, f).sum() for t, f in zip(true, found, strict=True)) >= RECALL * sum(map(len, true)):
                break
            entries *= 1.5
        return entries


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, entries: float = ENTRIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each row of ``vectors`` (vec_id, embedding) that ``queries`` selects.

    ``score`` is the Euclidean distance; ties go to the smaller vec_id. A row is
    no neighbour of itself, nor of rows with its vec_id. Vectors without a
    direction take no part; vectors of another length are never compared; rows
    with a null vec_id are left out; extra columns are ignored. Blocks of
    queries meet every forest, so each query is held against all rows.
    """
    dims = F.size("vector").alias("dims")
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = written(rows.select("*", dims), "vectors")
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    forests, blocks = -(-total // FOREST_ROWS) or 1, -(-asking // QUERY_ROWS) or 1
    cell = lambda seed, n: F.floor(spot(F.lit(seed), F.col("vec_id")) * n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("vec_id", "vector", "dims", cell(1, forests).alias("forest")).withColumn("block", every(blocks))
    asked = rows.where("asks").select("vec_id", "vector", "dims", cell(2, blocks).alias("block")).withColumn("forest", every(forests))
    names = ["query_id", "vec_id", "score"]

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({c: [] for c in names})
        points, queries, ids = np.stack(stored["vector"]), np.stack(asked["vector"]), stored["vec_id"].to_numpy()
        forest, own = Forest(points), asked["vec_id"].to_numpy()
        found = forest.candidates(queries, own, ids, forest.enough(points, queries, own, ids, max(entries * len(points), LEAST_ENTRIES * k), k), k)
        out = []
        for query, own, near in zip(queries, asked["vec_id"], found, strict=True):
            score = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            out.append(pd.DataFrame({"query_id": own, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(out)

    key = ["dims", "forest", "block"]
    found = asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return nearest(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
