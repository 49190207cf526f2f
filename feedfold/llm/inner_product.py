"""Exact top-k search by inner product over vectors sorted by length.

Queries are handled in blocks.  Each block meets the candidates longest first, so high scores come
early and give each query a bar.  By Cauchy-Schwarz a score is at most the product of the lengths:
once that is under every bar, the rest is skipped.  Before that, the first few components after a
rotation that gathers the variance there (an SVD) give a partial sum, and the lengths of what is
left bound the rest; only pairs that can still reach the bar are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 2048
SLICE_ROWS = 16_384  # candidates that one task meets for one block of queries, about
SAMPLE_ROWS = 5_000  # vectors that the rotation is fitted on; it changes the speed, not the result
LEADING = 16
STEP = 1024  # candidates scored at once
EXACT = 2.0 ** 53


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, each component x turned into floor(scale * x).

    Vectors that are null or hold null or non-finite components take no part.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (vectors.where(F.col("embedding").isNotNull()).where(fine)
            .select("vec_id", whole.alias("vector"))
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(column), size))
    lengths = np.diff(column.offsets.to_numpy())
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; whole numbers beyond a double's range are multiplied as integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return a @ b.T
    return np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T


class Search:
    """The best candidates so far of one block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.turned = queries @ rotation[:, :LEADING]
        self.norms = np.linalg.norm(queries, axis=1)
        self.rest = np.sqrt(np.maximum(self.norms ** 2 - np.square(self.turned).sum(1), 0))
        self.rotation = rotation
        self.bar = np.full(len(ids), -np.inf)
        self.best = pd.DataFrame({"query": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": []})

    def meet(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        """Take in candidates, none longer than those met before."""
        slack = 1e-9 * self.norms * norms.max() + 1e-6  # for rounding in the bounds
        live = np.flatnonzero(self.norms * norms.max() + slack >= self.bar)
        if len(live) == 0:
            return
        turned = vectors @ self.rotation[:, :LEADING]
        rest = np.sqrt(np.maximum(norms ** 2 - np.square(turned).sum(1), 0))
        most = self.turned[live] @ turned.T + np.outer(self.rest[live], rest) + slack[live, None]
        possible = most >= self.bar[live, None]
        live, possible = live[possible.any(1)], possible[possible.any(1)]
        columns = np.flatnonzero(possible.any(0))
        if len(live) == 0:
            return
        scores = _products(self.queries[live], vectors[columns])
        reach = possible[:, columns] & (scores >= self.bar[live, None]) & (self.ids[live, None] != ids[columns])
        if len(columns) > self.k and scores.dtype != object:
            shown = np.where(reach, scores, -np.inf)
            reach &= scores >= np.partition(shown, -self.k, axis=1)[:, -self.k, None]
        row, column = np.nonzero(reach)
        found = pd.DataFrame({"query": live[row], "vec_id": ids[columns][column], "score": scores[row, column]})
        both = pd.concat([self.best, found]) if len(self.best) else found
        both = both.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        self.best = both[both.groupby("query").cumcount() < self.k]
        full = self.best.groupby("query")["score"].agg(["size", "min"])
        full = full[full["size"] == self.k]
        self.bar[full.index] = full["min"].to_numpy(float)

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[self.best["query"].to_numpy(int)]), pa.array(self.best["vec_id"].to_numpy(np.int64)),
             pa.array([int(x) for x in self.best["score"]], pa.int64())], ["query_id", "vec_id", "score"])


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best candidates of each query among ``vectors``, its own id left out.

    Both hold ``vec_id``, ``vector`` (whole numbers) and ``norm``.  Ties go to the smaller id.
    Shorter vectors count as filled up with zeros.  Scores must fit into 64 bits.  A repeated row
    counts once, as a query and as a candidate.
    """
    facts = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    count, size = facts[0], max(facts[1] or 0, 1)
    blocks = 1 + queries.count() // BLOCK_QUERIES
    slices = 1 + count // SLICE_ROWS
    sample = (vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 + count // SAMPLE_ROWS)) == 0)
              .select("vector").toArrow()["vector"].combine_chunks())
    rotation = np.linalg.svd(_matrix(sample, size), full_matrices=True)[2].T if len(sample) else np.eye(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, search, last = None, [], None, None
        for batch in batches:
            places = np.column_stack([batch[c].to_numpy() for c in ("block", "slice", "kind")])
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1), len(places)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                part, place = batch.slice(a, b - a), tuple(places[a])
                if place[:2] != at:
                    if search:
                        yield search.result()
                    at, waiting, search = place[:2], [], None
                ids = part["vec_id"].to_numpy()
                fresh = np.append((place, ids[0]) != last, ids[1:] != ids[:-1])  # a repeated row follows the first
                last = place, ids[-1]
                part, ids = part.filter(pa.array(fresh)), ids[fresh]
                rows = _matrix(part["vector"], size)
                if place[2] == 0:
                    waiting.append((ids, rows))
                elif waiting:
                    if not search:
                        search = Search(*map(np.concatenate, zip(*waiting, strict=True)), rotation, k)
                    norms = part["norm"].to_numpy()
                    for i in range(0, len(ids), STEP):
                        search.meet(ids[i:i + STEP], rows[i:i + STEP], norms[i:i + STEP])
        if search:
            yield search.result()

    asked = queries.select(_one_of(blocks).alias("block"), _each_of(slices).alias("slice"), F.lit(0).alias("kind"), "*")
    met = vectors.select(_each_of(blocks).alias("block"), _one_of(slices).alias("slice"), F.lit(1).alias("kind"), "*")
    best = (asked.unionByName(met).repartition(blocks * slices, "block", "slice")
            .sortWithinPartitions("block", "slice", "kind", F.desc("norm"), "vec_id")
            .mapInArrow(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # k rows of each slice
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).checkpoint()
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
