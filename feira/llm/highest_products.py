"""Exact search for the highest integer inner products, with a KD-tree for each shard of the vectors.

A tree halves its vectors at the median of the widest coordinate and keeps the tight bounding box of every node.  The
highest product that a box allows bounds its vectors from above.  Queries descend level by level, leave out the boxes
that cannot reach their k-th score, and look through the remaining leaves best first.  Every shard starts with a k-th
score that a sample of the vectors has already reached, so all of them prune from the beginning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.storage import written
from feira.llm.vectors import best_of_each, fixed_sample, matrix, prepared, top

SHARD = 4096
QUERY_BLOCK = 1024
LEAF = 128
SAMPLE = 4096


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of ``a`` and ``b``; through floating point where it is exact."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Tree:
    """A KD-tree over integer vectors: ``levels`` of boxes, and the rows of each leaf."""

    def __init__(self, vectors: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        groups = [np.arange(len(vectors))]
        while True:
            low = np.array([vectors[g].min(axis=0) for g in groups])
            high = np.array([vectors[g].max(axis=0) for g in groups])
            self.levels.append((low, high))
            if max(map(len, groups)) <= LEAF:
                break
            halves = []
            for group, widest in zip(groups, np.argmax(high - low, axis=1), strict=True):
                order = group[np.argsort(vectors[group, widest], kind="stable")]
                halves += [order[: len(order) // 2], order[len(order) // 2 :]]
            groups = halves
        self.leaves = groups

    def bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Highest product each leaf allows for each query; minus infinity where a box on the way is below ``least``."""
        positive, negative = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
        open_ = np.ones((len(queries), 1), bool)
        for low, high in self.levels:
            open_ = np.repeat(open_, len(low) // open_.shape[1], axis=1)
            bound = positive @ high.T.astype(np.float64) + negative @ low.T.astype(np.float64)
            # Far more than the rounding of such a sum.
            open_ &= bound + 1e-9 * np.abs(bound) + 1 >= least[:, None]
        return np.where(open_, bound, -np.inf)


def search(tree: Tree, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int):
    """The ``k`` best candidates of each query that reach ``least``: lists of (query_id, vec_id, score) arrays."""
    bounds = tree.bounds(queries, least)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_ids = [np.zeros(0, np.int64)] * len(queries)
    best = [np.zeros(0, np.int64)] * len(queries)
    active = np.arange(len(queries))
    for step in range(len(tree.leaves)):
        leaf = order[active, step]
        bound = bounds[active, leaf]
        going = bound + 1e-9 * np.abs(np.where(np.isfinite(bound), bound, 0)) + 1 >= least[active]
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for one in np.unique(leaf):
            asking, rows = active[leaf == one], tree.leaves[one]
            scores = _products(queries[asking], vectors[rows])
            for q, score in zip(asking, scores, strict=True):
                some = (score >= least[q]) & (ids[rows] != query_ids[q])
                if some.any():
                    all_ids, all_scores = np.append(best_ids[q], ids[rows][some]), np.append(best[q], score[some])
                    chosen = top(all_scores, all_ids, k)
                    best_ids[q], best[q] = all_ids[chosen], all_scores[chosen]
                    if len(chosen) == k:
                        least[q] = max(least[q], int(best[q][-1]))
    return [(np.full(len(i), q), i, s) for q, i, s in zip(query_ids, best_ids, best, strict=True)]


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(candidates):
            _, first = np.unique(candidates["vec_id"].to_numpy(), return_index=True)
            candidates = candidates.take(pa.array(first))
            vectors = matrix(candidates["vector"])
            out = search(Tree(vectors), vectors, candidates["vec_id"].to_numpy(), matrix(queries["vector"]), queries["vec_id"].to_numpy(), queries["least"].to_numpy().copy(), k)
        query, found, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.int64())})

    return run


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query with ``vectors``: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding; each component x counts as floor(scale * x), and products are exact integers
    (as long as they fit into 64 bits).  A query's own vec_id is no candidate, ties go to the smaller vec_id.  Null
    vectors and those with null or non-finite components or another length than most of ``vectors`` take no part.
    Repeated rows count once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("vector")
    vectors, queries = prepared(vectors, queries)
    sample_ids, sample = fixed_sample(vectors, SAMPLE)
    spark = vectors.sparkSession
    if not len(sample_ids):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shared = spark.sparkContext.broadcast((sample_ids, np.floor(sample * scale).astype(np.int64)))

    def reached(batches):
        """The k-th score that the sample reaches for each query; if it is smaller than that, anything counts."""
        ids, some = shared.value
        for batch in batches:
            for start in range(0, len(batch), QUERY_BLOCK):
                rows = batch.slice(start, QUERY_BLOCK)
                scores = _products(matrix(rows["vector"]), some)
                scores[rows["vec_id"].to_numpy()[:, None] == ids] = np.iinfo(np.int64).min
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(rows), np.iinfo(np.int64).min)
                yield rows.append_column("least", pa.array(least))

    amount = lambda df, size: max(1, math.ceil(df.count() / size))
    shards, query_blocks = amount(vectors, SHARD), amount(queries, QUERY_BLOCK)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = written(queries.select("vec_id", whole).mapInArrow(reached, "vec_id long, vector array<long>, least long"), "product-queries")
    asking = asking.withColumn("query_block", part(query_blocks)).withColumn("shard", each(shards))
    candidates = vectors.select("vec_id", whole).withColumn("shard", part(shards)).withColumn("query_block", each(query_blocks))
    keys = ["shard", "query_block"]
    found = asking.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    return best_of_each(found, k)
