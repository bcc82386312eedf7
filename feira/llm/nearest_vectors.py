"""Approximate nearest neighbours by cosine: inverted lists scanned with adaptive numbers of dimensions.

Vectors are scaled to length one and rotated at random, so that the first few coordinates already tell the distance
well.  Each belongs to the list of its nearest centroid; a query looks through the lists of its nearest centroids,
or through all lists where those hold too few vectors.  There, coordinates are read in column blocks.  After each block, a hypothesis test on the partial distance abandons the
candidates that would hardly get under the k-th distance so far.  Survivors are scored exactly on the original vectors.

Centroids, and how many lists a query probes, are fitted on a bounded sample; every vector is indexed.  Lists are cut into blocks of vectors and blocks of
queries, so a list of any length spreads over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.storage import written
from feira.llm.vectors import best_of_each, fixed_sample, matrix, prepared, top

SAMPLE = 20_000
MOST_LISTS = 1024
# Share of the true neighbours that the probed lists should hold, and the sample's queries that tell how many to probe.
WANTED = 0.97
TRIALS = 256
BLOCK = 2048
COLUMNS = 16
# How many standard deviations of doubt the test on partial distances leaves a candidate.
DOUBT = 2.1


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centroids(unit: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``lists`` groups of unit vectors by k-means, the same on every run."""
    random = np.random.default_rng(11)
    distinct = np.unique(unit.round(6), axis=0)
    centroids = distinct[random.permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = np.argmax(unit @ centroids.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(unit[order], first)
        centroids[used] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def lists_to_probe(unit: np.ndarray, centroids: np.ndarray, k: int, wanted: float = WANTED) -> int:
    """How many nearest lists hold the share ``wanted`` of the ``k`` nearest neighbours within the sample."""
    trials = unit[:TRIALS]
    near = np.argsort(-(trials @ unit.T), axis=1, kind="stable")[:, 1 : k + 1]
    place = np.argsort(np.argsort(-(trials @ centroids.T), axis=1, kind="stable"), axis=1)
    own = np.argmax(unit @ centroids.T, axis=1)
    return int(np.quantile(np.take_along_axis(place, own[near], axis=1), wanted, method="higher")) + 1 if near.size else 1


def scan(query: np.ndarray, rotated: np.ndarray, k: int) -> np.ndarray:
    """Candidates that may be among the ``k`` nearest to ``query``, most abandoned after a few coordinates."""
    size = len(query)
    limit, found, distances = np.inf, [], np.zeros(0)
    for start in range(0, len(rotated), 256):
        alive = np.arange(start, min(start + 256, len(rotated)))
        partial = np.zeros(len(alive))
        for column in range(0, size, COLUMNS):
            part = rotated[alive, column : column + COLUMNS] - query[column : column + COLUMNS]
            partial = partial + np.einsum("ij,ij->i", part, part)
            seen = min(column + COLUMNS, size)
            slack = (1 + DOUBT / np.sqrt(seen)) ** 2 * seen / size if seen < size else 1 + 1e-5
            keep = partial <= slack * limit + 1e-9
            alive, partial = alive[keep], partial[keep]
        found.append(alive)
        distances = np.append(distances, partial)
        if len(distances) >= k:
            limit = np.partition(distances, k - 1)[k - 1]
    found = np.concatenate(found) if found else np.zeros(0, int)
    return found[distances <= limit * (1 + 1e-5) + 1e-9]


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(candidates):
            ids, vectors, rotated = candidates["vec_id"].to_numpy(), matrix(candidates["embedding"]), matrix(candidates["rotated"])
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            rows = zip(queries["vec_id"].to_numpy(), matrix(queries["embedding"]), matrix(queries["rotated"]), strict=True)
            for query_id, vector, turned in rows:
                near = scan(turned, rotated, k + 1)
                near = near[ids[near] != query_id]
                scores = (vectors[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
                best = top(scores, ids[near], k)
                out.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        query, found, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, wanted: float = WANTED) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding; the score is the cosine in double precision.  A query's own vec_id is no
    candidate, ties go to the smaller vec_id.  Null and zero vectors, and those with null or non-finite components or
    another length than most of ``vectors``, take no part.  Repeated rows count once.  ``wanted`` is the share of the
    true neighbours that the probed lists should hold.
    """
    vectors, queries = prepared(vectors, queries, nonzero=True)
    _, sample = fixed_sample(vectors, SAMPLE)
    total = vectors.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = int(np.clip(np.sqrt(total) / 2, 1, MOST_LISTS))
    rotation = np.linalg.qr(np.random.default_rng(5).standard_normal((sample.shape[1], sample.shape[1])))[0]
    turned = _unit(sample) @ rotation
    centroids = fit_centroids(turned, lists)
    probes = lists_to_probe(turned, centroids, k, wanted)
    shared = vectors.sparkSession.sparkContext.broadcast((rotation, centroids))

    def index(amount: int, sizes: np.ndarray | None = None):
        """Put vectors into their ``amount`` nearest lists; with ``sizes``, into all where those hold fewer than ``k`` others."""

        def run(batches):
            rotation, centroids = shared.value
            for batch in batches:
                rotated = _unit(matrix(batch["embedding"])) @ rotation
                near = np.argsort(-(rotated @ centroids.T), axis=1, kind="stable").astype(np.int32)
                amounts = np.full(len(near), min(amount, near.shape[1]))
                if sizes is not None:
                    amounts[sizes[near[:, :amount]].sum(axis=1) <= k] = near.shape[1]
                chosen = near[np.arange(near.shape[1]) < amounts[:, None]]
                flat = pa.array(rotated.reshape(-1))
                width = rotated.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"],
                        batch["embedding"],
                        pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * width), flat),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(amounts)).astype(np.int32)), pa.array(chosen)),
                    ],
                    ["vec_id", "embedding", "rotated", "lists"],
                )

        return run

    schema = "vec_id long, embedding array<double>, rotated array<double>, lists array<int>"
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")
    indexed = written(vectors.mapInArrow(index(1), schema).withColumn("list", F.explode("lists")).drop("lists"), "vector-index")
    held = np.zeros(len(centroids), np.int64)
    for row in indexed.groupBy("list").agg(F.count("*").alias("size")).collect():
        held[row["list"]] = row["size"]
    probing = written(queries.mapInArrow(index(probes, held), schema).withColumn("list", F.explode("lists")).drop("lists"), "vector-queries")
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = written(blocks(indexed, "blocks").join(blocks(probing, "query_blocks"), "list"), "list-blocks")
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    candidates = indexed.join(sizes, "list").withColumn("block", block("blocks")).withColumn("query_block", each("query_blocks"))
    asking = probing.join(sizes, "list").withColumn("query_block", block("query_blocks")).withColumn("block", each("blocks"))
    keys = ["list", "block", "query_block"]
    columns = [*keys, "vec_id", "embedding", "rotated"]
    found = asking.select(*columns).groupBy(*keys).cogroup(candidates.select(*columns).groupBy(*keys)).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    return best_of_each(found, k)
