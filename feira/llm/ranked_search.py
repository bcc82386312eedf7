"""Ranked lexical search: the documents that fit each of a set of queries best, by integer scores.

A document is a sparse impact vector: for each query term that it holds, the term's rarity times its damped frequency.
A document's score for a query is the sum of its impacts over the query's terms.  Within each task, documents are ordered
by the length of their vectors and searched in buckets, longest first:

1. By Cauchy and Schwarz, no score exceeds the vector's length times the root of the number of query terms.  A bucket
   whose longest vector cannot reach the k-th best score found so far is skipped.
2. Inside a bucket, the greatest impact of each term bounds what it can add.  A document needs at least one of the
   terms without which the rest would fall short, and enough of them.
3. The survivors are scored exactly, in integers.

The k-th scores of a sample of documents are known to all tasks from the start.  Nothing is left out that could be among
the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.storage import written
from feira.llm.vectors import top
from feira.llm.words import Words, chunks, find_words, take_ranges, texts

QUERIES = 2000  # searched together; their terms are at hand in every task
SAMPLE = 20_000  # documents that give the first bounds

# Terms are runs of ASCII digits and letters and of all characters beyond ASCII.
_FOLD = np.full(256, 0x20, np.uint8)
for _first, _last in (("0", "9"), ("a", "z"), ("\x80", "\xff")):
    _FOLD[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def batch_terms(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, terms) for chunks of a string column."""
    data, offsets = texts(column)
    for start, stop in chunks(offsets):
        at = offsets[start : stop + 1]
        yield start, stop, find_words(_FOLD[data[at[0] : at[-1]]], at - at[0])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, found in batch_terms(batch["text"]):
            rows = np.repeat(np.arange(start, stop), found.counts)
            yield pa.RecordBatch.from_arrays([batch["query_id"].take(pa.array(rows)), pa.array(found.hashes().view(np.int64))], ["query_id", "term"])


def _occurrences(vocabulary: np.ndarray):
    """Number of terms of each document, and which of the ``vocabulary`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, found in batch_terms(batch["text"]):
                hashes = found.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                rows = np.repeat(np.arange(stop - start), found.counts)[known]
                cells, counts = np.unique(rows * len(vocabulary) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(stop - start + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, stop - start),
                        pa.array(found.counts.astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array((cells % len(vocabulary)).astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                    ],
                    ["doc_id", "n_terms", "terms", "counts"],
                )

    return run


def _holders(size: int):
    """How many documents of a partition hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "holders"])

    return run


class _Scores:
    """Weights of the terms and the damping of their frequencies in a collection of documents."""

    def __init__(self, documents: int, terms: int, holders: np.ndarray):
        self.documents, self.terms = documents, terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    def impacts(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bounds of each document's terms, the terms and their impacts."""
        bounds = batch["terms"].offsets.to_numpy()
        term, count = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        damping = 50 + 50 * batch["n_terms"].to_numpy() * self.documents // self.terms
        return bounds - bounds[0], term, self.weights[term] * (10**9 * count // (1000 * count + 20 * np.repeat(damping, np.diff(bounds))))


def _lengths(scores: _Scores):
    """Add the length of each document's impact vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, _, impacts = scores.impacts(batch)
            squares = np.concatenate([[0.0], np.cumsum(impacts.astype(float) ** 2)])
            # Differences of running sums are off by less than this share of the last sum.
            length = np.sqrt(np.diff(squares[bounds]) + 1e-9 * squares[-1])
            yield batch.append_column("length", pa.array(length))

    return run


class _Bucket:
    """Some documents, with their impacts by document and by term."""

    def __init__(self, batch: pa.RecordBatch, scores: _Scores):
        self.ids = batch["doc_id"].to_numpy()
        self.length = float(batch["length"][0].as_py())
        self.bounds, self.term, self.impacts = scores.impacts(batch)
        order = np.argsort(self.term, kind="stable")
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))[order]
        self.by_term = self.impacts[order]
        self.starts = np.searchsorted(self.term[order], np.arange(len(scores.weights) + 1))
        self.greatest = np.zeros(len(scores.weights), np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.greatest[held] = np.maximum.reduceat(self.by_term, self.starts[held])

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of documents that reach ``least``, at least 1, among them all that do."""
        terms = terms[np.argsort(self.greatest[terms])]
        most = np.cumsum(self.greatest[terms])
        short = int(np.searchsorted(most, least))  # these terms alone fall short
        needed = terms[short:]
        if not len(needed):
            return needed, needed
        lists = take_ranges(self.starts[needed], self.starts[needed + 1] - self.starts[needed])
        part = np.bincount(self.row[lists], weights=self.by_term[lists], minlength=len(self.ids))
        rest = int(most[short - 1]) if short else 0
        rows = np.flatnonzero((part > 0) & (part + rest >= least))
        wanted = np.zeros(len(self.greatest) + 1, bool)
        wanted[terms] = True
        counts = np.diff(self.bounds)[rows]
        cells = take_ranges(self.bounds[rows], counts)
        exact = np.where(wanted[self.term[cells]], self.impacts[cells], 0)
        return rows, np.add.reduceat(exact, np.cumsum(counts) - counts) if len(rows) else rows


def _search(queries: list[np.ndarray], scores: _Scores, least: np.ndarray, k: int):
    """The ``k`` best documents of a partition for each query; documents come longest vector first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        bound = least.copy()
        for batch in batches:
            if not len(batch):
                continue
            bucket = _Bucket(batch, scores)
            for q, terms in enumerate(queries):
                if math.sqrt(len(terms)) * bucket.length < bound[q]:
                    continue
                rows, found = bucket.search(terms, int(bound[q]))
                if len(rows):
                    ids, found = np.append(best[q][0], bucket.ids[rows]), np.append(best[q][1], found)
                    kept = top(found, ids, k)
                    best[q] = ids[kept], found[kept]
                    if len(kept) == k:
                        bound[q] = max(bound[q], found[kept[-1]])
        number = np.repeat(np.arange(len(queries), dtype=np.int32), [len(ids) for ids, _ in best])
        ids, found = (np.concatenate([x[i] for x in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(found)], ["query", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame | None:
    spark = docs.sparkSession
    asked = queries.mapInArrow(_query_terms, "query_id long, term long").distinct().toArrow()
    if not len(asked):
        return None
    vocabulary, at = np.unique(asked["term"].to_numpy().view(np.uint64), return_inverse=True)
    query_ids, query = np.unique(asked["query_id"].to_numpy(), return_inverse=True)
    terms = np.split(at[np.argsort(query, kind="stable")], np.cumsum(np.bincount(query))[:-1])

    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    held = written(docs.mapInArrow(_occurrences(vocabulary), schema), "occurrences").where("n_terms > 0")
    documents, n_terms = held.agg(F.count("*"), F.sum("n_terms")).first()
    if not documents:
        return None
    counts = held.mapInArrow(_holders(len(vocabulary)), "term int, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    holders = np.zeros(len(vocabulary), np.int64)
    holders[counts["term"].to_numpy()] = counts["holders"].to_numpy()
    scores = _Scores(documents, n_terms, holders)

    def best(rows: DataFrame, least: np.ndarray) -> DataFrame:
        longest_first = rows.where("size(terms) > 0").mapInArrow(_lengths(scores), f"{schema}, length double").sortWithinPartitions(F.desc("length"))
        found = longest_first.mapInArrow(_search(terms, scores, least, k), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    least = np.ones(len(query_ids), np.int64)
    sample = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < int(2**40 * min(1, SAMPLE / documents))
    first = best(held.where(sample), least).where(F.col("rank") == k).toArrow()
    least[first["query"].to_numpy()] = first["score"].to_numpy()
    names = spark.createDataFrame(list(enumerate(query_ids.tolist())), "query int, query_id long")
    return best(held, least).join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each query, ties to the smaller doc_id: (query_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``queries`` query_id and text; ids are integers, other columns are ignored.  Terms are
    matched whole, A to Z in either case.  Documents that hold no term of a query never appear for it, so queries
    without terms, empty or null, have no rows.  Rows that repeat a doc_id are documents of their own; the texts of
    rows that repeat a query_id are one query.  Rows without id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    queries = queries.select(F.col("query_id").cast("long").alias("query_id"), F.col("text").cast("string").alias("text")).where("query_id is not null")
    blocks = -(-queries.select("query_id").distinct().count() // QUERIES)
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    found = [rows for b in range(blocks) if (rows := _search_block(docs, queries.where(block == b), k)) is not None]
    result = docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    for rows in found:
        result = result.union(rows)
    return result
