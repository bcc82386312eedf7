"""Vector columns as numpy matrices, and what the vector searches share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.storage import written


def usable(column: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, finite), F.lit(False))


def prepared(vectors: DataFrame, queries: DataFrame, nonzero: bool = False) -> tuple[DataFrame, DataFrame]:
    """vec_id and embedding (array of doubles) of the vectors and of the queries that take part, one row for each vec_id.

    Those are the usable ones, with ``nonzero`` without zero vectors, of the length that most of ``vectors`` have; of
    equally frequent lengths, the greatest counts.  Rows without vec_id are left out.
    """
    taking_part = F.col("vec_id").isNotNull() & usable("embedding")
    if nonzero:
        taking_part &= F.exists("embedding", lambda x: x != 0)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = (x.select(*columns).where(taking_part) for x in (vectors, queries))
    lengths = vectors.select("vec_id", F.size("embedding").alias("length")).distinct().groupBy("length").count()
    length = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0] or 0
    return one_each(vectors.where(F.size("embedding") == length)), one_each(queries.where(F.size("embedding") == length))


def one_each(vectors: DataFrame) -> DataFrame:
    """One row for each vec_id, written once; of different vectors with one vec_id, the smallest in order of components."""
    return written(vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length, one a row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def fixed_sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """vec_id and embedding of at most ``rows`` vectors, the same ones on every run."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toArrow()
    return found["vec_id"].to_numpy(), matrix(found["embedding"])


def best_of_each(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller vec_id: (query_id, rank, vec_id, score)."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]
