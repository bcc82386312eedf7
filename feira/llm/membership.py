"""A filter of fixed size for "may this key be in that table?".

It lets a scan drop most rows that a join would drop later, before they are shuffled.  It never drops a
key that is in the table.  With far more keys than bits it lets everything pass, so results never depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.words import mix

BITS = 26  # 64 million bits, 8 MB


def _bits(column: pa.Array) -> np.ndarray:
    return mix(column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) >> np.uint64(64 - BITS)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = np.unique(_bits(batch.column(0)))
        cell = at >> np.uint64(6)
        first = np.flatnonzero(np.diff(cell, prepend=np.uint64(2**63)))
        if len(at):
            held = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first)
            yield pa.RecordBatch.from_arrays([pa.array(cell[first].astype(np.int32)), pa.array(held.view(np.int64))], ["cell", "held"])


class Membership:
    """The non-null values of an integer column, as a bitmap of ``2**BITS`` bits."""

    def __init__(self, df: DataFrame, column: str):
        spark = df.sparkSession
        keys = df.select(F.col(column).cast("long")).dropna()
        cells = keys.mapInArrow(_cells, "cell int, held long").groupBy("cell").agg(F.bit_or("held").alias("held")).toPandas()
        bitmap = np.zeros(1 << (BITS - 6), np.int64)
        bitmap[cells["cell"]] = cells["held"]
        self.bitmap = spark.sparkContext.broadcast(bitmap)

    def filter(self, df: DataFrame, column: str) -> DataFrame:
        """Rows of ``df`` whose ``column`` (long, not null) may be in the table."""
        bitmap = self.bitmap

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = bitmap.value.view(np.uint64)
            for batch in batches:
                at = _bits(batch[column])
                keep = (held[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)
                yield batch.filter(pa.array(keep.astype(bool)))

        return df.mapInArrow(run, df.schema)
