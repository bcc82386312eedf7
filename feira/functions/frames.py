"""Assembling small summary tables without joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metrics_by_table(parts: Sequence[tuple[str, str | Sequence[str], DataFrame]], metrics: Sequence[str]) -> DataFrame:
    """One row per table with one column per metric.

    ``parts`` holds (table_name, metric, one-row one-column aggregate) triples.
    An aggregate with several columns comes with as many metrics, so that
    counts taken in one pass need no plan of their own each.
    The aggregates are stacked and regrouped by table, so the summary is a
    union and a tiny aggregation rather than a join of single-row frames.
    """
    stacked = None
    for table, metric, df in parts:
        names = [metric] if isinstance(metric, str) else metric
        cells = [x for name, column in zip(names, df.columns) for x in (F.lit(name), F.col(column).cast("long"))]
        row = df.select(
            F.lit(table).alias("table_name"),
            F.stack(F.lit(len(names)), *cells).alias("metric", "value"),
        )
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.groupBy("table_name").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics]
    )
