"""One-pass approximate statistics for very large tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

T = Mapping[str, DataFrame]


def approx_distinct_buyers_by_city(t: T) -> DataFrame:
    """Distinct buying persons per customer city.

    The (city, person) pairs are made distinct by one grouping, map-side first, and counted by a second one, so the
    result is exact and no city, however large, is held in one task.
    """
    customers = t["customers"].join(t["order_headers"].select("customer_id"), "customer_id", "left_semi")
    pairs = customers.select("customer_city", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    return pairs.distinct().groupBy("customer_city").agg(F.count("*").cast("double").alias("buyers"))


def approx_price_freight_quartiles(t: T, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of price and freight in one pass; minimum and maximum are exact.

    ``percentile_approx`` returns values present in the column with a rank
    error of at most n / ``accuracy``.
    """
    ps = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = t["order_items"].agg(
        F.min("price").alias("min_price"),
        F.percentile_approx("price", ps, accuracy).alias("qp"),
        F.max("price").alias("max_price"),
        F.min("freight_value").alias("min_freight"),
        F.percentile_approx("freight_value", ps, accuracy).alias("qf"),
        F.max("freight_value").alias("max_freight"),
    )
    return q.select(
        "min_price",
        F.col("qp")[0].alias("q1_price"),
        F.col("qp")[1].alias("median_price"),
        F.col("qp")[2].alias("q3_price"),
        "max_price",
        "min_freight",
        F.col("qf")[0].alias("q1_freight"),
        F.col("qf")[1].alias("median_freight"),
        F.col("qf")[2].alias("q3_freight"),
        "max_freight",
    )
