"""Sales totals over every choice of month, customer state and product category."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import cents, from_cents

T = Mapping[str, DataFrame]


def line_categories(t: T) -> DataFrame:
    """Every order line with the English name of its product's category, null where there is none."""
    names = t["products"].select("product_id", "product_category_name").join(t["product_category_name_translation"], "product_category_name")
    return t["order_items"].join(
        names.select("product_id", F.col("product_category_name_english").alias("category")), "product_id", "left"
    )


def sales_cube(t: T) -> DataFrame:
    """Lines, orders, revenue and freight by purchase month, customer state and category, with all subtotals.

    ``totalled`` tells which dimensions a row adds up: 4 for months, 2 for states, 1 for categories, or their sum.

    Lines are added up per order and category first, and those per month, state and category; only these few rows are
    repeated for the eight choices of dimensions.  An order of several categories is marked in one of them, so adding
    up the marks counts it once where categories are totalled.
    """
    per_order = (
        line_categories(t)
        .groupBy("order_id", "category")
        .agg(F.count("*").alias("lines"), F.sum(cents("price")).alias("revenue"), F.sum(cents("freight_value")).alias("freight"))
        .withColumn("marked", ((F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1) & F.col("order_id").isNotNull()).cast("int"))
    )
    places = t["order_headers"].select("order_id", "customer_id", F.substring("order_purchase_timestamp", 1, 7).alias("purchase_month")).join(
        t["customers"].select("customer_id", "customer_state"), "customer_id", "left"
    )
    detail = (
        per_order.join(places, "order_id", "left")
        .groupBy("purchase_month", "customer_state", "category")
        .agg(F.count("order_id").alias("orders"), *[F.sum(c).alias(c) for c in ("marked", "lines", "revenue", "freight")])
    )
    cube = detail.cube("purchase_month", "customer_state", "category").agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("lines").alias("lines"),
        F.when(F.grouping("category") == 1, F.sum("marked")).otherwise(F.sum("orders")).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("freight"), F.lit(0)).alias("freight"),
    )
    return cube.select(
        "totalled", "purchase_month", "customer_state", "category", "lines", "orders", from_cents("revenue").alias("revenue"), from_cents("freight").alias("freight")
    )


SALES_CUBE_SQL = """
WITH l AS (
  SELECT substr(o.order_purchase_timestamp, 1, 7) AS purchase_month, c.customer_state,
         d.product_category_name_english AS category, i.order_id, i.price, i.freight_value
  FROM order_items i LEFT JOIN order_headers o ON i.order_id = o.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN product_category_name_translation d ON p.product_category_name = d.product_category_name
)
SELECT CAST(GROUPING(purchase_month, customer_state, category) AS INTEGER) AS totalled, purchase_month, customer_state,
       category, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(SUM(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS freight
FROM l GROUP BY CUBE (purchase_month, customer_state, category)
"""
