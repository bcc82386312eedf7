"""Category mix of delivered order lines in five big cities against the rest of the country."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.operators.shared import customer_orders

T = Mapping[str, DataFrame]

# The five fixed big cities, lower case, as the analysis names them.
TOP5_CITIES = ("sao paulo", "rio de janeiro", "belo horizonte", "brasilia", "salvador")
OTHERS = "others"


def delivered_ignoring_case(orders: DataFrame) -> Column:
    return F.lower(orders["order_status"]) == "delivered"


def delivered_exact(orders: DataFrame) -> Column:
    return orders["order_status"] == "Delivered"


def category_mix(
    t: T,
    cities: Sequence[str] = TOP5_CITIES,
    min_items: int = 500,
    is_delivered: Callable[[DataFrame], Column] = delivered_ignoring_case,
) -> DataFrame:
    """Share of each category among delivered lines in ``cities`` against elsewhere.

    Plan: orders are reduced to their segment (big city, other, or no city),
    lines are counted per (product, segment) right after the order join, and
    only those counts meet products and the (small, so broadcast by Spark) category
    dictionary.  The final frame has one row per category, so the segment
    totals are a window over a tiny frame.
    """
    orders = customer_orders(t)
    delivered = orders.where(is_delivered(orders) & orders["order_delivered_customer_date"].isNotNull())
    city = F.lower(F.col("customer_city"))
    segment = (
        F.when(city.isin(list(cities)), F.lit("top5"))
        .when(city.isNotNull(), F.lit("other"))
        .otherwise(F.lit("none"))
    )
    order_segment = delivered.select("order_id", segment.alias("segment"))
    per_product = (
        t["order_items"]
        .select("order_id", "product_id")
        .join(order_segment, "order_id")
        .groupBy("product_id", "segment")
        .agg(F.count("*").alias("n"))
    )
    dictionary = t["product_category_name_translation"]
    per_category = (
        per_product.join(t["products"].select("product_id", "product_category_name"), "product_id")
        .join(dictionary, "product_category_name")
        .groupBy(F.replace("product_category_name_english", F.lit("_"), F.lit(" ")).alias("c"))
        .agg(
            F.sum("n").alias("total"),
            F.sum(F.when(F.col("segment") == "top5", F.col("n")).otherwise(0)).alias("top5"),
            F.sum(F.when(F.col("segment") == "other", F.col("n")).otherwise(0)).alias("other"),
        )
    )
    merged = per_category.groupBy(
        F.when(F.col("total") < min_items, F.lit(OTHERS)).otherwise(F.col("c")).alias("category")
    ).agg(
        F.sum("total").cast("long").alias("total_delivered"),
        F.sum("top5").cast("long").alias("top5_delivered"),
        F.sum("other").cast("long").alias("other_delivered"),
    )
    everything = Window.partitionBy()
    a = F.try_divide(
        F.col("top5_delivered").cast("double"), F.sum("top5_delivered").over(everything).cast("double")
    )
    b = F.try_divide(
        F.col("other_delivered").cast("double"), F.sum("other_delivered").over(everything).cast("double")
    )
    shares = merged.select("*", a.alias("a"), b.alias("b"))
    ratio = F.when(F.col("b") != 0, F.col("a") / F.col("b"))
    out = shares.select(
        "category",
        "total_delivered",
        "top5_delivered",
        "other_delivered",
        F.round(F.col("a") * 100, 3).alias("pct_top5"),
        F.round(F.col("b") * 100, 3).alias("pct_other"),
        F.round(F.abs(F.col("a") - F.col("b")) * 100, 3).alias("abs_pct_diff"),
        F.round((F.col("a") - F.col("b")) * 100, 3).alias("signed_pct_diff"),
        F.round(ratio, 3).alias("ratio_pct"),
        F.round(F.when((F.col("a") > 0) & (F.col("b") > 0), F.ln(ratio)), 3).alias("log_ratio"),
    )
    return out.orderBy(
        (F.col("category") == OTHERS).asc(),
        F.desc("total_delivered"),
        F.desc_nulls_last("abs_pct_diff"),
        "category",
    )


def category_mix_sql(
    orders: str = "order_headers",
    customers: str = "customers",
    items: str = "order_items",
    products: str = "products",
    dictionary: str = "product_category_name_translation",
    delivered: str = "lower(o.order_status) = 'delivered'",
    min_items: int = 500,
    with_tables: str = "",
) -> str:
    """Reference SQL of :func:`category_mix` over the named tables; ``with_tables`` holds
    extra common table expressions (each followed by a comma) that define them."""
    return f"""
WITH {with_tables}seg AS (
  SELECT o.order_id,
         CASE WHEN lower(c.customer_city) IN ('sao paulo','rio de janeiro','belo horizonte','brasilia','salvador') THEN 'top5'
              WHEN c.customer_city IS NOT NULL THEN 'other' ELSE 'none' END AS segment
  FROM {orders} o JOIN {customers} c ON o.customer_id = c.customer_id
  WHERE {delivered} AND o.order_delivered_customer_date IS NOT NULL
), per_cat AS (
  SELECT replace(t.product_category_name_english, '_', ' ') AS c,
         COUNT(*) AS total,
         COUNT(*) FILTER (WHERE s.segment = 'top5') AS top5,
         COUNT(*) FILTER (WHERE s.segment = 'other') AS other
  FROM {items} i JOIN seg s ON i.order_id = s.order_id
  JOIN {products} p ON i.product_id = p.product_id
  JOIN {dictionary} t ON p.product_category_name = t.product_category_name
  GROUP BY 1
), merged AS (
  SELECT CASE WHEN total < {min_items} THEN 'others' ELSE c END AS category,
         SUM(total)::BIGINT AS total_delivered, SUM(top5)::BIGINT AS top5_delivered, SUM(other)::BIGINT AS other_delivered
  FROM per_cat GROUP BY 1
), shares AS (
  SELECT *, top5_delivered::DOUBLE / NULLIF(SUM(top5_delivered) OVER (), 0) AS a,
            other_delivered::DOUBLE / NULLIF(SUM(other_delivered) OVER (), 0) AS b
  FROM merged
)
SELECT category, total_delivered, top5_delivered, other_delivered,
       ROUND(100 * a, 3) AS pct_top5, ROUND(100 * b, 3) AS pct_other,
       ROUND(100 * abs(a - b), 3) AS abs_pct_diff, ROUND(100 * (a - b), 3) AS signed_pct_diff,
       ROUND(CASE WHEN b <> 0 THEN a / b END, 3) AS ratio_pct,
       ROUND(CASE WHEN a > 0 AND b > 0 THEN ln(a / b) END, 3) AS log_ratio
FROM shares
ORDER BY category = 'others', total_delivered DESC, abs_pct_diff DESC
"""


CATEGORY_MIX_SQL = category_mix_sql()


def category_deviation_scale(t: T, min_items: int = 500) -> DataFrame:
    """Categories ranked by log ratio of big-city to other-city share, min-max scaled to [0, 1]."""
    mix = category_mix(t, min_items=min_items).select("category", "log_ratio")
    everything = Window.partitionBy()
    lo = F.min("log_ratio").over(everything)
    hi = F.max("log_ratio").over(everything)
    scaled = F.when(hi != lo, (F.col("log_ratio") - lo) / (hi - lo))
    return mix.select("category", "log_ratio", scaled.alias("scaled")).orderBy(
        F.asc_nulls_first("log_ratio"), "category"
    )


CATEGORY_DEVIATION_SCALE_SQL = (
    "WITH mix AS (" + CATEGORY_MIX_SQL.replace(
        "ORDER BY category = 'others', total_delivered DESC, abs_pct_diff DESC", ""
    ) + """)
SELECT category, log_ratio,
       CASE WHEN MAX(log_ratio) OVER () <> MIN(log_ratio) OVER ()
            THEN (log_ratio - MIN(log_ratio) OVER ()) / (MAX(log_ratio) OVER () - MIN(log_ratio) OVER ()) END AS scaled
FROM mix ORDER BY log_ratio NULLS FIRST
"""
)
