"""Exploratory analyses over the marketplace tables.

Each function takes a table bundle (see :class:`feira.Tables`) and returns a lazy
DataFrame.  Joins use exact equality, so null keys never match; every input row
counts, repeated rows included.  Aggregations run before joins wherever the
grain allows, so the wide side of a join is an aggregate, not raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import cents, from_cents, mean_cents_half_up, ratio_half_up
from feira.operators.shared import customer_orders, review_scores

T = Mapping[str, DataFrame]


def _order_city_state(t: T) -> DataFrame:
    """order_id with its customer's city and state (orders without a customer drop out)."""
    return customer_orders(t).select("order_id", "customer_city", "customer_state")


def geo_coverage(t: T) -> DataFrame:
    """Distinct cities and states where customers and sellers are located."""
    c = t["customers"].agg(
        F.lit("customers").alias("source"),
        F.count_distinct("customer_city").alias("cities"),
        F.count_distinct("customer_state").alias("states"),
    )
    s = t["sellers"].agg(
        F.lit("sellers").alias("source"),
        F.count_distinct("seller_city").alias("cities"),
        F.count_distinct("seller_state").alias("states"),
    )
    return c.unionByName(s)


GEO_COVERAGE_SQL = """
SELECT 'customers' AS source, COUNT(DISTINCT customer_city) AS cities, COUNT(DISTINCT customer_state) AS states
FROM customers
UNION ALL
SELECT 'sellers', COUNT(DISTINCT seller_city), COUNT(DISTINCT seller_state) FROM sellers
"""


def top_cities_by_orders(t: T, k: int = 10) -> DataFrame:
    """The ``k`` customer cities with the most orders; ties by city, null last."""
    counts = _order_city_state(t).groupBy("customer_city").agg(F.count("*").alias("orders_count"))
    return counts.orderBy(F.desc("orders_count"), F.asc_nulls_last("customer_city")).limit(k)


TOP_CITIES_BY_ORDERS_SQL = """
SELECT c.customer_city, COUNT(*) AS orders_count
FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_city
ORDER BY orders_count DESC, c.customer_city ASC NULLS LAST
LIMIT 10
"""


def orders_by_state(t: T) -> DataFrame:
    """Number of orders per customer state."""
    return (
        _order_city_state(t)
        .groupBy("customer_state")
        .agg(F.count("*").alias("orders_count"))
        .orderBy(F.desc("orders_count"), F.asc_nulls_last("customer_state"))
    )


ORDERS_BY_STATE_SQL = """
SELECT c.customer_state, COUNT(*) AS orders_count
FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
ORDER BY orders_count DESC
"""


def _payment_cents_per_order(t: T) -> DataFrame:
    """Total payment per order in cents (null when every value is null)."""
    return (
        t["order_payments"]
        .groupBy("order_id")
        .agg(F.sum(cents("payment_value")).alias("paid_cents"))
    )


def payments_by_coordinate(t: T) -> DataFrame:
    """Payment total per geolocation point, counting a payment once per geolocation row of its zip,
    sorted by total ascending (see :func:`payment_totals_by_coordinate`)."""
    return payment_totals_by_coordinate(t).orderBy(F.asc_nulls_first("total_payment"))


def payment_totals_by_coordinate(t: T) -> DataFrame:
    """Payment total per geolocation point, counting a payment once per geolocation row of its zip.

    Payments are summed per zip prefix first, so the fan-out to points never
    multiplies payment rows.  Spark's size checks choose the join: when the
    per-zip totals are small they are broadcast and the large geolocation
    table streams past them without a shuffle; otherwise it is a sort-merge
    join whose hot zips adaptive execution splits.
    """
    per_zip = (
        _payment_cents_per_order(t)
        .join(customer_orders(t).select("order_id", "customer_zip_code_prefix"), "order_id")
        .groupBy(F.col("customer_zip_code_prefix").alias("zip"))
        .agg(F.sum("paid_cents").alias("zip_cents"))
    )
    # Rounding the double to 6 places groups exactly as the decimal(9,6) cast
    # does (both round half up on the shortest decimal form), but hashes faster;
    # the cast is applied to the aggregated rows.
    geo = t["geolocation"].select(
        F.col("geolocation_zip_code_prefix").alias("zip"),
        F.round("geolocation_lat", 6).alias("lat"),
        F.round("geolocation_lng", 6).alias("lng"),
    )
    return (
        geo.join(per_zip, "zip")
        .groupBy("lat", "lng")
        .agg(from_cents(F.sum("zip_cents")).alias("total_payment"))
        .select(
            F.col("lat").cast("decimal(9,6)").alias("latitude"),
            F.col("lng").cast("decimal(9,6)").alias("longitude"),
            "total_payment",
        )
    )


PAYMENTS_BY_COORDINATE_SQL = """
SELECT CAST(g.geolocation_lat AS DECIMAL(9,6)) AS latitude,
       CAST(g.geolocation_lng AS DECIMAL(9,6)) AS longitude,
       CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_payment
FROM order_headers o
JOIN customers c ON o.customer_id = c.customer_id
JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
JOIN order_payments p ON p.order_id = o.order_id
GROUP BY 1, 2
ORDER BY total_payment
"""


def payments_by_state(t: T) -> DataFrame:
    """Total payment value per customer state, largest first."""
    return payment_totals_by_state(t).orderBy(F.desc_nulls_last("total_payment"))


def payment_totals_by_state(t: T) -> DataFrame:
    """Total payment value per customer state, in no particular order."""
    return (
        _payment_cents_per_order(t)
        .join(_order_city_state(t), "order_id")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(from_cents(F.sum("paid_cents")).alias("total_payment"))
    )


PAYMENTS_BY_STATE_SQL = """
SELECT c.customer_state AS state,
       CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_payment
FROM order_payments p
JOIN order_headers o ON p.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
"""


def orders_by_status(t: T) -> DataFrame:
    """Number of orders per status as written."""
    return (
        t["order_headers"]
        .groupBy("order_status")
        .agg(F.count("*").alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("order_status"))
    )


ORDERS_BY_STATUS_SQL = """
SELECT order_status, COUNT(*) AS cnt FROM order_headers GROUP BY order_status ORDER BY cnt DESC
"""


def price_freight_quartiles(t: T) -> DataFrame:
    """Exact min, quartiles (continuous percentiles) and max of price and freight."""
    ps = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = t["order_items"].agg(
        F.min("price").alias("min_price"),
        F.percentile("price", ps).alias("qp"),
        F.max("price").alias("max_price"),
        F.min("freight_value").alias("min_freight"),
        F.percentile("freight_value", ps).alias("qf"),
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


PRICE_FREIGHT_QUARTILES_SQL = """
SELECT MIN(price) AS min_price,
       quantile_cont(price, 0.25) AS q1_price, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.75) AS q3_price, MAX(price) AS max_price,
       MIN(freight_value) AS min_freight,
       quantile_cont(freight_value, 0.25) AS q1_freight, quantile_cont(freight_value, 0.5) AS median_freight,
       quantile_cont(freight_value, 0.75) AS q3_freight, MAX(freight_value) AS max_freight
FROM order_items
"""


def payment_type_summary(t: T) -> DataFrame:
    """Payment rows, exact total and mean value per payment type."""
    agg = t["order_payments"].groupBy("payment_type").agg(
        F.count("*").alias("operations"),
        F.sum(cents("payment_value")).alias("s"),
        F.count("payment_value").alias("n"),
    )
    return agg.select(
        "payment_type",
        "operations",
        from_cents("s").alias("total_value"),
        mean_cents_half_up(F.col("s"), F.col("n")).alias("avg_value"),
    ).orderBy(F.desc("operations"), F.asc_nulls_last("payment_type"))


PAYMENT_TYPE_SUMMARY_SQL = """
SELECT payment_type, COUNT(*) AS operations,
       CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_value,
       CAST(ROUND(SUM(CAST(ROUND(payment_value * 100) AS BIGINT)) / COUNT(payment_value)) / 100 AS DECIMAL(12,2)) AS avg_value
FROM order_payments GROUP BY payment_type ORDER BY operations DESC
"""


def payments_per_order_histogram(t: T) -> DataFrame:
    """Orders by number of payment rows, with their share of all paid orders."""
    per_order = t["order_payments"].groupBy("order_id").agg(F.count("*").alias("n"))
    hist = per_order.groupBy(F.col("n").alias("transactions_per_order")).agg(
        F.count("*").alias("orders_cnt")
    )
    # The histogram has one row per distinct count, so the grand total is a
    # window over a tiny frame.
    total = F.sum("orders_cnt").over(Window.partitionBy())
    return hist.select(
        "transactions_per_order",
        "orders_cnt",
        (ratio_half_up(F.col("orders_cnt") * 100, total, 3)).cast("double").alias("pct"),
    ).orderBy("transactions_per_order")


PAYMENTS_PER_ORDER_HISTOGRAM_SQL = """
WITH per_order AS (SELECT order_id, COUNT(*) AS n FROM order_payments GROUP BY order_id)
SELECT n AS transactions_per_order, COUNT(*) AS orders_cnt,
       ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 3) AS pct
FROM per_order GROUP BY n ORDER BY n
"""


def many_payment_orders(t: T, more_than: int = 10) -> DataFrame:
    """Orders paid with more than ``more_than`` payment rows, with their types in sequence.

    Payment rows are counted per order first; only the few orders above the
    threshold have their types collected, each list bounded by that order's
    own payment rows.
    """
    pay = t["order_payments"].join(
        t["order_headers"].select("order_id"), "order_id", "left_semi"
    )
    counts = pay.groupBy("order_id").agg(F.count("*").alias("payments_cnt")).where(
        F.col("payments_cnt") > more_than
    )
    types = (
        pay.join(counts.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("payment_sequential", "payment_type"))
            ).alias("seq")
        )
        .select("order_id", F.col("seq.payment_type").alias("types"))
    )
    orders = t["order_headers"].select("order_id", "customer_id", "order_purchase_timestamp")
    return (
        counts.join(orders, "order_id")
        .join(types, "order_id")
        .select("order_id", "customer_id", "order_purchase_timestamp", "payments_cnt", "types")
        .orderBy(F.desc("payments_cnt"), "order_id")
    )


MANY_PAYMENT_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, COUNT(*) AS payments_cnt,
       list(p.payment_type ORDER BY p.payment_sequential, p.payment_type NULLS FIRST) AS types
FROM order_payments p JOIN order_headers o ON p.order_id = o.order_id
GROUP BY o.order_id, o.customer_id, o.order_purchase_timestamp
HAVING COUNT(*) > 10
ORDER BY payments_cnt DESC
"""


def items_by_category(t: T) -> DataFrame:
    """Order lines per English category name; lines without a translated category drop out.

    Lines are counted per product before the join, so the join sees one row
    per sold product instead of one per line.
    """
    per_product = t["order_items"].groupBy("product_id").agg(F.count("*").alias("n"))
    products = t["products"].select("product_id", "product_category_name")
    dictionary = t["product_category_name_translation"]
    return (
        per_product.join(products, "product_id")
        .join(dictionary, "product_category_name")
        .groupBy(F.col("product_category_name_english").alias("category_english"))
        .agg(F.sum("n").alias("order_items_count"))
        .orderBy(F.desc("order_items_count"), "category_english")
    )


ITEMS_BY_CATEGORY_SQL = """
SELECT t.product_category_name_english AS category_english, COUNT(*) AS order_items_count
FROM order_items i
JOIN products p ON i.product_id = p.product_id
JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1 ORDER BY 2 DESC
"""


def reviews_by_city(t: T, k: int = 20) -> DataFrame:
    """The ``k`` customer cities with most reviews and their mean score."""
    per_order = review_scores(t).groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.sum("review_score").alias("s"),
        F.count("review_score").alias("ns"),
    )
    per_city = (
        per_order.join(_order_city_state(t), "order_id")
        .groupBy("customer_city")
        .agg(F.sum("n").alias("reviews_count"), F.sum("s").alias("s"), F.sum("ns").alias("ns"))
    )
    return (
        per_city.select(
            "customer_city",
            "reviews_count",
            ratio_half_up(F.col("s"), F.col("ns"), 2, 5).alias("avg_score"),
        )
        .orderBy(F.desc("reviews_count"), F.asc_nulls_last("customer_city"))
        .limit(k)
    )


REVIEWS_BY_CITY_SQL = """
SELECT c.customer_city, COUNT(*) AS reviews_count, CAST(ROUND(AVG(r.review_score), 2) AS DECIMAL(5,2)) AS avg_score
FROM order_reviews r
JOIN order_headers o ON r.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_city
ORDER BY reviews_count DESC, c.customer_city ASC NULLS LAST
LIMIT 20
"""


def longest_reviews(t: T, k: int = 30) -> DataFrame:
    """The ``k`` longest review messages (length in code points), ties by review and order id."""
    r = t["order_reviews"].where(F.col("review_comment_message").isNotNull())
    return (
        r.select(
            "review_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
            F.length("review_comment_message").cast("long").alias("message_length"),
            "order_id",
        )
        .orderBy(F.desc("message_length"), "review_id", "order_id")
        .limit(k)
        .drop("order_id")
    )


LONGEST_REVIEWS_SQL = """
SELECT review_id, review_score, review_comment_title, review_comment_message,
       CAST(length(review_comment_message) AS BIGINT) AS message_length
FROM order_reviews WHERE review_comment_message IS NOT NULL
ORDER BY message_length DESC, review_id, order_id
LIMIT 30
"""
