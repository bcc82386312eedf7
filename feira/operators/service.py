"""Service quality and loyalty: late deliveries, repeat buyers and seller review trends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import ratio_half_up
from feira.functions.timestamps import DAY_SECONDS, epoch_seconds

T = Mapping[str, DataFrame]


def delivery_delay_by_state(t: T) -> DataFrame:
    """Per customer state: delivered orders, how many arrived after their estimate, and by how much.

    An order counts when its status is 'delivered' (any case) and both its
    delivery and estimated dates are known.  ``late_pct`` is 100 x late /
    delivered and ``avg_delay_days`` the mean delay of the late ones, both
    rounded half away from zero to 2 places.
    """
    orders = t["order_headers"]
    delivered = orders.where(F.lower("order_status") == "delivered").select(
        "customer_id",
        (epoch_seconds(F.col("order_delivered_customer_date")) - epoch_seconds(F.col("order_estimated_delivery_date")))
        .alias("delay"),
    ).where(F.col("delay").isNotNull())
    per_state = (
        delivered.join(t["customers"].select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.count_if(F.col("delay") > 0).alias("late_orders"),
            F.sum(F.when(F.col("delay") > 0, F.col("delay"))).alias("late_seconds"),
        )
    )
    return per_state.select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        ratio_half_up(F.col("late_orders") * 100, F.col("delivered_orders"), 2, 6).alias("late_pct"),
        ratio_half_up(F.col("late_seconds"), F.col("late_orders") * DAY_SECONDS, 2, 12).alias("avg_delay_days"),
    ).orderBy(F.desc("late_pct"), F.asc_nulls_last("customer_state"))


DELIVERY_DELAY_BY_STATE_SQL = """
WITH d AS (
  SELECT o.customer_id,
         epoch(strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'))
           - epoch(strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')) AS delay
  FROM order_headers o
  WHERE lower(o.order_status) = 'delivered'
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT c.customer_state, COUNT(*) AS delivered_orders, COUNT(*) FILTER (WHERE delay > 0) AS late_orders,
       CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE delay > 0) / COUNT(*), 2) AS DECIMAL(6,2)) AS late_pct,
       CAST(ROUND(SUM(delay) FILTER (WHERE delay > 0) / (COUNT(*) FILTER (WHERE delay > 0) * 86400.0), 2)
            AS DECIMAL(12,2)) AS avg_delay_days
FROM d JOIN customers c ON d.customer_id = c.customer_id
GROUP BY c.customer_state
ORDER BY late_pct DESC
"""


def repeat_buyers_by_state(t: T) -> DataFrame:
    """Per customer state: distinct buying persons and those with more than one order.

    Orders are counted per (state, person) first, then per state, so a
    person who bought from two states counts in both.  ``repeat_pct`` is
    rounded half away from zero to 2 places.
    """
    per_person = (
        t["order_headers"]
        .select("customer_id")
        .join(t["customers"].select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.count("*").alias("orders"))
    )
    per_state = per_person.groupBy("customer_state").agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("repeat_buyers"),
    )
    return per_state.select(
        "customer_state",
        "buyers",
        "repeat_buyers",
        ratio_half_up(F.col("repeat_buyers") * 100, F.col("buyers"), 2, 6).alias("repeat_pct"),
    ).orderBy(F.desc("repeat_pct"), F.asc_nulls_last("customer_state"))


REPEAT_BUYERS_BY_STATE_SQL = """
WITH p AS (
  SELECT c.customer_state, c.customer_unique_id, COUNT(*) AS orders
  FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY 1, 2
)
SELECT customer_state, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE orders > 1) AS repeat_buyers,
       CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE orders > 1) / COUNT(*), 2) AS DECIMAL(6,2)) AS repeat_pct
FROM p GROUP BY customer_state ORDER BY repeat_pct DESC
"""


def _month_index(month):
    """'yyyy-MM' text as a running month number (year x 12 + month); null if it is not one."""
    year = F.substring(month, 1, 4).try_cast("int")
    number = F.substring(month, 6, 2).try_cast("int")
    return year * 12 + number


def seller_review_trend(t: T) -> DataFrame:
    """Per seller and review month: review count, mean score, and the change against the previous month.

    A review counts for every seller with a line in its order (once per
    seller, however many lines) in the month of its creation date ('yyyy-MM');
    reviews without a score or a creation date are left out.  ``mean_score``
    is rounded half away from zero to 4 places.  ``count_change`` and
    ``score_change`` compare with the seller's previous calendar month and are
    null when the seller had no scored review then.

    Reviews are summed per (order, month) and lines reduced to distinct
    (order, seller) pairs before the two meet, so an order with many reviews
    or lines never multiplies rows; the per-seller window runs over monthly
    totals only, at most one row per month.
    """
    month = F.substring(F.col("review_creation_date").cast("string"), 1, 7)
    per_order = (
        t["order_reviews"]
        .where(F.col("review_score").isNotNull() & F.col("review_creation_date").isNotNull())
        .groupBy("order_id", month.alias("month"))
        .agg(F.count("*").alias("n"), F.sum("review_score").alias("s"))
    )
    sellers = t["order_items"].select("order_id", "seller_id").distinct()
    monthly = (
        per_order.join(sellers, "order_id")
        .groupBy("seller_id", "month")
        .agg(F.sum("n").alias("review_count"), F.sum("s").alias("score_sum"))
        .withColumn("mean_score", ratio_half_up(F.col("score_sum"), F.col("review_count"), 4, 12))
    )
    w = Window.partitionBy("seller_id").orderBy("month")
    follows = F.lag(_month_index(F.col("month"))).over(w) == _month_index(F.col("month")) - 1
    return monthly.select(
        "seller_id",
        "month",
        "review_count",
        "mean_score",
        F.when(follows, F.col("review_count") - F.lag("review_count").over(w)).alias("count_change"),
        F.when(follows, F.col("mean_score") - F.lag("mean_score").over(w)).alias("score_change"),
    )


SELLER_REVIEW_TREND_SQL = """
WITH r AS (
  SELECT order_id, substr(CAST(review_creation_date AS VARCHAR), 1, 7) AS month,
         COUNT(*) AS n, SUM(review_score) AS s
  FROM order_reviews
  WHERE review_score IS NOT NULL AND review_creation_date IS NOT NULL
  GROUP BY 1, 2
), os AS (SELECT DISTINCT order_id, seller_id FROM order_items),
m AS (
  SELECT os.seller_id, r.month, SUM(r.n) AS review_count,
         CAST(ROUND(SUM(r.s) * 1.0 / SUM(r.n), 4) AS DECIMAL(12,4)) AS mean_score,
         TRY_CAST(substr(r.month, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(r.month, 6, 2) AS INTEGER) AS idx
  FROM r JOIN os ON r.order_id = os.order_id
  GROUP BY 1, 2
)
SELECT seller_id, month, review_count, mean_score,
       CASE WHEN LAG(idx) OVER w = idx - 1 THEN review_count - LAG(review_count) OVER w END AS count_change,
       CASE WHEN LAG(idx) OVER w = idx - 1 THEN mean_score - LAG(mean_score) OVER w END AS score_change
FROM m
WINDOW w AS (PARTITION BY seller_id ORDER BY month)
"""


def seller_shipping_compliance(t: T) -> DataFrame:
    """Per seller: lines handed to the carrier after their shipping limit, their share and mean lateness.

    A line counts when its shipping limit and its order's carrier hand-over
    time are both known; it is late when the hand-over is after the limit.
    ``late_pct`` is 100 x late / counted lines and ``avg_late_hours`` the mean
    lateness of the late lines in hours, both rounded half away from zero to
    2 places.  Orders are one row each, so joining them to lines never
    multiplies lines.
    """
    handed = t["order_headers"].select(
        "order_id", epoch_seconds(F.col("order_delivered_carrier_date")).alias("handed")
    ).where(F.col("handed").isNotNull())
    lines = (
        t["order_items"]
        .select("order_id", "seller_id", epoch_seconds(F.col("shipping_limit_date")).alias("limit"))
        .where(F.col("limit").isNotNull())
        .join(handed, "order_id")
        .select("seller_id", (F.col("handed") - F.col("limit")).alias("late_by"))
    )
    per_seller = lines.groupBy("seller_id").agg(
        F.count("*").alias("shipped_lines"),
        F.count_if(F.col("late_by") > 0).alias("late_lines"),
        F.sum(F.when(F.col("late_by") > 0, F.col("late_by"))).alias("late_seconds"),
    )
    return per_seller.select(
        "seller_id",
        "shipped_lines",
        "late_lines",
        ratio_half_up(F.col("late_lines") * 100, F.col("shipped_lines"), 2, 6).alias("late_pct"),
        ratio_half_up(F.col("late_seconds"), F.col("late_lines") * 3600, 2, 12).alias("avg_late_hours"),
    )


SELLER_SHIPPING_COMPLIANCE_SQL = """
WITH l AS (
  SELECT i.seller_id,
         epoch(strptime(o.order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S'))
           - epoch(strptime(i.shipping_limit_date, '%Y-%m-%d %H:%M:%S')) AS late_by
  FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
  WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
)
SELECT seller_id, COUNT(*) AS shipped_lines, COUNT(*) FILTER (WHERE late_by > 0) AS late_lines,
       CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE late_by > 0) / COUNT(*), 2) AS DECIMAL(6,2)) AS late_pct,
       CAST(ROUND(SUM(late_by) FILTER (WHERE late_by > 0) / (COUNT(*) FILTER (WHERE late_by > 0) * 3600.0), 2)
            AS DECIMAL(12,2)) AS avg_late_hours
FROM l GROUP BY seller_id
"""


def category_review_scores(t: T) -> DataFrame:
    """Per English category: reviews of orders holding its lines, and their mean score.

    A review counts once for every category among its order's lines, however
    many lines of that category the order has.  ``avg_score`` is the mean of
    the non-null scores, rounded half away from zero to 2 places.  Reviews
    are summed per order and lines reduced to distinct (order, category)
    pairs before they meet, so no order multiplies its lines by its reviews.
    """
    per_order = t["order_reviews"].groupBy("order_id").agg(
        F.count("*").alias("n"), F.sum("review_score").alias("s"), F.count("review_score").alias("ns")
    )
    categories = (
        t["order_items"]
        .select("order_id", "product_id")
        .join(t["products"].select("product_id", "product_category_name"), "product_id")
        .join(t["product_category_name_translation"], "product_category_name")
        .select("order_id", F.col("product_category_name_english").alias("category_english"))
        .distinct()
    )
    per_category = (
        categories.join(per_order, "order_id")
        .groupBy("category_english")
        .agg(F.sum("n").alias("reviews"), F.sum("s").alias("s"), F.sum("ns").alias("scored_reviews"))
    )
    return per_category.select(
        "category_english",
        "reviews",
        "scored_reviews",
        ratio_half_up(F.col("s"), F.col("scored_reviews"), 2, 5).alias("avg_score"),
    )


CATEGORY_REVIEW_SCORES_SQL = """
WITH oc AS (
  SELECT DISTINCT i.order_id, t.product_category_name_english AS category_english
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
)
SELECT oc.category_english, COUNT(*) AS reviews, COUNT(r.review_score) AS scored_reviews,
       CAST(ROUND(AVG(r.review_score), 2) AS DECIMAL(5,2)) AS avg_score
FROM oc JOIN order_reviews r ON oc.order_id = r.order_id
GROUP BY oc.category_english
"""
