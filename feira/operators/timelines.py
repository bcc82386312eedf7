"""Questions along a timeline: orders under way at once, earlier prices, and deliveries still to come.

What holds at a moment depends on everything before it.  A busy seller or product may have a large part of all rows, so its
timeline is never walked in one piece: each day is summed up first, the days' results are carried forward, and the moments
within a day start from what the days before left.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.timestamps import DAY_SECONDS, TIMESTAMP_FORMAT, epoch_seconds

T = Mapping[str, DataFrame]


def _time(column: str) -> Column:
    return F.to_timestamp_ntz(F.col(column), F.lit(TIMESTAMP_FORMAT))


def peak_open_orders(t: T) -> DataFrame:
    """The most orders each seller ever had under way at the same time, and the first moment with that many.

    An order is under way from its purchase until just before its delivery; without one it stays so, unless its status
    says that it has ended.  It counts once for each seller on its lines.
    """
    placed, delivered = F.col("placed"), F.col("delivered")
    ended = F.lower("order_status").isin("delivered", "canceled", "unavailable")
    orders = t["order_headers"].select("order_id", "order_status", _time("order_purchase_timestamp").alias("placed"), _time("order_delivered_customer_date").alias("delivered"))
    orders = orders.where((placed < delivered) | (delivered.isNull() & placed.isNotNull() & ~F.coalesce(ended, F.lit(False))))
    sold = t["order_items"].select("order_id", "seller_id").distinct().join(orders, "order_id")

    begins, ends = F.struct(placed.alias("at"), F.lit(1).alias("change")), F.struct(delivered.alias("at"), F.lit(-1).alias("change"))
    changes = sold.select("seller_id", F.inline(F.array(begins, ends))).where("at is not null")
    changes = changes.groupBy("seller_id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change"))
    days = changes.groupBy("seller_id", "day").agg(F.sum("change").alias("change"))
    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("seller_id", "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("before"))
    upto = F.sum("change").over(Window.partitionBy("seller_id", "day").orderBy("at"))
    moments = changes.withColumn("upto", upto).join(days, ["seller_id", "day"]).select("seller_id", "at", (F.col("before") + F.col("upto")).alias("open"))
    return moments.groupBy("seller_id").agg(F.max("open").alias("peak_orders"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_from"))


PEAK_OPEN_ORDERS_SQL = """
WITH o AS (
  SELECT order_id, order_status, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS placed,
         strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered
  FROM order_headers
), s AS (
  SELECT DISTINCT i.seller_id, o.* FROM order_items i JOIN o ON i.order_id = o.order_id
  WHERE placed IS NOT NULL
    AND (delivered > placed OR (delivered IS NULL AND COALESCE(lower(order_status), '') NOT IN ('delivered', 'canceled', 'unavailable')))
), n AS (
  SELECT a.seller_id, a.placed, COUNT(DISTINCT b.order_id) AS open
  FROM s a JOIN s b ON a.seller_id = b.seller_id AND b.placed <= a.placed AND (b.delivered IS NULL OR b.delivered > a.placed)
  GROUP BY ALL
)
SELECT seller_id, MAX(open) AS peak_orders, arg_min(placed, (-open, placed)) AS peak_from FROM n GROUP BY 1
"""


def previous_prices(t: T) -> DataFrame:
    """Every order line with the time and price at which its product was last sold before, and the change since.

    Lines bought at the same instant are not earlier than each other; of several at the last instant, the highest price
    counts.  Lines without a purchase time, and a product's first ones, have no previous price.
    """
    times = t["order_headers"].select("order_id", _time("order_purchase_timestamp").alias("purchased_at"))
    lines = t["order_items"].select("order_id", "order_item_id", "product_id", F.col("price").cast("decimal(10,2)").alias("price")).join(times, "order_id", "left")

    moments = lines.where("purchased_at is not null").groupBy("product_id", F.to_date("purchased_at").alias("day"), "purchased_at").agg(F.max("price").alias("price"))
    sale = F.when(F.col("price").isNotNull(), F.struct("purchased_at", "price"))
    days = moments.groupBy("product_id", "day").agg(F.max(sale).alias("sale"))
    before = (Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("product_id").orderBy("day").rowsBetween(*before)
    days = days.select("product_id", "day", F.last("sale", ignorenulls=True).over(earlier_days).alias("carried"))
    same_day = F.last(sale, ignorenulls=True).over(Window.partitionBy("product_id", "day").orderBy("purchased_at").rowsBetween(*before))
    moments = moments.withColumn("same_day", same_day).join(days, ["product_id", "day"])
    moments = moments.select("product_id", "purchased_at", F.coalesce("same_day", "carried").alias("previous"))
    return lines.join(moments, ["product_id", "purchased_at"], "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "purchased_at",
        "price",
        F.col("previous.purchased_at").alias("previous_purchased_at"),
        F.col("previous.price").alias("previous_price"),
        (F.col("price") - F.col("previous.price")).cast("decimal(10,2)").alias("price_change"),
    )


PREVIOUS_PRICES_SQL = """
WITH l AS (
  SELECT i.order_id, i.order_item_id, i.product_id, strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchased_at,
         CAST(i.price AS DECIMAL(10,2)) AS price
  FROM order_items i LEFT JOIN order_headers o ON i.order_id = o.order_id
), p AS (
  SELECT product_id, purchased_at, MAX(price) AS price FROM l WHERE price IS NOT NULL AND purchased_at IS NOT NULL GROUP BY ALL
)
SELECT l.*, p.purchased_at AS previous_purchased_at, p.price AS previous_price, l.price - p.price AS price_change
FROM l ASOF LEFT JOIN p ON l.product_id = p.product_id AND l.purchased_at > p.purchased_at
"""


def delivery_survival(t: T) -> DataFrame:
    """Per customer state and day after purchase: orders that got so far, those delivered then, and the share still waiting.

    Orders not delivered yet are watched until the latest purchase or delivery of all, and count up to then.  The share is
    the product of what each day with deliveries left over.
    """
    headers = t["order_headers"].select("customer_id", epoch_seconds(F.col("order_purchase_timestamp")).alias("placed"), epoch_seconds(F.col("order_delivered_customer_date")).alias("delivered"))
    latest = headers.agg(F.greatest(F.max("placed"), F.max("delivered"))).scalar()
    day = F.floor((F.coalesce("delivered", latest) - F.col("placed")) / DAY_SECONDS).cast("int")
    watched = headers.where("placed is not null and (delivered is null or delivered >= placed)").select("customer_id", day.alias("day"), F.col("delivered").isNotNull().alias("arrived"))
    days = (
        watched.join(t["customers"].select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy("customer_state", "day")
        .agg(F.count("*").alias("n"), F.count_if("arrived").alias("delivered"))
    )
    state = Window.partitionBy("customer_state")
    at_risk = days.withColumn("at_risk", F.sum("n").over(state.orderBy(F.desc("day")))).where("delivered > 0")
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(state.orderBy("day"))
    return at_risk.select("customer_state", "day", "at_risk", "delivered", left.alias("undelivered_share"))


DELIVERY_SURVIVAL_SQL = """
WITH o AS (
  SELECT customer_id, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS placed,
         strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered
  FROM order_headers
), w AS (
  SELECT c.customer_state, delivered IS NOT NULL AS arrived,
         CAST(epoch(COALESCE(delivered, (SELECT GREATEST(MAX(placed), MAX(delivered)) FROM o)) - placed) AS BIGINT) // 86400 AS day
  FROM o LEFT JOIN customers c ON o.customer_id = c.customer_id
  WHERE placed IS NOT NULL AND (delivered IS NULL OR delivered >= placed)
), r AS (
  SELECT d.customer_state, d.day, COUNT(*) AS at_risk, COUNT(*) FILTER (w.arrived AND w.day = d.day) AS delivered
  FROM (SELECT DISTINCT customer_state, day FROM w WHERE arrived) d
  JOIN w ON w.customer_state IS NOT DISTINCT FROM d.customer_state AND w.day >= d.day GROUP BY ALL
)
SELECT customer_state, CAST(day AS INTEGER) AS day, at_risk, delivered,
       PRODUCT(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY day) AS undelivered_share
FROM r
"""
