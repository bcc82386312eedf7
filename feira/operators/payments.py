"""Payment-method mix of the busiest customer cities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.numeric import cents, from_cents, mean_cents_half_up, ratio_half_up
from feira.operators.shared import customer_orders

T = Mapping[str, DataFrame]

# Payment types as exported, in the column order of the city matrix.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def payment_mix_top_cities(t: T, k: int = 5) -> DataFrame:
    """Per payment type, the orders of the ``k`` customer cities with most orders.

    The top cities are a ``k``-row frame, broadcast to select their orders.
    Cities group by name regardless of state.
    """
    order_city = customer_orders(t).select("order_id", "customer_city")
    top = (
        order_city.groupBy("customer_city")
        .agg(F.count("*").alias("city_orders"))
        .orderBy(F.desc("city_orders"), F.asc_nulls_last("customer_city"))
        .limit(k)
    )
    top_b = F.broadcast(top.withColumnRenamed("customer_city", "top_city"))
    top_orders = order_city.join(
        top_b, order_city["customer_city"].eqNullSafe(top_b["top_city"])
    ).select("order_id", "customer_city", "city_orders")
    mix = (
        top_orders.join(t["order_payments"], "order_id")
        .groupBy("customer_city", "payment_type", "city_orders")
        .agg(
            F.count_distinct("order_id").alias("orders_count"),
            F.sum(cents("payment_value")).alias("s"),
            F.count("payment_value").alias("n"),
        )
    )
    return mix.select(
        "customer_city",
        "payment_type",
        "orders_count",
        ratio_half_up(F.col("orders_count") * 100, F.col("city_orders"), 2, 6).alias("pct_of_city_orders"),
        from_cents("s").alias("total_payment_value"),
        mean_cents_half_up(F.col("s"), F.col("n")).alias("avg_payment_value"),
        "city_orders",
    ).orderBy(
        F.desc("city_orders"),
        F.asc_nulls_last("customer_city"),
        F.desc("orders_count"),
        F.asc_nulls_last("payment_type"),
    ).drop("city_orders")


PAYMENT_MIX_TOP_CITIES_SQL = """
WITH oc AS (
  SELECT o.order_id, c.customer_city FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
), top AS (
  SELECT customer_city, COUNT(*) AS city_orders FROM oc GROUP BY 1
  ORDER BY city_orders DESC, customer_city ASC NULLS LAST LIMIT 5
)
SELECT oc.customer_city, p.payment_type, COUNT(DISTINCT oc.order_id) AS orders_count,
       CAST(ROUND(100.0 * COUNT(DISTINCT oc.order_id) / top.city_orders, 2) AS DECIMAL(6,2)) AS pct_of_city_orders,
       CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_payment_value,
       CAST(ROUND(SUM(CAST(ROUND(p.payment_value * 100) AS BIGINT)) / COUNT(p.payment_value)) / 100 AS DECIMAL(12,2)) AS avg_payment_value
FROM oc JOIN top ON oc.customer_city IS NOT DISTINCT FROM top.customer_city
JOIN order_payments p ON p.order_id = oc.order_id
GROUP BY oc.customer_city, p.payment_type, top.city_orders
ORDER BY top.city_orders DESC, orders_count DESC
"""


def payment_mix_matrix(t: T, k: int = 5) -> DataFrame:
    """City by payment-type matrix of the busiest cities, each row scaled to 100.

    Pivot values are the fixed list of payment types, so the pivot needs no
    extra pass to discover them.
    """
    mix = payment_mix_top_cities(t, k).select("customer_city", "payment_type", "orders_count")
    wide = (
        mix.groupBy("customer_city")
        .pivot("payment_type", list(PAYMENT_TYPES))
        .agg(F.sum("orders_count"))
        .na.fill(0, list(PAYMENT_TYPES))
    )
    row_sum = sum((F.col(c) for c in PAYMENT_TYPES[1:]), F.col(PAYMENT_TYPES[0]))
    return wide.select(
        "customer_city",
        *[F.try_divide(F.col(c) * 100.0, row_sum).alias(c) for c in PAYMENT_TYPES],
    )


PAYMENT_MIX_MATRIX_SQL = (
    "WITH m AS (" + PAYMENT_MIX_TOP_CITIES_SQL.replace("ORDER BY top.city_orders DESC, orders_count DESC", "") + """),
w AS (
  SELECT customer_city,
         SUM(CASE WHEN payment_type = 'credit_card' THEN orders_count ELSE 0 END) AS credit_card,
         SUM(CASE WHEN payment_type = 'boleto' THEN orders_count ELSE 0 END) AS boleto,
         SUM(CASE WHEN payment_type = 'voucher' THEN orders_count ELSE 0 END) AS voucher,
         SUM(CASE WHEN payment_type = 'debit_card' THEN orders_count ELSE 0 END) AS debit_card,
         SUM(CASE WHEN payment_type = 'not_defined' THEN orders_count ELSE 0 END) AS not_defined
  FROM m GROUP BY customer_city
)
SELECT customer_city,
       100.0 * credit_card / NULLIF(credit_card + boleto + voucher + debit_card + not_defined, 0) AS credit_card,
       100.0 * boleto / NULLIF(credit_card + boleto + voucher + debit_card + not_defined, 0) AS boleto,
       100.0 * voucher / NULLIF(credit_card + boleto + voucher + debit_card + not_defined, 0) AS voucher,
       100.0 * debit_card / NULLIF(credit_card + boleto + voucher + debit_card + not_defined, 0) AS debit_card,
       100.0 * not_defined / NULLIF(credit_card + boleto + voucher + debit_card + not_defined, 0) AS not_defined
FROM w
"""
)
