"""Seller discounts: price markdowns and unpaid (voucher) remainders.

Two shared intermediates drive the seller analyses:

* :func:`item_markdowns` - order lines sold below a list price of their product
  (by default the product's highest observed price);
* :func:`voucher_allocation` - each delivered order's unpaid remainder split
  among its sellers in proportion to their share of the order.

All money is handled in whole cents; rates are rounded half away from zero with
integer arithmetic.  Per-key statistics (list prices, per-order totals, review
scores) are aggregated before they are joined back, so no join multiplies raw
rows and hot products or orders are absorbed by partial aggregation and
adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import cents, div_half_up, from_cents, ratio_half_up
from feira.functions.timestamps import DAY_SECONDS, epoch_seconds
from feira.operators.shared import review_scores

T = Mapping[str, DataFrame]

def _delivered(t: T) -> DataFrame:
    orders = t["order_headers"]
    return orders.where(F.lower("order_status") == "delivered").select("order_id")


def _markdown_rows(lines: DataFrame) -> DataFrame:
    """Lines with ``list_cents`` whose price is strictly below it, in the markdown layout."""
    price_c = cents("price")
    return (
        lines.withColumn("price_c", price_c)
        .where(F.col("price_c") < F.col("list_cents"))
        .select(
            "order_id",
            "seller_id",
            "product_id",
            from_cents("list_cents", 10).alias("list_price"),
            from_cents("price_c", 10).alias("paid_price"),
            from_cents(F.col("list_cents") - F.col("price_c"), 10).alias("discount_value"),
            ratio_half_up(F.col("list_cents") - F.col("price_c"), F.col("list_cents"), 4, 6).alias(
                "discount_rate"
            ),
        )
    )


def _lines(t: T) -> DataFrame:
    return t["order_items"].select("order_id", "seller_id", "product_id", "price")


def _per_product_list(lines: DataFrame, agg: Column) -> DataFrame:
    """Join each line to a per-product list price (in cents) computed by ``agg``."""
    return _with_list_price(lines, lines.groupBy("product_id").agg(agg.alias("list_cents")))


def _with_list_price(lines: DataFrame, per_product: DataFrame) -> DataFrame:
    """Lines with the ``list_cents`` of their product.

    The null-safe comparison gives both sides a shuffle of their own instead of reusing the grouping's, and only then
    does adaptive execution split a product that has a large share of all lines.
    """
    known = per_product.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("listed_id"), "list_cents")
    return lines.join(known, lines["product_id"].eqNullSafe(known["listed_id"])).drop("listed_id")


def _percentile_cents(lines: DataFrame, percent: int) -> DataFrame:
    """Continuous percentile of each product's prices in whole cents, ties rounded up: (product_id, list_cents).

    Prices are counted first, so a product's window has one row per distinct price.
    """
    prices = lines.where(F.col("price").isNotNull()).groupBy("product_id", cents("price").alias("pc")).agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    up_to = F.sum("n").over(product.orderBy("pc").rowsBetween(Window.unboundedPreceding, 0))
    place = (F.sum("n").over(product) - 1) * percent
    ranked = prices.withColumns({"up_to": up_to, "place": place})
    below = F.floor(F.col("place") / 100)
    return (
        ranked.groupBy("product_id")
        .agg(
            F.min(F.when(F.col("up_to") > below, F.col("pc"))).alias("low"),
            F.min(F.when(F.col("up_to") > below + 1, F.col("pc"))).alias("high"),
            (F.max("place") % 100).alias("rest"),
        )
        .select(
            "product_id",
            div_half_up(
                F.col("low") * (100 - F.col("rest")) + F.coalesce("high", "low") * F.col("rest"), F.lit(100)
            ).cast("long").alias("list_cents"),
        )
    )


def item_markdowns(t: T) -> DataFrame:
    """Lines sold below their product's highest price, with discount value and rate.

    A table bundle may hold them ready-made, as several analyses start from them.
    """
    if "item_markdowns" in t:
        return t["item_markdowns"]
    lines = _lines(t)
    return _markdown_rows(_per_product_list(lines, F.max(cents("price"))))


ITEM_MARKDOWNS_SQL = """
WITH l AS (
  SELECT order_id, seller_id, product_id, CAST(ROUND(price * 100) AS BIGINT) AS pc FROM order_items
), lp AS (SELECT product_id, MAX(pc) AS lc FROM l GROUP BY product_id)
SELECT l.order_id, l.seller_id, l.product_id,
       CAST(lp.lc / 100 AS DECIMAL(10,2)) AS list_price, CAST(l.pc / 100 AS DECIMAL(10,2)) AS paid_price,
       CAST((lp.lc - l.pc) / 100 AS DECIMAL(10,2)) AS discount_value,
       CAST(ROUND((lp.lc - l.pc) * 10000.0 / lp.lc) / 10000 AS DECIMAL(6,4)) AS discount_rate
FROM l JOIN lp ON l.product_id = lp.product_id
WHERE l.pc < lp.lc
"""


def list_price_median(t: T) -> DataFrame:
    """Markdown lines against the product's median price (rounded to cents)."""
    lines = _lines(t)
    return _markdown_rows(_with_list_price(lines, _percentile_cents(lines, 50)))


LIST_PRICE_MEDIAN_SQL = """
WITH l AS (
  SELECT order_id, seller_id, product_id, CAST(ROUND(price * 100) AS BIGINT) AS pc FROM order_items
), s AS (
  SELECT product_id, list_sort(list(pc)) AS p, (count(pc) - 1) * 50 AS place FROM l WHERE pc IS NOT NULL GROUP BY product_id
), lp AS (
  SELECT product_id, (p[place // 100 + 1] * (100 - place % 100)
                      + p[least(place // 100 + 2, len(p))] * (place % 100) + 50) // 100 AS lc FROM s
)
SELECT l.order_id, l.seller_id, l.product_id,
       CAST(lp.lc / 100 AS DECIMAL(10,2)) AS list_price, CAST(l.pc / 100 AS DECIMAL(10,2)) AS paid_price,
       CAST((lp.lc - l.pc) / 100 AS DECIMAL(10,2)) AS discount_value,
       CAST(ROUND((lp.lc - l.pc) * 10000.0 / lp.lc) / 10000 AS DECIMAL(6,4)) AS discount_rate
FROM l JOIN lp ON l.product_id = lp.product_id
WHERE l.pc < lp.lc
"""


def list_price_percentile(t: T, percent: int = 95) -> DataFrame:
    """Markdown lines against the product's continuous percentile price (rounded to cents)."""
    lines = _lines(t)
    return _markdown_rows(_with_list_price(lines, _percentile_cents(lines, percent)))


LIST_PRICE_PERCENTILE_SQL = LIST_PRICE_MEDIAN_SQL.replace("* 50 AS place", "* 95 AS place")


def list_price_mode(t: T) -> DataFrame:
    """Markdown lines against the product's most frequent price; ties go to the lowest price."""
    lines = _lines(t)
    freq = (
        lines.where(F.col("price").isNotNull())
        .groupBy("product_id", cents("price").alias("pc"))
        .agg(F.count("*").alias("n"))
    )
    # Highest count wins; among equal counts the lowest price (largest -price).
    per_product = freq.groupBy("product_id").agg(
        F.max_by("pc", F.struct(F.col("n"), -F.col("pc"))).alias("list_cents")
    )
    return _markdown_rows(_with_list_price(lines, per_product))


LIST_PRICE_MODE_SQL = """
WITH l AS (
  SELECT order_id, seller_id, product_id, CAST(ROUND(price * 100) AS BIGINT) AS pc FROM order_items
), f AS (SELECT product_id, pc, COUNT(*) AS n FROM l WHERE pc IS NOT NULL GROUP BY 1, 2),
lp AS (SELECT product_id, arg_max(pc, n * 100000000000 - pc) AS lc FROM f GROUP BY product_id)
SELECT l.order_id, l.seller_id, l.product_id,
       CAST(lp.lc / 100 AS DECIMAL(10,2)) AS list_price, CAST(l.pc / 100 AS DECIMAL(10,2)) AS paid_price,
       CAST((lp.lc - l.pc) / 100 AS DECIMAL(10,2)) AS discount_value,
       CAST(ROUND((lp.lc - l.pc) * 10000.0 / lp.lc) / 10000 AS DECIMAL(6,4)) AS discount_rate
FROM l JOIN lp ON l.product_id = lp.product_id
WHERE l.pc < lp.lc
"""


def list_price_category(t: T) -> DataFrame:
    """Markdown lines against the exact mean price of the product's category (rounded to cents).

    The category means are handed to the products (one row each) and the
    lines meet them by ``product_id``, the key they are already partitioned
    by from the products join, so lines are never shuffled by category, a key
    that a few big categories make hot.
    """
    products = t["products"].select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    lines = _lines(t).join(products, "product_id")
    per_category = lines.groupBy("product_category_name").agg(
        div_half_up(F.sum(cents("price")), F.count("price")).cast("long").alias("list_cents")
    )
    per_product = products.join(per_category, "product_category_name").select("product_id", "list_cents")
    return _markdown_rows(_with_list_price(lines, per_product))


LIST_PRICE_CATEGORY_SQL = """
WITH l AS (
  SELECT i.order_id, i.seller_id, i.product_id, p.product_category_name AS cat,
         CAST(ROUND(i.price * 100) AS BIGINT) AS pc
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE p.product_category_name IS NOT NULL
), lp AS (SELECT cat, CAST(ROUND(SUM(pc) / COUNT(pc)) AS BIGINT) AS lc FROM l GROUP BY cat)
SELECT l.order_id, l.seller_id, l.product_id,
       CAST(lp.lc / 100 AS DECIMAL(10,2)) AS list_price, CAST(l.pc / 100 AS DECIMAL(10,2)) AS paid_price,
       CAST((lp.lc - l.pc) / 100 AS DECIMAL(10,2)) AS discount_value,
       CAST(ROUND((lp.lc - l.pc) * 10000.0 / lp.lc) / 10000 AS DECIMAL(6,4)) AS discount_rate
FROM l JOIN lp ON l.cat = lp.cat
WHERE l.pc < lp.lc
"""


def list_price_trailing(t: T, days: int = 30) -> DataFrame:
    """Markdown lines against the product's highest price over ``days`` days up to the purchase.

    The trailing maximum is a range window per product.  Lines are first
    reduced to one row per (product, purchase second).  To keep a hot product
    from landing in one task, its timeline is cut into ``days``-long buckets:
    each bucket is evaluated together with a copy of the bucket before it,
    which covers every look-back, and only the bucket's own instants are kept.
    A window partition therefore holds at most two buckets of distinct
    seconds (about 5.2 million rows for 30 days), however many lines the
    product has.
    """
    span = days * DAY_SECONDS
    orders = t["order_headers"].select(
        "order_id", epoch_seconds(F.col("order_purchase_timestamp")).alias("ts")
    ).where(F.col("ts").isNotNull())
    lines = _lines(t).join(orders, "order_id")
    per_instant = lines.groupBy("product_id", "ts").agg(F.max(cents("price")).alias("m"))
    bucket = F.floor(F.col("ts") / span)
    copies = per_instant.select(
        "product_id",
        "ts",
        "m",
        F.explode(
            F.array(
                F.struct(bucket.alias("b"), F.lit(True).alias("own")),
                F.struct((bucket + 1).alias("b"), F.lit(False).alias("own")),
            )
        ).alias("c"),
    ).select("product_id", "ts", "m", "c.b", "c.own")
    w = Window.partitionBy("product_id", "b").orderBy("ts").rangeBetween(-span, 0)
    trailing = (
        copies.select("product_id", "ts", "own", F.max("m").over(w).alias("list_cents"))
        .where("own")
        .drop("own")
    )
    return _markdown_rows(lines.join(trailing, ["product_id", "ts"]))


LIST_PRICE_TRAILING_SQL = """
WITH l AS (
  SELECT i.order_id, i.seller_id, i.product_id, CAST(ROUND(i.price * 100) AS BIGINT) AS pc,
         strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
), w AS (
  SELECT *, MAX(pc) OVER (PARTITION BY product_id ORDER BY ts
                          RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS lc
  FROM l
)
SELECT order_id, seller_id, product_id,
       CAST(lc / 100 AS DECIMAL(10,2)) AS list_price, CAST(pc / 100 AS DECIMAL(10,2)) AS paid_price,
       CAST((lc - pc) / 100 AS DECIMAL(10,2)) AS discount_value,
       CAST(ROUND((lc - pc) * 10000.0 / lc) / 10000 AS DECIMAL(6,4)) AS discount_rate
FROM w WHERE pc < lc
"""


# Voucher shares are also kept as exact integers in units of 1e-12 cents, so
# per-seller sums and means do not depend on the order of floating-point adds.
SHARE_UNITS_PER_CENT = 10**12
RATE_UNITS = 10**18


def _voucher_shares(t: T) -> DataFrame:
    """Per (order, seller) of a delivered order with an unpaid remainder: the order's
    discount and expected total and the seller's part of it, all in cents."""
    line_total = cents("price") + cents("freight_value")
    per_seller = t["order_items"].groupBy("order_id", "seller_id").agg(
        F.sum(line_total).alias("seller_cents")
    )
    expected = per_seller.groupBy("order_id").agg(F.sum("seller_cents").alias("expected"))
    payments = t["order_payments"]
    paid = (
        payments.where(F.lower("payment_type") != "voucher")
        .groupBy("order_id")
        .agg(F.sum(cents("payment_value")).alias("paid"))
    )
    discounts = (
        expected.join(paid, "order_id")
        .join(_delivered(t), "order_id", "left_semi")
        .select("order_id", "expected", (F.col("expected") - F.col("paid")).alias("discount"))
        .where(F.col("discount") > 0)
    )
    return per_seller.join(discounts, "order_id")


def _share_units(shares: DataFrame) -> Column:
    """The seller's share of the discount in 1e-12 cents, rounded half away from zero."""
    d = F.col("discount").cast("decimal(38,0)")
    return div_half_up(d * F.col("seller_cents") * SHARE_UNITS_PER_CENT, F.col("expected"))


def _share_rate_units(shares: DataFrame) -> Column:
    """share / seller total (= discount / expected) in 1e-18, null when the seller total is 0."""
    d = F.col("discount").cast("decimal(38,0)")
    return F.when(F.col("seller_cents") != 0, div_half_up(d * RATE_UNITS, F.col("expected")))


def voucher_allocation(t: T) -> DataFrame:
    """Each delivered order's unpaid remainder split among its sellers by their share of the order."""
    share = (
        F.col("discount").cast("double") * F.col("seller_cents").cast("double") / F.col("expected").cast("double") / 100
    )
    return _voucher_shares(t).select(
        "seller_id",
        "order_id",
        share.alias("seller_discount_value"),
        from_cents("seller_cents", 18).alias("seller_order_total"),
    )


VOUCHER_ALLOCATION_SQL = """
WITH ps AS (
  SELECT order_id, seller_id, SUM(CAST(ROUND(price * 100) AS BIGINT) + CAST(ROUND(freight_value * 100) AS BIGINT)) AS sc
  FROM order_items GROUP BY 1, 2
), ex AS (SELECT order_id, SUM(sc) AS expected FROM ps GROUP BY 1),
pd AS (
  SELECT order_id, SUM(CAST(ROUND(payment_value * 100) AS BIGINT)) AS paid
  FROM order_payments WHERE lower(payment_type) <> 'voucher' GROUP BY 1
), d AS (
  SELECT ex.order_id, ex.expected, ex.expected - pd.paid AS discount
  FROM ex JOIN pd ON ex.order_id = pd.order_id
  JOIN order_headers o ON o.order_id = ex.order_id
  WHERE lower(o.order_status) = 'delivered' AND ex.expected - pd.paid > 0
)
SELECT ps.seller_id, ps.order_id, d.discount::DOUBLE * ps.sc / d.expected / 100 AS seller_discount_value,
       CAST(ps.sc / 100 AS DECIMAL(18,2)) AS seller_order_total
FROM ps JOIN d ON ps.order_id = d.order_id
"""


def non_voucher_shortfalls(t: T) -> DataFrame:
    """Voucher-allocation shares of orders that used no voucher at all (unbooked discounts)."""
    voucher_orders = t["order_payments"].where(F.lower("payment_type") == "voucher").select("order_id")
    return voucher_allocation(t).join(voucher_orders, "order_id", "left_anti").select(
        "seller_id", "order_id", "seller_discount_value", "seller_order_total"
    )


NON_VOUCHER_SHORTFALLS_SQL = (
    "SELECT * FROM (" + VOUCHER_ALLOCATION_SQL + ") va WHERE va.order_id NOT IN "
    "(SELECT order_id FROM order_payments WHERE lower(payment_type) = 'voucher')"
)


def _reconcile(per_order: DataFrame) -> DataFrame:
    t, p, e = F.col("T"), F.col("P"), F.col("E")
    return per_order.agg(
        F.count("*").alias("orders_total"),
        F.count_if(t == p).alias("paid_eq_price"),
        F.count_if(t == e).alias("paid_eq_price_plus_freight"),
        F.count_if((t >= p) & (t <= e)).alias("paid_between_price_and_price_plus_freight"),
        F.count_if(t < p).alias("paid_less_than_price"),
        F.count_if(t > e).alias("paid_above_price_plus_freight"),
    )


def _order_sides(t: T) -> DataFrame:
    lines = t["order_items"].groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.sum(cents("price")).alias("P"),
        F.sum(cents("price") + cents("freight_value")).alias("E"),
    )
    pays = t["order_payments"].groupBy("order_id").agg(
        F.count("*").alias("m"), F.sum(cents("payment_value")).alias("T")
    )
    return lines.join(pays, "order_id")


def payment_reconciliation(t: T) -> DataFrame:
    """Order classification on the line-times-payment join: prices count once per payment
    and payments once per line.  Both sides are summed per order first and scaled by
    the other side's row count, which equals summing the joined rows."""
    sides = _order_sides(t)
    fanned = sides.select(
        (F.col("P") * F.col("m")).alias("P"),
        (F.col("E") * F.col("m")).alias("E"),
        (F.col("T") * F.col("n")).alias("T"),
    )
    return _reconcile(fanned)


PAYMENT_RECONCILIATION_SQL = """
WITH j AS (
  SELECT i.order_id, SUM(CAST(ROUND(i.price * 100) AS BIGINT)) AS P,
         SUM(CAST(ROUND(i.price * 100) AS BIGINT) + CAST(ROUND(i.freight_value * 100) AS BIGINT)) AS E,
         SUM(CAST(ROUND(p.payment_value * 100) AS BIGINT)) AS T
  FROM order_items i JOIN order_payments p ON i.order_id = p.order_id
  GROUP BY i.order_id
)
SELECT COUNT(*) AS orders_total, COUNT(*) FILTER (WHERE T = P) AS paid_eq_price,
       COUNT(*) FILTER (WHERE T = E) AS paid_eq_price_plus_freight,
       COUNT(*) FILTER (WHERE T BETWEEN P AND E) AS paid_between_price_and_price_plus_freight,
       COUNT(*) FILTER (WHERE T < P) AS paid_less_than_price,
       COUNT(*) FILTER (WHERE T > E) AS paid_above_price_plus_freight
FROM j
"""


def payment_reconciliation_true_sums(t: T) -> DataFrame:
    """The same classification with each side summed on its own, nothing double-counted."""
    return _reconcile(_order_sides(t))


PAYMENT_RECONCILIATION_TRUE_SUMS_SQL = """
WITH l AS (
  SELECT order_id, SUM(CAST(ROUND(price * 100) AS BIGINT)) AS P,
         SUM(CAST(ROUND(price * 100) AS BIGINT) + CAST(ROUND(freight_value * 100) AS BIGINT)) AS E
  FROM order_items GROUP BY 1
), p AS (SELECT order_id, SUM(CAST(ROUND(payment_value * 100) AS BIGINT)) AS T FROM order_payments GROUP BY 1),
j AS (SELECT l.P, l.E, p.T FROM l JOIN p ON l.order_id = p.order_id)
SELECT COUNT(*) AS orders_total, COUNT(*) FILTER (WHERE T = P) AS paid_eq_price,
       COUNT(*) FILTER (WHERE T = E) AS paid_eq_price_plus_freight,
       COUNT(*) FILTER (WHERE T BETWEEN P AND E) AS paid_between_price_and_price_plus_freight,
       COUNT(*) FILTER (WHERE T < P) AS paid_less_than_price,
       COUNT(*) FILTER (WHERE T > E) AS paid_above_price_plus_freight
FROM j
"""


def price_vs_freight(t: T) -> DataFrame:
    """How often price is above, equal to or below freight, and the mean difference."""
    p, f = F.col("price"), F.col("freight_value")
    diff = F.when(p.isNotNull() & f.isNotNull(), cents(p) - cents(f))
    return t["order_items"].agg(
        F.count("*").alias("items_total"),
        F.count_if(p == f).alias("price_eq_freight"),
        F.count_if(p > f).alias("price_gt_freight"),
        F.count_if(p < f).alias("price_lt_freight"),
        (F.sum(diff) / F.count(diff) / 100).alias("avg_price_minus_freight"),
    )


PRICE_VS_FREIGHT_SQL = """
SELECT COUNT(*) AS items_total, COUNT(*) FILTER (WHERE price = freight_value) AS price_eq_freight,
       COUNT(*) FILTER (WHERE price > freight_value) AS price_gt_freight,
       COUNT(*) FILTER (WHERE price < freight_value) AS price_lt_freight,
       SUM(CAST(ROUND(price * 100) AS BIGINT) - CAST(ROUND(freight_value * 100) AS BIGINT))
         / COUNT(price - freight_value) / 100 AS avg_price_minus_freight
FROM order_items
"""


def _rate_units(rate: Column) -> Column:
    """A decimal(6,4) rate as whole ten-thousandths."""
    return (rate * 10000).cast("long")


def _markdown_seller_metrics(markdowns: DataFrame) -> DataFrame:
    units = _rate_units(F.col("discount_rate"))
    return markdowns.groupBy("seller_id").agg(
        F.count("*").alias("count"),
        F.sum(cents("list_price")).alias("potential_c"),
        F.sum(cents("paid_price")).alias("actual_c"),
        F.sum(cents("discount_value")).alias("discount_c"),
        F.sum(units).alias("rate_sum"),
        F.count(units).alias("rate_n"),
        F.max("discount_rate").alias("max_discount_rate"),
    )


def _mean_rate(sum_units: Column, n: Column) -> Column:
    return ratio_half_up(sum_units, n * 10000, 4, 6)


def top_markdown_sellers(t: T, more_than: int = 50, k: int = 20) -> DataFrame:
    """Sellers with more than ``more_than`` markdown lines, ranked by mean markdown rate."""
    m = _markdown_seller_metrics(item_markdowns(t)).where(F.col("count") > more_than)
    return (
        m.select(
            "seller_id",
            F.col("count").alias("sales_count"),
            from_cents("discount_c", 18).alias("total_discount"),
            _mean_rate(F.col("rate_sum"), F.col("rate_n")).alias("avg_discount_rate"),
            F.col("max_discount_rate").cast("decimal(6,4)").alias("max_discount_rate"),
        )
        .orderBy(F.desc("avg_discount_rate"), "seller_id")
        .limit(k)
    )


TOP_MARKDOWN_SELLERS_SQL = (
    "WITH md AS (" + ITEM_MARKDOWNS_SQL + """)
SELECT seller_id, COUNT(*) AS sales_count, CAST(SUM(discount_value) AS DECIMAL(18,2)) AS total_discount,
       CAST(ROUND(AVG(discount_rate), 4) AS DECIMAL(6,4)) AS avg_discount_rate,
       CAST(MAX(discount_rate) AS DECIMAL(6,4)) AS max_discount_rate
FROM md GROUP BY seller_id HAVING COUNT(*) > 50
ORDER BY avg_discount_rate DESC, seller_id LIMIT 20
"""
)


def top_voucher_sellers(t: T, k: int = 20) -> DataFrame:
    """Sellers with the most orders carrying an unpaid remainder.

    Amounts and rates are summed as exact integers (see ``SHARE_UNITS_PER_CENT``)
    and rounded half away from zero once, per seller.
    """
    shares = _voucher_shares(t)
    units = _share_units(shares)
    rate_units = _share_rate_units(shares)
    m = shares.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("discounted_orders"),
        F.sum(units).alias("u"),
        F.count(units).alias("n"),
        F.sum(rate_units).alias("ru"),
        F.count(rate_units).alias("rn"),
    )
    brl = SHARE_UNITS_PER_CENT * 100
    return (
        m.select(
            "seller_id",
            "discounted_orders",
            ratio_half_up(F.col("u"), F.col("n").cast("decimal(38,0)") * brl, 2, 18).alias("avg_discount_amount"),
            ratio_half_up(F.col("u"), F.lit(brl), 2, 18).alias("total_discount_amount"),
            ratio_half_up(F.col("ru"), F.col("rn").cast("decimal(38,0)") * RATE_UNITS, 4, 6).alias("avg_discount_rate"),
        )
        .orderBy(F.desc("discounted_orders"), F.desc_nulls_last("avg_discount_rate"), "seller_id")
        .limit(k)
    )


VOUCHER_SHARES_SQL = VOUCHER_ALLOCATION_SQL.replace(
    "CAST(ps.sc / 100 AS DECIMAL(18,2)) AS seller_order_total",
    "CAST(ps.sc / 100 AS DECIMAL(18,2)) AS seller_order_total, ps.sc, d.discount, d.expected, "
    "(2 * d.discount::HUGEINT * ps.sc * 1000000000000 + d.expected) // (2 * d.expected) AS units, "
    "CASE WHEN ps.sc <> 0 THEN (2 * d.discount::HUGEINT * 1000000000000000000 + d.expected) "
    "// (2 * d.expected) END AS rate_units",
)

TOP_VOUCHER_SELLERS_SQL = (
    "WITH va AS (" + VOUCHER_SHARES_SQL + """)
SELECT seller_id, COUNT(DISTINCT order_id) AS discounted_orders,
       CAST(((2 * SUM(units) + COUNT(units)::HUGEINT * 1000000000000) // (2 * COUNT(units)::HUGEINT * 1000000000000)) / 100
            AS DECIMAL(18,2)) AS avg_discount_amount,
       CAST(((2 * SUM(units) + 1000000000000) // 2000000000000) / 100 AS DECIMAL(18,2)) AS total_discount_amount,
       CAST(((2 * SUM(rate_units) + COUNT(rate_units)::HUGEINT * 100000000000000)
            // (2 * COUNT(rate_units)::HUGEINT * 100000000000000)) / 10000 AS DECIMAL(6,4)) AS avg_discount_rate
FROM va GROUP BY seller_id
ORDER BY discounted_orders DESC, avg_discount_rate DESC, seller_id LIMIT 20
"""
)


def _reviews_per_order(t: T) -> DataFrame:
    """Per order: review rows, sum of scores and number of non-null scores."""
    return review_scores(t).groupBy("order_id").agg(
        F.count("*").alias("r_rows"),
        F.sum("review_score").alias("r_sum"),
        F.count("review_score").alias("r_n"),
    )


def _score_per_seller(weighted_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review score sums per seller over (order_id, seller_id, w) rows, each order's
    reviews counted ``w`` times; sellers without any review row drop out."""
    j = weighted_orders.join(reviews, "order_id")
    return j.groupBy("seller_id").agg(
        F.sum(F.col("w") * F.col("r_rows")).alias("score_rows"),
        F.sum(F.col("w") * F.col("r_sum")).alias("score_sum"),
        F.sum(F.col("w") * F.col("r_n")).alias("score_n"),
    ).where(F.col("score_rows") > 0)


def markdown_effectiveness(t: T, k: int = 10) -> DataFrame:
    """Sellers losing the largest share of potential revenue to markdowns, with their review score.

    The score averages every delivered line of the seller, discounted or not,
    times each review of its order.
    """
    m = _markdown_seller_metrics(item_markdowns(t))
    delivered_lines = (
        t["order_items"]
        .select("order_id", "seller_id")
        .join(_delivered(t), "order_id", "left_semi")
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("w"))
    )
    score = _score_per_seller(delivered_lines, _reviews_per_order(t))
    loss_c = F.col("potential_c") - F.col("actual_c")
    return (
        m.join(score, "seller_id")
        .select(
            "seller_id",
            F.col("count").alias("discounted_sales_count"),
            from_cents("potential_c", 18).alias("potential_revenue"),
            from_cents("actual_c", 18).alias("actual_revenue"),
            from_cents("discount_c", 18).alias("total_discount_value"),
            _mean_rate(F.col("rate_sum"), F.col("rate_n")).alias("avg_discount_rate"),
            F.col("max_discount_rate").cast("decimal(6,4)").alias("max_discount_rate"),
            from_cents(loss_c, 18).alias("revenue_loss"),
            ratio_half_up(loss_c, F.col("potential_c"), 4, 6).alias("revenue_loss_rate"),
            (F.col("score_sum") / F.col("score_n")).alias("avg_review_score"),
        )
        .orderBy(F.desc_nulls_last("revenue_loss_rate"), "seller_id")
        .limit(k)
    )


MARKDOWN_EFFECTIVENESS_SQL = (
    "WITH md AS (" + ITEM_MARKDOWNS_SQL + """),
sm AS (
  SELECT seller_id, COUNT(*) AS discounted_sales_count, SUM(list_price) AS potential_revenue,
         SUM(paid_price) AS actual_revenue, SUM(discount_value) AS total_discount_value,
         ROUND(AVG(discount_rate), 4) AS avg_discount_rate, MAX(discount_rate) AS max_discount_rate
  FROM md GROUP BY seller_id
), sr AS (
  SELECT i.seller_id, AVG(r.review_score) AS avg_review_score
  FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
  JOIN order_reviews r ON r.order_id = o.order_id
  WHERE lower(o.order_status) = 'delivered' GROUP BY i.seller_id
)
SELECT sm.seller_id, sm.discounted_sales_count,
       CAST(sm.potential_revenue AS DECIMAL(18,2)) AS potential_revenue,
       CAST(sm.actual_revenue AS DECIMAL(18,2)) AS actual_revenue,
       CAST(sm.total_discount_value AS DECIMAL(18,2)) AS total_discount_value,
       CAST(sm.avg_discount_rate AS DECIMAL(6,4)) AS avg_discount_rate,
       CAST(sm.max_discount_rate AS DECIMAL(6,4)) AS max_discount_rate,
       CAST(sm.potential_revenue - sm.actual_revenue AS DECIMAL(18,2)) AS revenue_loss,
       CAST(ROUND((sm.potential_revenue - sm.actual_revenue) / sm.potential_revenue, 4) AS DECIMAL(6,4)) AS revenue_loss_rate,
       sr.avg_review_score
FROM sm JOIN sr ON sm.seller_id = sr.seller_id
ORDER BY revenue_loss_rate DESC, sm.seller_id LIMIT 10
"""
)


def voucher_effectiveness(t: T, k: int = 10) -> DataFrame:
    """Sellers giving away the largest share of sales through unpaid remainders, with review score.

    The total given away is an exact integer sum of the shares, so it is the
    same whatever order the rows are added in.
    """
    shares = _voucher_shares(t)
    m = shares.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("discounted_orders"),
        F.sum("seller_cents").alias("sales_c"),
        F.sum(_share_units(shares)).alias("u"),
    )
    weights = shares.select("order_id", "seller_id", F.lit(1).alias("w"))
    score = _score_per_seller(weights, _reviews_per_order(t))
    rate = ratio_half_up(F.col("u"), F.col("sales_c").cast("decimal(38,0)") * SHARE_UNITS_PER_CENT, 4, 6)
    return (
        m.join(score, "seller_id")
        .select(
            "seller_id",
            "discounted_orders",
            from_cents("sales_c", 18).alias("total_sales_value"),
            (F.col("u").cast("double") / float(SHARE_UNITS_PER_CENT * 100)).alias("total_discount_value"),
            rate.alias("avg_discount_rate"),
            rate.alias("revenue_loss_rate"),
            (F.col("score_sum") / F.col("score_n")).alias("avg_review_score"),
        )
        .orderBy(F.desc_nulls_last("avg_discount_rate"), "seller_id")
        .limit(k)
    )


VOUCHER_EFFECTIVENESS_SQL = (
    "WITH va AS (" + VOUCHER_SHARES_SQL + """),
sm AS (
  SELECT seller_id, COUNT(DISTINCT order_id) AS discounted_orders, SUM(sc) AS sales_c, SUM(units) AS u
  FROM va GROUP BY seller_id
), sr AS (
  SELECT va.seller_id, AVG(r.review_score) AS avg_review_score
  FROM va JOIN order_reviews r ON r.order_id = va.order_id GROUP BY va.seller_id
)
SELECT sm.seller_id, sm.discounted_orders, CAST(sm.sales_c / 100 AS DECIMAL(18,2)) AS total_sales_value,
       sm.u::DOUBLE / 100000000000000 AS total_discount_value,
       CAST(((20000 * sm.u + sm.sales_c * 1000000000000) // (2 * sm.sales_c * 1000000000000)) / 10000 AS DECIMAL(6,4))
         AS avg_discount_rate,
       CAST(((20000 * sm.u + sm.sales_c * 1000000000000) // (2 * sm.sales_c * 1000000000000)) / 10000 AS DECIMAL(6,4))
         AS revenue_loss_rate,
       sr.avg_review_score
FROM sm JOIN sr ON sm.seller_id = sr.seller_id
ORDER BY avg_discount_rate DESC, sm.seller_id LIMIT 10
"""
)


def effective_discount_sellers(
    t: T,
    min_sales: int = 20,
    rate: tuple[float, float] = (0.10, 0.30),
    max_loss: float = 0.20,
    min_score: float = 4.0,
) -> DataFrame:
    """Sellers with moderate markdowns that cost little potential revenue and still earn good reviews.

    The score averages each markdown line of a delivered order times each
    review of that order.
    """
    md = item_markdowns(t)
    m = _markdown_seller_metrics(md)
    delivered_md = (
        md.select("order_id", "seller_id")
        .join(_delivered(t), "order_id", "left_semi")
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("w"))
    )
    score = _score_per_seller(delivered_md, _reviews_per_order(t)).select(
        "seller_id", ratio_half_up(F.col("score_sum"), F.col("score_n"), 2, 5).alias("avg_review_score")
    )
    loss_c = F.col("potential_c") - F.col("actual_c")
    avg_rate = _mean_rate(F.col("rate_sum"), F.col("rate_n"))
    lo, hi = rate
    return (
        m.join(score, "seller_id")
        .where(
            (F.col("count") >= min_sales)
            & avg_rate.between(F.lit(lo).cast("decimal(6,4)"), F.lit(hi).cast("decimal(6,4)"))
            & (loss_c.cast("decimal(38,0)") < F.col("potential_c").cast("decimal(38,0)") * F.lit(max_loss).cast("decimal(6,4)"))
            & (F.col("avg_review_score") >= F.lit(min_score).cast("decimal(5,2)"))
        )
        .select(
            "seller_id",
            F.col("count").alias("discounted_sales_count"),
            from_cents("potential_c", 18).alias("potential_revenue"),
            from_cents("actual_c", 18).alias("actual_revenue"),
            from_cents("discount_c", 18).alias("total_discount_value"),
            avg_rate.alias("avg_discount_rate"),
            ratio_half_up(loss_c, F.col("potential_c"), 4, 6).alias("revenue_loss_rate"),
            "avg_review_score",
        )
        .orderBy(F.desc("avg_discount_rate"), "seller_id")
    )


EFFECTIVE_DISCOUNT_SELLERS_SQL = (
    "WITH md AS (" + ITEM_MARKDOWNS_SQL + """),
sm AS (
  SELECT seller_id, COUNT(*) AS discounted_sales_count, SUM(list_price) AS potential_revenue,
         SUM(paid_price) AS actual_revenue, SUM(discount_value) AS total_discount_value,
         ROUND(AVG(discount_rate), 4) AS avg_discount_rate
  FROM md GROUP BY seller_id
), sr AS (
  SELECT md.seller_id, ROUND(AVG(r.review_score), 2) AS avg_review_score
  FROM md JOIN order_headers o ON o.order_id = md.order_id AND lower(o.order_status) = 'delivered'
  JOIN order_reviews r ON r.order_id = o.order_id GROUP BY md.seller_id
)
SELECT sm.seller_id, sm.discounted_sales_count,
       CAST(sm.potential_revenue AS DECIMAL(18,2)) AS potential_revenue,
       CAST(sm.actual_revenue AS DECIMAL(18,2)) AS actual_revenue,
       CAST(sm.total_discount_value AS DECIMAL(18,2)) AS total_discount_value,
       CAST(sm.avg_discount_rate AS DECIMAL(6,4)) AS avg_discount_rate,
       CAST(ROUND((sm.potential_revenue - sm.actual_revenue) / sm.potential_revenue, 4) AS DECIMAL(6,4)) AS revenue_loss_rate,
       CAST(sr.avg_review_score AS DECIMAL(5,2)) AS avg_review_score
FROM sm LEFT JOIN sr ON sm.seller_id = sr.seller_id
WHERE sm.discounted_sales_count >= 20 AND sm.avg_discount_rate BETWEEN 0.10 AND 0.30
  AND (sm.potential_revenue - sm.actual_revenue) / sm.potential_revenue < 0.20
  AND sr.avg_review_score >= 4.0
ORDER BY sm.avg_discount_rate DESC
"""
)
