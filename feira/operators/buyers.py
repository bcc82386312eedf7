"""What persons buy: recency, frequency and money scores, and categories bought by the same people."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import cents, from_cents
from feira.functions.timestamps import DAY_SECONDS, TIMESTAMP_FORMAT, epoch_seconds
from feira.operators.sales import line_categories

T = Mapping[str, DataFrame]

# Each score's measure and the width of the value ranges in which it is ranked: a day, 1,000 orders, 100.00 of money.
SCORED = {"recency": DAY_SECONDS, "frequency": 1000, "money": 10_000}


def fifth_limits(persons: DataFrame) -> DataFrame:
    """One row with an array per measure of :data:`SCORED`: the values at which 1/5 to 4/5 of the persons are reached.

    Values are counted first.  Totals of value ranges are added up in order, then the values within each range, so no
    task sorts more than one range or the list of ranges.
    """
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.lit(w).alias("width")) for m, w in SCORED.items()])
    counts = persons.select(F.inline(measures)).groupBy("measure", "value", "width").agg(F.count("*").alias("n"))
    counts = counts.withColumn("range", F.floor(F.col("value") / F.col("width")))
    ranges = counts.groupBy("measure", "range").agg(F.sum("n").alias("in_range"))
    measure = Window.partitionBy("measure")
    ranges = ranges.select(
        "measure",
        "range",
        (F.sum("in_range").over(measure.orderBy("range")) - F.col("in_range")).alias("before"),
        F.sum("in_range").over(measure).alias("total"),
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))

    def fifths(persons_reached: Column) -> Column:
        return F.least(F.lit(4), F.floor(persons_reached * 5 / F.col("total"))).cast("int")

    reached = counts.join(ranges, ["measure", "range"]).withColumn("upto", upto)
    passed = reached.withColumn("times", fifths(F.col("upto")) - fifths(F.col("upto") - F.col("n"))).where("times > 0")
    repeated = F.array_repeat("value", F.col("times"))
    return passed.agg(*[F.flatten(F.collect_list(F.when(F.col("measure") == m, repeated))).alias(m) for m in SCORED])


def buyer_scores(t: T) -> DataFrame:
    """Per buying person: latest purchase, orders, amount paid, and a score from 1 to 5 for each.

    A score is 1 plus the whole part of 5 x the share of persons with a strictly worse value, so equal values score
    alike.  Orders without a purchase time do not count.
    """
    paid = t["order_payments"].groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid"))
    orders = t["order_headers"].where("order_purchase_timestamp is not null").select("order_id", "customer_id", "order_purchase_timestamp")
    persons = (
        orders.join(paid, "order_id", "left")
        .join(t["customers"].select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last"),
            F.count("*").alias("frequency"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast("long").alias("money"),
        )
        .withColumn("recency", epoch_seconds(F.col("last")))
    )
    limits = fifth_limits(persons).select(F.struct(*SCORED)).scalar()

    def score(measure: str) -> Column:
        passed = [(F.col(measure) > limits[measure][fifth]).cast("int") for fifth in range(4)]
        return sum(passed, F.lit(1)).alias(f"{measure}_score")

    return persons.select(
        "customer_unique_id",
        F.to_timestamp_ntz("last", F.lit(TIMESTAMP_FORMAT)).alias("last_purchase"),
        F.col("frequency").alias("orders"),
        from_cents("money").alias("paid"),
        *[score(measure) for measure in SCORED],
    )


BUYER_SCORES_SQL = """
WITH paid AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM order_payments GROUP BY 1),
p AS (
  SELECT c.customer_unique_id, MAX(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS last_purchase,
         COUNT(*) AS orders, CAST(COALESCE(SUM(paid.paid), 0) AS DECIMAL(38,2)) AS paid
  FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN paid ON paid.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1
)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY paid) - 1) // COUNT(*) OVER () AS INTEGER) AS money_score
FROM p
"""


def categories_bought_together(t: T) -> DataFrame:
    """Per ordered pair of categories bought by the same persons: how many, and how much more often than chance.

    Persons are counted per set of categories they buy before the sets are turned into pairs, so the number of pairs
    depends on the distinct sets, not on the persons.
    """
    bought = (
        line_categories(t)
        .where("category is not null")
        .select("order_id", "category")
        .distinct()
        .join(t["order_headers"].select("order_id", "customer_id"), "order_id")
        .join(t["customers"].select("customer_id", "customer_unique_id"), "customer_id")
    )
    sets = (
        bought.groupBy("customer_unique_id")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("persons"))
    )
    pairs = (
        sets.select("persons", "categories", F.explode("categories").alias("category"))
        .select("persons", "category", F.explode("categories").alias("other_category"))
        .groupBy("category", "other_category")
        .agg(F.sum("persons").alias("persons_both"))
    )
    alone = pairs.where("category = other_category")
    buyers = alone.select("category", F.col("persons_both").alias("buyers"))
    others = alone.select("other_category", F.col("persons_both").alias("other_buyers"))
    everyone = sets.agg(F.sum("persons")).scalar()
    both = F.col("persons_both")
    return (
        pairs.where("category <> other_category")
        .join(buyers, "category")
        .join(others, "other_category")
        .select(
            "category",
            "other_category",
            "persons_both",
            (both / F.col("buyers")).alias("confidence"),
            (both.cast("double") * everyone / (F.col("buyers").cast("double") * F.col("other_buyers"))).alias("lift"),
        )
    )


CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT c.customer_unique_id AS person, d.product_category_name_english AS category
  FROM order_items i JOIN order_headers o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
  JOIN products p ON i.product_id = p.product_id
  JOIN product_category_name_translation d ON p.product_category_name = d.product_category_name
  WHERE d.product_category_name_english IS NOT NULL
), n AS (SELECT category, COUNT(*) AS buyers FROM b GROUP BY 1)
SELECT x.category, y.category AS other_category, COUNT(*) AS persons_both, COUNT(*) / MAX(nx.buyers) AS confidence,
       COUNT(*) / MAX(nx.buyers) / (MAX(ny.buyers) / (SELECT COUNT(DISTINCT person) FROM b)) AS lift
FROM b x JOIN b y ON x.person = y.person AND x.category <> y.category
JOIN n nx ON nx.category = x.category JOIN n ny ON ny.category = y.category
GROUP BY 1, 2
"""
