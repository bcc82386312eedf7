"""Which new orders will arrive after their promised date: a logistic regression on past deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.timestamps import DAY_SECONDS, epoch_seconds

T = Mapping[str, DataFrame]

# What is known when an order is placed.
FEATURES = ("promised_days", "without_promise", "weekend", "lines", "between_states", "freight", "kilograms")


def order_features(t: T) -> DataFrame:
    """Per order: order_id, placed, delivered and promised times in seconds, and :data:`FEATURES`, never null."""
    orders = t["order_headers"].select(
        "order_id",
        "customer_id",
        epoch_seconds(F.col("order_purchase_timestamp")).alias("placed"),
        epoch_seconds(F.col("order_delivered_customer_date")).alias("delivered"),
        epoch_seconds(F.col("order_estimated_delivery_date")).alias("promised"),
    )
    orders = orders.join(t["customers"].select("customer_id", "customer_state"), "customer_id", "left")
    lines = (
        t["order_items"]
        .select("order_id", "product_id", "seller_id", "freight_value")
        .join(t["products"].select("product_id", "product_weight_g"), "product_id", "left")
        .join(t["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("freight_value").alias("freight"),
            (F.sum("product_weight_g") / 1000).alias("kilograms"),
            F.min("seller_state").alias("first_state"),
            F.max("seller_state").alias("last_state"),
        )
    )
    # Days since 1970-01-01, a Thursday: 2 and 3 are the days of a weekend.
    weekday = F.pmod(F.floor(F.col("placed") / DAY_SECONDS), F.lit(7))
    known = {
        "promised_days": (F.col("promised") - F.col("placed")) / DAY_SECONDS,
        "without_promise": F.col("promised").isNull(),
        "weekend": weekday.isin(2, 3),
        "lines": F.col("lines"),
        "between_states": (F.col("first_state") != F.col("customer_state")) | (F.col("last_state") != F.col("customer_state")),
        "freight": F.log1p(F.greatest("freight", F.lit(0.0))),
        "kilograms": F.log1p(F.greatest("kilograms", F.lit(0.0))),
    }
    return orders.join(lines, "order_id", "left").select(
        "order_id", "placed", "delivered", "promised", *[F.coalesce(known[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES]
    )


def late_delivery_model(t: T, cutoff: str = "2018-06-01 00:00:00") -> DataFrame:
    """Per order placed at or after ``cutoff``: the probability that it arrives late, and whether it did.

    The regression learns from orders placed and delivered before the cutoff.  If these are all late or all punctual,
    every order gets their share of late ones, and one half if there are none.  ``was_late`` is null while the delivery
    or the promised date is unknown.
    """
    orders = order_features(t).withColumn("was_late", F.col("delivered") > F.col("promised"))
    since = epoch_seconds(F.lit(cutoff))
    past = orders.where((F.col("placed") < since) & (F.col("delivered") < since) & F.col("was_late").isNotNull())
    past = past.select(F.col("was_late").cast("double").alias("label"), *FEATURES)
    new = orders.where(F.col("placed") >= since)
    late_share = past.agg(F.avg("label")).first()[0]
    if late_share in (None, 0.0, 1.0):
        probability = F.lit(0.5 if late_share is None else late_share)
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(vectors.transform(past))
        new = model.transform(vectors.transform(new))
        probability = vector_to_array("probability")[1]
    return new.select("order_id", probability.alias("late_probability"), "was_late")
