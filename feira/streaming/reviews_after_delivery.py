"""Reviews matched with deliveries while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.timestamps import TIMESTAMP_FORMAT, epoch_seconds
from feira.sources.marketplace import raw_schema

SCHEMA = "review_id string, order_id string, review_score bigint, delivered_at timestamp_ntz, reviewed_at timestamp_ntz, days_after int"


def matched_reviews(reviews: DataFrame, orders: DataFrame, within_days: int = 30, late_by: str | None = None) -> DataFrame:
    """Reviews written on the day of their order's delivery or up to ``within_days`` later; for streams or tables.

    Either side may arrive first: rows without a partner are kept for it.  ``late_by`` (for example '90 days') bounds
    how long.  It promises that no row is older than the newest one of its table by more than that; Spark then forgets
    rows whose partner can no longer come, and ignores later ones.
    """
    times = lambda column, name: [F.to_timestamp_ntz(F.col(column), F.lit(TIMESTAMP_FORMAT)).alias(name), F.timestamp_seconds(epoch_seconds(F.col(column))).alias(f"{name}_utc")]
    orders = orders.select(F.col("order_id").alias("delivered_order"), *times("order_delivered_customer_date", "delivered_at")).where("delivered_at is not null")
    reviews = reviews.select("review_id", "order_id", "review_score", *times("review_creation_date", "reviewed_at")).where("reviewed_at is not null")
    if late_by:
        orders, reviews = orders.withWatermark("delivered_at_utc", late_by), reviews.withWatermark("reviewed_at_utc", late_by)
    days_after = F.datediff(F.to_date("reviewed_at"), F.to_date("delivered_at"))
    # The bounds in hours follow from the days between; watermarks need them, on times that are the same in all time zones.
    days = lambda n: F.expr(f"interval {24 * n} hours")
    partner = (
        (F.col("order_id") == F.col("delivered_order"))
        & (F.col("reviewed_at_utc") > F.col("delivered_at_utc") - days(1))
        & (F.col("reviewed_at_utc") < F.col("delivered_at_utc") + days(within_days + 1))
        & days_after.between(0, within_days)
    )
    return reviews.join(orders, partner).select("review_id", "order_id", "review_score", "delivered_at", "reviewed_at", days_after.alias("days_after"))


def stream_reviews_after_delivery(
    spark: SparkSession,
    reviews_path: str,
    orders_path: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    late_by: str | None = None,
) -> DataFrame:
    """Consume every review and order file available and return all matches so far.

    Offsets and rows without a partner live in the checkpoint.  Each micro-batch has its own folder, which is written
    anew when the batch is repeated after a failure, so a stop at any point neither loses nor repeats a match.
    """

    def read(name: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(raw_schema(name))
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    matches = matched_reviews(read("order_reviews", reviews_path), read("order_headers", orders_path), late_by=late_by)
    query = matches.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(keep).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(SCHEMA).parquet(f"{output_dir}/*")


# Once both streams are consumed, the matches are those of the whole tables.
REVIEWS_AFTER_DELIVERY_SQL = """
WITH o AS (SELECT order_id, strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered_at FROM order_headers),
r AS (SELECT *, strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS reviewed_at FROM order_reviews)
SELECT r.review_id, r.order_id, r.review_score, delivered_at, reviewed_at,
       CAST(reviewed_at AS DATE) - CAST(delivered_at AS DATE) AS days_after
FROM r JOIN o ON r.order_id = o.order_id
WHERE CAST(reviewed_at AS DATE) - CAST(delivered_at AS DATE) BETWEEN 0 AND 30
"""
