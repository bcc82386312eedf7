"""Running payment totals per customer state while payment rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.numeric import cents, from_cents
from feira.operators.explore import PAYMENTS_BY_STATE_SQL
from feira.session import new_output_dir
from feira.sources.marketplace import raw_schema


def order_states(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer state of every order (exact equality; orders without a customer drop out)."""
    return (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .select("order_id", "customer_state")
    )


def running_state_totals(payments: DataFrame, order_state: DataFrame) -> DataFrame:
    """Streaming aggregate: payment cents per customer state, through a static
    (order_id, customer_state) lookup joined with exact equality."""
    return (
        payments.select("order_id", cents("payment_value").alias("c"))
        .join(order_state, "order_id")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.sum("c").alias("total_cents"))
    )


def stream_payments_by_state(
    spark: SparkSession,
    payments_path: str,
    orders: DataFrame,
    customers: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every payment file available under ``payments_path`` and keep totals per state.

    Offsets and the running totals live in the checkpoint, so a stopped run
    resumes where it left off without losing or double-counting rows.  Each
    micro-batch rewrites the (one row per state) totals table at
    ``output_dir``.  Returns the totals as last written.

    The order-to-state lookup is joined from the static tables once and
    written to a new folder under the shared folder, so every micro-batch
    joins its payments with that one narrow table instead of recomputing the
    join of orders and customers.
    """
    lookup_dir = new_output_dir(spark, "order-state")
    order_states(orders, customers).write.mode("errorifexists").parquet(lookup_dir)
    reader = spark.readStream.schema(raw_schema("order_payments"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = running_state_totals(reader.parquet(payments_path), spark.read.parquet(lookup_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_totals(spark, output_dir)


def read_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select("state", from_cents("total_cents").alias("total_payment"))


# Once the stream is consumed, the totals are exactly the batch totals per state.
STREAMING_PAYMENTS_BY_STATE_SQL = PAYMENTS_BY_STATE_SQL
