"""Incremental warehouse load: appended rows merged into the warehouse by key.

Every micro-batch of a table writes its rows, de-duplicated by key, to its
own batch folder (and rows with a null key part to a rejected folder).  A
batch folder is overwritten when a batch is replayed after a failure, and the
stream's checkpoint records which batches are done, so stops and restarts
neither lose nor double-count rows.  The warehouse table is the latest row of
every key across batches (merge on read): appends cost only the size of the
batch, and the key-wise merge is a distributed aggregation over keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.frames import metrics_by_table
from feira.sources.marketplace import raw_schema

# Warehouse key of each incrementally loaded table.
MERGE_KEYS: dict[str, tuple[str, ...]] = {
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}

# When a row arrived: its file's time and name, and its place in the file.  Files are consumed in that order, so a key
# ends with the same row whether its rows meet in one micro-batch or a stop lies between them.
ARRIVAL = "_arrival"


def _latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_cols`` (later batches win; ties by row content).

    An aggregation (the maximum of the row as a struct ordered by
    ``order_cols``) rather than a window, so partial aggregation collapses a
    key repeated any number of times before the shuffle.
    """
    rest = [c for c in df.columns if c not in order_cols]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order_cols, *rest)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str]) -> None:
    """Write one micro-batch: the row of each key that arrived last; rows with a null key part are rejected.

    ``batch`` has the table's columns and :data:`ARRIVAL`.
    """
    has_null_key = F.lit(False)
    for k in keys:
        has_null_key = has_null_key | F.col(k).isNull()
    valid = _latest_per_key(batch.where(~has_null_key), keys, [ARRIVAL]).drop(ARRIVAL)
    valid.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{table_dir}/changes/batch={batch_id}"
    )
    batch.where(has_null_key).drop(ARRIVAL).write.mode("overwrite").parquet(f"{table_dir}/rejected/batch={batch_id}")


def stream_table(
    spark: SparkSession,
    name: str,
    source_path: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every file available under ``source_path`` for table ``name`` into ``table_dir``."""
    keys = MERGE_KEYS[name]
    reader = spark.readStream.schema(raw_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source_path)
        .withColumn(ARRIVAL, F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"))
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, table_dir, keys))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_merged(spark: SparkSession, name: str, table_dir: str) -> DataFrame:
    """The warehouse table: the latest row of every key over all written batches."""
    changes = spark.read.schema(raw_schema(name).add("_batch", "long")).parquet(f"{table_dir}/changes/*")
    data_cols = [c for c in changes.columns if c != "_batch"]
    return _latest_per_key(changes, MERGE_KEYS[name], ["_batch", *data_cols]).drop("_batch")


def read_rejected(spark: SparkSession, name: str, table_dir: str) -> DataFrame:
    return spark.read.schema(raw_schema(name)).parquet(f"{table_dir}/rejected/*")


def incremental_warehouse_load(
    spark: SparkSession,
    sources: Mapping[str, str],
    warehouse_dir: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream each table of ``sources`` (name -> file path) into the warehouse and summarise it.

    Returns one row per table: rows in the merged warehouse table and rows
    rejected for a null key part.
    """
    parts = []
    for name, path in sources.items():
        table_dir = f"{warehouse_dir.rstrip('/')}/{name}"
        stream_table(spark, name, path, table_dir, f"{checkpoint_root.rstrip('/')}/{name}", max_files_per_trigger)
        parts.append((name, "rows_in_warehouse", read_merged(spark, name, table_dir).agg(F.count("*"))))
        parts.append((name, "rows_rejected", read_rejected(spark, name, table_dir).agg(F.count("*"))))
    return metrics_by_table(parts, ("rows_in_warehouse", "rows_rejected"))


# Once every row is consumed: distinct complete keys per table, and rows with a null key part.
INCREMENTAL_WAREHOUSE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {name} "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)})) AS rows_in_warehouse, "
    f"(SELECT COUNT(*) FROM {name} WHERE {' OR '.join(f'{k} IS NULL' for k in keys)}) AS rows_rejected"
    for name, keys in MERGE_KEYS.items()
)
