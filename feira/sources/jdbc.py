"""Reading warehouse tables from a relational database over JDBC, in parallel partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feira.operators.checks import WAREHOUSE_SCHEMA


def hash_bucket_predicates(column: str, buckets: int, hash_sql: str = "abs(hashtext({c}))") -> list[str]:
    """WHERE clauses that split a table into ``buckets`` disjoint parts by a hash of ``column``.

    String keys (the warehouse's ids) have no numeric range to split on, so each
    partition selects one hash bucket; ``hash_sql`` is the database's hash
    expression (the default suits PostgreSQL).
    """
    expr = hash_sql.format(c=column)
    return [f"mod({expr}, {buckets}) = {i}" for i in range(buckets)]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One database table as a DataFrame read by several tasks at once.

    Either a numeric ``partition_column`` with bounds splits the key range into
    ``num_partitions`` stripes, or ``predicates`` give one WHERE clause per
    partition.  Without either, the table is read by a single task.
    """
    props = {"fetchsize": str(fetch_size), **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


# Columns used to split each warehouse table into hash buckets.
SPLIT_COLUMNS = {
    "customers": "customer_id",
    "sellers": "seller_id",
    "product_category_name_translation": "product_category_name",
    "products": "product_id",
    "order_headers": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "review_id",
}


def read_warehouse_from_database(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    schema: str = "marketplace",
    buckets: int = 16,
    hash_sql: str = "abs(hashtext({c}))",
) -> dict[str, DataFrame]:
    """Every warehouse table from the database, each read in ``buckets`` parallel partitions.

    The geolocation table is split on its zip prefix, a numeric column; the
    others on a hash of their id.  Needs the database's JDBC driver on the
    classpath.
    """
    frames = {}
    for table in WAREHOUSE_SCHEMA:
        if table == "geolocation":
            frames[table] = read_table(
                spark, url, f"{schema}.{table}", properties, "geolocation_zip_code_prefix", 0, 100_000, buckets
            )
        else:
            preds = hash_bucket_predicates(SPLIT_COLUMNS[table], buckets, hash_sql)
            frames[table] = read_table(spark, url, f"{schema}.{table}", properties, predicates=preds)
    return frames
