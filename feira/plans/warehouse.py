"""The typed warehouse: namespace and tables, validated full refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feira.operators.checks import WAREHOUSE_SCHEMA, check_columns, check_keys, spark_type, violations
from feira.operators.cleaning import parse_timestamp
from feira.sources.marketplace import MARKETPLACE_TABLES

DEFAULT_DATABASE = "marketplace"


class ValidationError(RuntimeError):
    """Raised when the input of a load breaks a key or column constraint; nothing was written."""

    def __init__(self, problems: list[tuple]):
        self.problems = problems
        listed = "; ".join(f"{p[0]}.{p[1]} {p[2]}: {p[3]}" for p in problems[:20])
        super().__init__(f"{len(problems)} constraint(s) violated: {listed}")


def database_location(spark: SparkSession, database: str) -> str:
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{database}.db"


def create_warehouse(spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None) -> str:
    """Create the namespace and the nine typed tables if absent; returns the database location.

    Tables are Parquet with an explicit location, so a warehouse written by an
    earlier session is adopted as it is.  Declared string lengths become
    ``varchar(n)``, which Spark enforces on every insert.
    """
    location = (location or database_location(spark, database)).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for table, columns in WAREHOUSE_SCHEMA.items():
        cols = ", ".join(f"{name} {spark_type(declared)}" for name, declared in columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet LOCATION '{location}/{table}'"
        )
    return location


def _to_warehouse_type(df: DataFrame, name: str, declared: str) -> Column:
    col = F.col(name)
    if declared == "ts" and isinstance(df.schema[name].dataType, StringType):
        return parse_timestamp(col, name).alias(name)
    target = spark_type(declared)
    if target.startswith("varchar"):
        target = "string"
    return col.cast(target).alias(name)


def to_warehouse_types(df: DataFrame, table: str) -> DataFrame:
    """A table's columns in warehouse order, converted to warehouse types."""
    return df.select(*[_to_warehouse_type(df, n, d) for n, d in WAREHOUSE_SCHEMA[table]])


def validate(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ValidationError` when any key or column check is non-zero."""
    problems = violations(check_keys(tables), check_columns(tables))
    if problems:
        raise ValidationError(problems)


def load_warehouse(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
) -> DataFrame:
    """Validate the nine tables, then replace every warehouse table with its input.

    Validation runs before any write, so a failing check leaves the previous
    warehouse untouched.  Each table is overwritten in full, parents first,
    so a rerun after an interrupted load repairs it.  Returns rows loaded per
    table, counted from the warehouse itself.
    """
    validate(tables)
    create_warehouse(spark, database, location)
    for table in MARKETPLACE_TABLES:
        to_warehouse_types(tables[table], table).write.insertInto(f"{database}.{table}", overwrite=True)
    return warehouse_row_counts(spark, database)


def warehouse_row_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    parts = [
        spark.table(f"{database}.{t}").agg(F.count("*").alias("rows_loaded")).select(
            F.lit(t).alias("table_name"), "rows_loaded"
        )
        for t in MARKETPLACE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
