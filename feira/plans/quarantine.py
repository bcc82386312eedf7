"""Loading the warehouse from tables with bad rows: these are set aside with their reasons, the others are loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.frames import metrics_by_table
from feira.operators.checks import FOREIGN_KEYS, PRIMARY_KEYS, column_checks, column_conditions_sql
from feira.plans.warehouse import DEFAULT_DATABASE, create_warehouse, to_warehouse_types
from feira.sources.marketplace import MARKETPLACE_TABLES

T = Mapping[str, DataFrame]


def judged_rows(df: DataFrame, table: str, loaded: T) -> DataFrame:
    """Add ``reasons``, one 'column: rule' for each rule of ``table`` that a row breaks, given the ``loaded`` parents.

    All rows that share a primary key break it.
    """
    reasons = [F.when(broken, f"{column}: {rule}") for column, rule, broken in column_checks(df, table)]
    columns = df.columns
    for key in (column for name, column in PRIMARY_KEYS if name == table):
        repeated = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("repeated_key")).agg(F.count("*").alias("n")).where("n > 1")
        # Compared null-safely, both sides get a shuffle of their own, and a key on many rows can be split.
        df = df.join(repeated.drop("n"), F.col(key).eqNullSafe(F.col("repeated_key")), "left")
        reasons.append(F.when(F.col("repeated_key").isNotNull(), f"{key}: primary_key"))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == table:
            found = f"found_{column}"
            df = df.join(loaded[parent].select(F.col(parent_column).alias(found)), F.col(column) == F.col(found), "left")
            reasons.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), f"{column}: foreign_key"))
    return df.select(*columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def quarantine_load(spark: SparkSession, tables: T, out_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replace the nine warehouse tables by the good rows of ``tables``; one row per table with its counts.

    Bad rows go, with their original values and ``reasons``, to tables of the same names in the database
    ``<database>_quarantine``.  Parents are judged first, so a row whose parent is set aside is set aside too.  All
    tables are judged, into the new folder ``out_dir``, before the warehouse changes.
    """
    judged, good = {}, {}
    for table in MARKETPLACE_TABLES:
        path = f"{out_dir.rstrip('/')}/{table}"
        judged_rows(tables[table], table, good).write.parquet(path)
        judged[table] = spark.read.parquet(path)
        good[table] = judged[table].where(F.size("reasons") == 0).drop("reasons")
    location = create_warehouse(spark, database)
    aside = f"{database}_quarantine"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {aside} LOCATION '{location}/quarantine'")
    counts = []
    for table in MARKETPLACE_TABLES:
        to_warehouse_types(good[table], table).write.insertInto(f"{database}.{table}", overwrite=True)
        bad = judged[table].where(F.size("reasons") > 0)
        layout = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bad.schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {aside}.{table} ({layout}) USING parquet LOCATION '{location}/quarantine/{table}'")
        bad.write.insertInto(f"{aside}.{table}", overwrite=True)
        counts += [
            (table, "rows_in", tables[table].agg(F.count("*"))),
            (table, "rows_loaded", spark.table(f"{database}.{table}").agg(F.count("*"))),
            (table, "rows_quarantined", spark.table(f"{aside}.{table}").agg(F.count("*"))),
        ]
    return metrics_by_table(counts, ("rows_in", "rows_loaded", "rows_quarantined"))


def quarantine_load_sql(raw_types: Mapping[str, Mapping[str, str]]) -> str:
    """Reference SQL of the counts that :func:`quarantine_load` returns, over tables with the given column types."""
    good = []
    for table in MARKETPLACE_TABLES:
        rules = [f"NOT COALESCE({condition}, FALSE)" for _, _, condition in column_conditions_sql(table, raw_types[table])]
        rules += [
            f"{key} IN (SELECT {key} FROM {table} GROUP BY 1 HAVING COUNT(*) = 1)" for name, key in PRIMARY_KEYS if name == table
        ]
        rules += [
            f"({column} IS NULL OR {column} IN (SELECT {key} FROM good_{parent}))"
            for child, column, parent, key in FOREIGN_KEYS
            if child == table
        ]
        good.append(f"good_{table} AS (SELECT * FROM {table} WHERE {' AND '.join(rules)})")
    counts = [
        f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_in, (SELECT COUNT(*) FROM good_{t}) AS rows_loaded, "
        f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM good_{t}) AS rows_quarantined"
        for t in MARKETPLACE_TABLES
    ]
    return "WITH " + ",\n".join(good) + "\n" + "\nUNION ALL\n".join(counts)
