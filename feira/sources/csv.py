"""Headed CSV files: typed reads, faithful writes and a checked round trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.functions.frames import metrics_by_table

# Options that keep text intact both ways: values holding commas, quotes or
# line breaks are quoted with inner quotes doubled, leading and trailing spaces
# are kept, and records may span lines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files into the new folder ``path`` (never overwrites)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headed CSV files with an explicit schema; a value that does not convert fails the read.

    ``multiLine`` keeps quoted line breaks inside one record; each part file
    is one task, so parallelism comes from writing several part files.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV and infer column types (for inspecting unfamiliar exports)."""
    return spark.read.options(**{**CSV_READ_OPTIONS, "inferSchema": "true", "mode": "PERMISSIVE"}).csv(path)


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def column_types(df: DataFrame) -> DataFrame:
    """Per column of a table of texts: its position from 1, the type that all its values have, records and values.

    The type is 'bigint' if every value is a whole number in range, 'double' if every value is a number, else 'string',
    also without values.  Empty fields are no values.
    """
    counts = [F.count("*").alias("records")]
    for i, name in enumerate(df.columns):
        value = F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))
        whole = value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()
        counts += [F.count(value).alias(f"v{i}"), F.count_if(whole).alias(f"w{i}"), F.count_if(value.rlike(NUMBER)).alias(f"n{i}")]
    rows = []
    for i, name in enumerate(df.columns):
        values = F.col(f"v{i}")
        kind = F.when(values == 0, "string").when(F.col(f"w{i}") == values, "bigint").when(F.col(f"n{i}") == values, "double")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                kind.otherwise("string").alias("data_type"),
                F.col("records").alias("row_count"),
                values.alias("non_null"),
            )
        )
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def multiset_matches(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a``, rows of ``b``, and rows of ``b`` that match a row of ``a``, counting repeats as a multiset (one row).

    Equal rows of both are grouped together, so each side is read and shuffled once.
    """
    both = a.withColumns({"_a": F.lit(1), "_b": F.lit(0)}).unionByName(b.withColumns({"_a": F.lit(0), "_b": F.lit(1)}))
    repeats = both.groupBy(*a.columns).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    counts = {"rows_a": F.col("_na"), "rows_b": F.col("_nb"), "rows_equal": F.least("_na", "_nb")}
    return repeats.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(name) for name, n in counts.items()])


def csv_round_trip(spark: SparkSession, tables: Mapping[str, DataFrame], names: Sequence[str], out_dir: str) -> DataFrame:
    """Write each table as headed CSV into a new folder and read it back typed.

    One row per table: rows written, rows read back, and rows of the read-back
    table that match an input row (as multisets).
    """
    metrics = ("rows_written", "rows_read", "rows_equal")
    parts = []
    for name in names:
        df = tables[name]
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv_typed(spark, path, df.schema)
        parts.append((name, metrics, multiset_matches(df, back)))
    return metrics_by_table(parts, metrics)


def csv_round_trip_sql(names: Sequence[str]) -> str:
    """Reference SQL of a lossless round trip: all three counts equal the input rows."""
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, COUNT(*) AS rows_written, COUNT(*) AS rows_read, COUNT(*) AS rows_equal FROM {n}"
        for n in names
    )
