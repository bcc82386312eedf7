"""Warehouse schema and the key and column checks that guard a load.

Parquet tables accept duplicate keys, orphans and nulls in NOT NULL columns,
so the constraints of the warehouse schema are checked by Spark jobs before
anything is written.  Every check is a distributed aggregation or anti join;
only the small table of violation counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, TimestampNTZType, TimestampType

T = Mapping[str, DataFrame]

# Warehouse column types, in column order.  string(n) is a string of at most n
# characters; "text" is an unbounded string; ts is a timestamp without time zone.
WAREHOUSE_SCHEMA: dict[str, list[tuple[str, str]]] = {
    "geolocation": [
        ("geolocation_zip_code_prefix", "int"),
        ("geolocation_lat", "decimal(9,6)"),
        ("geolocation_lng", "decimal(9,6)"),
        ("geolocation_city", "string(100)"),
        ("geolocation_state", "string(2)"),
    ],
    "customers": [
        ("customer_id", "string(50)"),
        ("customer_unique_id", "string(50)"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string(100)"),
        ("customer_state", "string(2)"),
    ],
    "sellers": [
        ("seller_id", "string(50)"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string(100)"),
        ("seller_state", "string(2)"),
    ],
    "product_category_name_translation": [
        ("product_category_name", "string(100)"),
        ("product_category_name_english", "string(100)"),
    ],
    "products": [
        ("product_id", "string(50)"),
        ("product_category_name", "string(100)"),
        ("product_name_lenght", "smallint"),
        ("product_description_lenght", "int"),
        ("product_photos_qty", "smallint"),
        ("product_weight_g", "int"),
        ("product_length_cm", "smallint"),
        ("product_height_cm", "smallint"),
        ("product_width_cm", "smallint"),
    ],
    "order_headers": [
        ("order_id", "string(50)"),
        ("customer_id", "string(50)"),
        ("order_status", "string(20)"),
        ("order_purchase_timestamp", "ts"),
        ("order_approved_at", "ts"),
        ("order_delivered_carrier_date", "ts"),
        ("order_delivered_customer_date", "ts"),
        ("order_estimated_delivery_date", "ts"),
    ],
    "order_payments": [
        ("order_id", "string(50)"),
        ("payment_sequential", "smallint"),
        ("payment_type", "string(20)"),
        ("payment_installments", "smallint"),
        ("payment_value", "decimal(10,2)"),
    ],
    "order_items": [
        ("order_id", "string(50)"),
        ("order_item_id", "smallint"),
        ("product_id", "string(50)"),
        ("seller_id", "string(50)"),
        ("shipping_limit_date", "ts"),
        ("price", "decimal(10,2)"),
        ("freight_value", "decimal(10,2)"),
    ],
    "order_reviews": [
        ("review_id", "string(50)"),
        ("order_id", "string(50)"),
        ("review_score", "smallint"),
        ("review_comment_title", "string(255)"),
        ("review_comment_message", "text"),
        ("review_creation_date", "ts"),
        ("review_answer_timestamp", "ts"),
    ],
}

# Declared NOT NULL or key columns.
NOT_NULL = {
    "geolocation": ("geolocation_zip_code_prefix",),
    "customers": ("customer_id", "customer_unique_id"),
    "sellers": ("seller_id",),
    "product_category_name_translation": ("product_category_name",),
    "products": ("product_id",),
    "order_headers": ("order_id", "customer_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "order_reviews": ("review_id", "order_id"),
}

PRIMARY_KEYS = (
    ("customers", "customer_id"),
    ("sellers", "seller_id"),
    ("product_category_name_translation", "product_category_name"),
    ("products", "product_id"),
    ("order_headers", "order_id"),
)

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("products", "product_category_name", "product_category_name_translation", "product_category_name"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
INTEGER_RANGES = {"smallint": (-(2**15), 2**15 - 1), "int": (-(2**31), 2**31 - 1)}


def spark_type(declared: str) -> str:
    """Spark SQL type of a warehouse column type."""
    if declared.startswith("string("):
        return "varchar" + declared[len("string"):]
    return {"text": "string", "ts": "timestamp_ntz"}.get(declared, declared)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_keys(t: T) -> DataFrame:
    """Violations of the five primary keys and seven foreign keys, one row per key."""
    parts = []
    for table, col in PRIMARY_KEYS:
        per_key = t[table].groupBy(col).agg(F.count("*").alias("n"))
        bad = F.when(F.col(col).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)
        parts.append(
            per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit("primary_key").alias("kind"),
                "violations",
            )
        )
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        keys = t[parent].select(F.col(pcol).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
        # Child rows are counted per key first, so a key repeated on a large share
        # of the rows reaches the anti join as a single row.
        per_key = t[child].where(F.col(ccol).isNotNull()).groupBy(ccol).agg(F.count("*").alias("n"))
        orphans = per_key.join(keys, per_key[ccol] == keys["_parent_key"], "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(child).alias("table_name"),
                F.lit(ccol).alias("column_name"),
                F.lit("foreign_key").alias("kind"),
                "violations",
            )
        )
    return _union(parts)


CHECK_KEYS_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'primary_key' AS kind,
       (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL OR customer_id IN
         (SELECT customer_id FROM customers GROUP BY 1 HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'sellers', 'seller_id', 'primary_key', (SELECT COUNT(*) FROM sellers WHERE seller_id IS NULL OR seller_id IN
         (SELECT seller_id FROM sellers GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'product_category_name_translation', 'product_category_name', 'primary_key',
       (SELECT COUNT(*) FROM product_category_name_translation WHERE product_category_name IS NULL OR product_category_name IN
         (SELECT product_category_name FROM product_category_name_translation GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'products', 'product_id', 'primary_key', (SELECT COUNT(*) FROM products WHERE product_id IS NULL OR product_id IN
         (SELECT product_id FROM products GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'order_headers', 'order_id', 'primary_key', (SELECT COUNT(*) FROM order_headers WHERE order_id IS NULL OR order_id IN
         (SELECT order_id FROM order_headers GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'products', 'product_category_name', 'foreign_key', (SELECT COUNT(*) FROM products p
         WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category_name_translation t
         WHERE t.product_category_name = p.product_category_name))
UNION ALL SELECT 'order_headers', 'customer_id', 'foreign_key', (SELECT COUNT(*) FROM order_headers o
         WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 'order_items', 'order_id', 'foreign_key', (SELECT COUNT(*) FROM order_items i
         WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'order_payments', 'order_id', 'foreign_key', (SELECT COUNT(*) FROM order_payments i
         WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'order_reviews', 'order_id', 'foreign_key', (SELECT COUNT(*) FROM order_reviews i
         WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'order_items', 'product_id', 'foreign_key', (SELECT COUNT(*) FROM order_items i
         WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'order_items', 'seller_id', 'foreign_key', (SELECT COUNT(*) FROM order_items i
         WHERE i.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id))
"""


def _convert_violation(col: Column, source, declared: str) -> Column:
    """True when a non-null value cannot become the warehouse type."""
    if declared == "ts":
        if isinstance(source, (TimestampType, TimestampNTZType)):
            return F.lit(False)
        text = col.cast("string")
        return col.isNotNull() & F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).isNull()
    if declared in INTEGER_RANGES:
        lo, hi = INTEGER_RANGES[declared]
        if isinstance(source, StringType):
            num = col.try_cast("double")
            return col.isNotNull() & (num.isNull() | (num != F.floor(num)) | (num < lo) | (num > hi))
        if isinstance(source, IntegralType):
            return col.isNotNull() & ((col < lo) | (col > hi))
        return col.isNotNull() & ((col != F.floor(col)) | (col < lo) | (col > hi))
    if declared.startswith("decimal("):
        precision, scale = (int(x) for x in declared[len("decimal("):-1].split(","))
        bound = 10 ** (precision - scale)
        if isinstance(source, DecimalType) and source.precision - source.scale <= precision - scale:
            return F.lit(False)
        num = col.try_cast("double") if isinstance(source, StringType) else col.cast("double")
        rounded = F.round(num, scale)
        return col.isNotNull() & (num.isNull() | (F.abs(rounded) >= bound))
    return F.lit(False)


def column_checks(df: DataFrame, table: str) -> list[tuple[str, str, Column]]:
    """Column, kind and condition of every rule that ``df`` must keep as warehouse table ``table``.

    A row breaks a rule where its condition is true.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for name, declared in WAREHOUSE_SCHEMA[table]:
        col = F.col(name)
        if name in NOT_NULL[table]:
            checks.append((name, "not_null", col.isNull()))
        if declared.startswith("string("):
            n = int(declared[len("string("):-1])
            checks.append((name, "max_length", F.length(col) > n))
        if declared not in ("text",) and not declared.startswith("string("):
            checks.append((name, "convert", _convert_violation(col, fields[name], declared)))
    return checks


def check_columns(t: T) -> DataFrame:
    """NOT NULL, length and type-conversion violations per column against the warehouse types.

    One aggregation per table counts every check of every column in a single
    pass; the counts are then unpivoted to one row per check.
    """
    parts = []
    for table in WAREHOUSE_SCHEMA:
        df = t[table]
        checks = column_checks(df, table)
        counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, (_, _, c) in enumerate(checks)])
        stacked = F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("check"), F.col(f"c{i}").alias("violations"))
                    for i, (name, kind, _) in enumerate(checks)
                ]
            )
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), stacked))
    return _union(parts).select("table_name", "column_name", "check", F.col("violations").cast("long"))


def _convert_violation_sql(name: str, raw_type: str, declared: str) -> str | None:
    """SQL condition of :func:`_convert_violation` for a raw column of type ``raw_type``."""
    if declared == "ts":
        return f"{name} IS NOT NULL AND try_strptime({name}, '%Y-%m-%d %H:%M:%S') IS NULL"
    if declared in INTEGER_RANGES:
        lo, hi = INTEGER_RANGES[declared]
        if raw_type == "bigint":
            return f"{name} < {lo} OR {name} > {hi}"
        return f"{name} <> floor({name}) OR {name} < {lo} OR {name} > {hi}"
    if declared.startswith("decimal("):
        precision, scale = (int(x) for x in declared[len("decimal("):-1].split(","))
        return f"abs(round({name}, {scale})) >= {10 ** (precision - scale)}"
    return None


def column_conditions_sql(table: str, raw_types: Mapping[str, str]) -> list[tuple[str, str, str]]:
    """SQL conditions of :func:`column_checks` for columns of types 'string', 'bigint' or 'double'."""
    conditions = []
    for name, declared in WAREHOUSE_SCHEMA[table]:
        if name in NOT_NULL[table]:
            conditions.append((name, "not_null", f"{name} IS NULL"))
        if declared.startswith("string("):
            conditions.append((name, "max_length", f"length({name}) > {int(declared[len('string('):-1])}"))
        if declared != "text" and not declared.startswith("string("):
            conditions.append((name, "convert", _convert_violation_sql(name, raw_types[name], declared)))
    return conditions


def check_columns_sql(raw_types: Mapping[str, Mapping[str, str]]) -> str:
    """Reference SQL of :func:`check_columns` over tables with the given column types (``raw_types[table][column]``)."""
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{kind}' AS \"check\", "
        f"COUNT(*) FILTER (WHERE {condition}) AS violations FROM {table}"
        for table in WAREHOUSE_SCHEMA
        for name, kind, condition in column_conditions_sql(table, raw_types[table])
    )


def violations(keys: DataFrame, columns: DataFrame) -> list[tuple]:
    """Non-zero rows of both check results; bounded by the number of declared checks.

    The two checks are independent scans, run side by side (in the caller's job group).
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        found = [
            pool.submit(inheritable_thread_target(df.sparkSession)(df.where(F.col("violations") > 0).collect))
            for df in (keys, columns)
        ]
    return [tuple(r) for future in found for r in future.result()]
