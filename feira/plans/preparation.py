"""Preparation runs: clean the raw tables into a new location, validate, load, analyse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.frames import metrics_by_table
from feira.functions.stored import stored
from feira.operators import cleaning as C
from feira.operators.categories import category_mix, category_mix_sql, delivered_exact
from feira.operators.checks import check_keys
from feira.plans.parallel import concurrently
from feira.plans.warehouse import DEFAULT_DATABASE, ValidationError, load_warehouse
from feira.sources.marketplace import MARKETPLACE_TABLES, Tables, raw_column_types

T = Mapping[str, DataFrame]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clean_tables(spark: SparkSession, raw: T, out_dir: str) -> Tables:
    """Clean the nine raw tables and write them under ``out_dir``, in dependency order.

    Each cleaned table is written and read back before its dependants use
    it (geolocation before customers and sellers, products before the
    cascade, lines before orders, orders before payments and reviews), which
    keeps every plan short and never recomputes an upstream step.  The three
    independent chains (places, orders, dictionary), and tables within a
    chain that depend only on what is already written, are written
    concurrently.  The raw inputs are only read.
    """
    out = out_dir.rstrip("/")

    def write(name: str, df: DataFrame) -> DataFrame:
        return _write(df, f"{out}/{name}")

    def places() -> dict[str, DataFrame]:
        geo = write("geolocation", C.clean_geolocation(raw["geolocation"]))
        # Cleaned geolocation has one city per zip; both parties need only that, not every point.
        cities = stored(geo.select("geolocation_zip_code_prefix", "geolocation_city").distinct(), "zip-cities")
        parties = concurrently(
            {
                "customers": lambda: write("customers", C.clean_customers(raw["customers"], cities)),
                "sellers": lambda: write("sellers", C.clean_sellers(raw["sellers"], cities)),
            },
            spark=spark,
        )
        return {"geolocation": geo, **parties}

    def orders() -> dict[str, DataFrame]:
        products = write("products", C.clean_products(raw["products"]))
        items = write(
            "order_items",
            C.clean_item_dates(raw["order_items"]).join(products.select("product_id"), "product_id", "left_semi"),
        )
        headers = write(
            "order_headers",
            C.clean_orders(raw["order_headers"]).join(items.select("order_id"), "order_id", "left_semi"),
        )
        kept = headers.select("order_id")
        children = concurrently(
            {
                "order_payments": lambda: write(
                    "order_payments", C.clean_payments(raw["order_payments"]).join(kept, "order_id", "left_semi")
                ),
                "order_reviews": lambda: write(
                    "order_reviews", C.clean_review_dates(raw["order_reviews"]).join(kept, "order_id", "left_semi")
                ),
            },
            spark=spark,
        )
        return {"products": products, "order_items": items, "order_headers": headers, **children}

    def dictionary() -> dict[str, DataFrame]:
        name = "product_category_name_translation"
        return {name: write(name, C.complete_translations(raw[name]))}

    done: dict[str, DataFrame] = {}
    for part in concurrently({"places": places, "orders": orders, "dictionary": dictionary}, spark=spark).values():
        done.update(part)
    return Tables(spark, None, {name: done[name] for name in MARKETPLACE_TABLES})


def row_counts(before: T, after: T, names=MARKETPLACE_TABLES, labels=("rows_in", "rows_out")) -> DataFrame:
    """Rows of each table before and after a step, one row per table."""
    parts = []
    for name in names:
        parts.append((name, labels[0], before[name].agg(F.count("*"))))
        parts.append((name, labels[1], after[name].agg(F.count("*"))))
    return metrics_by_table(parts, labels)


def clean_marketplace(spark: SparkSession, raw: T, out_dir: str) -> DataFrame:
    """Whole cleaning run into ``out_dir``; one row per table with input and output rows."""
    cleaned = write_clean_tables(spark, raw, out_dir)
    return row_counts(raw, cleaned)


def write_pruned_tables(spark: SparkSession, raw: T, out_dir: str) -> DataFrame:
    """Cascade the product clean-up through lines, orders, payments and reviews; write the four
    pruned tables under ``out_dir`` and report rows before and after."""
    pruned = C.cascade_prune(raw)
    written = {name: _write(df, f"{out_dir.rstrip('/')}/{name}") for name, df in pruned.items()}
    return row_counts(raw, written, tuple(pruned), ("rows_before", "rows_after"))


def write_completed_dictionary(spark: SparkSession, dictionary: DataFrame, out_dir: str) -> DataFrame:
    """Write the completed category dictionary under ``out_dir`` and return it as written."""
    return _write(C.complete_translations(dictionary), f"{out_dir.rstrip('/')}/product_category_name_translation")


def prepare_and_load(
    spark: SparkSession, raw: T, out_dir: str, database: str = DEFAULT_DATABASE, location: str | None = None
) -> DataFrame:
    """Clean into ``out_dir``, validate, then load the typed warehouse; rows loaded per table."""
    cleaned = write_clean_tables(spark, raw, out_dir)
    return load_warehouse(spark, cleaned, database, location)


def raw_to_category_mix(spark: SparkSession, raw: T, out_dir: str, min_items: int = 500) -> DataFrame:
    """End to end: clean into ``out_dir``, check keys, then the big-city category mix.

    On cleaned tables an order counts as delivered only when its status is
    exactly 'Delivered'; cities are compared lower-cased.
    """
    cleaned = write_clean_tables(spark, raw, out_dir)
    bad = [tuple(r) for r in check_keys(cleaned).where(F.col("violations") > 0).collect()]
    if bad:
        raise ValidationError(bad)
    return category_mix(cleaned, min_items=min_items, is_delivered=delivered_exact)


# --- reference SQL of the preparation runs (DuckDB dialect) ------------------

# Lines of kept products (ki) and orders that keep a line (ko).
_CASCADE_CTES = f"""
kp AS (SELECT product_id FROM products WHERE {C.KEPT_PRODUCTS_SQL_CONDITION}),
ki AS (SELECT * FROM order_items WHERE product_id IN (SELECT product_id FROM kp)),
ko AS (SELECT * FROM order_headers WHERE order_id IN (SELECT order_id FROM ki))
"""

CASCADE_PRUNE_SQL = f"""
WITH {_CASCADE_CTES}
SELECT 'order_items' AS table_name, (SELECT COUNT(*) FROM order_items) AS rows_before,
       (SELECT COUNT(*) FROM ki) AS rows_after
UNION ALL SELECT 'order_headers', (SELECT COUNT(*) FROM order_headers), (SELECT COUNT(*) FROM ko)
UNION ALL SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments),
       (SELECT COUNT(*) FROM order_payments WHERE order_id IN (SELECT order_id FROM ko))
UNION ALL SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews),
       (SELECT COUNT(*) FROM order_reviews WHERE order_id IN (SELECT order_id FROM ko))
"""

CLEAN_MARKETPLACE_SQL = f"""
WITH {_CASCADE_CTES},
cp AS ({C.CLEAN_PAYMENTS_SQL}),
tr AS ({C.COMPLETE_TRANSLATIONS_SQL})
SELECT 'geolocation' AS table_name, (SELECT COUNT(*) FROM geolocation) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation)) AS rows_out
UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers), (SELECT COUNT(*) FROM customers)
UNION ALL SELECT 'sellers', (SELECT COUNT(*) FROM sellers), (SELECT COUNT(*) FROM sellers)
UNION ALL SELECT 'product_category_name_translation', (SELECT COUNT(*) FROM product_category_name_translation),
       (SELECT COUNT(*) FROM tr)
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM kp)
UNION ALL SELECT 'order_headers', (SELECT COUNT(*) FROM order_headers), (SELECT COUNT(*) FROM ko)
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM ki)
UNION ALL SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments),
       (SELECT COUNT(*) FROM cp WHERE order_id IN (SELECT order_id FROM ko))
UNION ALL SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews),
       (SELECT COUNT(*) FROM order_reviews WHERE order_id IN (SELECT order_id FROM ko))
"""

# Cleaned tables keep their raw column lists.
TABLE_SHAPES_SQL = f"""
WITH c AS ({CLEAN_MARKETPLACE_SQL}),
k(table_name, columns) AS (VALUES {", ".join(f"('{n}', {len(raw_column_types(n))})" for n in MARKETPLACE_TABLES)})
SELECT c.table_name, 'raw' AS stage, c.rows_in AS rows, CAST(k.columns AS BIGINT) AS columns
FROM c JOIN k ON c.table_name = k.table_name
UNION ALL
SELECT c.table_name, 'clean', c.rows_out, CAST(k.columns AS BIGINT) FROM c JOIN k ON c.table_name = k.table_name
"""

# Rows loaded per table: the rows written by the cleaning run.
PREPARE_AND_LOAD_SQL = f"SELECT table_name, rows_out AS rows_loaded FROM ({CLEAN_MARKETPLACE_SQL})"

# The big-city category mix over the cleaned, pruned tables: status must be exactly 'Delivered'.
RAW_TO_CATEGORY_MIX_SQL = category_mix_sql(
    orders="co",
    customers="cc",
    items="ki",
    products="kp2",
    dictionary="tr",
    delivered="o.order_status = 'Delivered'",
    with_tables=f"""{_CASCADE_CTES},
kp2 AS (SELECT * FROM products WHERE {C.KEPT_PRODUCTS_SQL_CONDITION}),
cc AS ({C.CLEAN_CUSTOMERS_SQL}),
co AS (SELECT * FROM ({C.CLEAN_ORDER_FIELDS_SQL}) WHERE order_id IN (SELECT order_id FROM ki)),
tr AS ({C.COMPLETE_TRANSLATIONS_SQL}),
""",
)
