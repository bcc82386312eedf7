"""Cleaning of the raw marketplace tables.

Each step is a DataFrame function; :func:`clean_all` composes them lazily in
dependency order (geolocation before customers and sellers, products before
the cascade and the dictionary).  Nothing here mutates or overwrites inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.text import ACCENTED, FOLDED, fold_accents, is_invalid_city, title_case

T = Mapping[str, DataFrame]

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Integer types of the product measures in the warehouse.
PRODUCT_MEASURE_TYPES = {
    "product_name_lenght": "smallint",
    "product_description_lenght": "int",
    "product_photos_qty": "smallint",
    "product_weight_g": "int",
    "product_length_cm": "smallint",
    "product_height_cm": "smallint",
    "product_width_cm": "smallint",
}

INTEGER_RANGES = {
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}

# Dictionary entries missing from the export for categories that products use.
MISSING_TRANSLATIONS = (
    ("pc_gamer", "gaming_pc"),
    ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_and_food_preparation_appliances"),
)


# --- geolocation, customers, sellers ---------------------------------------


def clean_geolocation(geo: DataFrame) -> DataFrame:
    """Drop exact repeats, fold accents, give each zip its most frequent city, title-case it.

    The most frequent city per zip is one aggregation (ties go to the
    smallest spelling), partially aggregated before its shuffle, so a hot zip
    adds no skew there.  Joining it back is left to Spark's size checks: a
    small per-zip table is broadcast, a large one is a sort-merge join whose
    hot partitions adaptive execution splits.
    """
    folded = geo.dropDuplicates().withColumn("geolocation_city", fold_accents("geolocation_city"))
    # Both sides read the same de-duplicated rows, and Spark reuses that
    # shuffle only if neither side adds a filter below it.  So null cities are
    # skipped through a null ordering (min_by ignores those rows), and the join
    # is null-safe so that no not-null filter on the zip is inferred; rows
    # without a zip get no city, as an ordinary join would give them.
    city = F.col("geolocation_city")
    zip_city = (
        folded.groupBy(F.col("geolocation_zip_code_prefix").alias("zip"), city)
        .agg(F.count("*").alias("n"))
        .groupBy("zip")
        .agg(F.min_by(city, F.when(city.isNotNull(), F.struct(-F.col("n"), city))).alias("modal_city"))
        # Title case runs once per zip here rather than once per row after the join.
        .withColumn("modal_city", title_case("modal_city"))
    )
    zip_col = folded["geolocation_zip_code_prefix"]
    modal = F.when(zip_col.isNotNull(), F.col("modal_city"))
    return folded.join(zip_city, zip_col.eqNullSafe(zip_city["zip"]), "left").select(
        zip_col,
        "geolocation_lat",
        "geolocation_lng",
        modal.alias("geolocation_city"),
        "geolocation_state",
    )


def _city_by_zip(clean_geo: DataFrame) -> DataFrame:
    """One row per zip prefix of cleaned geolocation with its (single) city."""
    return clean_geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.first("geolocation_city", ignorenulls=True).alias("zip_city")
    )


def _clean_party(df: DataFrame, clean_geo: DataFrame, zip_col: str, city_col: str) -> DataFrame:
    # One row per zip prefix; Spark picks broadcast or sort-merge by its measured size.
    zips = _city_by_zip(clean_geo).withColumn("matched", F.lit(True))
    joined = df.join(zips, df[zip_col] == zips["zip"], "left")
    city = F.when(F.col("matched"), F.col("zip_city")).otherwise(title_case(df[city_col]))
    return joined.select(*[city.alias(c) if c == city_col else df[c] for c in df.columns])


def clean_customers(customers: DataFrame, clean_geo: DataFrame) -> DataFrame:
    """Customer city from cleaned geolocation by zip, else the customer's own city title-cased."""
    return _clean_party(customers, clean_geo, "customer_zip_code_prefix", "customer_city")


def clean_sellers(sellers: DataFrame, clean_geo: DataFrame) -> DataFrame:
    """Seller city from cleaned geolocation by zip, else the seller's own city title-cased."""
    return _clean_party(sellers, clean_geo, "seller_zip_code_prefix", "seller_city")


def invalid_city_names(t: T) -> DataFrame:
    """City spellings with characters other than ASCII letters, digits, white space, - ' or +."""
    sources = (
        ("customers", "customer_city"),
        ("sellers", "seller_city"),
        ("geolocation", "geolocation_city"),
    )
    parts = [
        t[name]
        .where(is_invalid_city(col))
        .groupBy(F.col(col).alias("city"))
        .agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("table_name"), "city", "rows")
        for name, col in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INVALID_CITY_NAMES_SQL = """
SELECT 'customers' AS table_name, customer_city AS city, COUNT(*) AS rows FROM customers
WHERE regexp_matches(customer_city, '[^a-zA-Z0-9\\s''+\\-]') GROUP BY 2
UNION ALL
SELECT 'sellers', seller_city, COUNT(*) FROM sellers
WHERE regexp_matches(seller_city, '[^a-zA-Z0-9\\s''+\\-]') GROUP BY 2
UNION ALL
SELECT 'geolocation', geolocation_city, COUNT(*) FROM geolocation
WHERE regexp_matches(geolocation_city, '[^a-zA-Z0-9\\s''+\\-]') GROUP BY 2
"""


# --- payments ----------------------------------------------------------------


def payment_anomalies(payments: DataFrame) -> DataFrame:
    """Zero-value payments and every payment of an order that has a zero-instalment row."""
    zero_inst_orders = (
        payments.where(F.col("payment_installments") == 0).select("order_id").distinct().withColumn("zi", F.lit(True))
    )
    flagged = payments.join(zero_inst_orders, "order_id", "left").select(
        *payments.columns,
        F.coalesce(F.col("payment_value") == 0, F.lit(False)).alias("zero_value"),
        F.coalesce(F.col("zi"), F.lit(False)).alias("zero_installment_order"),
    )
    return flagged.where(F.col("zero_value") | F.col("zero_installment_order"))


PAYMENT_ANOMALIES_SQL = """
SELECT p.*, coalesce(p.payment_value = 0, false) AS zero_value,
       p.order_id IN (SELECT order_id FROM order_payments WHERE payment_installments = 0) AS zero_installment_order
FROM order_payments p
WHERE coalesce(p.payment_value = 0, false)
   OR p.order_id IN (SELECT order_id FROM order_payments WHERE payment_installments = 0)
"""


def _never_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Remove impossible rows and normalise payment type names ('credit_card' -> 'Credit Card')."""
    impossible = _never_null(F.col("payment_installments") == 0) | _never_null(
        (F.col("payment_value") == 0) & (F.col("payment_type") == "not_defined")
    )
    kept = payments.where(~impossible)
    return kept.withColumn(
        "payment_type", title_case(F.replace(F.col("payment_type"), F.lit("_"), F.lit(" ")))
    )


# --- orders, lines, reviews --------------------------------------------------


def parse_timestamp(c: Column | str, what: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; null stays null, bad text fails the job."""
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.to_timestamp_ntz(col, F.lit(TIMESTAMP_FORMAT))
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable timestamp in {what}: "), col)).cast("timestamp_ntz"),
    ).otherwise(parsed)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Title-case the status and parse the five order timestamps."""
    return orders.withColumns(
        {"order_status": title_case("order_status"), **{c: parse_timestamp(c, c) for c in ORDER_TIMESTAMPS}}
    )


def clean_item_dates(items: DataFrame) -> DataFrame:
    """Parse the shipping limit date of order lines."""
    return items.withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date", "shipping_limit_date"))


def clean_review_dates(reviews: DataFrame) -> DataFrame:
    """Parse the review creation date; the answer time stays text and review text is kept."""
    return reviews.withColumn(
        "review_creation_date", parse_timestamp("review_creation_date", "review_creation_date")
    )


def check_parsable(*parsed: DataFrame) -> None:
    """Evaluate parsed timestamp columns (each frame one column); unparsable text raises."""
    for df in parsed:
        df.agg(F.count(df.columns[0])).collect()


# --- products, cascade, dictionary -------------------------------------------


def whole_number(c: str, target: str) -> Column:
    """A double holding a whole number, as the integer ``target`` type; anything else fails the job."""
    lo, hi = INTEGER_RANGES[target]
    col = F.col(c)
    bad = col.isNotNull() & ((col != F.floor(col)) | (col < lo) | (col > hi))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{c} is not a whole {target}: "), col.cast("string")))).otherwise(
        col
    ).cast(target)


def kept_products(products: DataFrame) -> DataFrame:
    """Products with no null in any column and a weight other than 0."""
    return products.na.drop("any").where(F.col("product_weight_g") != 0)


def clean_products(products: DataFrame) -> DataFrame:
    """Drop products with a missing value or zero weight; store the measures as integers."""
    kept = kept_products(products)
    return kept.select(
        *[whole_number(c, PRODUCT_MEASURE_TYPES[c]).alias(c) if c in PRODUCT_MEASURE_TYPES else F.col(c) for c in kept.columns]
    )


def cascade_prune(t: T, products: DataFrame | None = None) -> dict[str, DataFrame]:
    """Lines of kept products, orders that keep a line, and those orders' payments and reviews.

    An order that loses only some lines keeps all its payments and reviews;
    customers and sellers are not pruned.  Every step is a semi join.
    """
    kept = kept_products(t["products"]) if products is None else products
    items = t["order_items"].join(kept.select("product_id"), "product_id", "left_semi")
    orders = t["order_headers"].join(items.select("order_id"), "order_id", "left_semi")
    kept_orders = orders.select("order_id")
    return {
        "order_items": items,
        "order_headers": orders,
        "order_payments": t["order_payments"].join(kept_orders, "order_id", "left_semi"),
        "order_reviews": t["order_reviews"].join(kept_orders, "order_id", "left_semi"),
    }


def complete_translations(dictionary: DataFrame) -> DataFrame:
    """Add the missing translations whose key is not present yet; existing rows never change."""
    spark = dictionary.sparkSession
    additions = spark.createDataFrame(
        list(MISSING_TRANSLATIONS), "product_category_name string, product_category_name_english string"
    )
    new = additions.join(dictionary.select("product_category_name"), "product_category_name", "left_anti")
    return dictionary.unionByName(new)


def missing_categories(t: T) -> DataFrame:
    """Categories of cleaned products with no dictionary entry."""
    cats = kept_products(t["products"]).select("product_category_name").distinct()
    return cats.join(
        t["product_category_name_translation"].select("product_category_name"), "product_category_name", "left_anti"
    )


MISSING_CATEGORIES_SQL = """
SELECT DISTINCT p.product_category_name FROM products p
WHERE p.product_id IS NOT NULL AND p.product_category_name IS NOT NULL AND p.product_name_lenght IS NOT NULL
  AND p.product_description_lenght IS NOT NULL AND p.product_photos_qty IS NOT NULL AND p.product_weight_g IS NOT NULL
  AND p.product_length_cm IS NOT NULL AND p.product_height_cm IS NOT NULL AND p.product_width_cm IS NOT NULL
  AND p.product_weight_g <> 0
  AND p.product_category_name NOT IN (SELECT product_category_name FROM product_category_name_translation)
"""


def clean_all(t: T) -> dict[str, DataFrame]:
    """The whole cleaning run as lazy DataFrames, one per table.

    Order: geolocation; customers and sellers from the cleaned geolocation;
    payments; order, line and review dates; products; the cascade from kept
    products; the dictionary completed.
    """
    geo = clean_geolocation(t["geolocation"])
    products = clean_products(t["products"])
    staged = dict(t)
    staged.update(
        {
            "order_headers": clean_orders(t["order_headers"]),
            "order_items": clean_item_dates(t["order_items"]),
            "order_payments": clean_payments(t["order_payments"]),
            "order_reviews": clean_review_dates(t["order_reviews"]),
        }
    )
    pruned = cascade_prune(staged, products)
    return {
        "geolocation": geo,
        "customers": clean_customers(t["customers"], geo),
        "sellers": clean_sellers(t["sellers"], geo),
        "product_category_name_translation": complete_translations(t["product_category_name_translation"]),
        "products": products,
        **pruned,
    }


# --- reference SQL of the cleaning rules (DuckDB dialect) ---------------------


def _title_case_sql(expr: str) -> str:
    """SQL for :func:`feira.functions.text.title_case`: a character is upper-cased when it is
    the first one or follows a non-letter, lower-cased otherwise."""

    def ch(k: str) -> str:
        return f"substr({expr}, {k}, 1)"

    return (
        f"array_to_string(list_transform(range(1, length({expr}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
        f"regexp_matches({ch('i - 1')}, '\\p{{L}}') THEN upper({ch('i')}) ELSE lower({ch('i')}) END), '')"
    )


CLEAN_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, {_title_case_sql("replace(payment_type, '_', ' ')")} AS payment_type,
       payment_installments, payment_value
FROM order_payments
WHERE NOT (coalesce(payment_installments = 0, false)
           OR coalesce(payment_value = 0 AND payment_type = 'not_defined', false))
"""

# Products kept by the clean-up: no null in any column and a weight other than 0.
KEPT_PRODUCTS_SQL_CONDITION = """product_id IS NOT NULL AND product_category_name IS NOT NULL
  AND product_name_lenght IS NOT NULL AND product_description_lenght IS NOT NULL
  AND product_photos_qty IS NOT NULL AND product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
  AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL AND product_weight_g <> 0"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name,
       CAST(product_name_lenght AS SMALLINT) AS product_name_lenght,
       CAST(product_description_lenght AS INTEGER) AS product_description_lenght,
       CAST(product_photos_qty AS SMALLINT) AS product_photos_qty,
       CAST(product_weight_g AS INTEGER) AS product_weight_g,
       CAST(product_length_cm AS SMALLINT) AS product_length_cm,
       CAST(product_height_cm AS SMALLINT) AS product_height_cm,
       CAST(product_width_cm AS SMALLINT) AS product_width_cm
FROM products
WHERE {KEPT_PRODUCTS_SQL_CONDITION}
"""

CLEAN_ORDER_FIELDS_SQL = f"""
SELECT order_id, customer_id, {_title_case_sql("order_status")} AS order_status,
       strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
       strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
       strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
       strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date
FROM order_headers
"""

# Geolocation after de-duplication and accent folding (f), the modal city of each zip (m)
# and every zip of the cleaned table with its title-cased city (z).
_CLEAN_GEO_CTES = f"""
d AS (SELECT DISTINCT * FROM geolocation),
f AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng,
         translate(geolocation_city, '{ACCENTED}', '{FOLDED}') AS city, geolocation_state AS state
  FROM d
),
n AS (SELECT zip, city, COUNT(*) AS n FROM f WHERE city IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT zip, city FROM (
    SELECT zip, city, row_number() OVER (PARTITION BY zip ORDER BY n DESC, city) AS r FROM n
  ) WHERE r = 1
),
z AS (SELECT DISTINCT f.zip, {_title_case_sql("m.city")} AS city FROM f LEFT JOIN m ON f.zip = m.zip)
"""

CLEAN_GEOLOCATION_SQL = f"""
WITH {_CLEAN_GEO_CTES}
SELECT f.zip AS geolocation_zip_code_prefix, f.lat AS geolocation_lat, f.lng AS geolocation_lng,
       {_title_case_sql("m.city")} AS geolocation_city, f.state AS geolocation_state
FROM f LEFT JOIN m ON f.zip = m.zip
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH {_CLEAN_GEO_CTES}
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
       CASE WHEN z.zip IS NOT NULL THEN z.city ELSE {_title_case_sql("c.customer_city")} END AS customer_city,
       c.customer_state
FROM customers c LEFT JOIN z ON c.customer_zip_code_prefix = z.zip
"""

CLEAN_SELLERS_SQL = f"""
WITH {_CLEAN_GEO_CTES}
SELECT s.seller_id, s.seller_zip_code_prefix,
       CASE WHEN z.zip IS NOT NULL THEN z.city ELSE {_title_case_sql("s.seller_city")} END AS seller_city,
       s.seller_state
FROM sellers s LEFT JOIN z ON s.seller_zip_code_prefix = z.zip
"""

COMPLETE_TRANSLATIONS_SQL = (
    "SELECT product_category_name, product_category_name_english FROM product_category_name_translation\n"
    "UNION ALL\n"
    "SELECT a.product_category_name, a.product_category_name_english FROM (VALUES "
    + ", ".join(f"('{k}', '{v}')" for k, v in MISSING_TRANSLATIONS)
    + ") a(product_category_name, product_category_name_english)\n"
    "WHERE NOT EXISTS (SELECT 1 FROM product_category_name_translation t "
    "WHERE t.product_category_name = a.product_category_name)\n"
)

_INVALID_CITY_SQL = "regexp_matches({}, '[^a-zA-Z0-9\\s''+\\-]')"

INVALID_CITY_NAMES_AFTER_CLEANING_SQL = f"""
WITH gl AS ({CLEAN_GEOLOCATION_SQL}), cc AS ({CLEAN_CUSTOMERS_SQL}), cs AS ({CLEAN_SELLERS_SQL})
SELECT 'customers' AS table_name, customer_city AS city, COUNT(*) AS rows FROM cc
WHERE {_INVALID_CITY_SQL.format("customer_city")} GROUP BY 2
UNION ALL
SELECT 'sellers', seller_city, COUNT(*) FROM cs WHERE {_INVALID_CITY_SQL.format("seller_city")} GROUP BY 2
UNION ALL
SELECT 'geolocation', geolocation_city, COUNT(*) FROM gl WHERE {_INVALID_CITY_SQL.format("geolocation_city")} GROUP BY 2
"""
