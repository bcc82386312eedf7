"""Raw marketplace tables: names, raw schemas and a lazy bundle of DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The nine tables of the marketplace export, parents before children.
MARKETPLACE_TABLES = (
    "geolocation",
    "customers",
    "sellers",
    "product_category_name_translation",
    "products",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
)

# Raw layout as exported: text timestamps, double money and measures.
RAW_DDL = {
    "geolocation": (
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string"
    ),
    "sellers": (
        "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
    ),
    "product_category_name_translation": (
        "product_category_name string, product_category_name_english string"
    ),
    "products": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "order_headers": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    ),
    "order_items": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "state_shapes": "name string, geometry_type string, coordinates string",
}


def raw_column_types(name: str) -> dict[str, str]:
    """Column name to type name of a raw table, read from its DDL text."""
    pairs = (part.strip().split(" ", 1) for part in RAW_DDL[name].split(","))
    return {column: kind for column, kind in pairs}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read from ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(raw_schema(name)).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Tables(Mapping):
    """A bundle of named DataFrames.

    Tables are read on first use, so a job only scans what it touches.  A bundle
    can also wrap DataFrames computed elsewhere (cleaned tables, test rows) and
    be overridden table by table with :meth:`replace`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source_dir is None or name not in RAW_DDL:
                raise KeyError(name)
            self._frames[name] = read_raw(self.spark, self.source_dir, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = list(self._frames)
        if self.source_dir is not None:
            names += [n for n in RAW_DDL if n not in self._frames]
        return iter(names)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.source_dir, merged)


def load_tables(spark: SparkSession, source_dir: str) -> Tables:
    """The raw tables stored as Parquet files under ``source_dir``."""
    return Tables(spark, source_dir)


def register_views(tables: Mapping[str, DataFrame], names: list[str] | None = None, prefix: str = "") -> list[str]:
    """Register tables of a bundle as temporary views named ``<prefix><name>``; returns the view names."""
    registered = []
    for name in names or list(tables):
        view = f"{prefix}{name}"
        tables[name].createOrReplaceTempView(view)
        registered.append(view)
    return registered


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], text: str, names: list[str] | None = None) -> DataFrame:
    """Run Spark SQL over the tables of a bundle, each visible as a view under its own name."""
    register_views(tables, names)
    return spark.sql(text)
