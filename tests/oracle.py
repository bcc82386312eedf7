"""Compare a query's rows with its reference SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "geolocation",
    "customers",
    "sellers",
    "product_category_name_translation",
    "products",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "state_shapes",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return "|".join("" if x is None else str(x) for x in v)
    return v


def normalise(rows, places=6):
    return [tuple(_norm(v, places) for v in r) for r in rows]


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(spark_df, source_dir: str, sql: str, ordered: bool = False, places: int = 6):
    expected = normalise(duck(source_dir).execute(sql).fetchall(), places)
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    if not ordered:
        expected = sorted(expected, key=_key)
        got = sorted(got, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"got {g}\nexpected {e}"
