"""Joined tables that several analyses start from.

A table bundle may hold them ready-made under the name of their function, so that a run of many analyses makes them
once; otherwise each analysis computes what it uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

T = Mapping[str, DataFrame]


def customer_orders(t: T) -> DataFrame:
    """Orders with their customer's zip prefix, city and state (orders without a customer drop out)."""
    if "customer_orders" in t:
        return t["customer_orders"]
    customers = t["customers"].select("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    return t["order_headers"].join(customers, "customer_id")


def review_scores(t: T) -> DataFrame:
    """order_id and score of every review."""
    return t["review_scores"] if "review_scores" in t else t["order_reviews"].select("order_id", "review_score")
