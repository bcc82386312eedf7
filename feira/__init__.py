"""Spark-native analytics for an online marketplace.

The library profiles and cleans raw order, payment, review, product, seller and
location exports, validates them against the warehouse schema, loads them into a
typed Parquet warehouse and answers business questions about category mix,
freight, discounts and payment behaviour.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job and nothing passes
through the driver.
"""

from feira.sources.marketplace import MARKETPLACE_TABLES, Tables, load_tables

__all__ = ["MARKETPLACE_TABLES", "Tables", "load_tables"]
