"""A first look at raw files: CSV exports and region outlines, read without a given schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.sources.csv import column_types, read_csv_texts
from feira.sources.geojson import read_geojson_features


def describe_raw_files(spark: SparkSession, csv_files: Mapping[str, str], outline_files: Mapping[str, str]) -> DataFrame:
    """Type, records and values of every column of the files, given as table name to path, each scanned once.

    Outlines have the columns name, geometry_type and coordinates, which is JSON text.
    """
    tables = {name: read_csv_texts(spark, path) for name, path in csv_files.items()}
    tables |= {name: read_geojson_features(spark, path) for name, path in outline_files.items()}
    return reduce(DataFrame.unionByName, [column_types(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()])
