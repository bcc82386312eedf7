"""Intermediate tables in the folder that driver and executors share.

A written table cuts the lineage: a lost executor costs its running tasks, not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feira.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
