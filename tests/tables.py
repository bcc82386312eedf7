"""Small hand-built table bundles for tests."""

from __future__ import annotations

from feira.sources.marketplace import RAW_DDL, Tables


def bundle(spark, **rows) -> Tables:
    """A bundle of every raw table; tables given as keyword rows, the rest empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), RAW_DDL[name]) for name in RAW_DDL}
    return Tables(spark, None, frames)


def hexid(prefix: str, n: int) -> str:
    """A 32-character id made up for tests."""
    return f"{prefix}{n:0{32 - len(prefix)}d}"
