"""Timestamp text handling that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 24 * 60 * 60
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_seconds(ts_text: Column) -> Column:
    """Seconds since 1970-01-01 of a 'yyyy-MM-dd HH:mm:ss' text, read as a local wall-clock time."""
    ts = F.to_timestamp_ntz(ts_text, F.lit(TIMESTAMP_FORMAT))
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * DAY_SECONDS + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
