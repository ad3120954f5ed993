"""Points in time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(time: Column) -> Column:
    """The instant that a time without zone names in UTC, whatever the session's zone."""
    return F.to_timestamp(F.concat(time.cast("string"), F.lit("Z")))
