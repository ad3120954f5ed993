"""Numeric reads that never fail on bad values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decimal_or_null(c: Column) -> Column:
    """The text, trimmed of spaces, as a double when it is a decimal number; otherwise null."""
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.cast("double"))


def as_int(c: Column) -> Column:
    """Integer read of a long field; out-of-range values give null instead of failing."""
    return c.try_cast("int")
