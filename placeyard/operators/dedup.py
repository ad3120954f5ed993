"""Keep one row per key, chosen by an explicit ordering.

The survivor is the row with the greatest ``order`` tuple; the remaining columns break ties so
the choice is deterministic. It is computed as ``max(struct(order..., payload...))`` per key,
which Spark aggregates partially on the map side: a hot key is reduced to one row per map
task before the shuffle, so skew never piles a whole group onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order``.

    ``order`` items are column names or expressions; negate a numeric expression to prefer
    the lowest value. ``columns`` (default: every non-key column) are returned with the keys.
    Null keys form their own group, equal to each other.
    """
    payload = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(
        *[_as_column(o).alias(f"_order{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
