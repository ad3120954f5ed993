"""Anti joins that keep only rows not yet stored, and parent-id resolution.

Every comparison of stored keys is null-safe: a null key equals a null key, so rows such as a
period without a close, or a review without text, are not inserted again on the next run.
Spark plans ``<=>`` conditions as ordinary equi-join keys (hash or sort-merge), never as a
nested loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_not_stored(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` tuple is absent from ``stored`` (null-safe)."""
    renamed = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    condition = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(renamed[f"_stored_{k}"]) for k in keys])
    return rows.join(renamed, condition, "left_anti")


def resolve_place_id(rows: DataFrame, id_map: DataFrame) -> DataFrame:
    """Swap ``google_place_id`` for the stored ``id_etab``; rows without a stored parent drop.

    The id map has one row per place. A busy place's many child rows make one join key hot;
    adaptive execution either broadcasts the id map (when its measured size allows) or splits
    the skewed partition of the child side, so no single task takes the hot place alone.
    """
    return rows.join(id_map.select("google_place_id", "id_etab"), "google_place_id", "inner")


def suppress_tombstoned(reviews: DataFrame, tombstone_keys: DataFrame, key_col: str = "author") -> DataFrame:
    """Remove reviews whose key was erased, at any place."""
    keys = tombstone_keys.select(F.col("key").alias("_erased")).where(F.col("_erased").isNotNull())
    return reviews.join(keys, reviews[key_col] == keys["_erased"], "left_anti")
