"""Fresh surrogate ids for new rows, leaving stored ids untouched.

A global ``row_number`` runs in one task and ``monotonically_increasing_id`` alone depends on
how a plan happens to be re-executed. Instead the new rows are range-partitioned and sorted
by their natural key (a distributed sort) and checkpointed to the shared checkpoint folder,
so every later read sees the same partitions in the same order. Each row's id is then the
stored maximum, plus the number of rows in earlier partitions, plus its position within its
partition. The per-partition counts are one row per partition, so the offsets table is
bounded by the partition count and safe to broadcast. The resulting ids are dense, follow
the natural key's order and do not depend on the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeyard.session import checkpoint_root

_POSITION_BITS = 33


def assign_ids(df: DataFrame, id_col: str, after: int, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``id_col`` numbered ``after + 1, after + 2, ...`` in ``order``.

    Returns the numbered rows (checkpointed, so stable across actions) and their count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    staged = df.orderBy(*order).checkpoint(eager=True)
    tagged = staged.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright("_mid", _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), total))
        total += int(row["_n"])
    if total == 0:
        return staged.withColumn(id_col, F.lit(None).cast("long")), 0
    offset_schema = T.StructType(
        [T.StructField("_part", T.LongType(), False), T.StructField("_offset", T.LongType(), False)]
    )
    offset_df = spark.createDataFrame(offsets, offset_schema)
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offset_df), "_part")
        .withColumn(id_col, F.lit(after + 1) + F.col("_offset") + position)
        .drop("_mid", "_part", "_offset")
    )
    return numbered, total


def max_id(df: DataFrame, id_col: str) -> int:
    """The greatest stored id, 0 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
