"""As-of joins: each event with the version of its record that was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_at(events: DataFrame, versions: DataFrame, key: str, time: str, order: list[str]) -> DataFrame:
    """Every row of ``events`` with a struct ``known``: the latest version of its ``key`` not later than the event.

    Among versions of equal ``time`` the greatest by ``order`` wins, nulls lowest and NaN
    highest. ``known`` holds ``time`` and the ``order`` columns, and is null where no version
    came before.

    Events and versions are sorted together within one key and day, where the last version
    passed is the answer. An event with none that day takes the last of the days before, found
    on one row per key and day. So the history of a busy key is spread over tasks by day.
    """
    version = F.struct(time, *order)
    dated = versions.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, F.col(time).alias("at"), version.alias("version")
    )
    asked = events.select(key, F.col(time).alias("at"), F.struct(*events.columns).alias("event"))
    both = dated.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    passed = Window.partitionBy(key, "day").orderBy("at", F.col("event").isNotNull(), "version").rowsBetween(Window.unboundedPreceding, 0)
    same_day = both.withColumn("same_day", F.last("version", ignorenulls=True).over(passed)).where("event is not null")

    days_before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = both.groupBy(key, "day").agg(F.max("version").alias("latest"))
    earlier = daily.select(key, "day", F.last("latest", ignorenulls=True).over(days_before).alias("earlier"))
    return same_day.join(earlier, [key, "day"], "left").select("event.*", F.coalesce("same_day", "earlier").alias("known"))
