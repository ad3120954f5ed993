"""Request budgets: per key, at most ``cap`` admitted requests per period.

A period opens at a key's first request and restarts at the first request strictly more than
``window`` after the current period's start; refused requests do not count. Each start
depends on the previous one, so it is neither a tumbling nor a session window.

Plan, chosen so that a key holding a large share of all requests never lands in one task:

1. Period starts come from a few aggregation rounds: round k finds, for every key at once,
   the first request after (start_k + window). Each round is a ``min`` with map-side partial
   aggregation, and the number of rounds is the number of periods of the busiest key (the
   time span over the window), not the data volume.
2. Requests are assigned to periods by an equi-join on (key, day) against the period table
   expanded to the days it covers, so no request is paired with more than two periods.
3. Requests are counted by hour. Running counts give the hour in which a period reaches its
   cap: all requests of earlier hours are admitted, none of later ones, and only the requests
   of that one hour are ranked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeyard.session import checkpoint_root

# Row count up to which a one-row-per-key table is broadcast; above it Spark sort-merges.
BROADCAST_ROWS = 1_000_000


def unique_requests(requests: DataFrame) -> DataFrame:
    """Each logged request once (repeated lines share their request id)."""
    return requests.dropDuplicates(["request_id"])


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def period_starts(requests: DataFrame, window_days: int, key: str = "budget_key", ts: str = "ts") -> DataFrame:
    """(key, period_start) of every budget period.

    The narrow (key, ts) projection is cached for the rounds. Each round's starts (one row
    per key still advancing) are checkpointed, which cuts the lineage; a round never has
    more rows than the one before, so the first round's row count bounds every broadcast.
    """
    checkpoint_root(requests.sparkSession)
    narrow = requests.select(key, ts).persist()
    current = narrow.groupBy(key).agg(F.min(ts).alias("period_start")).checkpoint(eager=True)
    n_current = current.count()
    found = [current]
    step = F.expr(f"INTERVAL {int(window_days)} DAYS")
    while n_current:
        following = (
            narrow.join(_small(current, n_current), key)
            .where(F.col(ts) > F.col("period_start") + step)
            .groupBy(key)
            .agg(F.min(ts).alias("period_start"))
            .checkpoint(eager=True)
        )
        n_current = following.count()
        if n_current:
            found.append(following)
        current = following
    narrow.unpersist()
    return reduce(DataFrame.unionByName, found)


def period_days(starts: DataFrame, last_day: DataFrame, key: str = "budget_key") -> DataFrame:
    """Each period with its end (next start) expanded to every calendar day it touches."""
    by_key = Window.partitionBy(key).orderBy("period_start")
    bounded = starts.withColumn("next_start", F.lead("period_start").over(by_key)).join(last_day, key)
    end_day = F.coalesce(F.to_date("next_start"), F.col("last_day"))
    return bounded.select(
        key, "period_start", "next_start", F.explode(F.sequence(F.to_date("period_start"), end_day)).alias("day")
    )


def admit(requests: DataFrame, cap: int = 4000, window_days: int = 30, key: str = "budget_key", ts: str = "ts") -> DataFrame:
    """Every unique request with its period start and whether it was admitted.

    A request is admitted when fewer than ``cap`` requests of its period have a smaller (ts, request_id).
    """
    checkpoint_root(requests.sparkSession)
    unique = unique_requests(requests).checkpoint(eager=True)
    starts = period_starts(unique, window_days, key, ts)
    last_day = unique.groupBy(key).agg(F.to_date(F.max(ts)).alias("last_day"))
    days = period_days(starts, last_day, key)
    placed = (
        unique.withColumn("day", F.to_date(ts))
        .join(days, [key, "day"])
        .where((F.col(ts) >= F.col("period_start")) & (F.col("next_start").isNull() | (F.col(ts) < F.col("next_start"))))
        .drop("day", "next_start")
    )
    placed = placed.withColumn("_hour", F.date_trunc("hour", ts))
    hour = [key, "period_start", "_hour"]
    earlier = Window.partitionBy(key, "period_start").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*hour).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    counted = placed.join(counts, hour)
    reached = (F.col("_before") < cap) & (F.col("_before") + F.col("_n") > cap)
    rank = F.row_number().over(Window.partitionBy(*hour).orderBy(ts, "request_id"))
    ranked = counted.where(reached).withColumn("admitted", F.col("_before") + rank <= cap)
    clear = counted.where(~reached).withColumn("admitted", F.col("_before") < cap)
    return clear.unionByName(ranked).drop("_hour", "_n", "_before")
