"""Lookup request budgets and usage reports over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard.operators import budget
from placeyard.sources import inputs

REQUEST_CAP = 4000
WINDOW_DAYS = 30


def admit_requests(spark: SparkSession, root: str, cap: int = REQUEST_CAP, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Each logged request with its budget period and whether the budget admitted it."""
    admitted = budget.admit(inputs.read_requests(spark, root), cap, window_days)
    return admitted.select("request_id", "budget_key", "period_start", "admitted")


def request_usage_by_period(
    spark: SparkSession, root: str, cap: int = REQUEST_CAP, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Per budget key, period and kind: requests sent, admitted and refused."""
    admitted = budget.admit(inputs.read_requests(spark, root), cap, window_days)
    return admitted.groupBy("budget_key", "period_start", "kind").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count(F.when(F.col("admitted"), 1)).alias("admitted"),
        F.count(F.when(~F.col("admitted"), 1)).alias("refused"),
    )


def heavy_budget_keys(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Budget keys sending at least ``share`` of all unique requests, with their counts.

    Counts are exact: a per-key count aggregates partially on the map side, so it costs no
    more than a sketch here and carries no error.
    """
    unique = budget.unique_requests(inputs.read_requests(spark, root).select("request_id", "budget_key"))
    per_key = unique.groupBy("budget_key").agg(F.count(F.lit(1)).alias("est")).checkpoint(eager=True)
    total = per_key.agg(F.sum("est")).first()[0] or 0
    return per_key.where(F.col("est") >= F.lit(share * total))


# -- reference SQL (DuckDB, over the landed tables as views) ---------------------------------------

# Budget periods by recursion over period starts, then the first 4000 requests of each.
ADMITTED_REQUESTS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT ON (request_id) request_id, budget_key, ts, kind FROM api_requests),
starts(budget_key, period_start) AS (
  SELECT budget_key, min(ts) FROM r GROUP BY budget_key
  UNION ALL
  SELECT s.budget_key, min(r.ts) FROM starts s JOIN r
    ON r.budget_key = s.budget_key AND r.ts > s.period_start + INTERVAL 30 DAY
  GROUP BY s.budget_key),
periods AS (SELECT budget_key, period_start,
                   lead(period_start) OVER (PARTITION BY budget_key ORDER BY period_start) AS next_start
            FROM starts),
placed AS (SELECT r.*, p.period_start FROM r JOIN periods p
             ON r.budget_key = p.budget_key AND r.ts >= p.period_start
            AND (p.next_start IS NULL OR r.ts < p.next_start))
SELECT request_id, budget_key, period_start, kind,
       row_number() OVER (PARTITION BY budget_key, period_start ORDER BY ts, request_id) <= 4000 AS admitted
FROM placed
"""

ADMIT_REQUESTS_SQL = f"SELECT request_id, budget_key, period_start, admitted FROM ({ADMITTED_REQUESTS_SQL})"

# Requests sent, admitted and refused per key, period and kind.
REQUEST_USAGE_SQL = f"""
SELECT budget_key, period_start, kind, count(*) AS sent,
       count(*) FILTER (WHERE admitted) AS admitted, count(*) FILTER (WHERE NOT admitted) AS refused
FROM ({ADMITTED_REQUESTS_SQL}) GROUP BY ALL
"""

# Keys with at least 5% of the unique requests.
HEAVY_KEYS_SQL = """
WITH c AS (SELECT budget_key, count(*) AS est FROM (SELECT DISTINCT request_id, budget_key FROM api_requests)
           GROUP BY budget_key)
SELECT budget_key, est FROM c WHERE est >= 0.05 * (SELECT sum(est) FROM c)
"""
