"""Physical plan shape: pruning, pushdown, no nested-loop joins, Python only where needed."""

import pytest

from placeyard.plans import acquisition, analytics, budget, cleanup, erasure, loading, raw, reads
from placeyard.sources import inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_place_scan_prunes_nested_columns_and_pushes_filter(spark, sf0001):
    places = loading.build_places(inputs.read_documents(spark, sf0001), inputs.read_listings(spark, sf0001))
    text = plan_of(places)
    scan = [line for line in text.splitlines() if "place_docs" in line][0]
    assert "reviews" not in scan and "regularOpeningHours" not in scan
    assert "IsNotNull(name)" in scan
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


LAZY_QUERIES = [
    loading.flatten_places,
    loading.dedup_places,
    loading.cast_numeric_fields,
    reads.weekly_open_minutes,
    reads.place_review_stats,
    cleanup.mean_rating,
    cleanup.default_options,
    erasure.review_keys,
    erasure.erase_reviews,
    erasure.erasure_outcomes,
    erasure.raw_erasure_exposure,
    acquisition.extract_listings,
    acquisition.crawl_coverage,
    acquisition.pending_pages,
    acquisition.validate_matches,
    acquisition.match_quality_report,
    acquisition.pending_lookups,
    raw.raw_file_manifest,
    raw.late_landing_report,
    analytics.place_change_history,
    analytics.approx_rating_quantiles_by_area,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_cartesian_or_nested_loop_join(spark, sf0001, query):
    text = plan_of(query(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


PURE_JVM = [loading.load_places, reads.list_places, reads.place_hours, reads.weekly_open_minutes, budget.admit_requests]


@pytest.mark.parametrize("query", PURE_JVM, ids=[q.__name__ for q in PURE_JVM])
def test_no_python_evaluation(spark, sf0001, query):
    text = plan_of(query(spark, sf0001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in text


def test_budget_ranks_requests_within_single_hours(spark, sf0001):
    windows = [line for line in plan_of(budget.admit_requests(spark, sf0001)).splitlines() if "Window [" in line]
    # Rows are ranked by the hour; a whole period is only ever a window over hourly counts.
    assert any("row_number()" in line for line in windows)
    assert all("_hour" in line for line in windows if "row_number()" in line)
    assert all("sum(_n" in line or "lead(" in line for line in windows if "row_number()" not in line)


def test_latest_per_key_reduces_a_hot_key_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from placeyard.operators.dedup import latest_per_key

    # One made-up key holds a third of the rows.
    rows = spark.range(0, 30000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("key"),
        F.col("id").alias("version"),
        (F.col("id") * 2).alias("value"),
    )
    latest = latest_per_key(rows, ["key"], ["version"])
    text = plan_of(latest)
    assert "partial_max" in text
    assert text.index("partial_max") > text.index("Exchange")
    hot = latest.where(F.col("key") == "hot").first()
    assert (hot.version, hot.value) == (29997, 59994)
    assert latest.count() == 1 + 20000
