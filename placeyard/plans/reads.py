"""Read queries over the tables a first load writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard import schemas
from placeyard.operators import reads
from placeyard.operators.incremental import resolve_place_id
from placeyard.plans import loading
from placeyard.plans.config import review_key_secret
from placeyard.sources import inputs


def list_places(spark: SparkSession, root: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of the place list (id, name, address, rating), ordered by place id."""
    return reads.page(loading.load_places(spark, root), skip, limit)


def stored_periods(spark: SparkSession, root: str) -> DataFrame:
    """Stored periods with both the place's id and external id."""
    docs = inputs.read_documents(spark, root)
    return resolve_place_id(loading.build_periods(docs), loading.place_ids(docs))


def stored_reviews(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Stored reviews with both the place's id and external id."""
    docs = inputs.read_documents(spark, root)
    reviews = loading.build_reviews(docs, review_key_secret(spark, secret), inputs.read_tombstones(spark, root))
    return resolve_place_id(reviews, loading.place_ids(docs))


def place_hours(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Opening periods of the requested places (every stored place when ``ids`` is None)."""
    rows = reads.requested(stored_periods(spark, root), ids)
    return rows.select("id_etab", *schemas.PERIOD_TIME_COLUMNS)


def place_reviews(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Stored reviews of the requested places, with the pseudonymous author key."""
    rows = reads.requested(stored_reviews(spark, root), ids)
    return rows.select(
        "id_etab",
        "author",
        "publishTime",
        "original_languageCode",
        "original_text",
        "rating",
        "relativePublishTimeDescription",
    )


def places_open_at(spark: SparkSession, root: str, day: int = 3, time: str = "20:00") -> DataFrame:
    """Places open at a weekday (0 = Sunday) and time ``hh:mm``."""
    docs = inputs.read_documents(spark, root)
    open_ids = reads.open_at(loading.build_periods(docs), day, time, key="google_place_id")
    return resolve_place_id(open_ids, loading.place_ids(docs)).select("id_etab", "google_place_id")


def weekly_open_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per week each place is open, overlapping periods merged, and its open days."""
    periods = loading.build_periods(inputs.read_documents(spark, root))
    return reads.open_minutes(periods, "google_place_id")


def place_review_stats(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Per place: stored reviews, their mean rating, how many have text, latest publish time."""
    docs = inputs.read_documents(spark, root)
    places = docs.where(F.col("name").isNotNull()).select(F.col("name").alias("google_place_id")).distinct()
    reviews = loading.build_reviews(docs, review_key_secret(spark, secret), inputs.read_tombstones(spark, root))
    return reads.review_stats(places, reviews)


def review_language_mix(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Stored reviews per original language code, with their mean rating."""
    reviews = loading.build_reviews(
        inputs.read_documents(spark, root), review_key_secret(spark, secret), inputs.read_tombstones(spark, root)
    )
    return reviews.groupBy("original_languageCode").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating")
    )


def place_detail(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """All stored columns of the requested places with their options struct and opening periods."""
    docs, places = inputs.read_documents(spark, root), loading.load_places(spark, root)
    known = places.select("google_place_id", "id_etab")
    options, periods = (resolve_place_id(build(docs), known) for build in (loading.build_options, loading.build_periods))
    return reads.detail(places, options, periods, ids)


def nest_places(spark: SparkSession, root: str, ids: DataFrame | None = None, size: int = 50, secret: str | None = None) -> DataFrame:
    """Requested places with options, opening periods and reviews nested, ``size`` reviews to a page."""
    return reads.nested_pages(place_detail(spark, root, ids), stored_reviews(spark, root, secret).drop("google_place_id"), size)


# -- reference SQL (DuckDB, over the landed tables as views) ---------------------------------------

_PLACE_IDS_SQL = """
SELECT name, row_number() OVER (ORDER BY name) AS id_etab
FROM (SELECT DISTINCT name FROM place_docs WHERE name IS NOT NULL)
"""

# First page of the place list.
LIST_PLACES_SQL = f"SELECT id_etab, nom, adresse, rating FROM ({loading.LOAD_PLACES_SQL}) ORDER BY id_etab LIMIT 100"

# Stored periods of every place, by place id.
PLACE_HOURS_SQL = f"""
SELECT ids.id_etab, p.open_day, p.open_hour, p.open_minute, p.close_day, p.close_hour, p.close_minute
FROM ({loading.DISTINCT_PERIODS_SQL}) p JOIN ({_PLACE_IDS_SQL}) ids ON ids.name = p.google_place_id
"""

# Minute-of-week intervals of every stored period (no close: whole week; close not after open: wraps).
_INTERVALS_SQL = f"""
WITH p AS ({loading.DISTINCT_PERIODS_SQL}),
iv AS (
  SELECT google_place_id, open_day * 1440 + open_hour * 60 + open_minute AS o,
         close_day * 1440 + close_hour * 60 + close_minute AS c,
         (close_day IS NULL OR close_hour IS NULL OR close_minute IS NULL) AS nc
  FROM p WHERE open_day IS NOT NULL AND open_hour IS NOT NULL AND open_minute IS NOT NULL)
SELECT google_place_id, 0 AS s, 10080 AS e FROM iv WHERE nc
UNION ALL SELECT google_place_id, o, c FROM iv WHERE NOT nc AND c > o
UNION ALL SELECT google_place_id, o, 10080 FROM iv WHERE NOT nc AND c <= o
UNION ALL SELECT google_place_id, 0, c FROM iv WHERE NOT nc AND c <= o
"""

# Places open on Wednesday (day 3) at 20:00, minute of week 5520.
PLACES_OPEN_AT_SQL = f"""
SELECT DISTINCT ids.id_etab, iv.google_place_id
FROM ({_INTERVALS_SQL}) iv JOIN ({_PLACE_IDS_SQL}) ids ON ids.name = iv.google_place_id
WHERE iv.s <= 5520 AND 5520 < iv.e
"""

# Open minutes per week by brute force: every covered minute listed, then counted once.
WEEKLY_OPEN_MINUTES_SQL = f"""
WITH minutes AS (
  SELECT DISTINCT google_place_id, unnest(range(s, e)) AS m FROM ({_INTERVALS_SQL}) WHERE e > s),
days AS (SELECT google_place_id, count(DISTINCT open_day) AS d FROM ({loading.DISTINCT_PERIODS_SQL}) GROUP BY 1)
SELECT m.google_place_id, CAST(count(*) AS INT) AS open_minutes, CAST(any_value(days.d) AS INT) AS days_open
FROM minutes m JOIN days USING (google_place_id)
GROUP BY m.google_place_id
"""
