"""Queries over the raw zone: scans, file keys, manifests, landing and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard import schemas
from placeyard.session import scratch_path
from placeyard.sources import inputs, raw_zone

NOON = dt.time(12, 0)


def _sourced(spark: SparkSession, root: str) -> DataFrame:
    """Landing columns of every document and listing row, tagged with its source."""
    docs = inputs.read_documents(spark, root).select(*[f.name for f in schemas.LANDING_FIELDS.fields])
    listings = inputs.read_listings(spark, root).select(*[f.name for f in schemas.LANDING_FIELDS.fields])
    return inputs.with_source(docs, schemas.SOURCE_DOCUMENTS).unionByName(
        inputs.with_source(listings, schemas.SOURCE_LISTINGS)
    )


def scan_place_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents under the declared schema, with element counts of the nested arrays."""
    docs = inputs.read_documents(spark, root)
    return docs.select(
        "file_id",
        "crawl_date",
        "name",
        F.col("displayName.text").alias("displayName_text"),
        "rating",
        F.size("reviews").alias("n_reviews"),
        F.size("regularOpeningHours.periods").alias("n_periods"),
    ).withColumn("n_reviews", F.when(F.col("n_reviews") >= 0, F.col("n_reviews"))).withColumn(
        "n_periods", F.when(F.col("n_periods") >= 0, F.col("n_periods"))
    )


def scan_listings(spark: SparkSession, root: str) -> DataFrame:
    """Landed listings under the declared schema."""
    return inputs.read_listings(spark, root).select("file_id", "crawl_date", "nom", "adresse", "tel", "description")


def source_file_key(spark: SparkSession, root: str) -> DataFrame:
    """Source, crawl day and file key recovered from the landed path of every row."""
    paths = _sourced(spark, root).select(
        F.concat(
            F.lit("raw/"), F.col("source"), F.lit("/"), F.date_format("crawl_date", "yyyy-MM-dd"), F.lit("/"),
            F.col("file_id"), F.lit(".json"),
        ).alias("path")
    )
    return raw_zone.source_file_key(paths)


def raw_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed (source, crawl day, file key): rows carrying it and last landing."""
    return _sourced(spark, root).groupBy("source", "crawl_date", "file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("landed_at").alias("last_landed")
    )


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source and crawl day: rows, rows landed after their day, and the longest delay."""
    rows = _sourced(spark, root)
    delay = F.datediff(F.to_date("landed_at"), F.col("crawl_date"))
    late = F.to_date("landed_at") > F.col("crawl_date")
    return rows.groupBy("source", "crawl_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Documents that cannot be loaded, with the reason."""
    reason = F.when(F.col("displayName").isNull(), F.lit("unreadable")).otherwise(F.lit("no_id"))
    return docs.where(F.col("name").isNull()).select("file_id", "crawl_date", "landed_at", reason.alias("reason"))


def quarantine_bad_documents(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Write rejected documents apart with their reason; return them."""
    rejected = rejected_documents(inputs.read_documents(spark, root))
    target = quarantine_root or scratch_path(spark, "quarantine")
    rejected.write.mode("append").partitionBy("reason").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


LISTING_ORDER = ["landed_at", "nom"]


def land_listings_json(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land every listing as JSON by crawl day (twice, to show it is idempotent); read back."""
    target = f"{raw_root or scratch_path(spark, 'raw-zone')}/{schemas.SOURCE_LISTINGS}"
    listings = inputs.read_listings(spark, root)
    raw_zone.land_json(listings, target, LISTING_ORDER, newer_wins=True)
    raw_zone.land_json(listings, target, LISTING_ORDER, newer_wins=True)
    landed = raw_zone.read_back_landed(spark, target, schemas.LANDED_LISTING, LISTING_ORDER)
    return landed.select("file_id", "crawl_date", "nom", "adresse", "tel", "description")


def document_summary(docs: DataFrame) -> DataFrame:
    """Main fields of landed documents, with the number of their reviews."""
    return docs.select("file_id", "crawl_date", *_summary_fields())


def _summary_fields() -> list[Column]:
    plain = ["name", "nationalPhoneNumber", "rating", "userRatingCount", "businessStatus"]
    return [
        *[F.col(c) for c in plain],
        F.col("priceRange.startPrice.currencyCode").alias("price_currency"),
        F.col("displayName.languageCode").alias("display_language"),
        F.when(F.col("reviews").isNotNull(), F.size("reviews")).alias("n_reviews"),
        F.col("types"),
    ]


def land_documents(docs: DataFrame, source_root: str) -> DataFrame:
    """Land documents with all their fields, declared or not; return what the folder then holds.

    One record per file key and crawl day: the latest landing, then the greatest by the main
    fields, then by all others. A record stays whole.
    """
    order = ["landed_at", *_summary_fields()]
    raw_zone.land_json(docs, source_root, order, newer_wins=True)
    return raw_zone.read_back_landed(docs.sparkSession, source_root, docs.schema, order)


def land_place_documents(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land every place document as JSON by crawl day, as the API returned it; read back."""
    target = f"{raw_root or scratch_path(spark, 'raw-zone')}/{schemas.SOURCE_DOCUMENTS}"
    return document_summary(land_documents(inputs.read_input(spark, root, "place_docs"), target))


def skip_landed_today(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 6, 15)) -> DataFrame:
    """Listings arriving after noon on ``day`` whose file key was not landed that morning."""
    # Landing times are wall-clock values; the cutoff is built the same way, with no zone.
    cutoff = F.to_timestamp_ntz(F.lit(dt.datetime.combine(day, NOON).isoformat(sep=" ")))
    listings = inputs.read_listings(spark, root).where(F.col("crawl_date") == F.lit(day))
    incoming = listings.where(F.col("landed_at") > cutoff)
    landed = (
        _sourced(spark, root)
        .where((F.col("crawl_date") == F.lit(day)) & (F.col("landed_at") <= cutoff))
        .where(F.col("source") == schemas.SOURCE_LISTINGS)
        .select("file_id")
        .distinct()
    )
    return incoming.join(landed, "file_id", "left_anti").select("file_id", "nom", "adresse", "landed_at")


# -- reference SQL (DuckDB, over the landed tables as views) ---------------------------------------

_SOURCED_SQL = """
SELECT 'API_google' AS source, file_id, crawl_date, landed_at FROM place_docs
UNION ALL SELECT 'page_jaune', file_id, crawl_date, landed_at FROM dir_listings
"""

# Declared fields of every landed document, with nested element counts.
SCANNED_DOCUMENTS_SQL = """
SELECT file_id, crawl_date, name, displayName.text AS displayName_text, rating,
       CAST(len(reviews) AS INT) AS n_reviews, CAST(len(regularOpeningHours.periods) AS INT) AS n_periods
FROM place_docs
"""

# Every landed listing.
SCANNED_LISTINGS_SQL = "SELECT file_id, crawl_date, nom, adresse, tel, description FROM dir_listings"

# Path of every landed row and the parts recovered from it (equal to the row's own).
FILE_KEYS_SQL = f"""
SELECT 'raw/' || source || '/' || strftime(crawl_date, '%Y-%m-%d') || '/' || file_id || '.json' AS path,
       source, crawl_date, file_id
FROM ({_SOURCED_SQL})
"""

# One row per landed (source, day, file key).
FILE_MANIFEST_SQL = f"""
SELECT source, crawl_date, file_id, count(*) AS n_rows, max(landed_at) AS last_landed
FROM ({_SOURCED_SQL}) GROUP BY source, crawl_date, file_id
"""

# Late landings per source and day.
LATE_LANDINGS_SQL = f"""
SELECT source, crawl_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) > crawl_date) AS n_late,
       CAST(coalesce(max(CASE WHEN CAST(landed_at AS DATE) > crawl_date
                             THEN date_diff('day', crawl_date, CAST(landed_at AS DATE)) END), 0) AS INT)
         AS max_delay_days
FROM ({_SOURCED_SQL}) GROUP BY source, crawl_date
"""

# Documents that cannot be loaded, with the reason.
REJECTED_DOCUMENTS_SQL = """
SELECT file_id, crawl_date, landed_at,
       CASE WHEN displayName IS NULL THEN 'unreadable' ELSE 'no_id' END AS reason
FROM place_docs WHERE name IS NULL
"""

# Afternoon listings of 2025-06-15 whose key was not landed that morning.
SKIPPED_LANDED_SQL = """
SELECT file_id, nom, adresse, landed_at FROM dir_listings
WHERE crawl_date = DATE '2025-06-15' AND landed_at > TIMESTAMP '2025-06-15 12:00:00'
  AND file_id NOT IN (SELECT file_id FROM dir_listings
                      WHERE crawl_date = DATE '2025-06-15' AND landed_at <= TIMESTAMP '2025-06-15 12:00:00')
"""

# What the landed listing folder holds: one record per key and day.
LANDED_LISTINGS_SQL = """
SELECT file_id, crawl_date, nom, adresse, tel, description FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, crawl_date ORDER BY landed_at DESC, nom DESC, adresse DESC NULLS LAST, tel DESC NULLS LAST, description DESC NULLS LAST) AS rn
  FROM dir_listings) WHERE rn = 1
"""

# The record that wins each (file key, crawl day) of a landing.
LANDED_DOCUMENTS_SQL = """
SELECT file_id, crawl_date, name, nationalPhoneNumber, rating, userRatingCount, businessStatus,
       priceRange.startPrice.currencyCode AS price_currency, displayName.languageCode AS display_language,
       CAST(len(reviews) AS INT) AS n_reviews, types
FROM place_docs
QUALIFY row_number() OVER (PARTITION BY file_id, crawl_date ORDER BY landed_at DESC, name DESC NULLS LAST,
  nationalPhoneNumber DESC NULLS LAST, rating DESC NULLS LAST, userRatingCount DESC NULLS LAST, businessStatus DESC NULLS LAST,
  price_currency DESC NULLS LAST, display_language DESC NULLS LAST, n_reviews DESC NULLS LAST, types DESC NULLS LAST) = 1
"""
