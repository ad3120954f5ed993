"""Projections and unnesting of place documents into place, option, review and period rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeyard.functions.numeric import as_int, decimal_or_null
from placeyard.operators.dedup import latest_per_key
from placeyard.schemas import FLAG_COLUMNS, PERIOD_TIME_COLUMNS

LANDING = ["file_id", "crawl_date", "landed_at"]

# Survivor order of documents of one place: latest crawl day, then greatest file key,
# then latest landing.
DOCUMENT_ORDER = ["crawl_date", "file_id", "landed_at"]


def with_name(docs: DataFrame) -> DataFrame:
    """Documents that carry an external place id; the others cannot be loaded."""
    return docs.where(F.col("name").isNotNull())


def place_columns(docs: DataFrame) -> DataFrame:
    """Flatten documents into place rows with the stored column names (no description yet)."""
    return docs.select(
        *LANDING,
        F.col("name").alias("google_place_id"),
        F.col("displayName.text").alias("nom"),
        "internationalPhoneNumber",
        F.col("formattedAddress").alias("adresse"),
        "websiteUri",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        "rating",
        "priceLevel",
        decimal_or_null(F.col("priceRange.startPrice.units")).alias("start_price"),
        decimal_or_null(F.col("priceRange.endPrice.units")).alias("end_price"),
        F.col("editorialSummary.text").alias("editorialSummary_text"),
    )


def latest_listing_descriptions(listings: DataFrame) -> DataFrame:
    """One description per file key: latest crawl day, then latest landing, then greatest text."""
    return latest_per_key(
        listings.select("file_id", "crawl_date", "landed_at", "description"),
        ["file_id"],
        ["crawl_date", "landed_at", "description"],
        ["description"],
    )


def enrich_description(places: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the latest listing description of the same file key; unmatched places keep null."""
    return places.join(latest_listing_descriptions(listings), "file_id", "left")


def flatten_places(docs: DataFrame, listings: DataFrame) -> DataFrame:
    """Every document with a name as a place row with its listing description, repeats kept."""
    return enrich_description(place_columns(with_name(docs)), listings)


def option_rows(docs: DataFrame) -> DataFrame:
    """Place id, the 13 flags and the survivor order columns, for documents setting any flag."""
    any_flag = F.coalesce(*[F.col(f) for f in FLAG_COLUMNS]).isNotNull()
    return with_name(docs).where(any_flag).select(F.col("name").alias("google_place_id"), *DOCUMENT_ORDER, *FLAG_COLUMNS)


def review_elements(docs: DataFrame) -> DataFrame:
    """One row per review element of a named document, with its array position; null or empty arrays give none."""
    return all_review_elements(with_name(docs))


def all_review_elements(docs: DataFrame) -> DataFrame:
    """The same for every document; without a name the place id is null."""
    exploded = docs.select(
        F.col("name").alias("google_place_id"), *DOCUMENT_ORDER, F.posexplode("reviews").alias("pos", "r")
    )
    return exploded.select(
        "google_place_id",
        *DOCUMENT_ORDER,
        "pos",
        F.col("r.authorAttribution.displayName").alias("author_name"),
        F.col("r.originalText.languageCode").alias("original_languageCode"),
        F.col("r.originalText.text").alias("original_text"),
        F.col("r.publishTime").alias("publishTime"),
        F.col("r.rating").alias("rating"),
        F.col("r.relativePublishTimeDescription").alias("relativePublishTimeDescription"),
    )


def period_elements(docs: DataFrame) -> DataFrame:
    """One row per opening period with six int time fields; no close gives three nulls."""
    exploded = (
        with_name(docs)
        .where(F.col("regularOpeningHours.periods").isNotNull())
        .select(F.col("name").alias("google_place_id"), *DOCUMENT_ORDER, F.explode("regularOpeningHours.periods").alias("p"))
    )
    fields = [("open", "day"), ("open", "hour"), ("open", "minute"), ("close", "day"), ("close", "hour"), ("close", "minute")]
    return exploded.select(
        "google_place_id",
        *DOCUMENT_ORDER,
        *[as_int(F.col(f"p.{a}.{b}")).alias(name) for (a, b), name in zip(fields, PERIOD_TIME_COLUMNS)],
    )
