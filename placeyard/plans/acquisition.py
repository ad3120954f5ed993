"""From saved result pages to landed, matched listings; crawl planning and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard import schemas
from placeyard.functions.listing import (
    clean_address,
    clean_name,
    clean_phones,
    complete_listings,
    dated_path,
    file_key,
)
from placeyard.functions.text import digits_only, normalize_names, slugify, strip_white_space
from placeyard.operators import html, matching
from placeyard.operators.dedup import latest_per_key
from placeyard.session import scratch_path
from placeyard.sources import inputs, raw_zone

PAGE_KEY = ["area", "activity", "page"]
LANDING = ["file_id", "crawl_date", "landed_at"]


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per (area, activity, page): the texts of the latest fetch."""
    return latest_per_key(html.parsed_pages(pages), PAGE_KEY, ["fetched_at"], ["cards", "counter"])


def listing_cards(pages: DataFrame) -> DataFrame:
    """Usable listing cards of the latest fetch of every page."""
    found = latest_pages(pages).select(*PAGE_KEY, F.explode("cards").alias("card")).select(*PAGE_KEY, "card.*")
    return complete_listings(found).select(
        *PAGE_KEY,
        "position",
        clean_name(F.col("nom")).alias("nom"),
        clean_address(F.col("adresse")).alias("adresse"),
        clean_phones(F.col("tel")).alias("tel"),
        strip_white_space(F.col("description")).alias("description"),
    )


def page_counts(pages: DataFrame) -> DataFrame:
    """Per (area, activity) having a page 1: the page count of its latest page-1 fetch.

    The count is the last number on the last line of the counter; 1 without one, or when it is
    no integer of 32 bits.
    """
    last_line = F.element_at(F.split(strip_white_space(F.col("counter")), "\n"), -1)
    number = F.try_element_at(F.regexp_extract_all(last_line, F.lit("([0-9]+)")), F.lit(-1)).try_cast("int")
    return latest_pages(pages.where("page = 1")).select("area", "activity", F.coalesce(number, F.lit(1)).alias("n_pages"))


def page_plan(scope: DataFrame, counts: DataFrame) -> DataFrame:
    """Every page of each enabled scope pair with a count, and its query string."""
    enabled = scope.where(F.col("enabled")).select("area", "activity").distinct()
    planned = enabled.join(counts, ["area", "activity"], "inner").where(F.col("n_pages") >= 1)
    pages = planned.select("area", "activity", F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page"))
    base = F.concat(F.lit("quoiqui="), F.col("activity"), F.lit("&ou="), F.col("area").cast("string"))
    query = F.when(F.col("page") > 1, F.concat(base, F.lit("&page="), F.col("page").cast("string"))).otherwise(base)
    return pages.select("area", "activity", "page", query.alias("query"))


def with_file_ids(cards: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Cards with their landing file key and dated object path."""
    keyed = cards.withColumn("file_id", file_key(F.col("nom"), F.col("adresse"), F.col("activity")))
    landing_day = F.lit(day) if day is not None else F.current_date()
    return keyed.withColumn("path", dated_path(F.col("file_id"), landing_day))


# -- named queries ----------------------------------------------------------------------------------


def extract_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing cards of the latest fetch of every saved result page."""
    return listing_cards(inputs.read_result_pages(spark, root))


def extract_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page count of each scope pair, from the counter of its latest first page."""
    return page_counts(inputs.read_result_pages(spark, root))


def expand_page_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every result page to fetch for the enabled scope, with its query string."""
    counts = page_counts(inputs.read_result_pages(spark, root))
    return page_plan(inputs.read_crawl_scope(spark, root), counts)


def pending_pages(spark: SparkSession, root: str) -> DataFrame:
    """Planned pages not saved yet, and page 1 of enabled pairs never started."""
    pages = inputs.read_result_pages(spark, root)
    scope = inputs.read_crawl_scope(spark, root)
    saved = pages.select(*PAGE_KEY).distinct()
    missing = page_plan(scope, page_counts(pages)).select(*PAGE_KEY).join(saved, PAGE_KEY, "left_anti")
    started = saved.where(F.col("page") == 1).select("area", "activity")
    never = (
        scope.where(F.col("enabled"))
        .select("area", "activity")
        .distinct()
        .join(started, ["area", "activity"], "left_anti")
        .withColumn("page", F.lit(1))
    )
    return missing.unionByName(never).distinct()


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per scope pair: pages saved, distinct pages, extracted cards and completeness."""
    pages = inputs.read_result_pages(spark, root)
    pairs = inputs.read_crawl_scope(spark, root).select("area", "activity").distinct()
    saved = pages.groupBy("area", "activity").agg(
        F.count(F.lit(1)).alias("pages_saved"), F.count_distinct("page").alias("pages_distinct")
    )
    cards = listing_cards(pages).groupBy("area", "activity").agg(F.count(F.lit(1)).alias("cards"))
    counts = page_counts(pages)
    distinct_pages = pages.select("area", "activity", "page").distinct()
    covered = (
        distinct_pages.join(counts, ["area", "activity"])
        .where((F.col("page") >= 1) & (F.col("page") <= F.col("n_pages")))
        .groupBy("area", "activity", "n_pages")
        .agg(F.count(F.lit(1)).alias("_covered"))
    )
    complete = counts.join(covered.drop("n_pages"), ["area", "activity"], "left").select(
        "area", "activity", (F.coalesce(F.col("_covered"), F.lit(0)) == F.col("n_pages")).alias("complete")
    )
    out = pairs.join(saved, ["area", "activity"], "left").join(cards, ["area", "activity"], "left")
    out = out.join(complete, ["area", "activity"], "left")
    return out.select(
        "area",
        "activity",
        F.coalesce("pages_saved", F.lit(0)).alias("pages_saved"),
        F.coalesce("pages_distinct", F.lit(0)).alias("pages_distinct"),
        F.coalesce("cards", F.lit(0)).alias("cards"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def build_file_ids(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Landing file key and dated path of every extracted card (``day`` defaults to today)."""
    cards = listing_cards(inputs.read_result_pages(spark, root))
    return with_file_ids(cards, day).select("area", "activity", "page", "position", "file_id", "path")


def duplicate_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """File keys produced by several cards, with the card that would win the landing."""
    keyed = with_file_ids(listing_cards(inputs.read_result_pages(spark, root)))
    grouped = keyed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_cards"), F.max(F.struct("area", "page", "position")).alias("w")
    )
    return grouped.where(F.col("n_cards") > 1).select(
        "file_id",
        "n_cards",
        F.col("w.area").alias("win_area"),
        F.col("w.page").alias("win_page"),
        F.col("w.position").alias("win_position"),
    )


def clean_listing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Landed listings with stripped fields, the map link cut and blank phones dropped."""
    listings = inputs.read_listings(spark, root)
    return listings.select(
        "file_id",
        "crawl_date",
        clean_name(F.col("nom")).alias("nom"),
        clean_address(F.col("adresse")).alias("adresse"),
        clean_phones(F.col("tel")).alias("tel"),
        strip_white_space(F.col("description")).alias("description"),
    )


def slugify_names(spark: SparkSession, root: str) -> DataFrame:
    """File-name slug of every distinct listing name."""
    names = inputs.read_listings(spark, root).select("nom").where(F.col("nom").isNotNull()).distinct()
    return names.withColumn("slug", slugify(F.col("nom")))


def normalize_names_report(spark: SparkSession, root: str) -> DataFrame:
    """Matching form of every distinct listing name and document display name."""
    names = (
        inputs.read_listings(spark, root)
        .select(F.col("nom").alias("name"))
        .unionByName(inputs.read_documents(spark, root).select(F.col("displayName.text").alias("name")))
        .distinct()
    )
    return names.withColumn("norm", normalize_names(F.col("name")))


def normalize_phones_report(spark: SparkSession, root: str) -> DataFrame:
    """Decimal digits of every distinct listing phone and document phone."""
    phones = (
        inputs.read_listings(spark, root)
        .select(F.explode("tel").alias("phone"))
        .unionByName(inputs.read_documents(spark, root).select(F.col("internationalPhoneNumber").alias("phone")))
        .distinct()
    )
    return phones.withColumn("digits", digits_only(F.col("phone")))


def _distinct_listings(listings: DataFrame) -> DataFrame:
    return listings.select("nom", "adresse").distinct()


def lookup_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct listing with the first candidate of its latest search and that document."""
    found = matching.lookup(
        _distinct_listings(inputs.read_listings(spark, root)),
        inputs.read_search_hits(spark, root),
        inputs.read_documents(spark, root),
    )
    return found.select("nom", "adresse", "place_id", "doc_name", "doc_phone")


def _validated(listings: DataFrame, hits: DataFrame, docs: DataFrame, otherwise: str | None) -> DataFrame:
    found = matching.lookup(_distinct_listings(listings), hits, docs)
    phones = listings.select("nom", "adresse", "tel").join(
        found.select("nom", "adresse", "doc_phone"), ["nom", "adresse"], "inner"
    )
    hits_by_phone = matching.phone_matches(phones, ["nom", "adresse"])
    pairs = found.join(hits_by_phone, ["nom", "adresse"], "left")
    return pairs.withColumn(
        "matched_by", matching.matched_by(F.col("_phone_hit"), F.col("nom"), F.col("doc_name"), otherwise)
    )


def validate_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each listing and candidate pair, accepted by phone, by name, or 'none'."""
    pairs = _validated(
        inputs.read_listings(spark, root), inputs.read_search_hits(spark, root), inputs.read_documents(spark, root), "none"
    )
    return pairs.select("nom", "adresse", "place_id", "matched_by")


def match_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl day: landed listings matched by phone, by name, not at all, or without candidate."""
    listings = inputs.read_listings(spark, root)
    pairs = _validated(listings, inputs.read_search_hits(spark, root), inputs.read_documents(spark, root), "none")
    daily = listings.select("crawl_date", "nom", "adresse").distinct()
    outcome = daily.join(pairs.select("nom", "adresse", "matched_by"), ["nom", "adresse"], "left")
    return outcome.groupBy("crawl_date", F.coalesce("matched_by", F.lit("no_candidate")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )


def pending_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Listings landed on a day without a document under the same file key that day."""
    listings = inputs.read_listings(spark, root)
    docs = inputs.read_documents(spark, root).where(F.col("name").isNotNull()).select("file_id", "crawl_date")
    missing = listings.join(docs, ["file_id", "crawl_date"], "left_anti")
    return latest_per_key(
        missing.select("file_id", "crawl_date", "landed_at", "nom", "adresse"),
        ["file_id", "crawl_date"],
        ["landed_at", "nom"],
        ["nom", "adresse"],
    )


def acquire(
    pages: DataFrame, hits: DataFrame, docs: DataFrame, raw_root: str, day: dt.date
) -> DataFrame:
    """Pages to matched listings; lands listings and matched documents for ``day``.

    One listing per file key (the last card by area, page, position). Listings land whether
    or not they match; matched documents land under the listing's file key. Keys already
    landed that day are skipped by the landing itself.
    """
    keyed = with_file_ids(listing_cards(pages), day)
    listings = latest_per_key(
        keyed, ["file_id"], ["area", "page", "position"], ["nom", "adresse", "tel", "description"]
    )
    found = matching.lookup(listings, matching.with_first_rank(hits), docs.select("name", "crawl_date", "landed_at", "displayName", "internationalPhoneNumber"))
    phone_hit = matching.phone_matches(found.select("file_id", "tel", "doc_phone"), ["file_id"])
    decided = found.join(phone_hit, "file_id", "left").withColumn(
        "matched_by", matching.matched_by(F.col("_phone_hit"), F.col("nom"), F.col("doc_name"), None)
    )
    result = listings.join(decided.select("file_id", "place_id", "matched_by"), "file_id", "left").select(
        "file_id",
        "nom",
        "adresse",
        "tel",
        "description",
        F.when(F.col("matched_by").isNotNull(), F.col("place_id")).alias("place_id"),
        "matched_by",
    ).checkpoint(eager=True)

    stamp = F.current_timestamp().cast("timestamp_ntz")
    landed_listings = result.select(
        "file_id", F.lit(day).alias("crawl_date"), stamp.alias("landed_at"), "nom", "adresse", "tel", "description"
    )
    raw_zone.land_json(landed_listings, f"{raw_root}/{schemas.SOURCE_LISTINGS}", ["landed_at", "nom"])
    matched_docs = result.where(F.col("place_id").isNotNull()).select("file_id", "place_id")
    # Whole documents land, undeclared fields included. Only those of matched places are carried through the de-duplication.
    wanted = matched_docs.select(F.concat(F.lit(matching.PLACE_PREFIX), F.col("place_id")).alias("name"))
    doc_rows = latest_per_key(
        docs.join(wanted.distinct(), "name", "left_semi"),
        ["name"],
        ["crawl_date", "landed_at"],
        [c for c in docs.columns if c != "name"],
    )
    landed_docs = matched_docs.join(
        doc_rows.drop("file_id", "crawl_date", "landed_at"),
        F.concat(F.lit(matching.PLACE_PREFIX), matched_docs["place_id"]) == doc_rows["name"],
    ).select("file_id", F.lit(day).alias("crawl_date"), stamp.alias("landed_at"), *[c for c in docs.columns if c not in LANDING])
    raw_zone.land_json(landed_docs, f"{raw_root}/{schemas.SOURCE_DOCUMENTS}", ["landed_at", "name"])
    return result


def acquire_and_match(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Turn saved result pages into landed, matched listings in a fresh raw zone."""
    return acquire(
        inputs.read_result_pages(spark, root),
        inputs.read_search_hits(spark, root),
        inputs.read_input(spark, root, "place_docs"),
        scratch_path(spark, "raw-zone"),
        day or dt.date.today(),
    )


# -- reference SQL (DuckDB, over the landed tables as views) ---------------------------------------

# Python's Unicode white space, spelled out (RE2's \s is ASCII only).
_WS = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _norm_sql(expr: str) -> str:
    kept = f"regexp_replace(lower({expr}), '[^\\p{{L}}\\p{{N}}_{_WS}]', '', 'g')"
    return f"coalesce(regexp_replace({kept}, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '')"


def _digits_sql(expr: str) -> str:
    return f"coalesce(regexp_replace({expr}, '\\P{{Nd}}', '', 'g'), '')"


# Matching form of every distinct listing name and document display name.
NORMALIZED_NAMES_SQL = f"""
SELECT name, {_norm_sql('name')} AS norm
FROM (SELECT nom AS name FROM dir_listings UNION SELECT displayName.text FROM place_docs)
"""

# Digits of every distinct listing and document phone.
PHONE_DIGITS_SQL = f"""
SELECT phone, {_digits_sql('phone')} AS digits
FROM (SELECT unnest(tel) AS phone FROM dir_listings UNION SELECT internationalPhoneNumber FROM place_docs)
"""

# File-name slug of every distinct listing name: accents stripped, other non-ASCII removed.
SLUGS_SQL = """
SELECT nom, regexp_replace(regexp_replace(strip_accents(nom), '[^\\x{00}-\\x{7f}]', '', 'g'),
                           '[^a-zA-Z0-9_-]', '_', 'g') AS slug
FROM (SELECT DISTINCT nom FROM dir_listings WHERE nom IS NOT NULL)
"""

# First candidate of each listing's latest search, and the latest document of that place.
LOOKUP_CANDIDATES_SQL = """
WITH l AS (SELECT DISTINCT nom, adresse FROM dir_listings),
h AS (SELECT query, place_id FROM (
        SELECT *, row_number() OVER (PARTITION BY query ORDER BY searched_at DESC, rank ASC) AS rn
        FROM search_hits) WHERE rn = 1),
d AS (SELECT name, displayName.text AS doc_name, internationalPhoneNumber AS doc_phone FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY crawl_date DESC, landed_at DESC) AS rn
        FROM place_docs WHERE name IS NOT NULL) WHERE rn = 1)
SELECT l.nom, l.adresse, h.place_id, d.doc_name, d.doc_phone
FROM l JOIN h ON h.query = l.nom || ' ' || l.adresse JOIN d ON d.name = 'places/' || h.place_id
"""

# Each candidate pair decided by phone digits, then by contained normalised names.
VALIDATED_MATCHES_SQL = f"""
WITH lc AS ({LOOKUP_CANDIDATES_SQL}),
ph AS (
  SELECT t.nom, t.adresse,
         bool_or({_digits_sql('t.p')} = {_digits_sql('lc.doc_phone')} AND length({_digits_sql('t.p')}) > 0) AS hit
  FROM (SELECT nom, adresse, unnest(tel) AS p FROM dir_listings) t JOIN lc USING (nom, adresse)
  GROUP BY t.nom, t.adresse)
SELECT lc.nom, lc.adresse, lc.place_id,
       CASE WHEN coalesce(ph.hit, false) THEN 'phone'
            WHEN length({_norm_sql('lc.nom')}) > 0 AND length({_norm_sql('lc.doc_name')}) > 0
                 AND (contains({_norm_sql('lc.doc_name')}, {_norm_sql('lc.nom')})
                      OR contains({_norm_sql('lc.nom')}, {_norm_sql('lc.doc_name')})) THEN 'name'
            ELSE 'none' END AS matched_by
FROM lc LEFT JOIN ph USING (nom, adresse)
"""

# Landed listings per day by match outcome.
MATCH_QUALITY_SQL = f"""
SELECT d.crawl_date, coalesce(v.matched_by, 'no_candidate') AS outcome, count(*) AS n
FROM (SELECT DISTINCT crawl_date, nom, adresse FROM dir_listings) d
LEFT JOIN ({VALIDATED_MATCHES_SQL}) v USING (nom, adresse)
GROUP BY ALL
"""

# Listings landed on a day without a document under the same key that day.
PENDING_LOOKUPS_SQL = """
SELECT file_id, crawl_date, nom, adresse FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, crawl_date ORDER BY landed_at DESC, nom DESC, adresse DESC) AS rn
  FROM dir_listings l
  WHERE NOT EXISTS (SELECT 1 FROM place_docs d WHERE d.name IS NOT NULL
                    AND d.file_id = l.file_id AND d.crawl_date = l.crawl_date)) WHERE rn = 1
"""
