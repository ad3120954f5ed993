"""The load job: landed documents and listings into the place, options, review and period tables.

Order of work, parents first so that a re-run completes a partial load:

1. count documents read and documents rejected for lack of an external id;
2. places: latest crawl per external id, with its listing description; those not stored get
   fresh ids and are appended;
3. options: the latest document of each place that sets any flag; places already holding an
   options row are skipped;
4. reviews: every review element keyed by its pseudonymous key, erased keys removed, the latest
   copy per (place, key, publish time); stored ones skipped;
5. periods: the distinct weekly periods of each place; stored ones skipped.

Steps 3 to 5 need only the stored place ids, so they run as concurrent Spark jobs.

Every delta is checkpointed before it is counted and appended, so that both see the same rows
with the same ids. Each stage reads only the document columns it
needs, so the raw scan is pruned per stage instead of cached whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard import schemas
from placeyard.functions.text import review_key
from placeyard.operators.dedup import latest_per_key
from placeyard.operators.flatten import (
    DOCUMENT_ORDER,
    enrich_description,
    option_rows,
    period_elements,
    place_columns,
    review_elements,
    with_name,
)
from placeyard.operators.ids import assign_ids, max_id
from placeyard.operators.incremental import resolve_place_id, rows_not_stored, suppress_tombstoned
from placeyard.plans.config import review_key_secret
from placeyard.session import scratch_path
from placeyard.sources import inputs
from placeyard.sources.store import TableStore

PLACE_VALUE_COLUMNS = [f.name for f in schemas.ETAB.fields if f.name != "id_etab"]
REVIEW_VALUE_COLUMNS = [
    "original_languageCode",
    "original_text",
    "rating",
    "relativePublishTimeDescription",
]
REPORT_METRICS = [
    "documents_read",
    "rejected",
    "places_inserted",
    "options_inserted",
    "reviews_inserted",
    "periods_inserted",
    "places_stored",
    "tombstones",
]

# -- table builders (pure DataFrame functions) ---------------------------------------------------


def latest_places(docs: DataFrame) -> DataFrame:
    """One flattened row per external id from its latest crawl, with file_id and crawl_date."""
    return latest_per_key(place_columns(with_name(docs)), ["google_place_id"], DOCUMENT_ORDER)


def build_places(docs: DataFrame, listings: DataFrame) -> DataFrame:
    """Place rows (without id): the latest crawl of each external id and its listing description."""
    return enrich_description(latest_places(docs), listings)


def build_options(docs: DataFrame) -> DataFrame:
    """One flag row per place: its latest document that sets any flag (nulls kept)."""
    return latest_per_key(option_rows(docs), ["google_place_id"], DOCUMENT_ORDER, schemas.FLAG_COLUMNS)


def keyed_reviews(docs: DataFrame, secret: str) -> DataFrame:
    """Every review element with its pseudonymous key in ``author``; the clear name is dropped."""
    return _with_keys(review_elements(docs), secret)


def _with_keys(elements: DataFrame, secret: str) -> DataFrame:
    return elements.withColumn("author", review_key(F.col("author_name"), F.col("original_text"), secret)).drop(
        "author_name"
    )


def build_reviews(docs: DataFrame, secret: str, tombstone_keys: DataFrame, former_secrets: tuple[str, ...] = ()) -> DataFrame:
    """One review row per (place, key, publish time), erased keys left out.

    The copy from the latest crawl wins, then the lowest position in its array. Keys erased
    under a former secret stay erased.
    """
    elements = review_elements(docs)
    for former in former_secrets:
        elements = elements.withColumn("_former", review_key(F.col("author_name"), F.col("original_text"), former))
        elements = suppress_tombstoned(elements, tombstone_keys, "_former").drop("_former")
    kept = suppress_tombstoned(_with_keys(elements, secret), tombstone_keys)
    return latest_per_key(
        kept,
        ["google_place_id", "author", "publishTime"],
        [*DOCUMENT_ORDER, -F.col("pos")],
        REVIEW_VALUE_COLUMNS,
    )


def build_periods(docs: DataFrame) -> DataFrame:
    """The distinct weekly periods of each place (nulls equal to nulls)."""
    return period_elements(docs).select("google_place_id", *schemas.PERIOD_TIME_COLUMNS).distinct()


# -- the job ---------------------------------------------------------------------------------------


def _stored_max(store: TableStore, table: str, id_col: str) -> int:
    """Greatest stored id of a table; 0 without running a job when the table is absent."""
    return max_id(store.read(table), id_col) if store.exists(table) else 0


def _document_counts(docs: DataFrame) -> tuple[int, int]:
    row = docs.agg(
        F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("name").isNull(), 1)).alias("rejected")
    ).first()
    return int(row["read"]), int(row["rejected"])


def run_load(
    store: TableStore,
    docs: DataFrame,
    listings: DataFrame,
    secret: str,
    tombstones: DataFrame | None = None,
    stop_after: str | None = None,
    children: tuple[str, ...] = ("options", "reviews", "opening_period"),
    former_secrets: tuple[str, ...] = (),
) -> dict[str, int]:
    """Load one batch of landed documents and listings into ``store``; return the counts.

    ``tombstones`` defaults to the store's tombstone table. ``stop_after`` ('places' or
    'options') ends the run early, as a crash between table writes would. ``children`` names
    the child tables to load after the places (all three by default). ``former_secrets`` are key
    secrets given up, under which some erased reviews may still be known alone.
    """
    if tombstones is None:
        tombstones = store.read_or_empty("tombstone")
    report = dict.fromkeys(REPORT_METRICS, 0)
    n_read, n_rejected = _document_counts(docs)
    if n_read == 0:
        return report
    report["documents_read"], report["rejected"] = n_read, n_rejected

    if n_read > n_rejected:
        stored_places = store.read_or_empty("etab").select("google_place_id", "id_etab")
        new_places = rows_not_stored(build_places(docs, listings), stored_places, ["google_place_id"])
        numbered, report["places_inserted"] = assign_ids(
            new_places, "id_etab", _stored_max(store, "etab", "id_etab"), ["google_place_id"]
        )
        if report["places_inserted"]:
            store.append("etab", numbered)
        if stop_after == "places":
            return report
        id_map = store.read_or_empty("etab").select("google_place_id", "id_etab")

        if stop_after == "options":
            _load_options(store, docs, id_map, report)
            return report
        stages = {
            "options": lambda: _load_options(store, docs, id_map, report),
            "reviews": lambda: _load_reviews(store, docs, (secret, former_secrets), tombstones, id_map, report),
            "opening_period": lambda: _load_periods(store, docs, id_map, report),
        }
        wanted = [stages[name] for name in ("options", "reviews", "opening_period") if name in children]
        # The child tables depend only on the stored place ids, so their jobs run side by
        # side; each stage writes a different table and a different report entry.
        with ThreadPoolExecutor(max_workers=max(1, len(wanted))) as pool:
            for done in [pool.submit(stage) for stage in wanted]:
                done.result()

    report["places_stored"] = store.read_or_empty("etab").select("id_etab").count()
    report["tombstones"] = tombstones.select("key").where(F.col("key").isNotNull()).distinct().count()
    return report


def _load_options(store: TableStore, docs: DataFrame, id_map: DataFrame, report: dict) -> None:
    """Append the flag rows of places without one; count them in ``report``."""
    options = resolve_place_id(build_options(docs), id_map)
    new_options = rows_not_stored(options, store.read_or_empty("options").select("id_etab"), ["id_etab"])
    new_options = new_options.checkpoint(eager=True)
    report["options_inserted"] = new_options.count()
    if report["options_inserted"]:
        store.append("options", new_options)


def _load_reviews(store: TableStore, docs: DataFrame, secrets: tuple, tombstones: DataFrame, id_map: DataFrame, report: dict) -> None:
    """Append the reviews not stored yet, with fresh ids; count them in ``report``."""
    reviews = resolve_place_id(build_reviews(docs, secrets[0], tombstones, secrets[1]), id_map)
    stored_reviews = store.read_or_empty("reviews").select("id_review", *schemas.REVIEW_KEY_COLUMNS)
    new_reviews = rows_not_stored(reviews, stored_reviews, schemas.REVIEW_KEY_COLUMNS)
    numbered, report["reviews_inserted"] = assign_ids(
        new_reviews, "id_review", _stored_max(store, "reviews", "id_review"), schemas.REVIEW_KEY_COLUMNS
    )
    if report["reviews_inserted"]:
        store.append("reviews", numbered)


def _load_periods(store: TableStore, docs: DataFrame, id_map: DataFrame, report: dict) -> None:
    """Append the periods not stored yet, with fresh ids; count them in ``report``."""
    periods = resolve_place_id(build_periods(docs), id_map)
    stored_periods = store.read_or_empty("opening_period").select("id_period", *schemas.PERIOD_KEY_COLUMNS)
    new_periods = rows_not_stored(periods, stored_periods, schemas.PERIOD_KEY_COLUMNS)
    numbered, report["periods_inserted"] = assign_ids(
        new_periods, "id_period", _stored_max(store, "opening_period", "id_period"), schemas.PERIOD_KEY_COLUMNS
    )
    if report["periods_inserted"]:
        store.append("opening_period", numbered)


def report_frame(spark: SparkSession, report: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(m, int(report[m])) for m in REPORT_METRICS], "metric string, n bigint")


def new_store(spark: SparkSession, label: str = "store") -> TableStore:
    """An empty store in a database of its own, in a fresh folder under the shared checkpoint folder."""
    folder = scratch_path(spark, label)
    return TableStore(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder)


# -- named jobs over a folder of landed inputs ------------------------------------------------------


def incremental_load(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Load every landed document and listing into a new, empty store and report the counts."""
    store = new_store(spark, "incremental-load")
    report = run_load(
        store,
        inputs.read_documents(spark, root),
        inputs.read_listings(spark, root),
        review_key_secret(spark, secret),
        tombstones=inputs.read_tombstones(spark, root),
    )
    return report_frame(spark, report)


def reload_adds_nothing(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Run the load twice over the same inputs and report what the second run inserted."""
    store = new_store(spark, "reload")
    key = review_key_secret(spark, secret)
    args = (inputs.read_documents(spark, root), inputs.read_listings(spark, root), key)
    tombstones = inputs.read_tombstones(spark, root)
    run_load(store, *args, tombstones=tombstones)
    return report_frame(spark, run_load(store, *args, tombstones=tombstones))


def load_places(spark: SparkSession, root: str) -> DataFrame:
    """The place table a first load writes: one row per external id, with a fresh id."""
    numbered, _ = assign_ids(
        build_places(inputs.read_documents(spark, root), inputs.read_listings(spark, root)),
        "id_etab",
        0,
        ["google_place_id"],
    )
    return numbered.select(*[f.name for f in schemas.ETAB.fields])


def place_ids(docs: DataFrame) -> DataFrame:
    """(google_place_id, id_etab) as a first load numbers them; only the external ids are read."""
    names = with_name(docs).select(F.col("name").alias("google_place_id")).distinct()
    return assign_ids(names, "id_etab", 0, ["google_place_id"])[0]


def load_options(spark: SparkSession, root: str) -> DataFrame:
    """The options table a first load writes, with each place's id and external id."""
    docs = inputs.read_documents(spark, root)
    options = resolve_place_id(build_options(docs), place_ids(docs))
    return options.select("id_etab", "google_place_id", *schemas.FLAG_COLUMNS)


def load_reviews(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The review table a first load writes, keyed by external place id."""
    reviews = build_reviews(
        inputs.read_documents(spark, root), review_key_secret(spark, secret), inputs.read_tombstones(spark, root)
    )
    numbered, _ = assign_ids(reviews, "id_review", 0, ["google_place_id", "author", "publishTime"])
    return numbered.select("id_review", "google_place_id", "author", "publishTime", *REVIEW_VALUE_COLUMNS)


def load_periods(spark: SparkSession, root: str) -> DataFrame:
    """The opening-period table a first load writes, keyed by external place id."""
    periods = build_periods(inputs.read_documents(spark, root))
    numbered, _ = assign_ids(periods, "id_period", 0, ["google_place_id", *schemas.PERIOD_TIME_COLUMNS])
    return numbered.select("id_period", "google_place_id", *schemas.PERIOD_TIME_COLUMNS)


def flatten_places(spark: SparkSession, root: str) -> DataFrame:
    """Every landed document with a name as a place row, before de-duplication."""
    from placeyard.operators.flatten import flatten_places as flatten

    flat = flatten(inputs.read_documents(spark, root), inputs.read_listings(spark, root))
    return flat.select(
        "file_id",
        "crawl_date",
        "google_place_id",
        "nom",
        "adresse",
        "description",
        "rating",
        "start_price",
        "end_price",
        "editorialSummary_text",
    )


def dedup_places(spark: SparkSession, root: str) -> DataFrame:
    """One flattened row per external id, the latest crawl winning."""
    return latest_places(inputs.read_documents(spark, root)).select(
        "google_place_id", "crawl_date", "file_id", "rating"
    )


def cast_numeric_fields(spark: SparkSession, root: str) -> DataFrame:
    """Prices read from text, ratings and coordinates as doubles, without failing on bad values."""
    flat = place_columns(with_name(inputs.read_documents(spark, root)))
    return flat.select(
        F.col("google_place_id").alias("name"),
        "crawl_date",
        "file_id",
        "start_price",
        "end_price",
        "rating",
        "latitude",
        "longitude",
    )


# -- reference SQL (DuckDB, over the landed tables as views) ---------------------------------------

# Rows equal in every ordering column are told apart by their values, greatest first (nulls
# last), as the Spark side does.
PLACE_TIE_BREAK = """displayName.text DESC NULLS LAST, internationalPhoneNumber DESC NULLS LAST, formattedAddress DESC NULLS LAST, websiteUri DESC NULLS LAST, location.latitude DESC NULLS LAST, location.longitude DESC NULLS LAST, rating DESC NULLS LAST, priceLevel DESC NULLS LAST, CASE WHEN regexp_full_match(trim(priceRange.startPrice.units), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(priceRange.startPrice.units) AS DOUBLE) END DESC NULLS LAST, CASE WHEN regexp_full_match(trim(priceRange.endPrice.units), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(priceRange.endPrice.units) AS DOUBLE) END DESC NULLS LAST, editorialSummary.text DESC NULLS LAST"""

# The latest crawl of each external id and the latest listing description of its file key.
LATEST_PLACES_SQL = f"""
WITH survivor AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name
              ORDER BY crawl_date DESC, file_id DESC, landed_at DESC, {PLACE_TIE_BREAK}) AS rn
    FROM place_docs WHERE name IS NOT NULL) WHERE rn = 1),
listing AS (
  SELECT file_id, description FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id
              ORDER BY crawl_date DESC, landed_at DESC, description DESC NULLS LAST) AS rn
    FROM dir_listings) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY s.name) AS id_etab,
       s.displayName.text AS nom, s.internationalPhoneNumber, s.formattedAddress AS adresse,
       l.description, s.websiteUri, s.location.latitude AS latitude, s.location.longitude AS longitude,
       s.rating, s.priceLevel,
       CASE WHEN regexp_full_match(trim(s.priceRange.startPrice.units), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(s.priceRange.startPrice.units) AS DOUBLE) END AS start_price,
       CASE WHEN regexp_full_match(trim(s.priceRange.endPrice.units), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(s.priceRange.endPrice.units) AS DOUBLE) END AS end_price,
       s.editorialSummary.text AS editorialSummary_text, s.name AS google_place_id,
       s.crawl_date, s.file_id
FROM survivor s LEFT JOIN listing l USING (file_id)
"""

# Flag rows: per place, the latest document setting any flag.
LATEST_OPTIONS_SQL = """
WITH ids AS (SELECT name, row_number() OVER (ORDER BY name) AS id_etab
             FROM (SELECT DISTINCT name FROM place_docs WHERE name IS NOT NULL)),
flagged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name
              ORDER BY crawl_date DESC, file_id DESC, landed_at DESC, allowsDogs DESC NULLS LAST,
                       delivery DESC NULLS LAST, goodForChildren DESC NULLS LAST, goodForGroups DESC NULLS LAST,
                       goodForWatchingSports DESC NULLS LAST, outdoorSeating DESC NULLS LAST,
                       reservable DESC NULLS LAST, restroom DESC NULLS LAST, servesVegetarianFood DESC NULLS LAST,
                       servesBrunch DESC NULLS LAST, servesBreakfast DESC NULLS LAST,
                       servesDinner DESC NULLS LAST, servesLunch DESC NULLS LAST) AS rn
    FROM place_docs
    WHERE name IS NOT NULL AND coalesce(allowsDogs, delivery, goodForChildren, goodForGroups,
          goodForWatchingSports, outdoorSeating, reservable, restroom, servesVegetarianFood,
          servesBrunch, servesBreakfast, servesDinner, servesLunch) IS NOT NULL) WHERE rn = 1)
SELECT ids.id_etab, f.name AS google_place_id, allowsDogs, delivery, goodForChildren, goodForGroups,
       goodForWatchingSports, outdoorSeating, reservable, restroom, servesVegetarianFood,
       servesBrunch, servesBreakfast, servesDinner, servesLunch
FROM flagged f JOIN ids USING (name)
"""

# Distinct weekly periods per place, nulls equal to nulls.
DISTINCT_PERIODS_SQL = """
SELECT DISTINCT name AS google_place_id,
       CAST(p.open.day AS INT) AS open_day, CAST(p.open.hour AS INT) AS open_hour,
       CAST(p.open.minute AS INT) AS open_minute, CAST(p.close.day AS INT) AS close_day,
       CAST(p.close.hour AS INT) AS close_hour, CAST(p.close.minute AS INT) AS close_minute
FROM (SELECT name, unnest(regularOpeningHours.periods) AS p
      FROM place_docs WHERE name IS NOT NULL)
"""

# Every document with a name, flattened, with the latest listing description of its file key.
FLATTENED_PLACES_SQL = """
WITH listing AS (
  SELECT file_id, description FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id
              ORDER BY crawl_date DESC, landed_at DESC, description DESC NULLS LAST) AS rn
    FROM dir_listings) WHERE rn = 1)
SELECT d.file_id, d.crawl_date, d.name AS google_place_id, d.displayName.text AS nom,
       d.formattedAddress AS adresse, l.description, d.rating,
       CASE WHEN regexp_full_match(trim(d.priceRange.startPrice.units), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(d.priceRange.startPrice.units) AS DOUBLE) END AS start_price,
       CASE WHEN regexp_full_match(trim(d.priceRange.endPrice.units), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(d.priceRange.endPrice.units) AS DOUBLE) END AS end_price,
       d.editorialSummary.text AS editorialSummary_text
FROM place_docs d LEFT JOIN listing l USING (file_id)
WHERE d.name IS NOT NULL
"""

# Numeric reads of every document with a name.
NUMERIC_FIELDS_SQL = """
SELECT name, crawl_date, file_id,
       CASE WHEN regexp_full_match(trim(priceRange.startPrice.units), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(priceRange.startPrice.units) AS DOUBLE) END AS start_price,
       CASE WHEN regexp_full_match(trim(priceRange.endPrice.units), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(priceRange.endPrice.units) AS DOUBLE) END AS end_price,
       rating, location.latitude AS latitude, location.longitude AS longitude
FROM place_docs WHERE name IS NOT NULL
"""

# The stored place table of a first load.
LOAD_PLACES_SQL = f"""
SELECT id_etab, nom, internationalPhoneNumber, adresse, description, websiteUri, latitude, longitude,
       rating, priceLevel, start_price, end_price, editorialSummary_text, google_place_id
FROM ({LATEST_PLACES_SQL})
"""

# The survivor of each external id.
DEDUP_PLACES_SQL = f"SELECT google_place_id, crawl_date, file_id, rating FROM ({LATEST_PLACES_SQL})"
