"""Clean-up, audit and delete jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard import schemas
from placeyard.operators import quality
from placeyard.operators.dedup import latest_per_key
from placeyard.plans import loading
from placeyard.plans.config import review_key_secret
from placeyard.sources import inputs
from placeyard.sources.store import TableStore

STORED = ["etab", "options", "reviews", "opening_period"]


def run_cleanup(store: TableStore) -> None:
    """Impute missing place ratings and default missing flags; both tables switch together."""
    etab = store.read("etab")
    store.replace({"etab": quality.impute_ratings(etab), "options": quality.default_options(store.read("options"))})


def loaded_store(
    spark: SparkSession,
    root: str,
    label: str,
    stop_after: str | None = None,
    secret=None,
    children: tuple[str, ...] = ("options", "reviews", "opening_period"),
    ensure: bool = True,
) -> TableStore:
    """A fresh store holding the stored erasure keys and a first load of the landed inputs.

    The load reads its tombstones from the store, as every later load does. With ``ensure``
    the tables the load did not write are created empty.
    """
    store = loading.new_store(spark, label)
    store.append("tombstone", inputs.read_tombstones(spark, root))
    loading.run_load(
        store,
        inputs.read_documents(spark, root),
        inputs.read_listings(spark, root),
        review_key_secret(spark, secret),
        stop_after=stop_after,
        children=children,
    )
    if ensure:
        store.ensure_tables()
    return store


def mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean place rating over the place table, ignoring null and NaN."""
    return quality.mean_rating(loading.build_places(inputs.read_documents(spark, root), inputs.read_listings(spark, root)))


def impute_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Place ratings with null and NaN replaced by the mean valid rating."""
    places = loading.build_places(inputs.read_documents(spark, root), inputs.read_listings(spark, root))
    return quality.impute_ratings(places).select("google_place_id", "rating")


def default_options(spark: SparkSession, root: str) -> DataFrame:
    """Options rows of a first load with null flags set to false."""
    options = loading.build_options(inputs.read_documents(spark, root))
    return quality.default_options(options).select("google_place_id", *schemas.FLAG_COLUMNS)


def fill_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Run the clean-up job on a freshly loaded store and return the place ratings after it."""
    store = loaded_store(spark, root, "cleanup", children=("options",), ensure=False)
    run_cleanup(store)
    return store.read("etab").select("google_place_id", "rating")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Audit a freshly loaded store for broken keys, orphans and over-long values."""
    store = loaded_store(spark, root, "audit")
    return quality.check_constraints({name: store.read(name) for name in schemas.STORED_TABLES})


def closed_places(docs: DataFrame) -> DataFrame:
    """External ids whose latest document says the place closed for good."""
    latest = latest_per_key(
        docs.where(F.col("name").isNotNull()).select("name", "crawl_date", "file_id", "landed_at", "businessStatus"),
        ["name"],
        ["crawl_date", "file_id", "landed_at"],
        ["businessStatus"],
    )
    return latest.where(F.col("businessStatus") == "CLOSED_PERMANENTLY").select(F.col("name").alias("google_place_id"))


def run_cascade_delete(store: TableStore, external_ids: DataFrame) -> DataFrame:
    """Delete places and their children in one commit; return rows left and deleted per table."""
    ids = store.read("etab").join(external_ids, "google_place_id", "left_semi").select("id_etab")
    ids = ids.checkpoint(eager=True)
    before = {name: store.read(name).count() for name in STORED}
    tables = {name: store.read(name) for name in STORED}
    store.replace(quality.cascade_delete(tables, ids))
    rows = []
    for name in STORED:
        left = store.read(name).count()
        rows.append((name, left, before[name] - left))
    return store.spark.createDataFrame(rows, "table_name string, rows_left bigint, rows_deleted bigint")


def cascade_delete_places(spark: SparkSession, root: str) -> DataFrame:
    """Delete permanently closed places with their options, reviews and periods."""
    store = loaded_store(spark, root, "cascade")
    closed = closed_places(inputs.read_input(spark, root, "place_docs"))
    return run_cascade_delete(store, closed)


def shared_phone_places(spark: SparkSession, root: str) -> DataFrame:
    """Places of the loaded table whose phone has the same digits as another place's.

    A sign of one business stored under several external ids, or of a shared switchboard
    number.
    """
    places = loading.build_places(inputs.read_documents(spark, root), inputs.read_listings(spark, root))
    return quality.shared_phones(places)


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the missing stored tables of a store that already holds places; describe all five."""
    store = loaded_store(spark, root, "ensure", stop_after="places", ensure=False)
    etab_rows = store.read("etab").count()
    created = store.ensure_tables()
    if "etab" in created or store.read("etab").count() != etab_rows:
        raise RuntimeError("creating missing tables changed an existing table")
    return store.describe()


# -- reference SQL (DuckDB, over the landed tables as views) ---------------------------------------

# Mean of the valid place ratings and their number.
MEAN_RATING_SQL = f"""
SELECT avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS n_valid
FROM ({loading.LATEST_PLACES_SQL})
"""

# Place ratings with null and NaN replaced by the mean valid rating.
IMPUTED_RATINGS_SQL = f"""
SELECT google_place_id,
       CASE WHEN rating IS NULL OR isnan(rating) THEN (SELECT avg_rating FROM ({MEAN_RATING_SQL}))
            ELSE rating END AS rating
FROM ({loading.LATEST_PLACES_SQL})
"""

# Places whose phone digits are shared with another place.
SHARED_PHONES_SQL = f"""
WITH p AS (SELECT google_place_id, nom,
                  coalesce(regexp_replace(internationalPhoneNumber, '\\P{{Nd}}', '', 'g'), '') AS digits
           FROM ({loading.LATEST_PLACES_SQL}))
SELECT digits, google_place_id, nom, count(*) OVER (PARTITION BY digits) AS n_places
FROM p WHERE digits <> '' QUALIFY n_places > 1
"""

# Options rows with null flags set to false.
DEFAULT_OPTIONS_SQL = f"""
SELECT google_place_id,
       coalesce(allowsDogs, false) AS allowsDogs, coalesce(delivery, false) AS delivery,
       coalesce(goodForChildren, false) AS goodForChildren, coalesce(goodForGroups, false) AS goodForGroups,
       coalesce(goodForWatchingSports, false) AS goodForWatchingSports,
       coalesce(outdoorSeating, false) AS outdoorSeating, coalesce(reservable, false) AS reservable,
       coalesce(restroom, false) AS restroom, coalesce(servesVegetarianFood, false) AS servesVegetarianFood,
       coalesce(servesBrunch, false) AS servesBrunch, coalesce(servesBreakfast, false) AS servesBreakfast,
       coalesce(servesDinner, false) AS servesDinner, coalesce(servesLunch, false) AS servesLunch
FROM ({loading.LATEST_OPTIONS_SQL})
"""
