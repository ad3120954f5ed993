"""Review keys, canonical text and the erasure jobs.

Erasure stores tombstones before deleting reviews, so a crash between the two steps can never
let an erased review back in: the next load skips every tombstoned key. The raw zone still
holds the clear author and text of erased reviews; ``raw_erasure_exposure`` reports where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard.functions.text import canon, review_key
from placeyard.operators import embedding, privacy
from placeyard.operators.flatten import all_review_elements
from placeyard.plans import loading
from placeyard.plans.cleanup import loaded_store
from placeyard.plans.config import review_key_secret
from placeyard.sources import inputs
from placeyard.sources.store import TableStore


def review_keys(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The pseudonymous key of every distinct (author, text) pair among landed reviews."""
    pairs = (
        all_review_elements(inputs.read_documents(spark, root))
        .select(F.col("author_name").alias("author"), F.col("original_text").alias("text"))
        .distinct()
    )
    return pairs.withColumn("key", review_key(F.col("author"), F.col("text"), review_key_secret(spark, secret)))


def canonicalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Canonical form of every distinct review author, review text, and erasure author and text."""
    reviews = all_review_elements(inputs.read_documents(spark, root))
    requests = inputs.read_erase_requests(spark, root)
    values = (
        reviews.select(F.col("author_name").alias("value"))
        .unionByName(reviews.select(F.col("original_text").alias("value")))
        .unionByName(requests.select(F.col("author").alias("value")))
        .unionByName(requests.select(F.col("text").alias("value")))
        .distinct()
    )
    return values.withColumn("canon", canon(F.col("value")))


def _keyed_requests(spark: SparkSession, root: str, secret: str | None) -> DataFrame:
    return privacy.request_keys(inputs.read_erase_requests(spark, root), review_key_secret(spark, secret))


def _stored_reviews(spark: SparkSession, root: str, secret: str | None) -> DataFrame:
    return loading.build_reviews(
        inputs.read_documents(spark, root), review_key_secret(spark, secret), inputs.read_tombstones(spark, root)
    )


def erase_reviews(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The review table of a first load after deleting every review an erasure request names."""
    kept = privacy.erase_reviews(_stored_reviews(spark, root, secret), _keyed_requests(spark, root, secret))
    return kept.select("google_place_id", "author", "publishTime", "original_text")


def upsert_tombstones(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Merge the keys of the erasure requests into a stored tombstone table; return the table."""
    store = loading.new_store(spark, "tombstones")
    merged = privacy.upsert_tombstones(inputs.read_tombstones(spark, root), _keyed_requests(spark, root, secret))
    store.replace({"tombstone": merged})
    return store.read("tombstone")


def erasure_outcomes(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Each request answered: 'done' per affected place, or 'queued' when nothing matched."""
    return privacy.erasure_outcomes(_keyed_requests(spark, root, secret), _stored_reviews(spark, root, secret))


def run_erasures(store: TableStore, requests: DataFrame, secret: str) -> DataFrame:
    """Apply erasure requests to a store; return the outcome rows (by place id).

    Steps: key the requests; answer them against the reviews stored now; commit the merged
    tombstones; only then commit the review table without the erased keys.
    """
    # No clear author or text in the checkpoint.
    keyed = privacy.request_keys(requests, secret).select("request_id", "key", "requested_at").checkpoint(eager=True)
    reviews = store.read("reviews")
    outcomes = privacy.erasure_outcomes(keyed, reviews, place_col="id_etab").checkpoint(eager=True)
    # Next states go to new folders while the current ones are read, so no copy is needed.
    store.replace({"tombstone": privacy.upsert_tombstones(store.read_or_empty("tombstone"), keyed)})
    store.replace({"reviews": privacy.erase_reviews(store.read("reviews"), keyed)})
    return outcomes


def process_erasures(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Erase requested reviews from a freshly loaded store; answer each request."""
    store = loaded_store(spark, root, "erasure", secret=secret, children=("reviews",), ensure=False)
    outcomes = run_erasures(store, inputs.read_erase_requests(spark, root), review_key_secret(spark, secret))
    ids = store.read("etab").select("id_etab", "google_place_id")
    return outcomes.join(ids, "id_etab", "left").select("request_id", "status", "google_place_id")


def refresh_embeddings(store: TableStore, place_ids: DataFrame) -> DataFrame:
    """Recompute and store the vectors of the given places from their current reviews."""
    fresh = embedding.place_vectors(store.read("reviews"), place_ids).checkpoint(eager=True)
    kept = store.read_or_empty("place_embedding").join(place_ids.select("id_etab"), "id_etab", "left_anti")
    store.replace({"place_embedding": kept.unionByName(fresh)})
    return fresh


def refresh_place_embeddings(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Erase the requested reviews from a freshly loaded store, then recompute the vector of
    every place that lost a review."""
    store = loaded_store(spark, root, "embeddings", secret=secret, children=("reviews",), ensure=False)
    store.schemas["place_embedding"] = embedding.EMBEDDING
    outcomes = run_erasures(store, inputs.read_erase_requests(spark, root), review_key_secret(spark, secret))
    affected = outcomes.where(F.col("status") == "done").select("id_etab").distinct()
    fresh = refresh_embeddings(store, affected)
    ids = store.read("etab").select("id_etab", "google_place_id")
    return fresh.join(ids, "id_etab").select("google_place_id", "n_reviews", "embedding")


def raw_erasure_exposure(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Erased reviews whose clear author and text still sit in the landed documents."""
    elements = loading.keyed_reviews(inputs.read_documents(spark, root), review_key_secret(spark, secret))
    erased = inputs.read_tombstones(spark, root).select(F.col("key").alias("author")).distinct()
    exposed = elements.join(erased, "author", "left_semi")
    return exposed.groupBy(F.col("author").alias("key"), F.col("google_place_id").alias("name")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("crawl_date").alias("first_crawl"),
        F.max("crawl_date").alias("last_crawl"),
    )
