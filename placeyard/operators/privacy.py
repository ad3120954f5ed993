"""Review erasure: request keys, deletion, tombstones and per-request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeyard.functions.text import review_key, review_keys_of
from placeyard.functions.times import utc_instant
from placeyard.session import scratch_path


def request_keys(requests: DataFrame, secret: str) -> DataFrame:
    """Each erasure request with the review key of its author and text."""
    return requests.withColumn("key", review_key(F.col("author"), F.col("text"), secret))


def erase_reviews(reviews: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored reviews whose key no request names; every match is deleted, at every place."""
    named = keys.select(F.col("key").alias("_erase")).where(F.col("_erase").isNotNull()).distinct()
    return reviews.join(named, reviews["author"] == named["_erase"], "left_anti")


def without_erased_reviews(docs: DataFrame, keys: DataFrame, secret: str) -> DataFrame:
    """Documents without the reviews whose key is in ``keys``, and ``n_removed``, how many each lost.

    Documents have no key of their own. The list of their reviews' keys stands in for one:
    documents with equal lists lose the same reviews.
    """
    keyed = docs.withColumn("_keys", review_keys_of(F.col("reviews"), secret))
    erased = keys.select(F.col("key").alias("_key")).distinct()
    lists = keyed.select("_keys").distinct().select("_keys", F.explode(F.array_distinct("_keys")).alias("_key"))
    found = lists.join(erased, "_key", "left_semi").groupBy("_keys").agg(F.collect_set("_key").alias("_erased"))
    # Few lists hold an erased key. They are written, so that Spark knows their size and needn't shuffle the documents.
    folder = scratch_path(docs.sparkSession, "erased-keys")
    found.write.parquet(folder)
    marked = keyed.join(docs.sparkSession.read.parquet(folder), "_keys", "left")
    left = F.filter("reviews", lambda _, i: ~F.array_contains("_erased", F.get("_keys", i)))
    reviews = F.when(F.col("_erased").isNull(), F.col("reviews")).otherwise(left)
    removed = F.coalesce(F.size("reviews") - F.size(reviews), F.lit(0)).cast("int")
    return marked.withColumn("n_removed", removed).withColumn("reviews", reviews).select(*docs.columns, "n_removed")


def renamed_keys(pairs: DataFrame, secret: str, new_secret: str) -> DataFrame:
    """(old_key, new_key) of every (author, text) under both secrets; spellings of one review agree in both."""
    keyed = pairs.distinct().select(*[review_key(F.col("author"), F.col("text"), s).alias(c) for s, c in ((secret, "old_key"), (new_secret, "new_key"))])
    return keyed.groupBy("old_key").agg(F.min("new_key").alias("new_key"))


def upsert_tombstones(tombstones: DataFrame, keyed_requests: DataFrame) -> DataFrame:
    """Merge requested keys into the tombstones; a stored key keeps its first time."""
    requested = keyed_requests.groupBy("key").agg(F.min("requested_at").alias("created_at"))
    if tombstones.schema["created_at"].dataType == T.TimestampType():
        requested = requested.withColumn("created_at", utc_instant(F.col("created_at")))
    new = requested.join(tombstones.select("key"), "key", "left_anti")
    return tombstones.select("key", "created_at").unionByName(new.select("key", "created_at"))


def erasure_outcomes(keyed_requests: DataFrame, reviews: DataFrame, place_col: str = "google_place_id") -> DataFrame:
    """Per request and affected place: 'done'; a request matching no stored review: 'queued'."""
    holders = reviews.select(F.col("author").alias("key"), F.col(place_col)).distinct()
    matched = keyed_requests.select("request_id", "key").join(holders, "key", "left")
    return matched.select(
        "request_id",
        F.when(F.col(place_col).isNotNull(), F.lit("done")).otherwise(F.lit("queued")).alias("status"),
        F.col(place_col),
    )
