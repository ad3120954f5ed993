"""Erased reviews leave the raw zone, and keys move to a new secret.

Stored reviews name their author only by a keyed hash, but the landed documents hold names
and texts in clear. After an erasure the documents are therefore rewritten without the
erased reviews. Should the secret of the hashes leak, every key in use is made anew from the
author and text behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeyard import schemas
from placeyard.operators import privacy
from placeyard.operators.flatten import all_review_elements
from placeyard.plans.cleanup import loaded_store
from placeyard.plans.config import next_key_secret, review_key_secret
from placeyard.session import scratch_path
from placeyard.sources import inputs, raw_zone
from placeyard.sources.store import TableStore


def redact_zone(spark: SparkSession, source_root: str, schema: T.StructType, erased: DataFrame, secret: str) -> DataFrame:
    """Rewrite the landed documents that hold an erased review without it; return all documents.

    ``schema`` names every field to keep. Only crawl days with such a review are rewritten,
    superseded records of those days too. ``reviews_erased`` counts what a record has lost.
    """
    fields = T.StructType([f for f in schema if f.name != raw_zone.ERASED_COUNT] + [T.StructField(raw_zone.ERASED_COUNT, T.IntegerType())])
    raw_zone.restore_days(spark, source_root, fields)
    landed = raw_zone.scan_landed_json(spark, source_root, fields)
    redacted = privacy.without_erased_reviews(landed, erased, secret)
    days = redacted.where("n_removed > 0").select("crawl_date").distinct().checkpoint(eager=True)
    if not days.isEmpty():
        lost = F.coalesce(raw_zone.ERASED_COUNT, F.lit(0)) + F.col("n_removed")
        rewritten = redacted.join(days, "crawl_date", "left_semi").withColumn(raw_zone.ERASED_COUNT, lost)
        raw_zone.replace_days(rewritten.select(*fields.names), source_root)
    return raw_zone.scan_landed_json(spark, source_root, fields)


def redact_raw_documents(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Remove erased reviews from a raw zone that holds every landed document; return what is left."""
    docs, zone = inputs.read_input(spark, root, "place_docs"), f"{scratch_path(spark, 'raw-zone')}/{schemas.SOURCE_DOCUMENTS}"
    raw_zone.write_by_day(docs, zone, "append")
    left = redact_zone(spark, zone, docs.schema, inputs.read_tombstones(spark, root), review_key_secret(spark, secret))
    return left.select(
        "file_id", "crawl_date", "name", F.coalesce(raw_zone.ERASED_COUNT, F.lit(0)).alias("n_removed"),
        F.when(F.col("reviews").isNotNull(), F.size("reviews")).alias("n_reviews"),
        F.transform("reviews", lambda r: r["originalText"]["text"]).alias("texts"),
    )


def rotate_secret(store: TableStore, docs: DataFrame, requests: DataFrame, secret: str, new_secret: str) -> DataFrame:
    """Give stored reviews and erasure keys new keys, in both tables at once; return old and new keys.

    The author and text behind a key are looked for among all landed reviews and all erasure
    requests. An erasure key whose text is found nowhere keeps its old value; later loads
    recognise it by passing the old secret as a former one.
    """
    pairs = all_review_elements(docs).select(F.col("author_name").alias("author"), F.col("original_text").alias("text"))
    renamed = privacy.renamed_keys(pairs.unionByName(requests.select("author", "text")), secret, new_secret)
    reviews, tombstones = store.read("reviews"), store.read("tombstone")
    used = tombstones.select(F.col("key").alias("old_key"), F.lit("tombstones").alias("held_in")).unionByName(
        reviews.select(F.col("author").alias("old_key"), F.lit("reviews").alias("held_in"))
    )
    keys = used.where("old_key is not null").groupBy("old_key").agg(F.max("held_in").alias("held_in")).join(renamed, "old_key", "left")
    keys = keys.checkpoint(eager=True)

    def moved(table: DataFrame, key: str) -> DataFrame:
        new = keys.select(F.col("old_key").alias(key), "new_key")
        return table.join(new, key, "left").withColumn(key, F.coalesce("new_key", key)).select(*table.columns)

    store.replace({"reviews": moved(reviews, "author"), "tombstone": moved(tombstones, "key")})
    return keys.select("old_key", "held_in", "new_key")


def rotate_key_secret(spark: SparkSession, root: str, secret: str | None = None, new_secret: str | None = None) -> DataFrame:
    """Move a freshly loaded store to a new key secret; return every key in use with its new value."""
    store = loaded_store(spark, root, "rotation", secret=secret, children=("reviews",))
    docs, requests = inputs.read_documents(spark, root), inputs.read_erase_requests(spark, root)
    return rotate_secret(store, docs, requests, review_key_secret(spark, secret), next_key_secret(spark, new_secret))
