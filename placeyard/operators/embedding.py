"""Place vectors from stored review texts, recomputed when reviews are erased.

A place's vector is the L2-normalised count of its review words hashed into a fixed number
of buckets (feature hashing). Words are lower-cased runs of letters and digits. Everything
runs on built-in functions; counts aggregate per (place, bucket) with map-side partial
aggregation, and a place's vector is assembled from at most ``dims`` bucket counts, so no
group grows with the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 256

EMBEDDING = T.StructType(
    [
        T.StructField("id_etab", T.LongType()),
        T.StructField("n_reviews", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
    ]
)


def review_words(reviews: DataFrame, key: str = "id_etab") -> DataFrame:
    """(place, word) for every word of every stored review text."""
    words = F.split(F.lower(F.coalesce(F.col("original_text"), F.lit(""))), r"(?U)[^\p{L}\p{N}]+")
    return reviews.select(key, F.explode(words).alias("word")).where(F.length("word") > 0)


def place_vectors(reviews: DataFrame, places: DataFrame, key: str = "id_etab", dims: int = DIMENSIONS) -> DataFrame:
    """One vector per place of ``places`` (zeros when it has no words left)."""
    buckets = (
        review_words(reviews, key)
        .select(key, F.pmod(F.xxhash64("word"), F.lit(dims)).cast("int").alias("bucket"))
        .groupBy(key, "bucket")
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )
    per_place = buckets.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("counts"),
        F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"),
    )
    n_reviews = reviews.groupBy(key).agg(F.count(F.lit(1)).alias("n_reviews"))
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(dims - 1)),
        lambda i: F.coalesce(F.element_at(F.col("counts"), i), F.lit(0.0)) / F.col("norm"),
    )
    zeros = F.array_repeat(F.lit(0.0), dims)
    return (
        places.select(key)
        .distinct()
        .join(per_place, key, "left")
        .join(n_reviews, key, "left")
        .select(
            key,
            F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
            F.when(F.col("norm") > 0, dense).otherwise(zeros).alias("embedding"),
        )
    )
