"""Benchmark decontamination: test items found inside training documents.

An item leaks into a document when the document holds at least 80% of the item's shingles of
five words. Jaccard sketches miss a short item in a long document, so the search is for
containment: an item of n shingles may lack at most a fifth of them, hence one of its
``n // 5 + 1`` least shingle hashes must be in every document it leaks into. The number of
hashes kept follows from the item's size. Only these hashes are sent to every executor. Documents
that hold one are verified on the exact shingle sets, once for each document and item. Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeyard.llm.words import free_names

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# Hashes sent to every executor at once, each with the number of its item. More items make more passes.
BLOCK_HASHES = 2_000_000


def with_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles``, hashes of five consecutive words, instead of ``text``.

    Words are runs of letters and digits, lower-cased, so punctuation and layout don't matter.
    A text with fewer words, or null, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = texts.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w))).drop("text")
    last = F.size("_words") - SHINGLE_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return hashed.withColumn("shingles", F.transform(starts, _shingle)).drop("_words")


def _shingle(start: Column) -> Column:
    return F.xxhash64(*(F.get("_words", start + i) for i in range(SHINGLE_WORDS)))


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for every test item found in a document.

    ``docs`` has doc_id and text, ``items`` item_id and text. Items of fewer than five words
    tell nothing and are never found. Repeated rows give one result per doc_id and item_id,
    with the greatest containment.
    """
    sets = with_shingles(items.select("item_id", "text")).select("item_id", F.array_distinct("shingles").alias("item"))
    sets = sets.where(F.size("item") > 0)
    missing = F.floor(F.size("item") * (100 - LEAST_PERCENT) / 100).cast("int")
    sketches = sets.select(_item_key(), F.slice(F.array_sort("item"), F.lit(1), missing + 1).alias("sketch"))
    total = sketches.agg(F.sum(F.size("sketch"))).first()[0] or 0
    blocks = -(-total // BLOCK_HASHES) or 1
    # explode_outer, as explode makes Spark compute the shingles once more, word by word, to filter on their number.
    probes = sketches.select("item_key", F.explode_outer("sketch").alias("shingle")).distinct()
    block = F.pmod("shingle", F.lit(blocks))
    searched = with_shingles(docs.select("doc_id", "text"))
    met = reduce(DataFrame.union, (_search(searched, probes.where(block == i)) for i in range(blocks)))
    pairs = met.groupBy("doc_id", "doc_key", "item_key").agg(F.first("shingles").alias("shingles"))
    containment = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    # Items of any length and number are merged with the pairs rather than sent to every executor.
    exact = pairs.join(sets.withColumn("item_key", _item_key()).dropDuplicates(["item_key"]).hint("merge"), "item_key")
    found = exact.select("doc_id", "item_id", containment.alias("containment")).where(F.col("containment") * 100 >= LEAST_PERCENT)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _item_key() -> Column:
    return F.xxhash64("item_id", "item").alias("item_key")


def _search(docs: DataFrame, probes: DataFrame) -> DataFrame:
    met = docs.withColumn("shingle", F.explode_outer("shingles")).join(F.broadcast(probes), "shingle")
    return met.select("doc_id", F.xxhash64("shingles").alias("doc_key"), "item_key", "shingles")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item. Equal texts share their fate, with or without doc_id."""
    key = F.xxhash64("text")
    found = leaks(docs.select(key.alias("doc_id"), "text"), items).select("doc_id").distinct()
    (leak,) = free_names(docs, "leak")
    return docs.join(found.withColumnRenamed("doc_id", leak), key == F.col(leak), "left_anti")
