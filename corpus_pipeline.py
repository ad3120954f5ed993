"""From raw documents to a training mix, one stage after another.

Each stage takes the documents that the one before has kept, and its result is written as
Parquet and read again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard.llm import decontamination, jaccard_join, mixing, personal_data, quality_rules
from placeyard.llm.words import WORD, free_names
from placeyard.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return quality_rules.clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the least doc_id; rows without words stay.

    Texts are told apart by their own hash, so a doc_id may be missing, repeated or stand for several texts.
    """
    worded = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    key, least = free_names(docs, "key", "least")
    keyed = docs.where(worded).withColumn(key, F.xxhash64("text"))
    groups = jaccard_join.similar_components(keyed.select(F.col(key).alias("doc_id"), "text"), words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias(key), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias(least), key))
    firsts = keyed.groupBy(key).agg(F.min("doc_id").alias("doc_id")).join(groups, key)
    kept = firsts.groupBy("component_id").agg(first.alias("first")).select(f"first.{key}", f"first.{least}")
    # Groups grow with the corpus, so they are merged with it rather than sent to every executor.
    rows = keyed.join(kept.hint("merge"), key).where(F.col("doc_id").eqNullSafe(F.col(least)))
    return rows.dropDuplicates([key]).select(docs.columns).unionByName(docs.where(~worded))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: each document as often as its source's target asks for."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
