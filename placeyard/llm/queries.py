"""The operators applied to a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    lm_scoring,
    mixing,
    personal_data,
    quality_rules,
    substring_dedup,
    toxicity,
    warc,
)
from placeyard.session import scratch_path

# One document in this many is held out from training.
FOLDS = 5


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's target."""
    taken = F.col("size") * F.col("copies")
    return mixing.mixing_plan(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with the spans it takes."""
    return personal_data.personal_data(_table(spark, root, "documents"))


def likeness_to_good_text(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy difference of every document between text labelled good and all text."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return lm_scoring.score_by_examples(docs, labels.where("quality = 1"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by 85% of their four-word shingles."""
    return jaccard_join.similar_components(_table(spark, root, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left of each document once passages of earlier documents are removed."""
    kept = substring_dedup.without_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from WARC archives written under the session's shared folder."""
    captures = warc.write_archives(_table(spark, root, "pages"), scratch_path(spark, "warc"))
    return warc.read_records(captures).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned without the documents held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0
    docs = _table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = _table(spark, root, "labels").select("doc_id", "toxic").where("toxic is not null")
    confirmed = labels.where(~held_out & (F.col("toxic") == 1))
    # All training documents, labelled or not: among them toxic ones have the share that they have among the labels.
    unlabelled = docs.where("not held_out").select("doc_id")
    prior = labels.where(~held_out).agg(F.avg("toxic")).first()[0] or 0.0
    scored = toxicity.toxicity(docs, toxicity.train(docs, confirmed, unlabelled, prior))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judged(_table(spark, root, "documents")).select("doc_id", "quality.*")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, by a cosine of at least 0.95."""
    return embedding_dedup.near_duplicates(_table(spark, root, "embeddings"), cosine=0.95)
