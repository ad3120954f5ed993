"""Columns that a stage doesn't know come out as they went in, whatever their names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from placeyard.llm import quality_rules

NAMES = [
    "quality", "clean_text", "words", "repeated", "left", "lines", "row", "key", "least", "leak", "copy", "copies", "size", "of_doc", "of_source",
    "_words", "_repeated", "_lines", "_copy", "_size", "_leak", "_key", "first", "node", "component_id",
]


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_foreign_columns_stay(spark, sf0001, stage):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("*", *[F.concat(F.lit(f"{n} "), F.col("doc_id")).alias(n) for n in NAMES])
    rows = stage[1](spark, docs, sf0001).collect()
    assert rows and all(row[n] == f"{n} {row.doc_id}" for row in rows for n in NAMES)


def test_verdicts_stand_beside_foreign_columns(spark):
    docs = spark.createDataFrame([("a " * 30, 1, 2, 3, 4)], "text string, words int, _words int, lines int, repeated int")
    row = quality_rules.judged(docs).first()
    assert (row.words, row._words, row.lines, row.repeated, row.quality.n_words) == (1, 2, 3, 4, 30)
