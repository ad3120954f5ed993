"""Line-first cleaning: bad lines go, and documents that lose too much with them.

Each line is judged on its own: navigation (menus whose items are set apart by bars or
arrows), boilerplate (lines that are mostly licence, copyright or cookie notices) and punctuation (symbols and
shouting instead of prose). A document is rejected when the lines that stay hold too few of
its words, or when it is too short or repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from placeyard.llm.words import WORD, free_names, hashed_words, word_count

SYMBOLS = r"[#*$%&|<>]"
# Marks between the items of a menu.
SEPARATORS = r"\s[|»›•·>]\s"
BOILERPLATE = (
    r"(?i)\b(licensed under|all rights reserved|terms of (use|service)|privacy policy|"
    r"accept (all )?cookies|enable javascript|subscribe to our newsletter|click here)\b"
)
# A line fails above these shares of its words.
MOST_SEPARATORS = 0.25
MOST_SYMBOL_WORDS = 0.3
MOST_NOTICE = 0.5
# Words of a notice around and with its telling phrase.
NOTICE_WORDS = 8
# A document is rejected when it loses more than this share of its words with failed lines.
MOST_LOST = 0.5
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8


def line_passes(line: Column) -> Column:
    """Whether a line is neither a menu, nor mostly notices, nor mostly symbols or shouting. Wordless lines pass."""
    words = F.regexp_count(line, F.lit(WORD))
    menu = F.regexp_count(line, F.lit(SEPARATORS)) > words * MOST_SEPARATORS
    noisy = F.regexp_count(line, F.lit(r"[#*$%&|<>]{2,}|!{2,}")) > words * MOST_SYMBOL_WORDS
    notice = F.regexp_count(line, F.lit(BOILERPLATE)) * NOTICE_WORDS > words * MOST_NOTICE
    return ~(menu | noisy | notice)


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``quality`` of measures and verdict, and ``clean_text``: the lines that pass.

    A null text has no words, measures 0 and is rejected. Measures are of the whole text as it
    was: n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word
    equal to an earlier one), n_repeat_words (words in 8-word windows that occur again in the
    text), lost_share; base_failed rejects on length and repetition, kept is the verdict.
    Repeated rows are judged alike; all columns of ``docs`` but these two stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    repeated, words, left, filled = free_names(docs, "repeated", "words", "left", "lines")
    measured = (
        docs.withColumn("clean_text", F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n"))
        .withColumn(repeated, _repeated_words("text"))
        .withColumn(words, word_count(F.col("text")))
        .withColumn(left, word_count(F.col("clean_text")))
        .withColumn(filled, lines)
    )
    lost = F.coalesce(F.try_divide(F.col(words) - F.col(left), F.col(words)), F.lit(0.0))
    failed = (F.col(words) < LEAST_WORDS) | (100 * F.col(repeated) > MOST_REPEATED_PERCENT * F.col(words))
    quality = F.struct(
        F.col(words).alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
        F.col(repeated).alias("n_repeat_words"),
        lost.alias("lost_share"),
        failed.alias("base_failed"),
        (~failed & (lost <= MOST_LOST)).alias("kept"),
    )
    return measured.withColumn("quality", quality).drop(repeated, words, left, filled)


def clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; ``n_chars`` follows where there is one."""
    kept = judged(docs.select("text", F.struct(*docs.columns).alias("row"))).where("quality.kept")
    kept = kept.select(*[F.col("row")[c].alias(c) if c != "text" else F.col("clean_text").alias(c) for c in docs.columns])
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


@pandas_udf(T.LongType())
def _repeated_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([repeated_words(words) for _, words in hashed_words(pa.array(texts, pa.string()))], dtype="int64")


def repeated_words(words: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``size`` words that occur at least twice, the first one included.

    ``size`` is a power of two: the runs of 2, 4, 8 words are numbered from pairs of the runs
    of half their length, which compares them exactly.
    """
    if len(words) <= size:
        return 0
    codes, span = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while span < size:
        pairs = codes[:-span] * (len(words) + 1) + codes[span:]
        codes, span = np.unique(pairs, return_inverse=True)[1], span * 2
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(covered)[:-1]))
