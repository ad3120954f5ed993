"""Removal of passages that repeat across documents, found through difference-cover anchors.

Two documents share a window of 13 words when 13 consecutive words agree. Hashing every
window of a corpus is needless: positions whose remainder modulo 7 is in {0, 1, 3} form a
difference cover, so wherever a common window stands in either document, one offset below 7
brings both to cover positions. There the documents share a run of 13 - 6 = 7 words, the
anchor. Only runs at cover positions are hashed and matched; windows around matched anchors
are then extended to their full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeyard.llm.words import hashed_words, split_words, text_slices, windows

WINDOW = 13
# Every remainder modulo the period is a difference of two cover positions.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
_RUN = "hash long, place long"
# Place of rows without doc_id: after all others.
_NO_ID = (1 << 63) - 1


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row of ``docs``.

    A word goes when it stands in a window whose words also start in a document with a
    smaller doc_id; windows are judged on the texts as given. The words left are joined by
    single spaces. A null text has no words. A null doc_id counts as larger than any other;
    rows with the same doc_id don't take words from each other.
    """
    # Both joins read the same columns, so the texts are shuffled once for the two.
    place = F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("place")
    rows = docs.select(place, F.col("text").cast("string").alias("text"))

    anchors = rows.select("place", "text").mapInArrow(_anchors, _RUN)
    extended = _with_runs(rows, _shared(anchors), "inner").select("place", "text", "runs").mapInArrow(_extended, _RUN)
    repeated = _shared(extended).where("place > first")
    judged = _with_runs(rows, repeated, "left").select(F.nullif("place", F.lit(_NO_ID)).alias("doc_id"), "text", "runs")
    return judged.mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept_text string")


def _shared(runs: DataFrame) -> DataFrame:
    """Runs that occur in several documents, with the least of these as ``first``."""
    same = Window.partitionBy("hash")
    return runs.select("*", F.min("place").over(same).alias("first"), F.max("place").over(same).alias("last")).where("first < last")


def _with_runs(rows: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Each document with the hashes of its own runs."""
    own = runs.groupBy("place").agg(F.collect_set("hash").alias("runs")).withColumnRenamed("place", "_place")
    return rows.join(own, F.col("place") == F.col("_place"), how)


def _batch(parts: list[np.ndarray], rows: list[int], places: pa.Array) -> pa.RecordBatch:
    """A row for each distinct run of each document."""
    parts = [np.unique(part) for part in parts]
    owner = np.repeat(rows, [len(part) for part in parts])
    hashes = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(hashes), places.take(pa.array(owner, pa.int64()))], ["hash", "place"])


def _at_cover(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text."""
    runs = windows(words, ANCHOR) if len(words) >= WINDOW else np.empty(0, np.uint64)
    at = np.flatnonzero(np.isin(np.arange(len(runs)) % PERIOD, COVER))
    return at, runs[at]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(i, _at_cover(words)[1]) for i, words in hashed_words(batch["text"])]
        yield _batch([runs for _, runs in found], [i for i, _ in found], batch["place"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full windows that contain a matched anchor less than a period after their start."""
    for batch in batches:
        parts, rows = [], []
        for i, words in hashed_words(batch["text"]):
            full, (at, runs) = windows(words, WINDOW), _at_cover(words)
            starts = at[_among(runs, batch["runs"][i])][:, None] - np.arange(PERIOD)
            starts = np.unique(starts[(starts >= 0) & (starts < len(full))])
            parts.append(full[starts])
            rows.append(i)
        yield _batch(parts, rows, batch["place"])


def _among(runs: np.ndarray, known: pa.Scalar) -> np.ndarray:
    return np.isin(runs, known.values.to_numpy().view(np.uint64)) if known.is_valid else np.zeros(len(runs), bool)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in text_slices(batch["text"]):
            flat, offsets = split_words(part)
            covered = np.zeros(len(flat) + 1, np.int64)
            for i, words in hashed_words(part):
                if batch["runs"][first + i].is_valid:
                    at = offsets[i] + np.flatnonzero(_among(windows(words, WINDOW), batch["runs"][first + i]))
                    covered[at] += 1
                    covered[at + WINDOW] -= 1
            stays = np.cumsum(covered)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(stays)])[offsets]
            left = pa.ListArray.from_arrays(pa.array(before, pa.int32()), flat.filter(pa.array(stays)))
            total = np.diff(offsets)
            columns = [
                batch["doc_id"].slice(first, len(part)),
                pa.array(total, pa.int64()),
                pa.array(total - np.diff(before), pa.int64()),
                pc.binary_join(left, " "),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])
