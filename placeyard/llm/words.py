"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow batches.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. Hashes do not depend on the process, the batch or the machine, so they can
be joined across tasks. Different shingles share a hash with probability 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Characters handled at once, so that a batch of long texts needs no more memory than one of short ones.
SLICE_CHARS = 4_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd 64-bit multiplier (2**64 / golden ratio)


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_names(docs: DataFrame, *wishes: str) -> list[str]:
    """Names for columns to add, none of which ``docs`` has; a taken one gets underscores."""
    taken, names = {name.lower() for name in docs.columns}, []
    for name in wishes:
        while name.lower() in taken:
            name += "_"
        names.append(name)
    return names


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) of consecutive slices of bounded length; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_CHARS, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the offset at which each text's words begin (one more than texts)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), before[offsets - offsets[0]]


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """(row, hash of each of its words) for every text; ``lower`` folds A-Z first."""
    for first, part in text_slices(texts):
        flat, offsets = split_words(pc.ascii_lower(part) if lower else part)
        coded = flat.dictionary_encode()
        known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        hashes = known.astype(np.uint64)[coded.indices.to_numpy()] if len(flat) else np.empty(0, np.uint64)
        for i in range(len(part)):
            yield first + i, hashes[offsets[i] : offsets[i + 1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * _FACTOR
    values = (values ^ (values >> np.uint64(29))) * _FACTOR
    return values ^ (values >> np.uint64(32))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; empty when there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _FACTOR + words[i : i + count]
    return mixed(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words, sorted; a shorter text is one shingle, an empty one has none."""
    return np.unique(windows(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)
