"""Cross-entropy difference: how much more a text is like a target than like the background.

Two word models, one of the target and one of the background, are counted over all their texts
on one shared vocabulary. A word's chance follows from the word before it, backed off to the
word alone. A document's score is the mean, over its words, of the loss under the target model
less the loss under the background model: the lower, the more like the target.

A text that a model has counted is scored as if it had not been: its own words and pairs are
first taken from the counts. Otherwise the score would tell which texts were examples.

The models grow with the corpus, so no machine holds one. Texts are dealt into blocks. A block
asks for each of its distinct words and word pairs once, with its own counts, and each question
goes to the one range of hashes that adds up all blocks' counts; the sums come back to the
block, which scores its texts by them. A word common to all texts is thus one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeyard.llm.words import hashed_words, windows

# Characters of a block, and of the texts whose words fall into one range of hashes.
BLOCK_CHARS = 16_000_000
# Weight of the next shorter context, in occurrences.
BACKOFF = 5.0
# What a row is for. A row that names an example has no text: it makes targets of the texts with its doc_id.
SCORED, TARGET, BACKGROUND, NAMES_TARGET = 1, 2, 4, 8
# Stands before and after every text.
_EDGE = np.array([0x9E3779B97F4A7C14], np.uint64)


def score(docs: DataFrame, target: DataFrame, background: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, score) of every row of ``docs``.

    Losses are mean bits per word; ``score`` is their difference. Each table has a column
    ``text``; its texts count as others than those of ``docs``. An empty or null text has no
    words and null losses. An empty target or background gives an even model.
    """
    nameless = F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    texts = [docs.select("doc_id", "text", F.lit(SCORED).alias("role"))]
    texts += [table.select(nameless, "text", F.lit(role).alias("role")) for table, role in ((target, TARGET), (background, BACKGROUND))]
    return _scored(reduce(DataFrame.unionByName, texts))


def score_by_examples(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``score`` of ``docs`` with all of them as background and those whose doc_id is in ``examples`` as target.

    No text is judged by its own counts, so an example and a text just like it score alike.
    """
    named = examples.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(NAMES_TARGET).alias("role"))
    return _scored(docs.select("doc_id", "text", F.lit(SCORED | BACKGROUND).alias("role")).unionByName(named.where("doc_id is not null")))


def _scored(texts: DataFrame) -> DataFrame:
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = texts.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int"))
    asked = dealt.groupBy("block").applyInArrow(_questions(blocks), "part int, block int, grams binary, target binary, background binary")
    sums = asked.groupBy("part").applyInArrow(
        _answers, "part int, block int, target binary, background binary, n_words long, n_target long, n_background long"
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        _losses, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, score double"
    )


def _grams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of words of each text, distinct grams in order, place among them of each word, then of each pair).

    A text's last word is followed by the edge, which counts as a word. Words are even
    numbers, pairs odd ones.
    """
    found = [words for _, words in hashed_words(pc.utf8_lower(texts["text"].combine_chunks()))]
    words = np.concatenate([_EDGE, *(part for words in found for part in (words, _EDGE))])
    grams, places = np.unique(np.concatenate([words[1:] & ~np.uint64(1), windows(words, 2) | np.uint64(1)]), return_inverse=True)
    return np.array([len(words) for words in found], np.int64), grams, places


def _with_text(texts: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows that have a text to count or score, and what each is for."""
    role = texts["role"].to_numpy()
    named = pc.is_in(texts["doc_id"], texts["doc_id"].filter(pa.array(role == NAMES_TARGET))).to_numpy()
    role = np.where(named & (role != NAMES_TARGET), role | TARGET, role)
    return texts.filter(pa.array(role != NAMES_TARGET)), role[role != NAMES_TARGET]


def _questions(parts: int) -> Callable[[pa.Table], pa.Table]:
    def ask(texts: pa.Table) -> pa.Table:
        block = texts["block"][0].as_py()
        texts, role = _with_text(texts)
        sizes, grams, places = _grams(texts)
        owner = np.tile(np.repeat(role, sizes + 1), 2)
        counts = [np.bincount(places[owner & wanted > 0], minlength=len(grams)).astype(np.int32) for wanted in (TARGET, BACKGROUND)]
        bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        ends = [0, *np.searchsorted(grams, bounds), len(grams)]
        columns = [pa.array([_packed(c[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()) for c in (grams, *counts)]
        return pa.table([pa.array(range(parts), pa.int32()), pa.array([block] * parts, pa.int32()), *columns], ["part", "block", "grams", "target", "background"])

    return ask


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: the bytes that hardly differ stand together and compress."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(packed, np.uint8).reshape(size, -1).T for packed in column.to_pylist()]
    return np.concatenate(parts).ravel().view(kind)


def _answers(asked: pa.Table) -> pa.Table:
    """The counts of all blocks together for each gram that a block asked for, in its order."""
    grams, places = np.unique(_joined(asked["grams"], np.uint64), return_inverse=True)
    words = grams % np.uint64(2) == 0
    ends = np.cumsum([0, *pc.binary_length(asked["grams"]).to_pylist()]) // 8
    answers, totals = [], [int(words.sum())]
    for name in ("target", "background"):
        total = np.bincount(places, _joined(asked[name], np.int32), len(grams)).astype(np.int64)
        answers.append(pa.array([_packed(total[places[a:b]]) for a, b in zip(ends, ends[1:])], pa.binary()))
        totals.append(int(total[words].sum()))
    repeated = [pa.array([total] * len(asked), pa.int64()) for total in totals]
    return pa.table([asked["part"], asked["block"], *answers, *repeated], ["part", "block", "target", "background", "n_words", "n_target", "n_background"])


def _own_counts(owner: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How often each gram stands in its own text."""
    width = int(places.max(initial=0)) + 1
    _, first, counts = np.unique(owner * width + places, return_inverse=True, return_counts=True)
    return counts[first]


def _losses(texts: pa.Table, sums: pa.Table) -> pa.Table:
    texts, role = _with_text(texts)
    sizes, _, places = _grams(texts)
    sums = sums.sort_by("part")
    word, pair = places[: len(places) // 2], places[len(places) // 2 :]
    before = np.roll(word, 1)  # the edge ends the last text as it begins the first
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    inner = np.ones(len(word), bool)
    inner[np.cumsum(sizes + 1) - 1] = False
    own_word, own_pair = _own_counts(owner, word), _own_counts(owner, pair)
    own_before = np.roll(own_word, 1)  # each text has one edge, like the text before it
    means = []
    for name, counted in (("target", TARGET), ("background", BACKGROUND)):
        counts, total = _joined(sums[name], np.int64), pc.sum(sums[f"n_{name}"]).as_py()
        own = (role & counted > 0)[owner]
        total = total - own * (sizes + 1)[owner]
        chance = (counts[word] - own * own_word + BACKOFF / max(1, pc.sum(sums["n_words"]).as_py())) / (total + BACKOFF)
        chance = (counts[pair] - own * own_pair + BACKOFF * chance) / (counts[before] - own * own_before + BACKOFF)
        lost = np.bincount(owner[inner], -np.log2(chance[inner]), len(sizes))
        means.append(lost / np.maximum(sizes, 1))
    columns = [pa.array(values, mask=sizes == 0) for values in (*means, means[0] - means[1])]
    scored = pa.table([texts["doc_id"], pa.array(sizes), *columns], ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])
    return scored.filter(pa.array(role & SCORED > 0))
