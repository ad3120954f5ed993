"""Exact Jaccard join of documents on their word shingles.

Jaccard distance is a metric, but almost all documents of a corpus are at distance 1 from
each other, where pivots separate nothing. The join therefore works in two steps.

1. Candidate groups. A document's shingles are dealt by hash into ``k`` cells. Two linked
   documents differ in at most ``h < k`` shingles, hence agree in at least ``k - h`` cells.
   Documents that agree in a cell are candidates. Since linked documents agree in several
   cells, each document may leave out its most common ones (passages that many documents
   share) and still meets every partner in another cell.
2. Metric join. Within a group, a pivot's distances order the members into regions. By the
   triangle inequality linked documents differ by at most the link distance there, so a
   document is replicated only to regions within that window. A region is joined exactly, by
   growing components from one document after another; a group too large for one task makes
   several regions.

No pairs are emitted: the result is each document's component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from placeyard.llm.words import hashed_words, mixed, shingle_set
from placeyard.operators.graph import components
from placeyard.session import checkpoint_root

# Sizes of one class differ by at most this factor, so its documents can share one number of cells.
CLASS_RATIO = 1.5
# Cells beyond the greatest possible difference, as a share of it: the room for leaving out common cells.
SPARE_CELLS = 0.25
# Shingles of a region; two regions meet in one task.
REGION_SHINGLES = 2_000_000


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: documents connected by links.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of
    ``words``-word shingles, with A-Z lower-cased. ``component_id`` is the least doc_id
    reachable by links, the document's own included. A null or wordless text has no shingles
    and no links; a row without doc_id links with nothing and has a null component. Repeated
    rows are returned as often as they come. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = texts.mapInArrow(_set_keys(words), "doc_id long, n_shingles long, node long").checkpoint()
    groups = components(_candidate_links(texts, words, percent))
    regions = _regions(texts, sets, groups, words, percent)
    joined = regions.groupBy("group", "low", "high").applyInPandas(_join_region(words, percent), "src long, dst long")
    labels = components(joined)
    filled = sets.where("node is not null").join(labels, "node", "left").withColumn("group", F.coalesce("label", "node"))
    least = filled.groupBy("group").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("doc_id").isNotNull(), F.col("least")).alias("component_id")
    wordless = sets.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(least, "group").select("doc_id", "n_shingles", own).unionByName(wordless)


def _set_keys(words: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = [], []
            for _, hashes in hashed_words(batch["text"], lower=True):
                found = shingle_set(hashes, words)
                sizes.append(len(found))
                nodes.append(_node(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())], ["doc_id", "n_shingles", "node"]
            )

    return keys


def _node(shingles: np.ndarray) -> int | None:
    """One number for a set of shingles; equal texts share it, an empty set has none."""
    return int(np.add.reduce(mixed(shingles)).view(np.int64)) if len(shingles) else None


def _size_classes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(class, its greatest size) of a set and of the next larger class if a partner can be in it."""
    level = math.ceil(math.log(size, CLASS_RATIO) - 1e-9)
    yield level, _limit(level)
    if size * 100 // percent > _limit(level):
        yield level + 1, _limit(level + 1)


def _limit(level: int) -> int:
    return int(CLASS_RATIO**level + 1e-9)


def _cells(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(class, cells that may be left out, key of each cell's content) of a document.

    Sets A and B of at most ``limit`` shingles that link differ in at most
    (1 - t) / (1 + t) * (|A| + |B|) of them. Empty cells agree too but tell nothing, so a
    document with too few others also emits its empty ones.
    """
    for level, limit in _size_classes(len(shingles), percent):
        differ = (100 - percent) * 2 * limit // (100 + percent)
        count = differ + 2 + int(differ * SPARE_CELLS)
        cell = mixed(shingles + np.uint64(level)) % np.uint64(count)
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        content = np.add.reduceat(mixed(~shingles[order]), starts)
        filled = cell[starts]
        if len(filled) <= differ:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), filled)
            filled, content = np.concatenate([filled, empty]), np.concatenate([content, np.zeros(len(empty), np.uint64)])
            spare = 0
        else:
            spare = len(filled) - differ - 1
        yield level, spare, mixed(content + mixed(filled + np.uint64(level << 32)))


def _cell_rows(words: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, keys, nodes, classes = set(), [], [], []
            for _, hashes in hashed_words(batch["text"], lower=True):
                shingles = shingle_set(hashes, words)
                node = _node(shingles)
                if node is None or node in seen:
                    continue
                seen.add(node)
                for level, spare, cells in _cells(shingles, percent):
                    keys.append(cells.view(np.int64))
                    nodes.append(np.full(len(cells), node))
                    classes.append(np.full(len(cells), spare * 64 + level))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in (keys, nodes, classes)], ["key", "node", "kind"]
                )

    return rows


def _candidate_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links from each document to the least one it shares a kept cell with."""
    cells = texts.where("doc_id is not null").select("text").mapInArrow(
        _cell_rows(words, percent), "key long, node long, kind long"
    )
    cell = Window.partitionBy("key")
    shared = (
        cells.select("*", F.count("*").over(cell).alias("n"), F.min("node").over(cell).alias("lo"), F.max("node").over(cell).alias("hi"))
        .where("lo != hi").select("key", "node", "kind", "n").distinct()
    )
    commonest = Window.partitionBy("node", "kind").orderBy(F.desc("n"), "key")
    kept = shared.withColumn("rank", F.row_number().over(commonest)).where("rank > shiftright(kind, 6)")
    return kept.select(F.col("node").alias("src"), F.min("node").over(cell).alias("dst")).where("src != dst").distinct()


def _regions(texts: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """(group, low, high, node, text): each candidate in every pair of regions it has to meet.

    A group within ``REGION_SHINGLES`` is one region. Members of a larger one are ordered by
    their distance, in hundredths, to its least member.
    """
    one = sets.where("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    members = one.join(groups, "node").withColumnRenamed("label", "group")
    sizes = members.groupBy("group").agg(F.sum("size").alias("total"))
    members = members.join(sizes, "group").select("group", "total", "node", "size", "doc_id").checkpoint()

    def with_text(part: DataFrame) -> DataFrame:
        return part.join(texts.where("doc_id is not null"), "doc_id").select("group", "node", "size", "text")

    too_large = F.col("total") > REGION_SHINGLES
    small = with_text(members.where(~too_large)).select("group", F.lit(0).alias("low"), F.lit(0).alias("high"), "node", "text")
    # Each use of the texts moves them all, so they are moved for large groups only where there are any.
    if members.where(too_large).isEmpty():
        return small

    large = with_text(members.where(too_large))
    pivots = large.where(F.col("node") == F.col("group")).groupBy("group").agg(F.min("text").alias("pivot"))
    placed = large.join(pivots, "group").withColumn("far", _distance(words)("text", "pivot")).drop("pivot")
    steps = placed.groupBy("group", "far").agg(F.sum("size").alias("weight"))
    before = F.sum("weight").over(Window.partitionBy("group").orderBy("far")) - F.col("weight")
    steps = steps.select(
        "group", "far", F.floor(before / REGION_SHINGLES).cast("int").alias("first"), F.ceil(F.col("weight") / REGION_SHINGLES).cast("int").alias("parts")
    )
    near = steps.select("group", F.col("far").alias("other"), F.explode(F.expr("sequence(first, first + parts - 1)")).alias("meets"))
    within = F.abs(F.col("far") - F.col("other")) <= 100 - percent + 1
    windows = steps.join(near, "group").where(within).groupBy("group", "far", "first", "parts").agg(F.collect_set("meets").alias("meets"))
    region = F.col("first") + F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    split = placed.join(windows, ["group", "far"]).withColumn("region", region).withColumn("other", F.explode("meets"))
    return small.unionByName(
        split.select("group", F.least("region", "other").alias("low"), F.greatest("region", "other").alias("high"), "node", "text")
    )


def _distance(words: int):
    @pandas_udf("int")
    def distance(texts: pd.Series, pivots: pd.Series) -> pd.Series:
        found, known = [], {}
        for (_, hashes), pivot in zip(hashed_words(pa.array(texts, pa.string()), lower=True), pivots):
            if pivot not in known:
                known = {pivot: shingle_set(next(hashed_words(pa.array([pivot]), lower=True))[1], words)}
            shingles = shingle_set(hashes, words)
            common = len(np.intersect1d(shingles, known[pivot], assume_unique=True))
            found.append(100 - 100 * common // (len(shingles) + len(known[pivot]) - common))
        return pd.Series(found, dtype="int32")

    return distance


def _join_region(words: int, percent: int):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        expected, sets = set(rows["node"]), {}
        for _, hashes in hashed_words(pa.array(rows["text"], pa.string()), lower=True):
            shingles = shingle_set(hashes, words)
            node = _node(shingles)
            if node in expected:  # a doc_id that stands for several texts brings them all
                sets[node] = shingles
        nodes = np.array(list(sets), np.int64)
        first = linked_sets(list(sets.values()), percent)
        return pd.DataFrame({"src": nodes, "dst": nodes[first]})

    return join


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of one member of its component, the same for all its members.

    Components grow from one set at a time: it is compared with all sets not reached yet, and
    those that link are reached and compared in turn.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner, ends = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes)
    own = [codes[end - size : end] for end, size in zip(ends, sizes)]
    label, marked = np.full(len(sets), -1), np.zeros(codes.max() + 1, bool)
    open_codes, open_owner, left = codes, owner, len(sets)
    for seed in range(len(sets)):
        if label[seed] >= 0:
            continue
        label[seed], reached = seed, [seed]
        left -= 1
        while reached and left:
            at = reached.pop()
            marked[own[at]] = True
            common = np.bincount(open_owner[marked[open_codes]], minlength=len(sets))
            marked[own[at]] = False
            links = np.flatnonzero((label < 0) & (100 * common >= percent * (sizes[at] + sizes - common)))
            label[links] = seed
            reached.extend(links.tolist())
            left -= len(links)
            if len(links) or at == seed:
                waiting = label[open_owner] < 0
                open_codes, open_owner = open_codes[waiting], open_owner[waiting]
    return label
