"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source_size`` times. The
expected copies are summed along the source's documents in order of size, one random offset
is added, and a document is emitted once for each whole number its part of the sum crosses.
Neighbours are of like size, so a source's words miss its target by less than its longest
document, and by far less once the offset is the best of a few random ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeyard.llm.words import free_names, word_count
from placeyard.operators.ids import assign_ids

# Expected copies are counted in units of 2**-26, so that sums over billions of documents are exact.
UNIT_BITS = 26
# Random offsets drawn for each source; the one whose mix comes nearest to the target is used.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """(source, source_size, target): words to take from each source, together all there are.

    Sources by code point, null last, weigh ``weights``, repeating. No target exceeds
    ``most_copies`` times its source; what is cut goes to the others by weight. The target of
    a source below that bound is its weight times one common level, the greatest that the
    sources can be filled to. ``sizes`` has one row per source.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place)).withColumn(
        "most", F.col("source_size") * most_copies
    )
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    upto = by_room.rowsBetween(Window.unboundedPreceding, 0)
    left = F.sum("source_size").over(everything) - F.sum("most").over(upto) + F.col("most")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")
    filled = weighed.withColumn("level", left / weight_left)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def planned_copies(rows: DataFrame, targets: DataFrame, most_copies: int = 3, seed: int = 0) -> DataFrame:
    """``rows`` (doc_id, source, size) with source_size, target and ``copies``: how often the mix takes each."""
    ranked, _ = assign_ids(rows, "place", -1, ["source", "size", "doc_id"])
    first = ranked.groupBy("source").agg(F.min("place").alias("first")).withColumnRenamed("source", "of")
    rate = F.least(F.lit(float(most_copies)), F.try_divide("target", "source_size"))
    known = targets.join(first, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "first", "source_size", "target", F.coalesce(F.round(rate * (1 << UNIT_BITS)).cast("long"), F.lit(0)).alias("step")
    )
    placed = ranked.join(known, F.col("source").eqNullSafe(F.col("of")))
    offsets = [F.pmod(F.xxhash64(F.lit(seed + i), "of"), F.lit(1 << UNIT_BITS)) for i in range(OFFSETS)]
    misses = [F.abs(F.sum(F.col("size") * _crossed(offset)) - F.first("target")) for offset in offsets]
    nearest = placed.groupBy("of").agg(F.array(*misses).alias("misses")).select(
        F.col("of").alias("_of"), F.array_position("misses", F.array_min("misses")).cast("int").alias("nearest")
    )
    chosen = placed.join(nearest, F.col("of").eqNullSafe(F.col("_of")))
    offset = F.get(F.array(*offsets), F.col("nearest") - 1)
    return chosen.select(*rows.columns, "source_size", "target", _crossed(offset).alias("copies"))


def _crossed(offset: Column) -> Column:
    """Whole numbers that the running sum of expected copies crosses at this document."""
    begin = (F.col("place") - F.col("first")) * F.col("step") + offset
    return F.shiftright(begin + F.col("step"), UNIT_BITS) - F.shiftright(begin, UNIT_BITS)


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every row of ``docs``.

    Size is the number of words, 0 for null. A null source is a source like any other. Rows
    that repeat count each for themselves. An empty table gives an empty plan.
    """
    rows = _sized(docs)
    return planned_copies(rows, source_targets(_source_sizes(rows), weights, most_copies), most_copies)


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    Rows that agree in doc_id, source and size are taken equally often.
    """
    rows = _sized(docs)
    targets = source_targets(_source_sizes(rows), weights, most_copies)
    plan = planned_copies(rows.distinct(), targets, most_copies).where("copies > 0")
    doc_id, source, size, copies, copy = free_names(docs, "of_doc", "of_source", "size", "copies", "copy")
    plan = plan.select("doc_id", "source", "size", "copies").toDF(doc_id, source, size, copies)
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & F.col("source").eqNullSafe(F.col(source))
    taken = docs.join(plan, same & (word_count(F.col("text")) == F.col(size)))
    return taken.withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))).select(docs.columns)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def _source_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source").agg(F.sum("size").alias("source_size"))
