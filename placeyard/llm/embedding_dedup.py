"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

1. Codes. A rotation is learned on a bounded sample so that rotated vectors lie close to the
   corners of a cube; the signs of the rotated components are a vector's binary code. Where
   a code needs more bits than a vector has components, further rotations are learned from
   other starts.
2. Retrieval. The code is cut into pieces, each the key of one table. Vectors that share a
   piece and differ in few bits of the whole code are candidates. Pieces grow with the
   logarithm of the number of vectors, so that buckets stay small, and the number of tables
   follows from them so that a pair just at the threshold is found with ``RECALL``; closer
   pairs are found more surely.
3. Reranking. Only vectors with a candidate travel to their buckets, where cosines of the
   original vectors decide in double precision.

Pairs are counted inside the tasks and never become rows: a bucket returns, per vector, its
number of links and one edge to its component. A pair counts in the first table that finds
it. A bucket too large for one task is cut into parts that meet two by two, and exact copies
are one vector with a weight, so a group of copies costs one row however large it is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeyard.llm.sorted_batches import whole_groups
from placeyard.operators.graph import components
from placeyard.session import checkpoint_root, scratch_path

# Components of the vectors that rotations are learned from, 8 MB as doubles.
SAMPLE_VALUES = 1_000_000
ROUNDS = 30
# Share of the pairs exactly at the threshold that the tables find.
RECALL = 0.95
# Vectors in a bucket if codes are balanced.
BUCKET_ROWS = 16
# Rows of a bucket's part; a task compares two parts at once.
PART_ROWS = 1024


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    Two rows link when the cosine of their embeddings is at least ``cosine``; ``n_links``
    counts the other rows linked directly, ``component_id`` is the least vec_id reachable by
    links, the row's own included, and ``kept`` marks the rows that bear it. A vector that is
    null, empty, zero or holds a null or non-finite component links with nothing, nor does a
    row without vec_id, whose component is null and which is kept. Shorter vectors count as
    filled up with zeros. Repeated rows are rows like any other: they link with each other
    and each is returned. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{'float' if single else 'double'}>"))
    extent = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    coder = _Coder(extent["rows"], max(extent["width"] or 1, 1), np.float32 if single else np.float64, cosine)
    coder.learn(_sample(vectors, coder.width))

    coded = vectors.mapInArrow(_encode(coder), "vec_id long, node long, code binary, vector binary")
    nodes = coded.where("node is not null").groupBy("node", "code").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
    folder = scratch_path(spark, "embedding-codes")
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    near = _by_tile(_tiles(nodes, coder, folder)).mapInArrow(_candidates(coder), f"{_TILE_SCHEMA}, node long")
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    originals = coded.join(near.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("vector").alias("vector"))
    ranked = near.join(originals, "node").join(nodes.select("node", "code", "copies"), "node")
    links = _by_tile(ranked).mapInArrow(_links(coder, cosine), "node long, linked long, hub long").checkpoint()

    counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    grouped = nodes.join(counts, "node", "left").join(components(links, "node", "hub"), "node", "left")
    grouped = grouped.select(
        "node", "least", F.coalesce("label", "node").alias("label"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    firsts = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    found = grouped.join(firsts, "label").select("node", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return coded.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _sample(vectors: DataFrame, width: int) -> np.ndarray:
    """Unit vectors in an order that does not depend on how the rows are stored."""
    dealt = vectors.orderBy(F.xxhash64("vec_id", "embedding"), "vec_id").limit(max(SAMPLE_VALUES // width, 1))
    embeddings = dealt.select("embedding").toArrow()["embedding"].combine_chunks()
    rows, usable = filled_up(embeddings, width)
    return unit(rows[usable])


def filled_up(embeddings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(vectors with zeros up to the width, which of them have a direction)."""
    sizes = pc.fill_null(pc.list_value_length(embeddings), 0).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(embeddings), width))
    rows[np.arange(width) < sizes[:, None]] = embeddings.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    top = np.abs(rows).max(axis=1)
    return rows, np.isfinite(top) & (top > 0)


def unit(rows: np.ndarray) -> np.ndarray:
    """Vectors of length one, scaled first so that no square over- or underflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learned_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A rotation that brings unit vectors close to the corners of a cube.

    Rounds alternate between the nearest corners and the rotation that fits them best.
    Vectors are not centred: the mean of a corpus with one huge group of near copies lies
    inside that group, and around it their codes would be noise.
    """
    width = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


class _Coder:
    """Rotations, and how their bits are cut into tables."""

    def __init__(self, rows: int, width: int, stored: type, cosine: float):
        differs = math.acos(cosine) / math.pi  # chance that a bit tells apart two vectors at the threshold
        self.width, self.stored = width, stored
        self.piece = min(max(math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)), 8), 31)
        self.tables = math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - differs) ** self.piece))
        self.bits = self.piece * self.tables
        # Four standard deviations above the bits that differ at the threshold.
        self.far = math.ceil(self.bits * differs + 4 * math.sqrt(self.bits * differs * (1 - differs)))

    def learn(self, sample: np.ndarray) -> None:
        rotations = [learned_rotation(sample, seed) for seed in range(math.ceil(self.bits / self.width))]
        self.planes = np.hstack(rotations)[:, : self.bits]

    def signs(self, codes: pa.Array) -> np.ndarray:
        packed = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
        return np.unpackbits(packed, axis=1, count=self.bits)

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """The piece of each code in every table, as a number."""
        return signs.reshape(len(signs), self.tables, self.piece) @ (1 << np.arange(self.piece, dtype=np.int64))


def _encode(coder: _Coder):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, usable = filled_up(batch["embedding"], coder.width)
            at = np.flatnonzero(usable & batch["vec_id"].is_valid().to_numpy(zero_copy_only=False))
            codes = np.packbits(unit(rows[at]) @ coder.planes >= 0, axis=1)
            columns = {name: [None] * len(batch) for name in ("node", "code", "vector")}
            for row, vector, code in zip(at.tolist(), (rows[at] + 0.0).astype(coder.stored), codes):  # -0.0 becomes 0.0
                columns["vector"][row] = vector.tobytes()
                columns["code"][row] = code.tobytes()
                columns["node"][row] = int.from_bytes(hashlib.blake2b(columns["vector"][row], digest_size=8).digest(), "big", signed=True)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(columns["node"], pa.int64()), pa.array(columns["code"], pa.binary()), pa.array(columns["vector"], pa.binary())],
                ["vec_id", "node", "code", "vector"],
            )

    return encode


# A bucket is a table number and a piece of code; two of its parts meet in a tile.
_TILE = ["bucket", "low", "high"]
_TILE_SCHEMA = "bucket long, low int, high int, part int"


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_TILE).sortWithinPartitions(*_TILE)


def _tiles(nodes: DataFrame, coder: _Coder, folder: str) -> DataFrame:
    """(tile, part, node, code): each code in its bucket of every table, once per tile of the bucket."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = coder.keys(coder.signs(batch["code"])) if len(batch) else np.empty((0, coder.tables), np.int64)
            for table in range(coder.tables):
                bucket = pa.array(keys[:, table] + (table << 32))
                yield pa.RecordBatch.from_arrays([bucket, batch["node"], batch["code"]], ["bucket", "node", "code"])

    dealt = nodes.select("node", "code").mapInArrow(deal, "bucket long, node long, code binary")
    # Written, so that Spark knows the size when it chooses how to join.
    parts = F.ceil(F.col("rows") / PART_ROWS).cast("int")
    dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 2 * PART_ROWS).select(
        "bucket", parts.alias("parts")
    ).write.parquet(f"{folder}/large")
    large = nodes.sparkSession.read.parquet(f"{folder}/large")
    part = F.coalesce(F.pmod(F.xxhash64("node"), F.col("parts")), F.lit(0)).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    placed = dealt.join(large, "bucket", "left").select("bucket", "node", "code", part.alias("part"), meets.alias("other"))
    return placed.select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "code")


def _near(coder: _Coder, table: int, keys: np.ndarray, signs: np.ndarray, parts: np.ndarray | None) -> np.ndarray:
    """Which rows of a tile are candidates of each other, and of no earlier table."""
    corners = signs * np.float32(2) - np.float32(1)
    near = corners @ corners.T >= coder.bits - 2 * coder.far
    for earlier in range(table):
        near &= keys[:, earlier, None] != keys[:, earlier]
    if parts is not None:
        near &= parts[:, None] != parts
    np.fill_diagonal(near, False)
    return near


def _each_tile(coder: _Coder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, np.ndarray]]]]:
    """(rows, [(rows of a tile, their candidates)]) for the tiles of a sorted partition."""
    for rows, bounds in whole_groups(batches, _TILE):
        signs = coder.signs(rows["code"])
        keys, parts = coder.keys(signs), rows["part"].to_numpy()
        tables, cross = rows["bucket"].to_numpy() >> 32, rows["low"].to_numpy() != rows["high"].to_numpy()
        yield rows, (
            (slice(a, b), _near(coder, tables[a], keys[a:b], signs[a:b], parts[a:b] if cross[a] else None))
            for a, b in zip(bounds[:-1], bounds[1:]) if b > a + 1
        )


def _candidates(coder: _Coder):
    """Rows of each tile that have a candidate there."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tiles in _each_tile(coder, batches):
            found = np.zeros(len(rows), bool)
            for at, near in tiles:
                found[at] = near.any(axis=1)
            yield rows.select([*_TILE, "part", "node"]).filter(pa.array(found))

    return candidates


def _links(coder: _Coder, cosine: float):
    """Per tile and row: the weight of the rows it links with, and one row of its component."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tiles in _each_tile(coder, batches):
            vectors = unit(np.frombuffer(b"".join(rows["vector"].to_pylist()), coder.stored).reshape(len(rows), -1).astype(float))
            nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
            linked, hubs = np.zeros(len(rows), np.int64), nodes.copy()
            for at, near in tiles:
                near &= vectors[at] @ vectors[at].T >= cosine
                linked[at] = near @ copies[at]
                hubs[at] = nodes[at][connected(near)]
            some = linked > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (nodes, linked, hubs)], ["node", "linked", "hub"])

    return links


def connected(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the least row that it reaches."""
    first = np.arange(len(near))
    waiting = near.any(axis=1)
    for row in np.flatnonzero(waiting):
        if not waiting[row]:
            continue
        reached = np.zeros(len(near), bool)
        edge = np.array([row])
        while len(edge):
            reached[edge] = True
            edge = np.flatnonzero(near[edge].any(axis=0) & ~reached)
        first[reached], waiting[reached] = row, False
    return first
