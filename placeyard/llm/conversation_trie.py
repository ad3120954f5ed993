"""The prefix trie of conversations: which openings they share, and what storing them once saves.

Turns become ids in positional columns, and one ROLLUP over these columns aggregates the
prefixes of every length at once; the grouping id tells how long a prefix is. Longer
conversations go on in further blocks of columns, keyed by the node at which the block before
ended. All blocks are rolled up together, so the number of jobs doesn't grow with the length.

Values that a node sums over its whole subtree need no walk through the trie either. A
conversation is the first, by conv_id, of its nodes from some depth on; what lies above, it
shares with an earlier one. So every conversation but the first of a node saves, below that
node, the text that it shares, and each node without children counts for its first
conversation alone. A second ROLLUP adds these up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeyard.session import checkpoint_root

# Turns of one block of columns.
WIDTH = 8
_COLUMNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
# Conversations that end at one node are hashed in runs of so many ids.
_RUN = 1000
_NOTHING = hashlib.sha256().hexdigest()

# Every prefix of the blocks, with its first conversation. An inner block starts at a node of the block before.
PREFIXES_SQL = f"""
SELECT * FROM (
  SELECT block, path_1, path_2, {', '.join(_COLUMNS)}, {WIDTH} - bit_count(grouping_id()) AS level,
         min(conv_id) AS conv_id, count(*) AS n_convs, {{values}}
  FROM {{blocks}} GROUP BY block, path_1, path_2, ROLLUP ({', '.join(_COLUMNS)}))
WHERE CASE WHEN level = 0 THEN block = 0 ELSE array({', '.join(_COLUMNS)})[greatest(level, 1) - 1] IS NOT NULL END
"""


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are taken by turn number,
    null first, equal numbers in an order that depends on role and text alone; null role or
    text count as empty, and turns without conv_id are left out. ``conversations`` (conv_id) may name
    conversations without turns. Without any conversation there are no rows. Columns:
    ``conv_id``, the least conversation that starts so, and ``depth``, the number of turns, together name a
    node; ``parent_conv_id`` with ``depth - 1`` names its parent. ``n_convs`` conversations start so,
    ``n_children`` prefixes are one turn longer, ``n_leaves`` longest ones lie in the subtree,
    ``saved_tokens`` characters are saved there by storing each node's last text once, and
    ``ends_sha256`` hashes the ids of the conversations that end here.
    """
    checkpoint_root(turns.sparkSession)
    blocks = _blocks(turns, conversations).checkpoint()
    firsts = _prefixes(blocks, "max(length) AS longest").groupBy("conv_id").agg(
        F.min_by("before", "depth").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf")
    )
    # A conversation that is nowhere the first shares all of its text.
    valued = blocks.join(firsts, "conv_id", "left").withColumns({"shared": F.coalesce("shared", "total"), "leaf": F.coalesce("leaf", F.lit(0))})
    sums = "sum(shared) AS all_shared, min_by(shared, conv_id) AS first_shared, sum(leaf) AS n_leaves"
    nodes = _prefixes(valued, sums).drop("block", *_COLUMNS).checkpoint()

    own, above = ["path_1", "path_2", "depth"], ["parent_1", "parent_2", "above"]
    parents = nodes.select(*[F.col(c).alias(a) for c, a in zip(own, above)], F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    children = children.select(*[F.col(a).alias(c) for c, a in zip(own, above)], "n_children")
    whole = nodes.join(children, own, "left").join(_ends(blocks), own, "left").join(parents, above, "left")
    saved = F.col("all_shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("before")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
    )


def _marks(turn: Column, position: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its position; a path is the exclusive or of its turns' hashes."""
    return F.xxhash64(position, turn), F.xxhash64(turn, position)


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, length, total, block, path up to the block, turns) with ``WIDTH`` turns a row, ids in place of texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))).alias("id"),
        F.length(text).cast("long").alias("size"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "id")
    placed = named.select("*", F.row_number().over(order).cast("long").alias("position"))
    for i, mark in enumerate(_marks(F.col("id"), F.col("position")), 1):
        placed = placed.withColumn(f"mark_{i}", mark)
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        "conv_id", "id", "position", F.coalesce(F.sum("size").over(so_far), F.lit(0)).alias("before"),
        *[F.coalesce(F.bit_xor(f"mark_{i}").over(so_far), F.lit(0)).alias(f"path_{i}") for i in (1, 2)],
        F.count(F.lit(1)).over(whole).alias("length"), F.sum("size").over(whole).alias("total"),
    )
    # The text before a turn depends on the path alone, so it can travel with the turn's id.
    listed = F.array_sort(F.collect_list(F.struct("position", F.struct("id", "before").alias("turn"))))
    blocks = placed.groupBy("conv_id", "length", "total", F.expr(f"(position - 1) div {WIDTH}").alias("block")).agg(
        *[F.min_by(f"path_{i}", "position").alias(f"path_{i}") for i in (1, 2)], listed.alias("turns")
    )
    blocks = blocks.select("*", *[F.get("turns", F.lit(i))["turn"].alias(c) for i, c in enumerate(_COLUMNS)]).drop("turns")
    if conversations is None:
        return blocks
    silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(
        named.select("conv_id").distinct(), "conv_id", "left_anti"
    )
    return blocks.unionByName(silent.withColumns({c: F.lit(0).cast("long") for c in ("length", "total", "block", "path_1", "path_2")}), True)


def _path(blocks: DataFrame) -> tuple[Column, Column]:
    """The path through all turns of a block's row that aren't null."""
    path = [F.col("path_1"), F.col("path_2")]
    for i, column in enumerate(_COLUMNS, 1):
        marks = _marks(F.col(column)["id"], F.col("block") * WIDTH + i)
        path = [p.bitwiseXOR(F.when(F.col(column).isNotNull(), m).otherwise(0)) for p, m in zip(path, marks)]
    return path[0], path[1]


def _prefixes(blocks: DataFrame, values: str) -> DataFrame:
    """Every node with its depth, path, parent's path and depth, the text before its last turn, and ``values``."""
    found = blocks.sparkSession.sql(PREFIXES_SQL.replace("{values}", values), blocks=blocks)
    last = F.get(F.array(*_COLUMNS), F.col("level") - 1)
    paths, marks = _path(found), _marks(last["id"], F.col("depth"))
    return found.withColumns(
        {"depth": F.col("block") * WIDTH + F.col("level"), "before": F.coalesce(last["before"], F.lit(0))}
    ).withColumns(
        {f"parent_{i}": p.bitwiseXOR(m) for i, (p, m) in enumerate(zip(paths, marks), 1)}
        | {f"path_{i}": p for i, p in enumerate(paths, 1)} | {"above": F.col("depth") - 1}
    )


def _ends(blocks: DataFrame) -> DataFrame:
    """(path, depth, ends_sha256) of the nodes at which conversations end."""
    last = blocks.where(f"block = greatest(length - 1, 0) div {WIDTH}")
    ends = last.select("conv_id", F.col("length").alias("depth"), *[p.alias(f"path_{i}") for i, p in enumerate(_path(last), 1)])
    run = (F.col("conv_id") - F.pmod("conv_id", F.lit(_RUN))).alias("run")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    key = ["path_1", "path_2", "depth"]
    runs = ends.groupBy(*key, run).agg(ids.alias("ids")).repartition(*key).sortWithinPartitions(*key, "run")
    return runs.select(*key, "ids").mapInArrow(_hashed_runs, "path_1 long, path_2 long, depth long, ends_sha256 string")


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over its runs of ids, which come in order."""
    current, hashed = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == current:
                hashed.update(b",")
            else:
                if current:
                    done.append((*current, hashed.hexdigest()))
                current, hashed = key, hashlib.sha256()
            hashed.update(ids.encode())
        yield _hashes(done)
    yield _hashes([(*current, hashed.hexdigest())] if current else [])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path_1", "path_2", "depth", "ends_sha256"])
