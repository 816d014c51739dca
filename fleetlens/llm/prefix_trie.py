"""The tree of shared beginnings of conversations, with what each beginning is worth when its work is done only once.

Conversations become rows of turn ids, dealt out in ranges of their order, so that conversations that begin alike lie side
by side. A task sorts its range as matrices padded to equal length. Where a row first differs from the one before it, a
new node begins at that depth and at all below. Sums over the rows between two beginnings give every figure of a node,
those over its subtree included. Only nodes at the edges of a range reach into others; their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.session import checkpoint_dir, scratch_path

FAMILY = 100  # consecutive conv_ids that share the beginning of their first one
MOST_SHARED = 5
BLOCK_TURNS = 32  # columns of a padded matrix
PADDING = -1  # below every turn id

_NODES = ("depth long, owner long, parent_owner long, range long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string")
_NAMES = [column.split()[0] for column in _NODES.split(", ")]


def turn_lists(conversations: DataFrame) -> DataFrame:
    """Each conversation as the ids and sizes of its turns in order: (conv_id, turns).

    Turns are ordered by number, those without one first, and equal numbers by role and text; null roles and texts are
    empty. The id is a 63-bit hash of role and text, the size counts the text's code points.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "conv_id", F.row_number().over(order).alias("at"),
        F.expr("shiftrightunsigned(xxhash64(role, text), 1)").alias("id"), F.expr("bigint(length(text))").alias("size"))
    return numbered.groupBy("conv_id").agg(F.expr(
        "transform(array_sort(collect_list(struct(at, id, size))), t -> struct(t.id, t.size))").alias("turns"))


def share_beginnings(lists: DataFrame) -> DataFrame:
    """Rebuild conversations so that those of a family begin alike: (conv_id, turns).

    Conversation c takes its first h turns from conversation c - c % 100, as many as that has, and continues with its own
    after its first h; h is crc32(c) % 6.
    """
    shared = F.expr(f"int(crc32(binary(string(conv_id))) % {MOST_SHARED + 1})")
    heads = lists.where(f"conv_id % {FAMILY} = 0").select(
        F.col("conv_id").alias("head_id"), F.slice("turns", 1, MOST_SHARED).alias("head"))
    return (lists.withColumn("h", shared).join(heads, F.expr(f"conv_id - conv_id % {FAMILY} = head_id"), "left")
            .selectExpr("conv_id", "concat(slice(coalesce(head, slice(turns, 1, 0)), 1, h), "
                        "slice(turns, h + 1, size(turns))) AS turns"))


def _shared(a: list[int], b: list[int]) -> int:
    """How many turns two conversations begin with alike."""
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def range_edges(ranges: DataFrame) -> dict[int, tuple[list[int], int]]:
    """What each range shares with its neighbours: the owners of the nodes it continues, by depth, and the depth to which
    the next range continues its last ones (-1 for none).

    A node is owned by the range that it begins in. The driver sees two conversations per range.
    """
    path = F.expr("transform(turns, t -> t.id)")
    ends = ranges.groupBy(F.spark_partition_id().alias("range")).agg(F.min(path).alias("first"), F.max(path).alias("last"))
    found, owners, last, before = {}, [], None, None
    for row in sorted(ends.collect(), key=lambda r: r["range"]):
        continued = [] if last is None else owners[: _shared(last, row["first"]) + 1]
        if before is not None:
            found[before] = (found[before][0], len(continued) - 1)
        found[row["range"]] = (continued, -1)
        through = continued[: _shared(row["first"], row["last"]) + 1]
        owners = through + [row["range"]] * (len(row["last"]) + 1 - len(through))
        last, before = row["last"], row["range"]
    return found


def _padded(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """Columns first to first + BLOCK_TURNS of rows that reach there, with PADDING after their ends."""
    columns = first + np.arange(min(BLOCK_TURNS, int(lengths.max()) - first))
    inside = columns < lengths[:, None]
    return np.where(inside, flat[np.where(inside, starts[:, None] + columns, 0)], PADDING)


def sort_rows(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by turn ids and conv_id, and how many turns each begins with like the one before it.

    Long rows are sorted from their last block of columns to the first; blocks that few rows reach cost little.
    """
    order = np.argsort(conv_ids, kind="stable")
    blocks = range(0, int(lengths.max(initial=0)), BLOCK_TURNS)
    for first in reversed(blocks):
        reach = lengths[order] > first
        rows = order[reach]
        matrix = _padded(flat, starts[rows], lengths[rows], first)
        order = np.append(order[~reach], rows[np.lexsort(matrix.T[::-1])])
    alike, group = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for first in blocks:
        at = np.flatnonzero(lengths[order] > first)
        matrix = _padded(flat, starts[order[at]], lengths[order[at]], first)
        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= group[at][1:] != group[at][:-1]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        alike[at] += (~changed & (matrix != PADDING)).sum(axis=1)
        group[at] = np.cumsum(changed[:, -1])
    return order, alike


def _nodes_of_range(batches: Iterator[pa.RecordBatch], edges: dict[int, tuple[list[int], int]]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range by depth; those that it shares with others carry their owner and the ids that end there."""
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
    if table is None:
        return
    number = TaskContext.get().partitionId()
    continued, reaches_next = edges[number]
    lists = table["turns"].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    flat, sizes = (lists.flatten().field(k).to_numpy() for k in (0, 1))
    conv_ids = table["conv_id"].to_numpy()
    order, alike = sort_rows(flat, starts, lengths, conv_ids)
    conv_ids, lengths, starts = conv_ids[order], lengths[order], starts[order]
    alike[0] = len(continued) - 1
    leaf = np.append(alike[1:], reaches_next) < lengths
    done = np.append(0, np.cumsum(sizes))
    shared_size = done[starts + np.maximum(alike, 0)]
    rows, parent, parent_owner = np.arange(len(order)), np.zeros(len(order), np.int64), np.full(len(order), -1)
    for depth in range(int(lengths.max()) + 1):
        rows = rows[lengths[rows] >= depth]
        begins = alike[rows] < depth
        begins[0] = True
        at = np.flatnonzero(begins)
        counts = np.diff(np.append(at, len(rows)))
        least = np.minimum.reduceat(conv_ids[rows], at)
        owner = np.full(len(at), -1)
        if rows[-1] == len(order) - 1 and reaches_next >= depth:
            owner[-1] = number
        if rows[0] == 0 and len(continued) > depth:
            owner[0] = continued[depth]
        saved = np.where(alike[rows] >= depth, shared_size[rows] - done[starts[rows] + max(0, depth - 1)], 0)
        ending = np.add.reduceat(lengths[rows] == depth, at, dtype=np.int64)
        # The rows that end at a node come first in it, by conv_id.
        ends = [",".join(map(str, conv_ids[rows[a : a + n]].tolist())) for a, n in zip(at.tolist(), ending.tolist(), strict=True)]
        inner = owner < 0
        heads = rows[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(at), depth)), pa.array(owner, mask=inner), pa.array(parent_owner[heads], mask=parent_owner[heads] < 0),
             pa.array(np.full(len(at), number)), pa.array(least), pa.array(parent[heads], mask=np.full(len(at), depth == 0)),
             pa.array(counts), pa.array(np.add.reduceat((lengths[rows] > depth) & (alike[rows] <= depth), at, dtype=np.int64)),
             pa.array(np.add.reduceat(leaf[rows], at, dtype=np.int64)), pa.array(np.add.reduceat(saved, at)),
             pa.array(ends, pa.string(), mask=inner),
             pa.array([hashlib.sha256(e.encode()).hexdigest() for e in ends], pa.string(), mask=~inner)], _NAMES)
        parent[rows], parent_owner[rows] = np.repeat(least, counts), np.repeat(owner, counts)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of nodes that span ranges, which come node by node in the order of ranges.

    The ids that end at a node are hashed as they pass, so that a conversation that very many repeat takes no memory.
    """
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        node["ends_sha256"], node["ends"] = digest.hexdigest(), None
        return pa.RecordBatch.from_pylist([node], schema)

    schema = pa.schema([(n, pa.string() if n.startswith("ends") else pa.int64()) for n in _NAMES])
    for batch in batches:
        for part in batch.to_pylist():
            if node is None or (part["owner"], part["depth"]) != (node["owner"], node["depth"]):
                if node is not None:
                    yield finished()
                node, digest, empty = part, hashlib.sha256(part["ends"].encode()), not part["ends"]
                continue
            if part["ends"]:
                digest.update(("" if empty else ",").encode() + part["ends"].encode())
                empty = False
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[column] += part[column]
    if node is not None:
        yield finished()


def prefix_tree(lists: DataFrame) -> DataFrame:
    """The tree of shared beginnings: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256).

    lists has conv_id, once each, and turns, an array of (id, size). Each distinct beginning of depth turns is a node, the
    empty one at depth 0 included; conversations that begin with it are its members. conv_id is its smallest member,
    parent_conv_id that of the node one turn above. n_leaves counts the nodes of its subtree without children, itself
    included. saved_tokens adds up, over the subtree, the size of each node's last turn for every member but one.
    ends_sha256 is the SHA-256 of the conv_ids that end at the node, in ascending order with commas between. No
    conversations give no nodes. A conversation has to fit into a task's memory; one that many repeat is split over tasks.
    """
    spark = lists.sparkSession
    checkpoint_dir(spark)
    ranges = lists.repartitionByRange(F.expr("transform(turns, t -> t.id)"), "conv_id").checkpoint()
    path = scratch_path(spark, "prefix-tree")
    ranges.select("conv_id", "turns").mapInArrow(partial(_nodes_of_range, edges=range_edges(ranges)), _NODES).write.parquet(path)
    nodes = spark.read.schema(_NODES).parquet(path)
    split = nodes.where("owner is not null").repartition("owner", "depth").sortWithinPartitions("owner", "depth", "range")
    joined = split.mapInArrow(_join_parts, _NODES).checkpoint()
    parents = joined.select(F.col("owner").alias("o"), (F.col("depth") + 1).alias("d"), F.col("conv_id").alias("least"))
    both = nodes.where("owner is null").union(joined)
    return both.join(parents, F.expr("parent_owner = o and depth = d"), "left").select(
        "conv_id", "depth", F.coalesce("least", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256")


def conversation_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tree of shared beginnings of the conversations table, rebuilt so that families of conversations begin alike."""
    return prefix_tree(share_beginnings(turn_lists(spark.read.parquet(f"{sf_dir}/conversations.parquet"))))
