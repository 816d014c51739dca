"""Exact near-duplicate join of documents on the Jaccard similarity of their word shingles.

One minus the Jaccard similarity is a metric, and the join uses it as one. A few documents become pivots; every
document joins the regions of the pivots that it could share a partner with; inside a region the triangle inequality
tells which documents can lie within the allowed distance of each other, and regions that are too large to compare
directly split again around pivots of their own.

Most documents have no partner, and lie at distance 1 from every pivot, where the triangle inequality says nothing.
They are set aside first by a bound that loses no link: a document can only have a partner if the required share of its
shingles occurs in other documents at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.components import connected_components
from fleetlens.llm.memory import frugal
from fleetlens.llm.shingles import SHINGLE_WORDS, mix, set_key, shingle_sets
from fleetlens.session import checkpoint_dir

PERCENT = 80
RANGE_SHINGLES = 3_000_000  # shingles that one task looks for repeats in
BLOCK_MEMBERS = 2_000  # documents of a region that one task compares with as many others
LEAF = 64  # documents of a region that are compared without splitting it


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_key(s) if len(s) else None) for s in shingle_sets(batch["text"], size)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())],
            ["doc_id", "n_shingles", "key"])


def _deal(batches: Iterator[pa.RecordBatch], size: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Deal the shingles of each batch out to hash ranges, packed in one row per range.

    Equal texts of a batch count once. A shingle that several texts of a batch hold is sent once, without an owner:
    they all know already that it is repeated.
    """
    for batch in batches:
        own = {set_key(s): s for s in shingle_sets(batch["text"], size) if len(s)}
        if not own:
            continue
        keys = np.fromiter(own, np.int64, len(own))
        hashes = np.concatenate(list(own.values()))
        owners = np.repeat(np.arange(len(own)), [len(s) for s in own.values()])
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        first = np.append(True, hashes[1:] != hashes[:-1])
        single = first & np.append(first[1:], True)
        part = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        bounds = np.searchsorted(part, np.arange(ranges + 1))
        rows = []
        for r in range(ranges):
            a, b = bounds[r], bounds[r + 1]
            if a == b:
                continue
            alone = single[a:b]
            counts = np.bincount(owners[a:b][alone], minlength=len(own))
            known = np.bincount(owners[a:b][~alone], minlength=len(own))
            here = np.flatnonzero(counts + known)
            by_owner = np.argsort(owners[a:b][alone], kind="stable")
            low = hashes[a:b].astype(np.uint32)
            rows.append((r, keys[here].tobytes(), counts[here].astype(np.uint32).tobytes(),
                         known[here].astype(np.uint32).tobytes(), low[alone][by_owner].tobytes(),
                         low[first[a:b] & ~alone].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 5], strict=True)],
            ["range", "keys", "counts", "known", "single", "shared"])


def _repeats(table: pa.Table, parts: int) -> pa.Table:
    """Count, for each document with shingles in a hash range, those that other documents hold too.

    Documents are dealt out to parts by their keys, and the counts packed in one row per part: as rows of their own there
    would be one for every document and range.
    """
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    keys, counts, known = joined("keys", np.int64), joined("counts", np.uint32), joined("known", np.uint32)
    single, shared = joined("single", np.uint32), joined("shared", np.uint32)
    owner = np.repeat(np.arange(len(keys), dtype=np.int32), counts)
    order = np.argsort(single)
    ranked = single[order]
    again = np.zeros(len(ranked), bool)
    again[1:] = ranked[1:] == ranked[:-1]
    again[:-1] |= again[1:]
    if len(shared):
        shared = np.unique(shared)
        again |= shared[np.minimum(np.searchsorted(shared, ranked), len(shared) - 1)] == ranked
    total = known + np.bincount(owner[order[again]], minlength=len(keys))
    part = mix(keys.view(np.uint64)) % np.uint64(parts)
    own = [np.flatnonzero((part == p) & (total > 0)) for p in range(parts)]
    return pa.table({"part": pa.array(range(parts), pa.int32()), "keys": pa.array([keys[i].tobytes() for i in own], pa.binary()),
                     "repeated": pa.array([total[i].astype(np.uint32).tobytes() for i in own], pa.binary())})


def _add_up(table: pa.Table) -> pa.Table:
    """Sum the packed counts of a part's documents over all ranges."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
    repeated = np.frombuffer(b"".join(table["repeated"].to_pylist()), np.uint32)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
    total = np.add.reduceat(repeated[order].astype(np.int64), first) if len(keys) else repeated.astype(np.int64)
    return pa.table({"key": keys[order][first], "repeated": total})


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key, len(s), s.tobytes()) for key, s in zip(batch["key"].to_pylist(), shingle_sets(batch["text"], size),
                                                             strict=True) if len(s) and set_key(s) == key]
        keys, counts, sets = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(sets, pa.binary())], ["key", "n", "items"])


def _unpack(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """One row per shingle that can be among the first of its document, with the document's size.

    Shingles in the lower half of all hashes come first (early counts them). Where they are more than the document
    needs to show, the others can't matter and stay behind.
    """
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sizes = part["n"].to_numpy()
            sets = [np.frombuffer(b, np.uint64) for b in part["items"].to_pylist()]
            early = np.array([np.searchsorted(s, np.uint64(1 << 63)) for s in sets], np.int64)
            shown = np.where(early > sizes - (sizes * percent + 99) // 100, early, sizes)
            columns = [np.repeat(c, shown) for c in (part["key"].to_numpy(), sizes.astype(np.int32), early.astype(np.int32))]
            items = np.concatenate([s[:n] for s, n in zip(sets, shown, strict=True)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, items)], ["key", "n", "early", "item"])


class Region:
    """Documents of one region as shingle sets, joined around pivots; keeps one link per document that gains one."""

    def __init__(self, keys: list[int], sets: list[np.ndarray], percent: int):
        self.keys, self.sets, self.percent = keys, sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.group = np.arange(len(keys))
        self.links: list[tuple[int, int]] = []

    def overlaps(self, few: np.ndarray, many: np.ndarray) -> np.ndarray:
        """Intersection sizes of every pair between two lists of members, the first of them short."""
        vocabulary = np.unique(np.concatenate([self.sets[i] for i in few]))
        holds = np.zeros((len(vocabulary), len(few)), np.int32)
        for column, i in enumerate(few):
            holds[np.searchsorted(vocabulary, self.sets[i]), column] = 1
        out = np.zeros((len(many), len(few)), np.int64)
        for row, i in enumerate(many):
            at = np.minimum(np.searchsorted(vocabulary, self.sets[i]), len(vocabulary) - 1)
            out[row] = holds[at[vocabulary[at] == self.sets[i]]].sum(axis=0)
        return out

    def link(self, few: np.ndarray, many: np.ndarray) -> np.ndarray:
        """Link the pairs that are similar enough; return all distances."""
        same = self.overlaps(few, many)
        union = self.sizes[many][:, None] + self.sizes[few][None, :] - same
        for row, column in zip(*np.nonzero(100 * same >= self.percent * union), strict=True):
            a, b = self.group[many[row]], self.group[few[column]]
            if a != b:
                self.group[self.group == a] = b
                self.links.append((self.keys[many[row]], self.keys[few[column]]))
        return 1 - same / union

    def join(self, own: np.ndarray, others: np.ndarray) -> None:
        """Find the links between own members and others, splitting around pivots while there are many."""
        if not len(own) or not len(others):
            return
        if len(own) <= LEAF:
            self.link(own, others)
            return
        reach = 1 - self.percent / 100 + 1e-9
        pivots = own[:: -(-len(own) // 8)]
        near, away = self.link(pivots, own), self.link(pivots, others)
        home = near.argmin(axis=1)
        for k in range(len(pivots)):
            cell = np.flatnonzero(home == k)
            if not len(cell):
                continue
            if len(cell) > 0.8 * len(own):  # the pivot tells its members apart too little
                parts = np.array_split(cell[np.argsort(near[cell, k], kind="stable")], 2)
            else:
                parts = [cell]
            for part in parts:
                low, high = near[part, k].min() - reach, near[part, k].max() + reach
                window = (away[:, k] >= low) & (away[:, k] <= high)
                self.join(own[part], others[window])


def _join_cell(table: pa.Table, percent: int) -> pa.Table:
    """Join two blocks of a region; the region's pivot is a member of every block."""
    table = table.sort_by([("role", "ascending"), ("key", "ascending")])
    role = table["role"].to_numpy()
    region = Region(table["key"].to_pylist(), [np.frombuffer(b, np.uint64) for b in table["items"].to_pylist()], percent)
    everyone = np.arange(len(role))
    away = region.link(everyone[:1], everyone)[:, 0]
    reach = 1 - percent / 100 + 1e-9
    outer = away > 1 - percent / 100 + 1e-12  # the others are linked through the pivot already
    left, right = everyone[role <= 1], everyone[role == 2]
    if table["i"][0] == table["j"][0]:
        sides = [(left[outer[left]], everyone)]
    else:
        sides = [(left[outer[left]], right), (right[outer[right]], left[~outer[left]])]
    for own, others in sides:
        if len(own):
            low, high = away[own].min() - reach, away[own].max() + reach
            region.join(own, others[(away[others] >= low) & (away[others] <= high)])
    a, b = zip(*region.links, strict=True) if region.links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _regions(packed: DataFrame, percent: int) -> DataFrame:
    """Members of each pivot's region: (pivot, key).

    Put the shingles of all documents in one order. Two similar documents then share at least one of the first few of
    each, as many as one of them may lack, and one more. The order here is lower hashes first, and within a half the
    rarest first, so that what very many documents share comes late. The smallest document that holds such a shingle is
    the pivot of all that have it among their first, so partners always meet in a region.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _unpack(batches, percent)

    items = packed.select("key", "n", "items").mapInArrow(unpack, "key long, n int, early int, item long")
    held = items.groupBy("item").agg(F.count("*").cast("int").alias("held"), F.min("key").alias("pivot")).where("held > 1")
    own = Window.partitionBy("key")
    return (items.join(held, "item")
            .select("*", F.row_number().over(own.orderBy(F.expr("item < 0"), "held", "item")).alias("rank"),
                    F.count("*").over(own).alias("shared"), F.count(F.expr("if(item >= 0, 1, null)")).over(own).alias("shared_early"))
            # Shingles that no other document shows are the rarest of their half.
            .where(F.expr(f"""rank + if(item < 0, n - shared, early - shared_early)
                              <= n - (n * {percent} + 99) div 100 + 1"""))
            .select("pivot", "key").distinct())


def similar_documents(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents by similarity links: (doc_id, n_shingles, component_id), one row per row of docs.

    Two documents link when their intersection has at least percent of the shingles of their union; component_id is the
    smallest doc_id that links lead to. Words are runs of anything but ASCII white space, with A-Z as a-z; a text with
    fewer words than a shingle has them all as its one shingle. Texts without words, and null texts, have no shingles
    and link with nothing. Rows without a doc_id get a null component_id unless an equal text has an id. Repeated rows
    are returned as often as they come. Only doc_id and text of docs are read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.mapInArrow(frugal(partial(_describe, size=size)), "doc_id long, n_shingles long, key long").checkpoint()
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = 1 + total // RANGE_SHINGLES

    dealt = texts.select("text").mapInArrow(
        frugal(partial(_deal, size=size, ranges=ranges)),
        "range int, keys binary, counts binary, known binary, single binary, shared binary")

    def repeats(table: pa.Table) -> pa.Table:
        return _repeats(table, 1 + ranges // 3)

    repeated = (dealt.groupBy("range").applyInArrow(repeats, "part int, keys binary, repeated binary")
                .groupBy("part").applyInArrow(_add_up, "key long, repeated long"))
    distinct = described.where("key is not null and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    likely = distinct.join(repeated, "key").where(f"100 * repeated >= {percent} * n").select("key", "doc_id").checkpoint()

    packed = (texts.join(likely.hint("shuffle_hash"), "doc_id").select("key", "text")
              .mapInArrow(frugal(partial(_pack, size=size)), "key long, n long, items binary")
              .dropDuplicates(["key"]).checkpoint())
    regions = _regions(packed, percent).persist(StorageLevel.DISK_ONLY)
    blocks = regions.groupBy("pivot").agg(F.expr(f"1 + count(*) div {BLOCK_MEMBERS}").alias("blocks"))
    # Every pair of blocks of a region is a cell; the pivot (role 0) joins all of them.
    dealt_out = (regions.where("key != pivot").join(blocks, "pivot")
                 .withColumn("block", F.expr("pmod(xxhash64(key), blocks)"))
                 .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
                 .select("pivot", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         F.expr("if(block <= other, 1, 2)").alias("role")))
    heads = (blocks.withColumn("i", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .withColumn("j", F.explode(F.expr("sequence(i, blocks - 1)")))
             .select("pivot", F.col("pivot").alias("key"), "i", "j", F.lit(0).alias("role")))
    cells = dealt_out.union(heads).join(packed.select("key", "items"), "key")

    def join_cell(table: pa.Table) -> pa.Table:
        return _join_cell(table, percent)

    links = cells.groupBy("pivot", "i", "j").applyInArrow(join_cell, "a long, b long")
    grouped = connected_components(links)
    regions.unpersist()

    # Classes of equal sets, then the classes that links join, each with its smallest document.
    members = distinct.join(grouped, distinct["key"] == grouped["node"], "left").select(
        "key", "doc_id", F.coalesce("component", "key").alias("component"))
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = members.join(least, "component").select("key", "component_id")
    return described.join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Similarity groups of the documents table."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
