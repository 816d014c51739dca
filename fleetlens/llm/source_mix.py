"""Mixing sources to target weights by drawing fixed-length blocks of their text.

The words of a source's documents are laid end to end and cut into blocks. The mix has one slot per block it takes;
slots are spread over output shards by multinomial draws, and a keyed permutation of each source's block numbers says
which block a slot holds. A permutation uses every block once before any comes again. A source's last slot takes only the
words that its target still lacks. What the mix takes of each document follows from the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.memory import frugal
from fleetlens.llm.shingles import mix, word_spans
from fleetlens.session import checkpoint_dir

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
SHARE = 1.5  # size of the mix as a share of all words
MAX_REPEATS = 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 16
BUCKETS = 1024  # parts of a source whose documents are laid out independently

_SPACE = r"[\\x20\\x09-\\x0D]+"


def lay_out(docs: DataFrame) -> DataFrame:
    """Add size (words) and start, the words of the same source before the document: one row per row of docs.

    Documents are placed by bucket and doc_id. Sums run over the buckets of a source first and inside each bucket
    then, so that the documents of a large source never meet in one task.
    """
    trimmed = r"btrim(text, ' \t\n\u000B\u000C\r')"
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.expr(f"if(coalesce({trimmed}, '') = '', 0L, bigint(size(split({trimmed}, '{_SPACE}'))))").alias("size"),
        F.xxhash64("text").alias("text_key"))
    sized = sized.withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id), {BUCKETS})")).checkpoint()
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bucket").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    return (sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(buckets, F.expr("source <=> s and bucket = b"))
            .select("doc_id", "source", "size", "text_key", (F.col("base") + F.col("inside")).alias("start")))


def plan_sources(placed: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """One row per source: (source, source_size, target).

    Targets share the mix by weight and stop at repeats times the source's size. Sources are taken by how soon they
    reach that limit; those before the first one that stays below it are full, and the rest share what is left.
    """
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = ", ".join(f"{w}d" for w in weights)
    weighed = sizes.withColumn("weight", F.element_at(F.expr(f"array({cycle})"), (
        (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))).withColumn(
        "most", F.expr(f"double({repeats} * source_size)"))
    soon = Window.orderBy(F.expr("most / weight"), F.col("source").asc_nulls_last())
    rest = soon.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (weighed
              .withColumn("level", (share * F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("most").over(soon.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                          / F.sum("weight").over(rest))
              .withColumn("level", F.max(F.expr("if(level * weight < most, level, null)")).over(everything)))
    return filled.select("source", "source_size", F.expr("coalesce(least(most, level * weight), most)").alias("target"))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Keyed permutations of 0..count-1, value by value: a Feistel network, repeated until it lands in range."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(count, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for step in range(4):
            left, right = right, left ^ (mix(right + mix(key[todo] + np.uint64(step))) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= count[todo]]
    return out.astype(np.int64)


def _draw_shards(batches: Iterator[pa.RecordBatch], seed: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Spread the slots of each source over the output shards by a multinomial draw."""
    for batch in batches:
        kept = ("source", "key", "blocks", "slots", "last")
        for row in batch.to_pylist():
            draw = np.random.default_rng([seed, row["key"] % (1 << 64)])
            counts = draw.multinomial(row["slots"], np.full(shards, 1 / shards))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[c]] * len(used), pa.string() if c == "source" else pa.int64()) for c in kept]
                + [pa.array(used), pa.array((np.cumsum(counts) - counts)[used]), pa.array(counts[used])],
                [*kept, "shard", "first", "count"])


def _pick_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot, count = batch["slot"].to_numpy(), batch["blocks"].to_numpy()
        block = permuted(slot % count, count.astype(np.uint64), batch["key"].to_numpy().astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch["source"], batch["shard"], batch["slot"], pa.array(slot // count), pa.array(block), batch["most"]],
            ["source", "shard", "slot", "round", "block", "most"])


def draw_blocks(sources: DataFrame, seed: int, block_words: int) -> DataFrame:
    """The blocks that the mix takes: (source, shard, slot, round, block, most), one row per slot.

    most is the number of words that the slot takes of its block at most: all, but for the last slot of a source.
    """
    planned = sources.where("source_size > 0").withColumn("words", F.expr("bigint(round(target))")).select(
        "source", F.xxhash64(F.lit(seed), "source").alias("key"),
        F.expr(f"(source_size + {block_words} - 1) div {block_words}").alias("blocks"),
        F.expr("words div source_size").alias("rounds"), F.expr("words % source_size").alias("rest")).select(
        "source", "key", "blocks",
        F.expr(f"rounds * blocks + (rest + {block_words} - 1) div {block_words}").alias("slots"),
        F.expr(f"if(rest % {block_words} = 0, {block_words}L, rest % {block_words})").alias("last"))
    total = planned.agg(F.sum("slots")).first()[0] or 0
    drawn = planned.mapInArrow(partial(_draw_shards, seed=seed, shards=1 + total // SHARD_BLOCKS),
                               "source string, key long, blocks long, slots long, last long, shard long, first long, count long")
    slots = drawn.repartition("source", "shard").withColumn("slot", F.explode(F.expr("sequence(first, first + count - 1)")))
    return slots.select("source", "key", "blocks", "shard", "slot", F.expr(
        f"if(slot = slots - 1, last, {block_words}L)").alias("most")).mapInArrow(
        _pick_blocks, "source string, shard long, slot long, round long, block long, most long")


def packed_blocks(placed: DataFrame, picks: DataFrame, block_words: int) -> DataFrame:
    """What each block of the mix holds: (shard, slot, round, placed columns, a, b), one row per document in a block.

    a is the first word taken of the document, b the one after the last. A slot belongs to one source.
    """
    cut = placed.where("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    picks = picks.withColumnsRenamed({"source": "s", "block": "k"})
    # There are as many slots as blocks, though they come from few rows, so they must never be broadcast.
    return cut.join(picks.hint("merge"), F.expr("source <=> s and block = k")).select(
        "shard", "slot", "round", "doc_id", "source", "size", "text_key", "start",
        F.expr(f"greatest(block * {block_words} - start, 0)").alias("a"),
        F.expr(f"least(block * {block_words} + most - start, size)").alias("b")).where("b > a")


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS,
             block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix of docs: where documents lie in their source, the sources' targets, and the packed blocks by shard and slot."""
    checkpoint_dir(docs.sparkSession)
    placed = lay_out(docs).checkpoint()
    sources = plan_sources(placed, weights, share, repeats).checkpoint()
    return placed, sources, packed_blocks(placed, draw_blocks(sources, seed, block_words), block_words)


def mix_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS,
              block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: (doc_id, size, source_size, target, taken), one row per row of docs.

    Sizes are in words, runs of anything but ASCII white space; null and empty texts have none and give none. weights
    go to the sources in code-point order, repeating, with documents without a source last; together the sources give
    share times all words. No source and no document gives more than repeats times its size. The same documents and
    seed give the same mix. Of docs, doc_id, source and text are read.
    """
    placed, sources, blocks = plan_mix(docs, weights, share, repeats, block_words, seed)
    taken = blocks.groupBy(F.col("source").alias("s"), F.col("start").alias("at")).agg(F.sum(F.expr("b - a")).alias("taken"))
    sources = sources.withColumnRenamed("source", "name")
    # A document with words is the only one of its source that starts where it does.
    return (placed.join(taken, F.expr("source <=> s and start = at and size > 0"), "left")
            .join(F.broadcast(sources) if sources.count() <= 10_000 else sources, F.expr("source <=> name"))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the taken words of each text, with the white space between them."""
    for batch in batches:
        out = []
        for text, size, parts in zip(*(batch[c].to_pylist() for c in ("text", "size", "parts")), strict=True):
            if sum(p["b"] - p["a"] for p in parts) == size:
                out.append(text)
                continue
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends = word_spans(data, np.array([0, len(data)]))
            runs = []
            for p in parts:
                if runs and runs[-1][1] == p["a"]:
                    runs[-1][1] = p["b"]
                else:
                    runs.append([p["a"], p["b"]])
            out.append("\n".join(data[starts[a] : ends[b - 1]].tobytes().decode() for a, b in runs))
        kept = [batch[c] for c in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([kept[0], pa.array(out, pa.string()), *kept[1:]], ["doc_id", "text", "lang", "source"])


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS,
                  block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself, as documents (doc_id, text, lang, source, n_chars).

    A document comes once for each time that the mix goes through its source and takes any of it, with the words taken
    then; it keeps its whole text where all of it is taken. Documents of which nothing is taken, and those without
    words, are left out.
    """
    _, _, blocks = plan_mix(docs, weights, share, repeats, block_words, seed)
    taken = blocks.groupBy("doc_id", "source", "text_key", "size", "start", "round").agg(
        F.sort_array(F.collect_list(F.struct("a", "b"))).alias("parts"))
    # Equal rows have places of their own and share one text.
    texts = docs.select(F.col("doc_id").cast("long").alias("i"), F.col("source").cast("string").alias("s"),
                        F.xxhash64("text").alias("k"), "text", F.col("lang").cast("string").alias("lang"))
    texts = texts.groupBy("i", "s", "k").agg(F.first("text").alias("text"), F.first("lang").alias("lang"))
    cut = texts.join(taken, F.expr("i <=> doc_id and s <=> source and k = text_key")).select(
        "doc_id", "text", "lang", "source", "size", "parts")
    return cut.mapInArrow(frugal(_cut_texts), "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.length("text").cast("long"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of the documents table takes of each document."""
    return mix_sizes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
