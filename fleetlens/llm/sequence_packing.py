"""Packing tokenized documents into training sequences of a fixed length with little padding.

Documents are dealt out over tasks, and each task packs blocks of them by sums of squares: a piece goes where the squared
numbers of open sequences per residual gap add up to the least afterwards, which keeps gaps of every size at hand. Short
pieces wait until the end of the block. Then the sequences that are still open are taken apart and packed once more with
them by best fit, the longest piece first, so that a block leaves about one sequence unfilled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.pieces import PieceTable, read_tokenizer
from fleetlens.llm.shingles import LARGE_CHUNK_BYTES, text_chunks
from fleetlens.llm.token_counts import _pieces, _uncut

SEQUENCE_TOKENS = 1024
END_ID = 2
TASK_DOCS = 1 << 14  # documents that a task packs, on average
SHORT = 5  # pieces under one part in so many of a sequence wait to fill gaps
BLOCK_PIECES = 1 << 15  # pieces that a task holds at once
OUT_SEQUENCES = 1 << 10  # sequences handed over at once

_PART = pa.struct({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "offset": pa.int64()})
_PIECES = "doc_id long, piece int, start long, ids binary"
_SEQUENCES = ("sequence_id long, ids binary, "
              "parts array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>")


class TextEncoder(PieceTable):
    """Encodes whole texts with a byte-level BPE tokenizer; each distinct piece of text is tokenized once."""

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer, with_ids=True)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode_texts(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Yield the ids of each text, closed by end_id."""
        uncut = _uncut(texts, self.special)
        for first, data, bounds in text_chunks(texts, LARGE_CHUNK_BYTES):
            starts, ends = _pieces(data, bounds)
            whole = np.flatnonzero(uncut[first : first + len(bounds) - 1])
            if len(whole):
                cut = ~uncut[first + np.searchsorted(bounds, starts, "right") - 1]
                starts, ends = np.append(starts[cut], bounds[whole]), np.append(ends[cut], bounds[whole + 1])
            order = np.argsort(starts)
            starts, ends = starts[order], ends[order]
            slots = self.look_up(data, starts, ends) if len(starts) else starts
            counts = self.counts[slots]
            done = np.append(0, np.cumsum(counts))
            ids = self.ids[np.repeat(self.starts[slots] - done[:-1], counts) + np.arange(done[-1])]
            edges = done[np.searchsorted(starts, bounds)].tolist()
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                yield np.append(ids[a:b], self.kind.type(end_id))


@lru_cache(1)
def _encoder(tokenizer: str) -> TextEncoder:
    """One encoder per worker process, which keeps what it knows from task to task."""
    return TextEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of docs in pieces of at most length tokens: (doc_id, piece, start, ids).

    Only documents longer than a sequence are cut; their first piece takes what doesn't fill a whole one. ids holds
    little-endian unsigned integers, of 16 bits where the vocabulary allows, else of 32.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            doc_ids, out = batch["doc_id"].to_pylist(), ([], [], [], [])
            for doc_id, ids in zip(doc_ids, encoder.encode_texts(batch["text"], end_id), strict=True):
                cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    for column, value in zip(out, (doc_id, piece, a, ids[a:b].tobytes()), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "piece", "start", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, _PIECES)


class OpenSequences:
    """Sequences that still have room, by the size of their gap."""

    def __init__(self, length: int):
        self.length, self.count = length, np.zeros(length + 1, np.int64)
        self.by_gap: dict[int, list[list[int]]] = {}

    def put(self, item: int, size: int, gap: int) -> list[int] | None:
        """Add an item to a sequence with this gap, a new one where gap is the whole length; return it once it is full."""
        if gap == self.length:
            members = []
        else:
            members = self.by_gap[gap].pop()
            self.count[gap] -= 1
        members.append(item)
        if gap == size:
            return members
        self.by_gap.setdefault(gap - size, []).append(members)
        self.count[gap - size] += 1
        return None

    def least_squares(self, size: int) -> int:
        """The gap to put an item in so that the squared counts grow least; of equal ones, the smallest."""
        old, new = self.count[size : self.length], self.count[: self.length - size]
        # One sequence less with the old gap, and one more with what is left of it; full sequences don't count.
        change = np.where(old > 0, 2 * (new - old) + 2, np.iinfo(np.int64).max)
        if len(change) and old[0]:
            change[0] = 1 - 2 * old[0]
        best = int(change.argmin()) if len(change) else 0
        opened = 2 * self.count[self.length - size] + 1
        return size + best if len(change) and change[best] <= opened else self.length

    def best_fit(self, size: int) -> int:
        """The smallest gap that holds an item."""
        fits = np.flatnonzero(self.count[size : self.length])
        return size + int(fits[0]) if len(fits) else self.length

    def members(self) -> list[list[int]]:
        return [members for found in self.by_gap.values() for members in found]


def pack_sizes(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Pack items of the given sizes, each from 1 to length, and return each sequence's items in their order."""
    packed, open_ones = [], OpenSequences(length)
    short = SHORT * sizes < length
    for item in np.flatnonzero(~short).tolist():
        size = int(sizes[item])
        packed.append(open_ones.put(item, size, open_ones.least_squares(size) if size < length else length))
    left = np.append(np.flatnonzero(short), [item for members in open_ones.members() for item in members]).astype(np.int64)
    again = OpenSequences(length)
    for item in left[np.argsort(-sizes[left], kind="stable")].tolist():
        size = int(sizes[item])
        packed.append(again.put(item, size, again.best_fit(size)))
    return [members for members in packed if members] + again.members()


def pack_pieces(pieces: DataFrame, tasks: int, width: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack token pieces into sequences: (sequence_id, ids, parts), one row per sequence.

    ids holds the sequence's ids end to end as little-endian unsigned 32-bit integers, parts says which pieces they are
    and where each begins. width is the bytes per id of the pieces. Pieces are dealt over tasks by their content; a task
    holds one block at a time, however many pieces it gets. The same pieces give the same sequences.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40

        def sequences(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            block = pa.Table.from_batches(held)
            doc_ids, piece, start, ids = (block[c].to_pylist() for c in ("doc_id", "piece", "start", "ids"))
            sizes = np.array([len(i) // width for i in ids], np.int64)
            packed = pack_sizes(sizes, length)
            for first in range(0, len(packed), OUT_SEQUENCES):
                joined, parts = [], []
                for members in packed[first : first + OUT_SEQUENCES]:
                    joined.append(np.frombuffer(b"".join(ids[i] for i in members), f"<u{width}").astype("<u4").tobytes())
                    begins = np.cumsum(sizes[members]) - sizes[members]
                    parts.append([{"doc_id": doc_ids[i], "piece": piece[i], "start": start[i], "length": int(sizes[i]),
                                   "offset": at} for i, at in zip(members, begins.tolist(), strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(number, number + len(parts)), pa.int64()), pa.array(joined, pa.binary()),
                     pa.array(parts, pa.list_(_PART))], ["sequence_id", "ids", "parts"])
                number += len(parts)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= BLOCK_PIECES:
                yield from sequences(held)
                held, rows = [], 0
        if rows:
            yield from sequences(held)

    dealt = pieces.withColumn("key", F.crc32("ids")).repartition(tasks, "doc_id", "piece", "key")
    return dealt.sortWithinPartitions("key", "doc_id", "piece").drop("key").mapInArrow(pack, _SEQUENCES)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack docs into sequences of at most length tokens: (sequence_id, ids, parts); see pack_pieces.

    tokenizer is the JSON of a byte-level BPE tokenizer. Every document is closed by end_id; null and empty texts are that
    id alone. Repeated rows and null doc_ids are documents like any other. Of docs, doc_id and text are read. An empty
    table gives no sequences.
    """
    width = TextEncoder(tokenizer).kind.itemsize
    tasks = 1 + docs.count() // TASK_DOCS
    return pack_pieces(token_pieces(docs, tokenizer, length, end_id), tasks, width, length)


def packed_parts(sequences: DataFrame) -> DataFrame:
    """The pieces of packed sequences: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    return sequences.selectExpr("""inline(transform(parts, p -> named_struct(
        'doc_id', p.doc_id, 'piece', p.piece, 'start', p.start, 'length', p.length,
        'ids_crc32', crc32(substring(ids, int(4 * p.offset + 1), int(4 * p.length))),
        'sequence_id', sequence_id, 'offset', p.offset)))""")


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table packed into sequences of 1,024 tokens of the 50k byte-level vocabulary, by piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed_parts(pack_documents(docs, read_tokenizer("byte_bpe_50k.json")))
