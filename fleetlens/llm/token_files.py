"""Tokenized documents as flat binary files that training jobs map into memory.

A shard is three files: `<shard>.ids` holds the token ids of its documents end to end as little-endian unsigned
integers (16 bits where the vocabulary allows, else 32), `<shard>.offsets` the 64-bit position of each document's first
id in that file and the end of the last one, and `<shard>.docs` the 64-bit doc_ids (the smallest value for null).
Shards follow each other in ascending doc_id order; the running sum of their lengths gives each one's base, from which
offsets continue across the whole collection.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.memory import frugal
from fleetlens.llm.pieces import PieceTable, cut_marks, read_tokenizer
from fleetlens.llm.shingles import LARGE_CHUNK_BYTES, text_chunks, word_spans
from fleetlens.session import checkpoint_dir

END_ID = 2
NO_ID = np.iinfo(np.int64).min


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


class WordEncoder(PieceTable):
    """Encodes texts word by word, for tokenizers that drop white space and never join ids across it."""

    def __init__(self, tokenizer: str, end_id: int = END_ID):
        super().__init__(tokenizer, with_ids=True)
        self.end_id = end_id

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield runs of texts as their ids end to end, each text closed by end_id, and the number of ids per text."""
        for _, data, bounds in text_chunks(texts, LARGE_CHUNK_BYTES):
            starts, ends = cut_marks(data, *word_spans(data, bounds))
            slots = self.look_up(data, starts, ends) if len(starts) else starts
            counts = self.counts[slots]
            done = np.append(0, np.cumsum(counts))
            sizes = np.diff(done[np.searchsorted(starts, bounds)]) + 1
            ids = self.ids[np.repeat(self.starts[slots] - done[:-1], counts) + np.arange(done[-1])]
            yield np.insert(ids, np.cumsum(sizes - 1), self.end_id), sizes


@lru_cache(1)
def _encoder(tokenizer: str, end_id: int) -> WordEncoder:
    """One encoder per worker process, which keeps what it knows from task to task."""
    return WordEncoder(tokenizer, end_id)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write docs as token files under folder and return the shards: (shard, n_docs, n_ids, width, base).

    folder must be one that every executor reaches. Documents are dealt out by ranges of doc_id, null ids first, and
    each range is written by one task; a task that runs again writes the same bytes under the same name. end_id closes
    every document; null and empty texts have that id alone. Rows that share a doc_id are ordered by their text. Only
    doc_id and text of docs are read. The shard table has one row per file, never one per document.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (system, root) = _encoder(tokenizer, end_id), _open(folder)
        task = TaskContext.get()
        shard, attempt = f"{task.partitionId():08d}", f".{task.taskAttemptId()}.part"
        lengths, ids, out = [np.zeros(1, np.int64)], [], None
        for batch in batches:
            out = out or system.open_output_stream(f"{root}/{shard}.ids{attempt}")
            for packed, sizes in encoder.encode_texts(batch["text"]):
                out.write(packed.tobytes())
                lengths.append(sizes)
            ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
        if out:
            out.close()
            offsets = np.cumsum(np.concatenate(lengths))
            for name, values in (("offsets", offsets), ("docs", np.concatenate(ids))):
                with system.open_output_stream(f"{root}/{shard}.{name}{attempt}") as file:
                    file.write(values.astype("<i8").tobytes())
            for name in ("ids", "offsets", "docs"):
                system.move(f"{root}/{shard}.{name}{attempt}", f"{root}/{shard}.{name}")
            yield pa.RecordBatch.from_pydict({"shard": [shard], "n_docs": [len(offsets) - 1], "n_ids": [int(offsets[-1])],
                                              "width": [encoder.kind.itemsize]})

    system, root = _open(folder)
    system.create_dir(root)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    shards = ordered.mapInArrow(frugal(write), "shard string, n_docs long, n_ids long, width long").checkpoint()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Read token files back: (doc_id, start, n_tokens, ids_crc32), one row per document.

    start counts the ids of all documents before it; ids_crc32 is the checksum of its ids as little-endian unsigned
    32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)

        def load(name: str, kind: str) -> np.ndarray:
            with system.open_input_file(f"{root}/{name}") as file:
                return np.frombuffer(file.read_buffer(), kind)

        for batch in batches:
            for row in batch.to_pylist():
                ids = load(f"{row['shard']}.ids", f"<u{row['width']}")
                offsets, docs = load(f"{row['shard']}.offsets", "<i8"), load(f"{row['shard']}.docs", "<i8")
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=docs == NO_ID), pa.array(offsets[:-1] + row["base"]), pa.array(np.diff(offsets)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.repartition(max(1, shards.sparkSession.sparkContext.defaultParallelism * 4), "shard")
    return spread.mapInArrow(frugal(read), "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Write docs as token files, by default to a new folder in the session's shared one, and read them back."""
    folder = folder or f"{checkpoint_dir(docs.sparkSession)}/tokens-{uuid.uuid4()}"
    return read_token_files(write_token_files(docs, tokenizer, folder), folder)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table as token files of the 49k word vocabulary, as read back."""
    return tokenized_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer("word_bpe_49k.json"))
