"""Token counts of whole texts under a byte-level BPE tokenizer, without building token ids per document.

Texts are cut where the tokenizer itself never joins anything: before each word, with the one space in front of it, and
before punctuation. Each distinct piece of the collection is tokenized once. The number of its tokens is then joined to
how often every document holds the piece, and a document's count is the sum.

Documents are taken in blocks. A block lists each of its distinct pieces once, so that a word which every document holds
meets the join once per block instead of once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.memory import frugal
from fleetlens.llm.pieces import PieceTable, cut_marks, read_tokenizer
from fleetlens.llm.shingles import LARGE_CHUNK_BYTES, span_hashes, text_chunks, word_spans
from fleetlens.session import scratch_path

OVER_LIMIT = 512
BLOCK_BYTES = 1 << 23  # text of a block; a longer text is a block of its own
# A block is a row of several megabytes. By default Parquet looks at its buffers only after 100 rows, which is up to a
# gigabyte in each task; this way it writes them out every few blocks, and readers hold as few at once.
BLOCK_FORMAT = {"compression": "zstd", "parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1}
# White space beyond ASCII: it can join the white space around it, so texts with it are tokenized whole.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into pieces that the tokenizer treats independently; together they cover every byte.

    A word takes one space in front of it along. Of the white space that is left before a word, the last character
    stands alone if it isn't that space; white space at the end of a text is one piece.
    """
    starts, ends = word_spans(data, bounds)
    texts = np.searchsorted(bounds, starts, "right") - 1
    before = np.maximum(np.append(0, ends[:-1]), bounds[texts]) if len(starts) else starts
    spaced = (starts > before) & (data[np.maximum(starts, 1) - 1] == 32)
    alone = (starts > before) & ~spaced
    heads = starts - spaced
    last = bounds[:-1].copy()
    closing = np.append(texts[1:] != texts[:-1], True) if len(starts) else np.zeros(0, bool)
    last[texts[closing]] = ends[closing]
    heads, ends = cut_marks(data, heads, ends)
    a = np.concatenate([heads, before, starts[alone] - 1, last])
    b = np.concatenate([ends, starts - spaced - alone, starts[alone], bounds[1:]])
    real = b > a
    return a[real], b[real]


def _uncut(texts: pa.Array, special: list[str]) -> np.ndarray:
    """Whether each text has to stay one piece: with wide white space or with a special token's string."""
    rows = pc.match_substring_regex(texts, WIDE_SPACE)
    for token in special:
        rows = pc.or_(rows, pc.match_substring(texts, token))
    return rows.fill_null(False).to_numpy(zero_copy_only=False)


def _hashed_pieces(data: np.ndarray, bounds: np.ndarray, uncut: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
    """Hash, text, start and end of each piece of some texts, of which the first has the number first."""
    at, bounds = bounds[0], bounds - bounds[0]
    data = data[at : at + bounds[-1]]
    starts, ends = _pieces(data, bounds)
    owner = np.searchsorted(bounds, starts, "right") - 1
    cut, whole = ~uncut[owner], np.flatnonzero(uncut)
    starts, ends = np.append(starts[cut], bounds[whole]), np.append(ends[cut], bounds[whole + 1])
    return span_hashes(data, starts, ends, lowered=False), np.append(owner[cut], whole) + first, starts + at, ends + at


def _piece_uses(data: np.ndarray, bounds: np.ndarray, uncut: np.ndarray, buckets: int) -> tuple[list[dict], np.ndarray]:
    """The distinct pieces of a block by bucket, and columns (text, piece, how often the text holds it).

    Pieces are numbered in the order of their hashes, of which each bucket has an equal range.
    """
    parts, first = [], 0
    while first < len(bounds) - 1:  # a few texts at a time, since hashing takes many times their size
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + LARGE_CHUNK_BYTES, "right")) - 1)
        parts.append(_hashed_pieces(data, bounds[first : last + 1], uncut[first:last], first))
        first = last
    hashes, owner, starts, ends = (np.concatenate(column) for column in zip(*parts, strict=True))
    keys, sample, piece = np.unique(hashes, return_index=True, return_inverse=True)
    pairs, times = np.unique(owner * max(1, len(keys)) + piece, return_counts=True)
    lengths = (ends - starts)[sample]
    done = np.append(0, np.cumsum(lengths))
    text = data[np.repeat(starts[sample] - done[:-1], lengths) + np.arange(done[-1])]
    edges = np.searchsorted(keys, np.array([(k << 64) // buckets for k in range(buckets)], np.uint64))
    found = [{"text": text[done[a] : done[b]].tobytes().decode(), "lengths": lengths[a:b].astype(np.uint32).tobytes()}
             for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(keys)], strict=True)]
    return found, np.array([*np.divmod(pairs, max(1, len(keys))), times], np.uint32)


def piece_blocks(texts: DataFrame, special: list[str], buckets: int) -> DataFrame:
    """Blocks of texts (doc_id, text): doc_ids and sizes in bytes, distinct pieces by bucket, and the uses of pieces."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uncut = _uncut(batch["text"], special)
            for first, data, bounds in text_chunks(batch["text"], BLOCK_BYTES):
                count = len(bounds) - 1
                pieces, uses = _piece_uses(data, bounds, uncut[first : first + count], buckets)
                # Bytes of the same weight lie side by side, which compresses to half the size.
                packed = uses.view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["doc_id"][first : first + count].to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(bounds)], pa.list_(pa.int64())),
                     pa.array([pieces], pa.list_(pa.struct({"text": pa.string(), "lengths": pa.binary()}))),
                     pa.array([packed], pa.binary())], ["doc_ids", "sizes", "pieces", "uses"])

    return texts.mapInArrow(frugal(summarize), "doc_ids array<long>, sizes array<long>, "
                            "pieces array<struct<text: string, lengths: binary>>, uses binary").withColumn(
        "block", F.monotonically_increasing_id())


def piece_tokens(pieces: DataFrame, tokenizer: str) -> DataFrame:
    """The numbers of tokens of each bucket's pieces: (block, bucket, tokens).

    All blocks' pieces of a bucket meet in one task, which tokenizes each distinct one once.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(tokenizer, with_ids=False)
        for batch in batches:
            for first, data, bounds in text_chunks(batch["text"], LARGE_CHUNK_BYTES):
                rows = batch.slice(first, len(bounds) - 1)
                lengths = [np.frombuffer(row, np.uint32) for row in rows["lengths"].to_pylist()]
                ends = np.cumsum(np.concatenate(lengths), dtype=np.int64)
                slots = table.look_up(data, np.append(0, ends[:-1]), ends)
                counts = table.counts[slots].astype(np.uint32)
                parts = np.split(counts, np.cumsum([len(n) for n in lengths])[:-1])
                yield pa.RecordBatch.from_arrays(
                    [rows["block"], rows["bucket"], pa.array([n.tobytes() for n in parts], pa.binary())],
                    ["block", "bucket", "tokens"])

    return pieces.repartition("bucket").mapInArrow(frugal(tokenize), "block long, bucket int, tokens binary")


def _add_up(blocks: pa.Table, tokens: pa.Table) -> pa.Table:
    """Sum the tokens of one block's pieces over the uses of each text."""
    known = np.frombuffer(b"".join(tokens.sort_by("bucket")["tokens"].to_pylist()), np.uint32).astype(np.int64)
    packed = np.frombuffer(blocks["uses"][0].as_py(), np.uint8)
    text, piece, times = np.ascontiguousarray(packed.reshape(4, -1).T).view(np.uint32).reshape(3, -1)
    doc_ids, sizes = (blocks[c].combine_chunks().flatten() for c in ("doc_ids", "sizes"))
    total = np.bincount(text, known[piece] * times, len(doc_ids)).astype(np.int64)
    return pa.table({"doc_id": doc_ids, "n_bytes": sizes, "n_tokens": total})


def token_counts(docs: DataFrame, tokenizer: str, limit: int = OVER_LIMIT) -> DataFrame:
    """Count the tokens of each text: (doc_id, n_bytes, n_tokens, over_limit), one row per row of docs.

    tokenizer is the JSON of a byte-level BPE tokenizer, which goes to every task. Counts are those of the tokenizers
    library for the whole text, without added special tokens; a special token's string inside a text counts as that
    token. Null and empty texts have no bytes and no tokens. Only doc_id and text of docs are read. Blocks are written
    to the session's shared folder, so that the texts are read once. Pieces are dealt over four buckets for each of the
    session's shuffle partitions.
    """
    spark = docs.sparkSession
    special = [t.content for t in Tokenizer.from_str(tokenizer).get_added_tokens_decoder().values()]
    path = scratch_path(spark, "piece-blocks")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = piece_blocks(texts, special, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks.write.options(**BLOCK_FORMAT).parquet(path)
    pieces = spark.read.parquet(path).select("block", F.posexplode("pieces").alias("bucket", "piece")).select(
        "block", "bucket", "piece.text", "piece.lengths").where("length(lengths) > 0")
    counted = (spark.read.parquet(path).drop("pieces").groupBy("block")
               .cogroup(piece_tokens(pieces, tokenizer).groupBy("block"))
               .applyInArrow(_add_up, "doc_id long, n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark, sf_dir: str) -> DataFrame:
    """Token counts of the documents table under the 50k byte-level vocabulary."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"))
