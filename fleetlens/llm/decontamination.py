"""Benchmark items in documents, found up to an edit distance.

An item may differ from its copy by a budget of edits. If it is cut into one more piece than that, at least one piece
has no edit and stands in the document as it is. Documents are searched for all pieces at once, and each hit is verified
around the place where the item would lie. Short items are found only without edits, and a column says whether they stand
alone, as whole lines or sentences: inside a sentence they may be a common phrase.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.memory import frugal

EDIT_PERCENT = 5  # edits allowed per hundred characters of an item
MIN_CHARS = 40  # shorter items may be common phrases unless they stand alone
BLOCK_CHARS = 20_000_000  # characters of items that are searched for at once

_QUOTES = "\"'()[]“”‘’«»"
_MARKER = re.compile(r"(?:[-*•#>]+|\w{1,3}[.)]) ")  # of a list


def plain(text: str | None) -> str:
    """Lower-cased text with single spaces between words."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between item and any part of text, and where that part ends.

    Myers' algorithm: the differences between neighbouring cells of a column are the bits of two integers, so a
    character of text costs a few operations however long the item is.
    """
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        vertical = same | down
        up, down = less | ~(vertical | more) & full, more & vertical
        if score < best[0]:
            best = score, end
    return best


def line_starts(text: str) -> set[int]:
    """Where the lines of a text start in its plain form, and where they go on after the marker of a list."""
    starts, at = set(), 0
    for line in map(plain, text.splitlines()):
        if line:
            marker = _MARKER.match(line)
            starts |= {at, at + (marker.end() if marker else 0)}
            at += len(line) + 1
    return starts | {at}


def stands_alone(text: str, start: int, end: int, lines: set[int]) -> bool:
    """Whether a part of a plain text is made of whole lines or sentences, but for quotes and a full stop."""
    stop = end
    while start and text[start - 1] in _QUOTES:
        start -= 1
    while stop < len(text) and text[stop] in _QUOTES + ".!?":
        stop += 1
    begins = start in lines or text[start - 1] == " " and text[: start - 1][-9:].rstrip(_QUOTES).endswith((".", "!", "?", ":"))
    return begins and (stop + 1 in lines or text[stop : stop + 1] == " " and any(c in ".!?" for c in text[end - 1 : stop]))


class ItemIndex:
    """Pieces of benchmark items, for searching a text for all of them in one pass."""

    def __init__(self, items: list[tuple[int, str]], percent: int, min_chars: int = MIN_CHARS):
        self.min_chars = min_chars
        self.items = [(i, text, len(text) * percent // 100 if len(text) >= min_chars else 0) for i, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                places.setdefault(text[a:b], []).append((k, a))
        self.pieces = ahocorasick.Automaton()
        for piece, at in places.items():
            self.pieces.add_word(piece, (len(piece), at))
        self.pieces.make_automaton()

    def find(self, original: str) -> dict[int, tuple[int, int, bool]]:
        """Items in a text: {item: (edits, where it ends in the plain text, whether it is long or stands alone)}."""
        text, lines = plain(original), None
        found: dict[int, tuple[int, int, bool]] = {}
        seen: set[tuple[int, int]] = set()
        for end, (size, places) in self.pieces.iter(text):
            for k, offset in places:
                item, whole, budget = self.items[k]
                start = end + 1 - size - offset
                # Hits whose items would start within one budget of each other share a verification.
                spot = (k, start // (budget + 1))
                best = found.get(item)
                if best and best[0] == 0 and best[2] or spot in seen:
                    continue
                if size == len(whole) < self.min_chars:
                    lines = lines or line_starts(original)
                    alone = stands_alone(text, start, end + 1, lines)
                    if best is None or alone:
                        found[item] = 0, end + 1, alone
                    continue
                seen.add(spot)
                low = max(0, spot[1] * (budget + 1) - budget)
                edits, stop = best_match(whole, text[low : (spot[1] + 1) * (budget + 1) + len(whole) + budget])
                if edits <= budget and (best is None or not best[2] or edits < best[0]):
                    found[item] = edits, low + stop, True
        return found


_built: dict[str, ItemIndex] = {}  # the index that this worker process built last, by the block of items it is for


def _worker_index(block: str, items: list[tuple[int, str]], percent: int, min_chars: int) -> ItemIndex:
    """The index of a block, built once in each worker process instead of once in each task."""
    if block not in _built:
        _built.clear()
        _built[block] = ItemIndex(items, percent, min_chars)
    return _built[block]


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of bounded size, so that however many there are, tasks and driver hold one block."""
    block, size = [], 0
    for row in items.toLocalIterator():
        text = plain(row["text"])
        if not text:
            continue
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((row["item_id"], text))
        size += len(text)
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, percent: int = EDIT_PERCENT, min_chars: int = MIN_CHARS,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Places of benchmark items in documents: (doc_id, item_id, edits, end_char, is_certain), a row per document and item.

    An item is found if some part of the text is within percent of the item's length in edits of it, both without case
    and extra white space; edits and end_char describe the best such part. Items under min_chars characters are found only
    without edits; is_certain is false for those that never stand alone as a whole line or sentence, and true for all
    others. Items without a text or an id are not looked for. docs needs doc_id and text, items item_id and text. Rows of
    docs that share a doc_id give a row each.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, edits int, end_char int, is_certain boolean"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null").orderBy("item_id", "text")
    found = spark.createDataFrame([], schema)
    for block in _blocks(wanted, block_chars):
        shared, name = spark.sparkContext.broadcast(block), str(uuid.uuid4())

        def search(batches: Iterator[pa.RecordBatch], shared=shared, name=name) -> Iterator[pa.RecordBatch]:
            index = _worker_index(name, shared.value, percent, min_chars)
            for batch in batches:
                rows = [(doc, item, *place) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                        for item, place in index.find(text).items()]
                columns = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()), strict=True)],
                    ["doc_id", "item_id", "edits", "end_char", "is_certain"])

        found = found.union(texts.mapInArrow(frugal(search), schema))
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """The rows of docs in which no benchmark item is found for certain: a short item inside a sentence does no harm.

    Each row is judged by its own text, so rows without a doc_id, and those that share one, don't affect each other.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_items(docs.select(key.alias("doc_id"), "text"), items, percent).where("is_certain")
    bad = found.select(F.col("doc_id").alias("found")).distinct()
    return docs.join(bad, key == F.col("found"), "left_anti")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the benchmark table in the documents table."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
