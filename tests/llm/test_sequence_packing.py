"""Packed sequences against the tokenizers library and plain first fit."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from fleetlens.llm.pieces import read_tokenizer
from fleetlens.llm.sequence_packing import pack_documents, pack_sizes, packed_parts

SCHEMA = "doc_id long, text string, ids binary, key long, piece string"


def first_fit(sizes, length):
    """Sequences that plain first fit takes, the largest item first."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        at = next((k for k, room in enumerate(rooms) if room >= size), None)
        if at is None:
            rooms.append(length - size)
        else:
            rooms[at] -= size
    return len(rooms)


def test_documents_come_back_whole(spark):
    rng = random.Random(2)
    texts = ["", None, "a <|endoftext|> b", "x  y", "one two"] + [
        " ".join(rng.choice("the of stone, lamp 17 né".split()) for _ in range(n)) for n in (1021, 1022, 1023, 1024, 3000, 40_000)]
    texts += [" ".join(rng.choice("river bird walks.\n under".split()) for _ in range(rng.randrange(1, 900))) for _ in range(300)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "made up"), (None, "made up"), (7, texts[7])]
    library = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    ids = {t: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts + ["made up"]}
    sequences = pack_documents(spark.createDataFrame([(i, t, b"", 1, "x") for i, t in docs], SCHEMA), read_tokenizer("byte_bpe_50k.json"))
    rows = packed_parts(sequences).collect()

    want = Counter()
    for i, text in docs:
        own, first = ids[text], (len(ids[text]) - 1) % 1024 + 1
        for piece, (a, b) in enumerate(zip([0, *range(first, len(own), 1024)], range(first, len(own) + 1, 1024), strict=True)):
            want[i, piece, a, b - a, zlib.crc32(own[a:b])] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want

    members = defaultdict(list)
    for r in rows:
        members[r["sequence_id"]].append((r["offset"], r["length"]))
    for found in members.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(members) <= 1.02 * first_fit([r["length"] for r in rows], 1024)


def test_empty_table_gives_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), read_tokenizer("byte_bpe_50k.json")).count() == 0


def test_items_are_packed_once_and_densely():
    rng = np.random.default_rng(4)
    for sizes in (rng.integers(1, 101, 3000), np.full(10, 100), np.full(9, 51), np.array([], int), np.full(50, 1)):
        packed = pack_sizes(sizes, 100)
        assert sorted(i for members in packed for i in members) == list(range(len(sizes)))
        assert all(sizes[members].sum() <= 100 for members in packed)
        assert len(packed) <= 1.02 * first_fit(sizes.tolist(), 100)
