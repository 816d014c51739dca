"""Distinct pieces of text, each tokenized once and remembered by its hash."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from fleetlens.llm.shingles import span_hashes

KEPT_PIECES = 2_000_000  # distinct pieces that a task remembers at once
ENCODED_AT_ONCE = 5_000  # pieces; the tokenizer's own result takes up to a kilobyte for each

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), list(b",.!?;:*$%&#"))


def _merged(some: np.ndarray, more: np.ndarray) -> np.ndarray:
    both = np.sort(np.append(some, more), kind="stable")
    return both[np.append(True, both[1:] != both[:-1])] if len(both) else both


def cut_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut words between an ASCII letter and a punctuation mark, which BPE pre-tokenizers never join."""
    cuts = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
    return _merged(starts, cuts), _merged(ends, cuts)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file in folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceTable:
    """Token ids of distinct pieces, or only their number where with_ids is not set."""

    def __init__(self, tokenizer: str, with_ids: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer, self.with_ids = Tokenizer.from_str(tokenizer), with_ids
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, self.kind)
        self.starts = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        parts = (texts[at : at + ENCODED_AT_ONCE] for at in range(0, len(texts), ENCODED_AT_ONCE))
        return [e.ids for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of each piece; pieces seen for the first time are tokenized."""
        if len(self.keys) > KEPT_PIECES:
            self.forget()
        distinct, sample, inverse = np.unique(span_hashes(data, starts, ends, lowered=False), return_index=True,
                                              return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)
            found = self.encode([raw[a:b].decode() for a, b in spans])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            slots = np.arange(len(self.counts), len(self.counts) + len(found))
            if self.with_ids:
                self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
                self.ids = np.append(self.ids, np.fromiter((i for ids in found for i in ids), self.kind, counts.sum()))
            self.counts = np.append(self.counts, counts)
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.slots = np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.keys, distinct)
        return self.slots[at][inverse]
