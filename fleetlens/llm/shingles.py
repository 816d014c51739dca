"""Words and word shingles of whole texts as 64-bit hashes, worked out on Arrow buffers inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 18  # texts are hashed together up to this size, to stay in the cache; a longer text is hashed alone
LARGE_CHUNK_BYTES = 1 << 21  # the same where distinct words are looked up, which pays off over more text
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (the murmur3 finaliser)."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_LOWERED = _EXACT.copy()
_LOWERED[65:91] = _EXACT[97:123]
_UP = _powers(_BASE, LARGE_CHUNK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), LARGE_CHUNK_BYTES + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lowered: bool = True) -> np.ndarray:
    """One 64-bit hash per byte span; equal bytes give equal hashes, with A-Z as a-z where lowered is set."""
    n = len(data)
    up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.multiply((_LOWERED if lowered else _EXACT)[data], up[:n], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row bounds in them) for runs of rows that cover the whole array; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else []
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than ASCII white space that end with their text."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    begins[bounds], closes[bounds] = inside[1:][bounds], inside[:-1][bounds]
    return np.flatnonzero(begins), np.flatnonzero(closes)


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of size consecutive words."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(total) else 0):
        total *= np.uint64(_BASE)
        total += words[k : k + len(total)]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Yield the sorted distinct shingle hashes of each text.

    A text with fewer words than size has its whole word sequence as its one shingle; one without words has none.
    """
    for _, data, bounds in text_chunks(texts):
        starts, ends = word_spans(data, bounds)
        words = span_hashes(data, starts, ends)
        edges = np.searchsorted(starts, bounds)
        runs = rolling(words, size)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if b - a >= size:
                own = np.sort(runs[a : b - size + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            else:
                yield rolling(words[a:b], b - a) if b > a else words[:0]


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    both = np.array([shingles.sum(), np.bitwise_xor.reduce(shingles * np.uint64(_BASE)), len(shingles)], np.uint64)
    return int(rolling(both, 3).view(np.int64)[0])
