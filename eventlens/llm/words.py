"""Vectorised hashes of words and word sequences, for use inside Spark tasks.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are hashed as UTF-8 bytes in pieces of 64 KB that end between
words, so memory stays bounded however long one text is. All arithmetic is
modulo 2**64 and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 16  # bytes hashed at once
TEXTS = 4 << 20  # bytes of text handed to one call by text_blocks

_RANDOM = np.random.Generator(np.random.PCG64(20260302))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class _Powers:
    """Powers of an odd number and of its inverse, extended when a longer run is asked for."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def get(self, n: int, inverse: bool = False) -> np.ndarray:
        if len(self.tables[inverse]) < n:
            steps = np.full(max(n, 1 << 12) * 5 // 4, self.bases[inverse], np.uint64)
            steps[0] = 1
            self.tables[inverse] = np.multiply.accumulate(steps)
        return self.tables[inverse][:n]


_letters = _Powers(_LETTER_BASE)
_words = _Powers(_WORD_BASE)


def _piece_hashes(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of one piece."""
    edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    # Every byte counts by its place in its word: a sum up to the piece's start, taken back to the word's start.
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[data] * _letters.get(len(data)), dtype=np.uint64)))
    back = _letters.get(len(data), inverse=True)
    return starts, mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Sequence[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of `texts`, and where each text's words begin in them (one more entry than texts).

    With fold_case, A-Z count as a-z; other letters keep their case.
    """
    data = b"\n".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first_byte = np.concatenate(([0], np.cumsum(lengths + 1)))
    table = _FOLDED if fold_case else _BYTE
    raw = np.frombuffer(data, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(raw):
        end = min(len(raw), at + PIECE)
        while end < len(raw) and not _SPACE[raw[end]]:  # to the end of the word
            more = np.flatnonzero(_SPACE[raw[end:end + PIECE]])
            end = end + int(more[0]) if len(more) else min(len(raw), end + PIECE)
        s, h = _piece_hashes(raw[at:end], table)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), first_byte)


class Sequences:
    """Hashes of any runs of consecutive words, from one pass over the words' hashes."""

    def __init__(self, words: np.ndarray):
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _words.get(len(words)), dtype=np.uint64)))
        self.back = _words.get(len(words) + 1, inverse=True)

    def hash(self, start: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Hash of the n words from each start; equal for equal word sequences wherever they stand."""
        return mix((self.total[start + n] - self.total[start]) * self.back[start] + np.asarray(n, np.uint64))

    def every(self, n: int) -> np.ndarray:
        """Hashes of the n words from every possible start."""
        return self.hash(np.arange(max(0, len(self.total) - n)), n)


def text_blocks(batches: Iterator[pa.RecordBatch], *columns: str, limit: int = TEXTS) -> Iterator[tuple]:
    """Rows in blocks of at most `limit` bytes of text (or one row), with each text column as UTF-8 (null: empty)."""
    for batch in batches:
        size = sum(pc.binary_length(batch.column(c)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        total, begin = np.cumsum(size), 0
        while begin < len(batch):
            before = total[begin] - size[begin]
            end = max(begin + 1, int(np.searchsorted(total, before + limit, side="right")))
            part = batch.slice(begin, end - begin)
            yield part, *([t or b"" for t in part.column(c).cast(pa.binary()).to_pylist()] for c in columns)
            begin = end
