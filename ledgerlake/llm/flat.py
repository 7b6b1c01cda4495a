"""Flat numpy views of Arrow text columns.

A block of texts is one byte array with document offsets. Words, hashes of words and
hashes of word runs are computed for the whole block at once, without a Python loop
over rows. All hashes are 64-bit polynomials modulo 2**64 over random byte weights,
finished with a bit mixer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
#: Long arrays go through several steps in pieces of this many items, which stay in a core's cache.
PIECE = 1 << 14
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_WEIGHTS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64. The table is kept for the next block and grows in steps of 2 MB."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full((n >> 18) + 1 << 18, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n + 1]


def release() -> None:
    """Give back the memory that earlier blocks needed."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc keeps freed memory, and only it has this
        trim(0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`run`, giving its memory back at the end of a partition: a worker that waits shares the executor with other stages."""
    def all_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release()  # a function of the module, since this one is sent to the workers with its own copy of the tables
    return all_batches


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    out = np.empty_like(h)
    for at in range(0, len(h), PIECE):
        part = out[at:at + PIECE]
        np.bitwise_xor(h[at:at + PIECE], h[at:at + PIECE] >> np.uint64(33), out=part)
        part *= np.uint64(0xFF51AFD7ED558CCD)
        part ^= part >> np.uint64(33)
        part *= np.uint64(0xC4CEB9FE1A85EC53)
        part ^= part >> np.uint64(33)
    return out


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """P with P[j] - P[i] = the polynomial of values[i:j], times base**i."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values))[:-1], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """The polynomial hash of each span, independent of where it stands. Slices stand for consecutive starts and ends."""
    return (prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix) - 1)[starts]


def byte_weights(data: np.ndarray) -> np.ndarray:
    return _WEIGHTS[data]


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about `limit` text bytes; a longer text is a run of its own.

    Yields the rows, their text bytes and the offset of each text (one more than rows). NULL texts are empty.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        rows = batch.slice(at, to - at)
        yield rows, *flat_bytes(rows.column(column))
        at = to


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and the offset of each text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each document (one more than documents)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = kept[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(span_hashes(prefix_hashes(byte_weights(data)), starts, ends) + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every n consecutive items, wherever documents end; empty if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k:len(hashes) - n + 1 + k]
    return mix(out)


def run_starts(counts_before: np.ndarray, n: int) -> np.ndarray:
    """True for each item at which a run of n items of the same document starts."""
    total = int(counts_before[-1])
    inside = np.ones(total, dtype=bool)
    for k in range(1, n):
        at = counts_before[1:] - k
        inside[at[at >= counts_before[:-1]]] = False
    return inside


def ranges(counts: np.ndarray) -> np.ndarray:
    """0 .. c-1 for each count c, one after another."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def grams(prefix: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive values behind a prefix hash."""
    count = len(prefix) - n
    return mix((prefix[n:] - prefix[:count]) * powers(_INVERSE, len(prefix) - 1)[:count])
