"""Removes byte passages that documents share, by sorting suffixes that are compared through hashes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm import flat
from ledgerlake.llm.repeats import Fragments, Windows, without_repeats

_BASE = 0xD1B54A32D192ED03
_INVERSE = pow(_BASE, -1, 2**64)


class Suffixes:
    """Suffixes of fragments, of which the first `length` bytes count.

    Prefix polynomial hashes give the hash of any run of bytes, so a binary search finds how far two suffixes agree.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int):
        inner = np.repeat(starts, sizes) + flat.ranges(sizes)
        self.offset = np.zeros(len(data) + 1, dtype=np.int64)  # powers start anew in each fragment, so their tables stay small
        self.offset[inner] = flat.ranges(sizes)
        self.data, self.length = data, length
        self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        powers = flat.powers(_BASE, int(sizes.max()))
        np.cumsum(flat.byte_weights(data) * powers[self.offset[:-1]], out=self.prefix[1:])
        self.inverse = flat.powers(_INVERSE, int(sizes.max()))
        # The first eight bytes of every suffix as one number: they decide most comparisons.
        self.heads = np.ndarray(max(0, len(data) - 7), dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of leading bytes on which suffixes agree, up to `length`."""
        result = np.full(len(a), self.length, dtype=np.int64)
        pa_, pb = self.prefix[a], self.prefix[b]
        ia, ib = self.inverse[self.offset[a]], self.inverse[self.offset[b]]
        # Most suffixes that meet are equal; only the others need a search.
        apart = np.flatnonzero((self.prefix[a + self.length] - pa_) * ia != (self.prefix[b + self.length] - pb) * ib)
        a, b, pa_, pb, ia, ib = (x[apart] for x in (a, b, pa_, pb, ia, ib))
        agreed = np.zeros(len(a), dtype=np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            to = agreed + step
            fits = to <= self.length
            to = np.where(fits, to, 0)
            same = fits & ((self.prefix[a + to] - pa_) * ia == (self.prefix[b + to] - pb) * ib)
            agreed[same] += step
            step >>= 1
        result[apart] = agreed
        return result

    def less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a comes before b, or is equal where `or_equal` says so."""
        head, other = self.heads[a], self.heads[b]
        before = head < other
        tied = np.flatnonzero(head == other)
        a, b = a[tied], b[tied]
        agreed = self.common(a, b)
        last = np.minimum(agreed, self.length - 1)
        before[tied] = np.where(agreed == self.length, or_equal[tied], self.data[a + last] < self.data[b + last])
        return before

    def sort(self, at: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes `at` within groups (`first`, `sizes`); all groups merge their runs in step. Stable."""
        at = at.copy()
        width = 1
        while width < sizes.max(initial=0):
            groups = sizes > width
            begin, size = first[groups], sizes[groups]
            index = flat.ranges(size)
            base, size = np.repeat(begin, size), np.repeat(size, size)
            run = index // width
            other = np.minimum((run ^ 1) * width, size)
            low, high = other, np.minimum(other + width, size)
            own, right = at[base + index], run % 2 == 1
            begin_other = low
            while True:
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    break
                middle = (low[open_] + high[open_]) // 2
                before = self.less(at[base[open_] + middle], own[open_], right[open_])
                low = low.copy()
                high = high.copy()
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            at[base + (run & ~1) * width + index - run * width + low - begin_other] = own
            width *= 2
        return at


def first_equal(found: Fragments, length: int) -> np.ndarray:
    """For every window of the fragments the number of the first equal one."""
    count = found.windows
    offset = flat.ranges(count)
    start = np.repeat(found.starts, count) + offset
    # Equal windows have the same anchor at the same place, so only those are sorted together.
    group = flat.mix(np.repeat(found.anchors, count) + (np.repeat(found.anchor_at, count) - offset).astype(np.uint64))
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1]])
    sizes = np.diff(np.r_[first, len(order)])
    suffixes = Suffixes(found.symbols, found.starts, count + length - 1, length)
    number = np.empty(len(found.symbols), dtype=np.int64)  # of the window that starts at a byte
    number[start] = np.arange(len(start))
    at = suffixes.sort(start[order], first, sizes)
    opens = np.ones(len(at), dtype=bool)
    joined = np.ones(len(at), dtype=bool)
    joined[first] = False
    pairs = np.flatnonzero(joined)
    alike = pairs[suffixes.common(at[pairs - 1], at[pairs]) == length]
    # Hashes can collide; only equal bytes count.
    eight = np.ndarray(len(found.symbols) - 7, dtype=np.uint64, buffer=found.symbols, strides=(1,))
    true = np.ones(len(alike), dtype=bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        true &= eight[at[alike - 1] + k] == eight[at[alike] + k]
    opens[alike[true]] = False
    heads = np.flatnonzero(opens)
    equal = np.empty(len(at), dtype=np.int64)
    equal[number[at]] = number[at[heads]][np.cumsum(opens) - 1]
    return equal


def remove_shared_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that lies in a run of `length` bytes which a document with a smaller id has too.

    Runs are judged on the texts as they come, in UTF-8, and never cross documents. Returns all columns, with the rest
    of the text (characters that were cut in part are dropped), and `n_bytes`, `n_removed`, `n_spans` (maximal runs
    removed) and `kept_sha256`, of the remaining bytes. A NULL text stays NULL and counts as empty. Rows with the same id do not
    remove each other's text; a NULL id comes after all others. `length` is 16 at least.
    """
    windows = Windows(length, min(20, length // 2), lambda data, offsets: (data, offsets), flat.byte_weights,
                      lambda found: first_equal(found, length), lambda doc, place, own_doc, own_place: doc < own_doc)
    fields = [f for f in docs.schema.fields if f.name not in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]

    def finish(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        opens[inner] = removed[inner]
        count = lambda marks: np.diff(np.r_[0, np.cumsum(marks)][offsets])
        cut, spans = count(removed), count(opens)
        rest = data[~removed].tobytes()
        ends = offsets - np.r_[0, np.cumsum(removed)][offsets]
        kept = [rest[i:j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        texts = [k.decode("utf-8", "ignore") if valid else None for k, valid in zip(kept, rows[text_col].is_valid().to_pylist(), strict=True)]
        columns = {f.name: rows[f.name] for f in fields} | {text_col: pa.array(texts, pa.string())}
        return pa.record_batch(columns | {"n_bytes": np.diff(offsets), "n_removed": cut, "n_spans": spans,
                                          "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept])})

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)
    return without_repeats(docs, text_col, id_col, windows, schema + "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", finish)
