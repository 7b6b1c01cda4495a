"""Removes word passages that occurred before, found with suffix automata of reference texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm import flat
from ledgerlake.llm.repeats import Fragments, Windows, without_repeats


class SuffixAutomaton:
    """All word runs of several reference texts, each with the end of its first occurrence."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.end = [-1], [0], [-1]

    def add(self, words: list[int], at: int) -> None:
        """Add a text whose first word has the number `at`. Texts are added in the order of their places."""
        following, link, size, end = self.next, self.link, self.size, self.end
        last = 0
        for at, word in enumerate(words, at):
            known = following[last].get(word)
            if known is not None and size[known] == size[last] + 1:
                last = known
                continue
            if known is None:
                new = len(size)
                following.append({})
                size.append(size[last] + 1)
                end.append(at)
                link.append(0)
                state = last
                while state != -1 and word not in following[state]:
                    following[state][word] = new
                    state = link[state]
                last = new
                if state == -1:
                    continue
                known = following[state][word]
                if size[known] == size[state] + 1:
                    link[new] = known
                    continue
            else:
                new, state = None, last
            copy = len(size)
            following.append(following[known].copy())
            size.append(size[state] + 1)
            end.append(end[known])
            link.append(link[known])
            link[known] = copy
            if new is None:
                last = copy
            else:
                link[new] = copy
            while state != -1 and following[state].get(word) == known:
                following[state][word] = copy
                state = link[state]

    def first_ends(self, words: list[int], length: int) -> list[int]:
        """Matching statistics of a text, cut at `length`: for each run of `length` words the end of its first occurrence, or -1."""
        following, link, size, end = self.next, self.link, self.size, self.end
        state = matched = 0
        found = []
        for i, word in enumerate(words, 1):
            while state and word not in following[state]:
                state = link[state]
                matched = size[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            while size[link[state]] >= length if state else False:
                state = link[state]
                matched = size[state]
            if i >= length:
                found.append(end[state] if matched >= length else -1)
        return found


def first_equal(found: Fragments, length: int) -> np.ndarray:
    """For every window of the fragments the number of the first equal one.

    The fragments of one anchor are a reference shard with an automaton of its own, through which they are streamed.
    """
    order = np.argsort(found.anchors, kind="stable")
    anchors = found.anchors[order]
    edges = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1], True]).tolist()
    begins = np.cumsum(found.windows) - found.windows
    equal = np.empty(int(found.windows.sum()), dtype=np.int64)
    _, names = np.unique(found.symbols, return_inverse=True)
    for i, j in zip(edges[:-1], edges[1:], strict=True):
        shard, texts, ends = SuffixAutomaton(), [], []
        at = 0
        for f in order[i:j].tolist():
            start, windows = int(found.starts[f]), int(found.windows[f])
            words = names[start:start + windows + length - 1].tolist()
            shard.add(words, at)
            texts.append((words, int(begins[f]), windows))
            ends += [-1] * (length - 1) + list(range(int(begins[f]), int(begins[f]) + windows))
            at += len(words)
        for words, begin, windows in texts:
            equal[begin:begin + windows] = [ends[e] for e in shard.first_ends(words, length)]
    return equal


def remove_repeated_words(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word that lies in a run of `length` words which also starts earlier.

    Words are runs of anything but ASCII white space, unchanged. Earlier means in a document with a smaller id, or at an
    earlier place of a document with the same id. Runs are judged on the texts as they come and never cross documents.
    Returns all columns, with the words that stay, joined by one space, as text, and `n_words`, `n_removed` and
    `kept_sha256`, of that text. A NULL text has no words and gives an empty one. A NULL id comes after all others.
    """
    def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, before = flat.words(data, offsets)
        return flat.word_hashes(data, starts, ends), before

    windows = Windows(length, max(2, length // 3), symbols, lambda words: words, lambda found: first_equal(found, length),
                      lambda doc, place, own_doc, own_place: (doc < own_doc) | ((doc == own_doc) & (place < own_place)))
    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed", "kept_sha256")]

    def finish(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
        starts, ends, before = flat.words(data, offsets)
        gone = np.r_[0, np.cumsum(removed)][before]
        sizes = (ends - starts)[~removed] + 1
        spaced = np.r_[data, np.uint8(0x20)][np.repeat(starts[~removed], sizes) + flat.ranges(sizes)]
        upto = np.r_[0, np.cumsum(sizes)]
        spaced[upto[1:] - 1] = 0x20
        joined = spaced.tobytes()
        edges = upto[before - gone].tolist()
        kept = [joined[i:max(i, j - 1)] for i, j in zip(edges[:-1], edges[1:], strict=True)]
        columns = {f.name: rows[f.name] for f in fields} | {text_col: pa.array([k.decode() for k in kept], pa.string())}
        return pa.record_batch(columns | {"n_words": np.diff(before), "n_removed": np.diff(gone),
                                          "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept])})

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)
    return without_repeats(docs, text_col, id_col, windows, schema + "n_words bigint, n_removed bigint, kept_sha256 string", finish)
