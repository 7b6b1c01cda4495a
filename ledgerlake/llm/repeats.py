"""Finds passages of a fixed length that documents share, with the place where each occurs first.

Documents are packed into blocks of a few MB, which are written to the checkpoint folder once. Blocks then exchange
short messages, in two rounds:

1. Every window of `length` symbols (bytes or words) has an anchor: its run of `anchor` symbols with the lowest hash.
   Equal windows have equal anchors. Neighbouring windows with the same anchor form a fragment. Each block asks, for
   each of its anchors, whether another block has it too. Fragments whose anchor is nowhere else are done.
2. Each block sends its other fragments, once per block however often they occur in it, to the partition of their
   anchor. There all fragments that may have a window in common meet, and a function that depends on the operator
   finds the first place of every window. The answers go back to the block.

The inner part of a passage that a third of all documents share is thus sent once per block. Where it ends, windows also
hold each document's own words, so its anchors there have a fragment for every document. An anchor with more than CROWD
fragments is therefore resolved window by window: digests of its windows go to partitions by their own value, once per
block, and only equal windows meet. No step brings documents or all fragments of a common passage together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import flat

LAST = np.iinfo(np.int64).max
#: Text for each partition where fragments meet. Every block may write to every partition, so these must not be small.
PART_BYTES = 32 << 20
#: Content that a partition works on at once.
SLICE_BYTES = 4 << 20
#: Most fragments of an anchor, counted once per block, that meet in one partition.
CROWD = 1000


@dataclass(frozen=True)
class Windows:
    """What counts as a window, and how equal ones are found where all fragments with their anchor meet."""

    length: int
    anchor: int
    #: Symbols of a block of texts, and the number of symbols before each text (one more than texts).
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    #: A 64-bit value for each symbol.
    values: Callable[[np.ndarray], np.ndarray]
    #: For every window of the given fragments the number of the first equal one.
    first_equal: Callable[[Fragments], np.ndarray]
    #: Whether a first place (document, position) counts as earlier than another place.
    earlier: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    #: Content that a partition works on at once.
    slice_bytes: int = SLICE_BYTES


@dataclass
class Fragments:
    """Distinct fragments in order of their first place. All windows of a fragment contain its anchor."""

    symbols: np.ndarray
    starts: np.ndarray  # in symbols
    windows: np.ndarray  # how many
    anchors: np.ndarray
    anchor_at: np.ndarray  # position of the anchor in the fragment


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def fragments(prefix: np.ndarray, before: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor hash and anchor position of every fragment of a block with these prefix hashes."""
    none = np.zeros(0, dtype=np.int64)
    if len(prefix) <= windows.length:
        return none, none, np.zeros(0, dtype=np.uint64), none
    width = windows.length - windows.anchor + 1
    chosen = np.empty(len(prefix) - windows.length, dtype=np.int64)
    for at in range(0, len(chosen), flat.PIECE):
        places = np.arange(at, min(at + flat.PIECE, len(chosen)) + width - 1)
        grams = flat.span_hashes(prefix, slice(places[0], places[-1] + 1), slice(places[0] + windows.anchor, places[-1] + 1 + windows.anchor))
        # Half of the hash decides, then the position; both give the same choice wherever the window stands.
        ranked = (flat.mix(grams) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        chosen[at:at + flat.PIECE] = _least(ranked, width) & np.uint64(0xFFFFFFFF)
    inside = np.ones(len(chosen), dtype=bool)
    for end, start in zip(before[1:-1].tolist(), before[:-2].tolist(), strict=True):
        inside[max(start, end - windows.length + 1):end] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return none, none, np.zeros(0, dtype=np.uint64), none
    chosen = chosen[at]
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    anchor_at = chosen[first]
    return at[first], np.diff(np.r_[first, len(at)]), flat.mix(flat.span_hashes(prefix, anchor_at, anchor_at + windows.anchor)), anchor_at


def pack(docs: DataFrame, text_col: str) -> DataFrame:
    """Blocks of rows: `block` (a stable number), `bytes` of text and `rows`, compressed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, _ in flat.text_blocks(batch, text_col):
                yield pa.record_batch({"bytes": pa.array([len(data)], pa.int64()), "rows": pa.array([to_bytes(rows)], pa.binary())})

    return docs.mapInArrow(flat.releasing(run), "bytes bigint, rows binary").withColumn("block", F.monotonically_increasing_id()).checkpoint()


def to_bytes(rows: pa.RecordBatch) -> bytes:
    """Rows as bytes: their size, then all columns compressed together, which takes far less time for few rows than one by one."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_batch(rows)
    plain = sink.getvalue()
    return plain.size.to_bytes(8, "little") + pa.compress(plain, codec="zstd", asbytes=True)


def unpack(rows: bytes) -> pa.RecordBatch:
    plain = pa.decompress(memoryview(rows)[8:], decompressed_size=int.from_bytes(rows[:8], "little"), codec="zstd")
    return pa.ipc.open_stream(plain).read_next_batch()


class _Block:
    """A block's fragments, and which of them it sends where."""

    def __init__(self, rows: bytes, text_col: str, id_col: str, windows: Windows, parts: int):
        self.rows = unpack(rows)
        self.data, self.offsets = flat.flat_bytes(self.rows[text_col])
        self.symbols, self.before = windows.symbols(self.data, self.offsets)
        self.values = windows.values(self.symbols)
        self.prefix = flat.prefix_hashes(self.values)
        self.starts, self.counts, self.anchors, self.anchor_at = fragments(self.prefix, self.before, windows)
        self.part = (self.anchors % np.uint64(parts)).astype(np.int64)
        self.key = self.part << 32 | (self.anchors >> np.uint64(32)).astype(np.int64)
        self.keys, self.key_of, self.times = np.unique(self.key, return_inverse=True, return_counts=True)
        ids = self.rows[id_col].cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
        doc = np.searchsorted(self.before, self.starts, side="right") - 1
        self.doc, self.place = ids[doc], self.starts - self.before[doc]
        self.length, self.parts = windows.length, parts

    def _content(self, at: np.ndarray) -> np.ndarray:
        """A hash of each of the given fragments."""
        start, count = self.starts[at], self.counts[at]
        return flat.mix(flat.span_hashes(self.prefix, start, start + count + self.length - 1) + count.astype(np.uint64))

    def questions(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Distinct anchors for each partition, and how many distinct fragments each has."""
        part = self.keys >> 32
        several = np.flatnonzero(self.times[self.key_of] > 1)
        _, first = np.unique(flat.mix(self._content(several) + self.key[several].astype(np.uint64)), return_index=True)
        sizes = np.maximum(1, np.bincount(self.key_of[several[first]], minlength=len(self.keys))).astype(np.uint32)
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else part
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            yield int(part[i]), (self.keys[i:j] & 0xFFFFFFFF).astype(np.uint32), sizes[i:j]

    def select(self, known: list[dict] | None) -> None:
        """Keep the fragments whose anchor occurs again, here or in another block, and number the distinct ones.

        Of anchors with too many fragments, the windows are kept and numbered instead.
        """
        again, crowded = self.times > 1, np.zeros(len(self.keys), dtype=bool)
        part = self.keys >> 32
        for answer in known or ():
            i, j = np.searchsorted(part, [answer["part"], answer["part"] + 1])
            again[i:j] |= np.unpackbits(np.frombuffer(answer["known"], dtype=np.uint8), count=j - i).astype(bool)
            crowded[i:j] = np.unpackbits(np.frombuffer(answer["crowded"], dtype=np.uint8), count=j - i)
        self._select_windows(np.flatnonzero(crowded[self.key_of]))
        self.at = np.flatnonzero((again & ~crowded)[self.key_of])
        self.at = self.at[np.lexsort((self.place[self.at], self.doc[self.at]))]
        _, first, self.number = np.unique(self._content(self.at), return_index=True, return_inverse=True)
        self.distinct = self.at[first]  # the first place in this block
        order = np.argsort(self.part[self.distinct], kind="stable")
        self.distinct = self.distinct[order]
        self.number = np.argsort(order)[self.number]

    def _select_windows(self, at: np.ndarray) -> None:
        """Number the distinct windows of the given fragments in the order of their partitions."""
        each = self.counts[at]
        offset = flat.ranges(each)
        start = np.repeat(self.starts[at], each) + offset
        doc, place = np.repeat(self.doc[at], each), np.repeat(self.place[at], each) + offset
        # Two independent hashes, as windows of all blocks are told apart by them alone.
        second = flat.prefix_hashes(flat.mix(self.values)) if len(at) else self.prefix
        digests = [flat.mix(flat.span_hashes(prefix, start, start + self.length)) for prefix in (self.prefix, second)]
        part = (digests[0] % np.uint64(self.parts)).astype(np.int64)
        order, opens = _by_digest(*digests, doc, place, part)
        self.window_start, self.window_doc, self.window_place = start[order], doc[order], place[order]
        self.window_number = np.cumsum(opens) - 1
        first = order[opens]  # the first place in this block
        self.windows = {"one": digests[0][first], "two": digests[1][first], "doc": doc[first], "place": place[first].astype(np.int32)}
        self.window_part = part[first]

    def window_messages(self) -> Iterator[tuple[int, bytes]]:
        """The distinct windows of crowded anchors for each partition; these partitions are numbered after those of fragments."""
        part = self.window_part
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else part
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            yield self.parts + int(part[i]), to_bytes(pa.record_batch({name: column[i:j] for name, column in self.windows.items()}))

    def messages(self) -> Iterator[tuple[int, bytes]]:
        """The distinct fragments for each partition."""
        part = self.part[self.distinct]
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else part
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            own = self.distinct[i:j]
            sizes = self.counts[own] + self.length - 1
            symbols = self.symbols[np.repeat(self.starts[own], sizes) + flat.ranges(sizes)]
            width = symbols.itemsize
            content = pa.Array.from_buffers(pa.large_binary(), len(own), [
                None, pa.py_buffer(np.r_[0, np.cumsum(sizes)] * width), pa.py_buffer(np.ascontiguousarray(symbols))])
            yield int(part[i]), to_bytes(pa.record_batch({
                "content": content, "anchor": (self.anchors[own] >> np.uint64(32)).astype(np.uint32), "anchor_at": (self.anchor_at - self.starts)[own].astype(np.int32),
                "doc": self.doc[own], "place": self.place[own].astype(np.int32)}))

    def removed(self, answers: list[dict] | None, earlier: Callable) -> np.ndarray:
        """True for every symbol in a window that has an earlier place."""
        change = np.zeros(len(self.symbols) + 1, dtype=np.int64)
        answers = answers or ()
        doc, place = self.windows["doc"].copy(), self.windows["place"].copy()
        for answer in answers:
            if answer["part"] >= self.parts:
                found = unpack(answer["answer"])
                at = found["window"].to_numpy() + np.searchsorted(self.window_part, answer["part"] - self.parts)
                doc[at], place[at] = found["doc"].to_numpy(), found["place"].to_numpy()
        start = self.window_start[earlier(doc[self.window_number], place[self.window_number], self.window_doc, self.window_place)]
        change += np.bincount(start, minlength=len(change))
        change -= np.bincount(start + self.length, minlength=len(change))
        part = self.part[self.distinct]
        first = {p: int(np.searchsorted(part, p)) for p in np.unique(part).tolist()}
        runs = [(first[a["part"]], unpack(a["answer"])) for a in answers if a["part"] < self.parts]
        if not runs:
            return np.cumsum(change[:-1]) > 0
        fragment = np.concatenate([r["fragment"].to_numpy() + at for at, r in runs])
        offset, count, doc, place = (np.concatenate([r[name].to_numpy() for _, r in runs]) for name in ("offset", "count", "doc", "place"))
        order = np.argsort(fragment, kind="stable")
        edges = np.searchsorted(fragment[order], np.arange(len(self.distinct) + 1))
        each = np.diff(edges)[self.number]
        run = order[np.repeat(edges[self.number], each) + flat.ranges(each)]
        at = np.repeat(self.at, each)
        hit = earlier(doc[run], place[run], self.doc[at], self.place[at] + offset[run])
        start = self.starts[at[hit]] + offset[run[hit]]
        change += np.bincount(start, minlength=len(change))
        change -= np.bincount(start + count[run[hit]] + self.length - 1, minlength=len(change))
        return np.cumsum(change[:-1]) > 0


def _by_digest(one: np.ndarray, two: np.ndarray, doc: np.ndarray, place: np.ndarray, part: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal windows together, earliest first, and where in it another window begins."""
    order = np.lexsort((place, doc, two, one, np.broadcast_to(part, len(one))))
    one, two = one[order], two[order]
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    return order, opens


def _slices(keys: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """Where the rows of each of `count` slices stand; rows with the same key are in one."""
    share = keys % keys.dtype.type(count)
    for k in range(count):
        yield np.flatnonzero(share == k)


def _first_places(messages: pa.Table, most: int) -> pa.Table:
    """The first places of the windows in one partition, for each block that sent some; its own places are left out."""
    sent = [unpack(m.as_py()) for m in messages["message"]]
    one, two, doc, place = (np.concatenate([b[name].to_numpy() for b in sent]) for name in ("one", "two", "doc", "place"))
    first = np.empty(len(one), dtype=np.int64)
    for at in _slices(two, len(one) // most + 1):
        order, opens = _by_digest(one[at], two[at], doc[at], place[at])
        first[at[order]] = at[order[opens]][np.cumsum(opens) - 1]
    answers, done = [], 0
    for batch in sent:
        mine = first[done:done + batch.num_rows]
        at = np.flatnonzero(mine != np.arange(done, done + len(mine)))
        done += len(mine)
        answers.append(to_bytes(pa.record_batch({"window": at, "doc": doc[mine[at]], "place": place[mine[at]]})))
    return pa.table({"block": messages["block"], "part": messages["part"], "answer": pa.array(answers, pa.binary())})


def _known(messages: pa.Table, crowd: int) -> pa.Table:
    """Which of its anchors each block shares with another one, and which have more than `crowd` fragments in all blocks."""
    keys = [np.frombuffer(k.as_py(), dtype=np.uint32) for k in messages["keys"]]
    _, number, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    sizes = np.bincount(number, np.concatenate([np.frombuffer(s.as_py(), dtype=np.uint32) for s in messages["sizes"]]))
    ends = np.cumsum([len(k) for k in keys])[:-1]
    bits = lambda marks: pa.array([np.packbits(m).tobytes() for m in np.split(marks[number], ends)], pa.binary())
    return pa.table({"block": messages["block"], "part": messages["part"], "known": bits(times > 1), "crowded": bits(sizes > crowd)})


def _resolve(messages: pa.Table, windows: Windows, width: int) -> pa.Table:
    """The first places of all windows of the fragments in one partition, as runs, for each block that sent some."""
    sent = [unpack(m.as_py()) for m in messages["message"]]
    table = pa.Table.from_batches(sent)
    found = []
    for at in _slices(table["anchor"].to_numpy(), table["content"].nbytes // windows.slice_bytes + 1):
        if len(at):
            runs = _runs(table.take(pa.array(at)), windows, width)
            found.append({**runs, "fragment": at[runs["fragment"]]})
    merged = {name: np.concatenate([runs[name] for runs in found]) for name in found[0]}
    order = np.argsort(merged["fragment"], kind="stable")
    merged = {name: column[order] for name, column in merged.items()}
    begins = np.cumsum([0, *(batch.num_rows for batch in sent)])
    edges = np.searchsorted(merged["fragment"], begins)
    answers = [to_bytes(pa.record_batch({name: column[i:j] - (begin if name == "fragment" else 0) for name, column in merged.items()}))
               for begin, i, j in zip(begins[:-1], edges[:-1], edges[1:], strict=True)]
    return pa.table({"block": messages["block"], "part": messages["part"], "answer": pa.array(answers, pa.binary())})


def _runs(table: pa.Table, windows: Windows, width: int) -> dict[str, np.ndarray]:
    """Runs of windows whose first places follow each other, for every row of a table of fragments."""
    content, doc, place = table["content"].combine_chunks(), table["doc"].to_numpy(), table["place"].to_numpy()
    if isinstance(content, pa.ChunkedArray):
        content = content.chunk(0)
    codes = content.dictionary_encode().indices.to_numpy()
    order = np.lexsort((place, doc))
    _, first, number = np.unique(codes[order], return_index=True, return_inverse=True)
    by_place = np.argsort(first)
    number = np.argsort(by_place)[number][np.argsort(order)]
    own = order[first[by_place]]  # distinct fragments, earliest first
    data, offsets = flat.flat_bytes(content.take(pa.array(own)))
    counts = np.diff(offsets) // width - windows.length + 1
    anchors = table["anchor"].to_numpy()[own].astype(np.uint64)
    _, group, size = np.unique(anchors, return_inverse=True, return_counts=True)
    several = np.flatnonzero(size[group] > 1)
    begins = np.cumsum(counts) - counts
    equal = np.arange(int(counts.sum()))
    if len(several):
        symbols = data.view(np.uint8 if width == 1 else np.uint64)
        found = windows.first_equal(Fragments(symbols, offsets[:-1][several] // width, counts[several], anchors[several],
                                              table["anchor_at"].to_numpy()[own][several].astype(np.int64)))
        flat_of = np.repeat(begins[several], counts[several]) + flat.ranges(counts[several])
        equal[flat_of] = flat_of[found]
    of = np.repeat(np.arange(len(own)), counts)
    first_doc, first_place = doc[own][of[equal]], place[own][of[equal]] + equal - begins[of[equal]]
    opens = np.r_[True, (of[1:] != of[:-1]) | (first_doc[1:] != first_doc[:-1]) | (first_place[1:] != first_place[:-1] + 1)]
    at = np.flatnonzero(opens)
    runs_of, offset, length = of[at], at - begins[of[at]], np.diff(np.r_[at, len(of)])
    edges = np.searchsorted(runs_of, np.arange(len(own) + 1))
    each = np.diff(edges)[number]
    run = np.repeat(edges[number], each) + flat.ranges(each)
    return {"fragment": np.repeat(np.arange(len(number)), each), "offset": offset[run], "count": length[run],
            "doc": first_doc[at][run], "place": first_place[at][run]}


def without_repeats(docs: DataFrame, text_col: str, id_col: str, windows: Windows, schema: str,
                    finish: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Find the symbols of every text that lie in a window with an earlier place.

    `finish` gets the rows of a block, their text bytes and offsets, and True for each symbol found; it returns rows
    of `schema`. Ids are whole numbers; a NULL id comes after all others.
    """
    blocks = pack(docs, text_col)
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    parts, crowd = max(32, total // PART_BYTES), CROWD
    windows = replace(windows, slice_bytes=SLICE_BYTES)
    width = windows.symbols(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].itemsize

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch["block"], batch["rows"], strict=True):
                asked = list(_Block(rows.as_py(), text_col, id_col, windows, parts).questions())
                yield pa.record_batch({"part": pa.array([p for p, _, _ in asked], pa.int64()), "block": pa.array([number.as_py()] * len(asked), pa.int64()),
                                       "keys": pa.array([k.tobytes() for _, k, _ in asked], pa.binary()),
                                       "sizes": pa.array([s.tobytes() for _, _, s in asked], pa.binary())})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows, known in zip(batch["block"], batch["rows"], batch["known"], strict=True):
                block = _Block(rows.as_py(), text_col, id_col, windows, parts)
                block.select(known.as_py())
                sent = [*block.messages(), *block.window_messages()]
                yield pa.record_batch({"part": pa.array([p for p, _ in sent], pa.int64()), "block": pa.array([number.as_py()] * len(sent), pa.int64()),
                                       "message": pa.array([m for _, m in sent], pa.binary())})

    def end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, known, answers in zip(batch["rows"], batch["known"], batch["answers"], strict=True):
                block = _Block(rows.as_py(), text_col, id_col, windows, parts)
                block.select(known.as_py())
                yield finish(block.rows, block.data, block.offsets, block.removed(answers.as_py(), windows.earlier))

    def resolve(messages: pa.Table) -> pa.Table:
        return _resolve(messages, windows, width) if messages["part"][0].as_py() < parts else _first_places(messages, windows.slice_bytes)

    known = (blocks.mapInArrow(flat.releasing(ask), "part bigint, block bigint, keys binary, sizes binary").groupBy("part")
             .applyInArrow(lambda t: _known(t, crowd), "block bigint, part bigint, known binary, crowded binary")
             .groupBy("block").agg(F.collect_list(F.struct("part", "known", "crowded")).alias("known")).checkpoint())
    asked = blocks.join(known, "block", "left")
    answers = (asked.select("block", "rows", "known").mapInArrow(flat.releasing(send), "part bigint, block bigint, message binary").groupBy("part")
               .applyInArrow(resolve, "block bigint, part bigint, answer binary")
               .groupBy("block").agg(F.collect_list(F.struct("part", "answer")).alias("answers")))
    return asked.join(answers, "block", "left").select("rows", "known", "answers").mapInArrow(flat.releasing(end), schema)
