"""SentencePiece BPE encoding and decoding of text columns, with all words of a block merged at once.

Each block of texts is cut into words, and each distinct word is encoded once. Words are cut further between
characters that no piece holds side by side, so that text without spaces is many short parts too. The symbols of all
parts lie in one flat array. In every round each part merges its best-ranked pair of neighbours, the
leftmost on a tie; the merged symbols are then compacted, until no part has a pair left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import flat

_NONE = np.iinfo(np.int32).max
_SPACE = "▁"
#: Bytes of text that are encoded at once; encoding takes some forty times as much memory.
_BLOCK = 1 << 20


class Vocabulary:
    """Merge tables of a SentencePiece BPE model whose normalizer leaves text as it is."""

    def __init__(self, model: bytes):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        byte = {lib.id_to_piece(i): i for i in range(size) if lib.is_byte(i)}
        self.bytes = np.array([byte[f"<0x{b:02X}>"] for b in range(256)], dtype=np.int32)
        self.end = lib.eos_id()
        normal = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        ids = {lib.id_to_piece(i): i for i in normal}
        if any(_SPACE in p.lstrip(_SPACE) for p in ids) or not lib.encode("a", out_type=str)[0].startswith(_SPACE):
            raise ValueError("only models that mark a word by a space before it are supported")
        scores = np.array([lib.get_score(i) for i in normal])
        ranks = dict(zip(normal, np.unique(-scores, return_inverse=True)[1].tolist(), strict=True))
        symbols = dict(ids)
        for piece in ids:  # characters that only occur inside pieces
            for c in piece:
                symbols.setdefault(c, size + len(symbols))
        self.known = size
        self.chars = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        self.chars[ord(" ")] = self.chars[ord(_SPACE)]
        pairs = sorted((symbols[p[:k]] << 32 | symbols[p[k:]], ranks[i], i)
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        keys, ranked, merged = zip(*pairs, strict=True)
        self.keys, self.ranks, self.merged = np.array(keys), np.array(ranked, np.int32), np.array(merged, np.int32)
        self.joined = np.array(sorted({symbols[a] << 32 | symbols[b] for p in ids for a, b in zip(p, p[1:], strict=False)}))
        # A merge is settled if its symbol cannot take part in a merge of the same or a better rank. All of its
        # occurrences in a word can then be merged in one round.
        best = np.full(size + len(symbols) + 1, _NONE, dtype=np.int32)
        np.minimum.at(best, self.keys >> 32, self.ranks)
        np.minimum.at(best, self.keys & 0xFFFFFFFF, self.ranks)
        alone = np.bincount(list(ranks.values()))[self.ranks] == 1
        self.settled = alone & (best[self.merged] > self.ranks)
        texts = [lib.id_to_piece(i).replace(_SPACE, " ").encode() if i in ranks else b"" for i in range(size)]
        for b, i in enumerate(self.bytes):
            texts[i] = bytes([b])
        self.texts = pa.array(texts, pa.binary())
        self.forget()

    def forget(self) -> None:
        """Drop the ids of earlier blocks' words."""
        self.codes: dict[bytes, int] = {}
        self.word_ids, self.word_counts, self.word_first = (np.zeros(0, dtype=t) for t in (np.int32, np.int64, np.int64))

    def _words(self, words: list[bytes]) -> np.ndarray:
        """Codes of distinct words; the ids of earlier blocks' words are kept, for 200,000 words at most."""
        if len(self.codes) + len(words) > 200_000:
            self.forget()
        new = [w for w in words if w not in self.codes]
        if new:
            ids, counts = self.encode_words(b"".join(new), np.fromiter(map(len, new), np.int64, len(new)))
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new)), strict=True))
            self.word_first = np.r_[self.word_first, len(self.word_ids) + np.cumsum(counts) - counts]
            self.word_ids, self.word_counts = np.r_[self.word_ids, ids], np.r_[self.word_counts, counts]
        return np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the merge table, or -1."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), at, -1)

    def merge(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the characters of words, `counts` for each word; returns the remaining symbols and their counts."""
        owner = np.repeat(np.arange(len(counts)), counts)
        beside = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        joined = self.joined[np.minimum(np.searchsorted(self.joined, beside), len(self.joined) - 1)] == beside
        word = np.cumsum(np.r_[True, (owner[1:] != owner[:-1]) | ~joined])[:len(symbols)]
        place = np.arange(len(symbols))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        pair = np.full(len(symbols), -1)
        same = word[1:] == word[:-1]
        pair[:-1][same] = self._pairs(symbols[:-1][same], symbols[1:][same])
        rank = np.where(pair >= 0, self.ranks[pair], _NONE)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = best == _NONE
            if over.any():
                done.append((place[over], symbols[over]))
                place, symbols, word, pair, rank, best = (x[~over] for x in (place, symbols, word, pair, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            opens = np.r_[True, word[at[1:]] != word[at[:-1]]]
            run = np.r_[True, at[1:] != at[:-1] + 1] | opens
            index = np.arange(len(at))
            odd = (index - index[run][np.cumsum(run) - 1]) % 2 == 1  # overlaps the occurrence before it
            at = at[opens | (self.settled[pair[at]] & ~odd)]
            symbols[at] = self.merged[pair[at]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            moved = at - np.arange(len(at))
            place, symbols, word, pair, rank = (x[stay] for x in (place, symbols, word, pair, rank))
            touched = np.zeros(len(symbols), dtype=bool)
            touched[moved] = touched[np.maximum(moved - 1, 0)] = True
            near = np.flatnonzero(touched)
            inner = (near + 1 < len(word)) & (word[np.minimum(near + 1, len(word) - 1)] == word[near])
            pair[near[~inner]], rank[near[~inner]] = -1, _NONE
            near = near[inner]
            pair[near] = self._pairs(symbols[near], symbols[near + 1])
            rank[near] = np.where(pair[near] >= 0, self.ranks[pair[near]], _NONE)
        if not done:
            return symbols, counts
        place, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(place, kind="stable")
        return symbols[order], np.bincount(owner[place], minlength=len(counts))

    def encode_words(self, data: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as joined UTF-8 bytes, and the number of ids of each."""
        points = np.frombuffer(data.decode().encode("utf-32-le"), dtype=np.uint32)
        raw = np.frombuffer(data, dtype=np.uint8)
        before = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
        ends = np.cumsum(lengths)
        symbols = self.chars[points]
        unknown = symbols < 0
        symbols[unknown] = -1 - points[unknown].astype(np.int32)
        symbols, counts = self.merge(symbols, before[ends] - before[ends - lengths])
        spelled = (symbols < 0) | (symbols >= self.known)
        if not spelled.any():
            return symbols, counts
        chars = {int(i): c for c, i in enumerate(self.chars) if i >= self.known} if (symbols >= self.known).any() else {}
        letters = [chr(chars[s] if s >= 0 else -1 - s).encode() for s in symbols[spelled].tolist()]
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[spelled] = [len(x) for x in letters]
        owner = np.repeat(np.repeat(np.arange(len(counts)), counts), widths)
        out = np.repeat(symbols, widths)
        out[np.repeat(spelled, widths)] = self.bytes[np.frombuffer(b"".join(letters), dtype=np.uint8)]
        return out, np.bincount(owner, minlength=len(counts))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text, closed by the end id. NULL counts as empty."""
        data, offsets = flat.flat_bytes(texts)
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        spaced = np.insert(data, offsets[:-1][full], 0x20)  # a word starts with its space, the first one too
        ends = np.cumsum(sizes + (sizes > 0))
        opens = spaced == 0x20
        opens[1:] &= spaced[:-1] != 0x20
        if len(spaced) > 3:  # a written mark counts as a space
            opens[3:] &= (spaced[:-3] != 0xE2) | (spaced[1:-2] != 0x96) | (spaced[2:-1] != 0x81)
        opens[(ends - sizes - 1)[full]] = True
        starts = np.flatnonzero(opens)
        each = np.zeros(len(sizes), dtype=np.int64)
        ids, counts = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        if len(starts):
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(np.r_[starts, len(spaced)].astype(np.int64)), pa.py_buffer(spaced)]).dictionary_encode()
            codes = self._words(words.dictionary.to_pylist())[words.indices.to_numpy()]
            counts = self.word_counts[codes]
            ids = self.word_ids[np.repeat(self.word_first[codes], counts) + flat.ranges(counts)]
            upto = np.r_[0, np.cumsum(counts)][np.searchsorted(starts, np.r_[0, ends])]
            each = np.diff(upto)
        closed = np.insert(ids, np.cumsum(each), self.end)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(each + 1)], pa.int32()), pa.array(closed, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Text of each list of ids, without the space before its first word. NULL counts as empty."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        pieces = self.texts.take(ids.flatten())
        data, at = flat.flat_bytes(pieces)
        ends = at[np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy())]]
        raw = data.tobytes()
        return pa.array([raw[i + (raw[i:i + 1] == b" " and i < j):j].decode("utf-8", "replace")
                         for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.string())


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _apply(docs: DataFrame, model_file: str, column: str, out: str, kind: str, encode: bool) -> DataFrame:
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in batches:
            if encode:
                for rows, _, _ in flat.text_blocks(batch, column, _BLOCK):
                    yield rows.append_column(out, vocabulary.encode(rows.column(column)))
            else:
                for at in range(0, batch.num_rows, 1000):
                    rows = batch.slice(at, 1000)
                    yield rows.append_column(out, vocabulary.decode(rows.column(column)))
        vocabulary.forget()

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    return docs.mapInArrow(flat.releasing(run), f"{schema}`{out}` {kind}")


def encode(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the SentencePiece ids of a text column, closed by the end id.

    The ids are those of the sentencepiece library without sampling. A NULL or empty text has the end id only.
    """
    return _apply(docs.drop(ids_col), model_file, text_col, ids_col, "array<int>", True)


def decode(docs: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that a column of SentencePiece ids stands for. NULL or an empty list gives an empty text."""
    return _apply(docs.drop(text_col), model_file, ids_col, text_col, "string", False)
