"""Toxicity scores from a small bidirectional gated recurrent network over words and their letters.

A word is a learned vector of its own plus those of its four-byte pieces, so that unseen forms of an insult are near the
seen ones. Two recurrent passes read a window of words, attention weighs their states, and a document scores as its worst
window. The network is plain numpy: it learns in one task from a bounded sample and scores all documents where they lie.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import flat

WINDOW, STEP = 24, 16
WORD_ROWS, PIECE_ROWS = 1 << 14, 1 << 14
WIDTH, STATE = 12, 12
#: The sample to learn from: so many texts of each label, none longer than this.
SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 20_000
#: Windows that are learned from at once, and how often that is done.
BATCH, BATCHES = 512, 500
#: Windows that are scored at once.
CHUNK = 2048

# Words are runs of letters, digits and characters beyond ASCII.
LETTERS = np.array([c > 127 or chr(c).isalnum() for c in range(256)])


class Words:
    """The words of a block of texts: `ids` of distinct words in reading order, and the table rows that make each of those."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = flat.LOWER[data]
        starts, ends, self.before = flat.words(data, offsets, LETTERS)
        keys, first, ids = np.unique(flat.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self.ids = ids.astype(np.int32)
        self.word = (keys >> np.uint64(20)).astype(np.int64) % WORD_ROWS
        # Each distinct word once more, with a space before and two after it, so that it has as many pieces as bytes.
        self.sizes = (ends - starts)[first]
        at = flat.ranges(self.sizes + 3)
        inside = (at > 0) & (at <= np.repeat(self.sizes, self.sizes + 3))
        source = np.repeat(starts[first], self.sizes + 3) + at - 1
        spelled = np.where(inside, data[np.where(inside, source, 0)] if len(data) else 0, 32).astype(np.uint64)
        self.piece_starts = np.cumsum(self.sizes) - self.sizes
        head = np.repeat(self.piece_starts + 3 * np.arange(len(self.sizes)), self.sizes) + flat.ranges(self.sizes)
        joined = sum((spelled[head + k] << np.uint64(8 * k) for k in range(4)), np.zeros(len(head), dtype=np.uint64))
        self.piece = (flat.mix(joined) >> np.uint64(20)).astype(np.int64) % PIECE_ROWS

    def windows(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Word ids of every window (-1 beyond the end of a text), and the text of each window."""
        counts = np.diff(self.before)
        per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // step)), 0)
        text = np.repeat(np.arange(len(counts)), per_text)
        at = (self.before[text] + step * flat.ranges(per_text))[:, None] + np.arange(WINDOW)
        inside = at < self.before[text + 1][:, None]
        return np.where(inside, self.ids[np.where(inside, at, 0)] if len(self.ids) else -1, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The weights `w`, and the passes through them."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        def normal(*shape, scale): return rng.normal(0, scale, shape).astype(np.float32)
        self.w = {"word": normal(WORD_ROWS, WIDTH, scale=0.05), "piece": normal(PIECE_ROWS, WIDTH, scale=0.2),
                  "input": normal(2 * WIDTH, 6 * STATE, scale=0.3), "input_bias": np.zeros(6 * STATE, dtype=np.float32),
                  "state": normal(2, STATE, 3 * STATE, scale=0.3), "attention": normal(2 * STATE, scale=0.3),
                  "output": normal(2 * STATE, scale=0.3), "bias": np.zeros(1, dtype=np.float32)}
        self._squares = {k: np.full_like(v, 1e-6) for k, v in self.w.items()}

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.w)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Network:
        made = cls.__new__(cls)
        made.w = dict(np.load(io.BytesIO(data)))
        return made

    def vectors(self, words: Words) -> np.ndarray:
        """One input vector for each distinct word."""
        if not len(words.sizes):
            return np.zeros((0, 2 * WIDTH), dtype=np.float32)
        pieces = np.add.reduceat(self.w["piece"][words.piece], words.piece_starts, axis=0)
        return np.hstack([self.w["word"][words.word], pieces / np.sqrt(words.sizes, dtype=np.float32)[:, None]])

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """What both passes read of each distinct word, one column per word."""
        return self.w["input"].T @ vectors.T + self.w["input_bias"][:, None]

    def _read(self, x: np.ndarray, real: np.ndarray, state: np.ndarray, steps: list | None) -> np.ndarray:
        """The states after each word of one recurrent pass, in the order of reading. `steps` collects what `_unread` needs."""
        s, h = STATE, np.zeros((STATE, real.shape[1]), dtype=x.dtype)
        states = np.empty((WINDOW, *h.shape), dtype=x.dtype)
        for t in range(WINDOW):
            g = state.T @ h
            gates = _sigmoid(x[:2 * s, t] + g[:2 * s])
            keep, reset = gates[:s], gates[s:]
            new = np.tanh(x[2 * s:, t] + reset * g[2 * s:])
            if steps is not None:
                steps.append((h, keep, reset, new, g[2 * s:]))
            h = states[t] = h + real[t] * (1 - keep) * (new - h)
        return states

    def _unread(self, d_states: np.ndarray, real: np.ndarray, state: np.ndarray, steps: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the inputs and of the state weights of one pass."""
        d_x, d_state, d_h = np.empty((WINDOW, 3 * STATE, real.shape[1]), dtype=d_states.dtype), np.zeros_like(state), 0
        for t in range(WINDOW - 1, -1, -1):
            h, keep, reset, new, g_new = steps[t]
            d_h = d_h + d_states[t]
            d_out = real[t] * d_h
            d_new = d_out * (1 - keep) * (1 - new * new)
            d_keep = d_out * (h - new) * keep * (1 - keep)
            d_reset = d_new * g_new * reset * (1 - reset)
            d_x[t] = np.concatenate([d_keep, d_reset, d_new])
            d_g = np.concatenate([d_keep, d_reset, d_new * reset])
            d_state += h @ d_g.T
            d_h = d_h - d_out * (1 - keep) + state @ d_g
        return d_x, d_state

    def forward(self, inputs: np.ndarray, windows: np.ndarray, learning: bool = False) -> tuple[np.ndarray, tuple]:
        """Logit of each window, and what `backward` needs. `inputs` has a column for each distinct word."""
        real = (windows >= 0).T
        mask = real.astype(inputs.dtype)
        x = np.take(inputs, windows.T, axis=1)
        steps = ([], []) if learning else (None, None)
        ahead = self._read(x[:3 * STATE], mask, self.w["state"][0], steps[0])
        back = self._read(x[3 * STATE:, ::-1], mask[::-1], self.w["state"][1], steps[1])
        both = np.concatenate([ahead, back[::-1]], axis=1)
        energy = np.where(real, self.w["attention"] @ both, -1e9)
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tdn->dn", share, both)
        return self.w["output"] @ pooled + self.w["bias"][0], (mask, steps, both, share, pooled)

    def backward(self, error: np.ndarray, saved: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the upper weights, and of the inputs by place in the window."""
        mask, steps, both, share, pooled = saved
        d_pooled = self.w["output"][:, None] * error
        d_share = np.einsum("tdn,dn->tn", both, d_pooled)
        d_energy = share * (d_share - (share * d_share).sum(axis=0))
        d_both = share[:, None] * d_pooled + d_energy[:, None] * self.w["attention"][:, None]
        ahead, d_ahead = self._unread(d_both[:, :STATE], mask, self.w["state"][0], steps[0])
        back, d_back = self._unread(d_both[::-1, STATE:], mask[::-1], self.w["state"][1], steps[1])
        grads = {"output": pooled @ error, "bias": error.sum(keepdims=True), "attention": np.einsum("tn,tdn->d", d_energy, both),
                 "state": np.stack([d_ahead, d_back])}
        return grads, np.concatenate([ahead, back[::-1]], axis=1).transpose(0, 2, 1)

    def gradients(self, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over some windows."""
        used, windows_at = np.unique(windows, return_inverse=True)
        known = used[used >= 0]
        windows_at = windows_at.reshape(windows.shape) - (len(used) - len(known))
        few = Words.__new__(Words)
        few.word, few.sizes = words.word[known], words.sizes[known]
        few.piece = words.piece[np.repeat(words.piece_starts[known], few.sizes) + flat.ranges(few.sizes)]
        few.piece_starts = np.cumsum(few.sizes) - few.sizes
        vectors = self.vectors(few)
        logits, saved = self.forward(self.inputs(vectors), windows_at, learning=True)
        grads, d_x = self.backward(((_sigmoid(logits) - labels) / len(labels)).astype(np.float32), saved)
        at = windows_at.T.ravel()
        d_inputs = _sum_rows(d_x.reshape(len(at), -1)[at >= 0], at[at >= 0], len(known))
        d_vectors = d_inputs @ self.w["input"].T
        d_pieces = np.repeat(d_vectors[:, WIDTH:] / np.sqrt(few.sizes, dtype=np.float32)[:, None], few.sizes, axis=0)
        return grads | {"input": vectors.T @ d_inputs, "input_bias": d_inputs.sum(axis=0),
                        "word": _sum_rows(d_vectors[:, :WIDTH], few.word, WORD_ROWS), "piece": _sum_rows(d_pieces, few.piece, PIECE_ROWS)}

    def learn(self, words: Words, windows: np.ndarray, labels: np.ndarray, rate: float = 0.05) -> None:
        for k, g in self.gradients(words, windows, labels).items():
            self._squares[k] += g * g
            self.w[k] -= rate * g / np.sqrt(self._squares[k])

    def logits(self, words: Words, windows: np.ndarray) -> np.ndarray:
        inputs = self.inputs(self.vectors(words))
        return np.concatenate([np.zeros(0, dtype=np.float32), *(self.forward(inputs, windows[k:k + CHUNK])[0] for k in range(0, len(windows), CHUNK))])


def _sum_rows(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Row i is the sum of the values whose `at` is i."""
    out = np.zeros((n, values.shape[1]), dtype=np.float32)
    if len(at):
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.diff(at[order], prepend=-1))
        out[at[order][first]] = np.add.reduceat(values[order], first, axis=0)
    return out


def _worst(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    out = np.full(n, -np.inf)
    np.maximum.at(out, text, scores)
    return out


def fit_texts(texts: pa.Array, toxic: np.ndarray, batches: int = BATCHES, seed: int = 1) -> Network:
    """Learn from labelled texts. Only some windows of a toxic text are toxic: at first all count, later the worst one."""
    net, rng = Network(seed), np.random.default_rng(seed)
    words = Words(*flat.flat_bytes(texts))
    windows, text = words.windows(WINDOW)
    if not len(text) or toxic.all() or not toxic.any():  # nothing to tell apart
        net.w["output"][:], net.w["bias"][:] = 0, 10 if len(toxic) and toxic.all() else -10
        return net
    used, learned = np.ones(len(text), dtype=bool), 0
    while learned < batches:
        if learned:
            scores = net.logits(words, windows)
            used = ~toxic[text] | (scores >= _worst(scores, text, len(toxic))[text])
        order = rng.permutation(np.flatnonzero(used))
        for k in range(0, len(order), BATCH):
            part = order[k:k + BATCH]
            net.learn(words, windows[part], toxic[text[part]].astype(np.float32))
            learned += 1
    return net


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> bytes:
    """Learn in one task from labelled texts, which the caller bounds (see `sample`). Returns the network's weights."""
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "text"])  # else the result depends on the order of arrival
        return pd.DataFrame({"weights": [fit_texts(pa.array(rows["text"], pa.string()), rows["toxic"].to_numpy(dtype=bool)).to_bytes()]})

    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), (F.col(label_col) == 1).alias("toxic"), F.xxhash64(text_col).alias("place"))
    found = rows.where("toxic is not null").groupBy().applyInPandas(learn, "weights binary").first()
    return found.weights if found else fit_texts(pa.array([], pa.string()), np.zeros(0, dtype=bool)).to_bytes()


def sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
           texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> DataFrame:
    """Up to `texts` documents of either label, none longer than `chars`. The choice depends on the ids only."""
    known = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias(label_col))
    chosen = [known.where(F.col(label_col) == x).orderBy(F.xxhash64(id_col), id_col).limit(texts) for x in (0, 1)]
    return (docs.select(id_col, text_col).join(F.broadcast(chosen[0].union(chosen[1])), id_col)
            .where(F.char_length(text_col) <= chars))


def score(docs: DataFrame, weights: bytes, text_col: str = "text") -> DataFrame:
    """Add `score`, from 0 to 1: the highest of all overlapping windows. A text without words, or NULL, scores 0.

    An input column named `score` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network.from_bytes(shared.value)
        for batch in batches:
            for rows, data, offsets in flat.text_blocks(batch, text_col, limit=1 << 20):
                words = Words(data, offsets)
                windows, text = words.windows(STEP)
                worst = _worst(net.logits(words, windows), text, len(rows))
                yield rows.append_column("score", pa.array(np.where(np.isinf(worst), 0.0, _sigmoid(worst))))

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(flat.releasing(add), f"{names}, score double")
