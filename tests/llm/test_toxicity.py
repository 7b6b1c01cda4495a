"""The toxicity network: gradients by difference, windows by hand, and accuracy on texts it has not seen.

All texts are made up of syllables; "grub" words stand in for insults.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import flat, queries, toxicity

SYLLABLES = ["ka", "to", "mi", "ra", "lu", "né", "so"]


def _text(rng, toxic):
    words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(30, 120))]
    for _ in range(3 * toxic):
        words[rng.randrange(len(words))] = "grub" + rng.choice(SYLLABLES) + rng.choice(SYLLABLES)
    return " ".join(words)


def test_gradients(monkeypatch):
    words = toxicity.Words(*flat.flat_bytes(pa.array(["one two, three", "Two é " * 20])))
    windows, text = words.windows(toxicity.WINDOW)
    assert text.tolist() == [0, 1, 1] and (windows[0] >= 0).sum() == 3
    net, labels = toxicity.Network(), np.array([1.0, 0.0, 1.0], dtype=np.float32)
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}

    def loss():
        z = net.logits(words, windows)
        return float(np.mean(np.log1p(np.exp(z)) - labels * z))

    for name, grad in net.gradients(words, windows, labels).items():
        for at in np.argsort(-np.abs(grad), axis=None)[:3]:
            weight = net.w[name].reshape(-1)
            old = weight[at]
            weight[at] = old + 1e-2
            up = loss()
            weight[at] = old - 1e-2
            down = loss()
            weight[at] = old
            assert (up - down) / 2e-2 == pytest.approx(grad.reshape(-1)[at], rel=0.05, abs=1e-5), name


def test_windows_overlap_and_reach_the_end():
    words = toxicity.Words(*flat.flat_bytes(pa.array([" ".join(f"w{i}" for i in range(61)), None, "", "x"])))
    windows, text = words.windows(toxicity.STEP)
    seen = [[int(i) for i in w if i >= 0] for w in windows]
    assert text.tolist() == [0, 0, 0, 0, 3]
    assert seen[:4] == [words.ids[k:min(k + 24, 61)].tolist() for k in range(0, 61, 16)]


def test_held_out_accuracy(spark, scratch):
    rng = random.Random(8)
    rows = [(i, _text(rng, i % 3 == 0), "x") for i in range(600)]
    odd = [(600, None, None), (601, "", ""), (602, " \n#", ""), (None, _text(rng, True), ""), (603, _text(rng, False) * 300 + " grubkato", ""), rows[0]]
    spark.createDataFrame(rows + odd, "doc_id bigint, text string, score string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 3 == 0)) for i in range(600)] + [(0, 1), (5, None), (10**6, 1), (None, 1)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    out = queries.toxicity_scores(spark, scratch).collect()
    assert len(out) == 606
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out)
    held = [r for r in out if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held) >= 0.95 * len(held)
    by_id = {r.doc_id: r.score for r in out}
    assert by_id[600] == by_id[601] == by_id[602] == 0 and by_id[603] >= 0.5


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "ka to")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    weights = toxicity.fit(toxicity.sample(docs, labels))
    assert toxicity.score(docs, weights).first().score < 0.5
    assert toxicity.score(docs.where("false"), weights).count() == 0
