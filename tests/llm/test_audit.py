"""The filter audit against plain replays of every order; all texts are made up here."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from ledgerlake.llm import audit, queries


def _fails(text, words):
    return (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)))


def _replay(docs, labels):
    """Apply the filters one after another, in every order."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    rows, shapley = {}, Counter()
    flags = [(lang or "", (*_fails(t or "", re.findall(r"[^\x20\x09-\x0D]+", t or "")), first[t or ""] < i), labels.get(i, (None, None))) for i, t, lang in docs]
    for part in {f[0] for f in flags}:
        own = [f for f in flags if f[0] == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                k = "ABCDE".index(name)
                gone, left = [f for f in left if f[1][k]], [f for f in left if not f[1][k]]
                alone = sum(f[1][k] and sum(f[1]) == 1 for f in own)
                rows[part, "".join(order), step] = [len(left), len(gone), sum(f[1][k] for f in own) - len(gone), alone,
                                                    sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone)]
                shapley[part, name] += len(gone)
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def test_every_order(spark, scratch):
    rng = random.Random(4)
    texts = ["", None, "A" * 30, "a b " * 60, "a b " * 60 + "#", " ".join(f"w{i}" for i in range(120)), " ".join(f"W{i}X" for i in range(150)), "x | y"]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(300)]
    docs += docs[:3]  # repeated rows
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 3)}
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    out = queries.filter_interactions(spark, scratch)
    assert out.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, out.collect())) == _replay(docs, labels)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert queries.filter_interactions(spark, scratch).count() == 0


def test_rows_without_id(spark):
    rows = [(None, "k", True), (None, "k", True), (4, "k", True), (None, "m", False), (None, "m", False)]
    flagged = spark.createDataFrame(rows, "id bigint, text_key string, short boolean").selectExpr("*", "'' as lang")
    counted = audit.count_failures(flagged, "lang", {"A": "short", "E": ""}, [], key="text_key", doc_id="id", repeats="E")
    assert {r["mask"]: r.n for r in counted.collect()} == {1: 1, 3: 2, 0: 2}


def test_swaps_visit_every_order():
    items, seen = list("ABCDE"), {"ABCDE"}
    for i in audit.neighbour_swaps(5):
        items[i], items[i + 1] = items[i + 1], items[i]
        seen.add("".join(items))
    assert len(seen) == 120 == 1 + sum(1 for _ in audit.neighbour_swaps(5))
