"""Operators on small rows built here, checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import keep_best
from ledgerlake.operators.html import _each_page
from ledgerlake.operators.textsearch import _block_first_k, contained_keywords, first_matches
from ledgerlake.operators.vectors import _Nearest, hashing_vector, nearest
from ledgerlake.plans.analytics import align_returns, correlate_returns


def test_keep_best_matches_brute_force(spark):
    rnd = random.Random(7)
    # One hot key holds a third of the rows; ties on the first ordering column are common.
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}", rnd.randint(0, 5), i, float(i)) for i in range(900)]
    rows.append((None, 9, 10_000, 1.0))
    df = spark.createDataFrame(rows, "key string, fetched int, seq int, value double")
    got = {r["key"]: (r["fetched"], r["seq"]) for r in
           keep_best(df, ["key"], [F.col("fetched"), -F.col("seq")]).collect()}
    want = {}
    for key, fetched, seq, _ in rows:
        best = want.get(key)
        if best is None or (fetched, -seq) > (best[0], -best[1]):
            want[key] = (fetched, seq)
    assert got == want


def _series(spark, rows):
    return spark.createDataFrame(
        [(e, dt.date(2024, 1, d), v) for e, d, v in rows], "entity string, date date, value double")


def test_aligned_returns_carry_forward_and_common_dates(spark):
    # A: 100, 110, (gap), 121, 133.1 and B: (none), 50, 55, 44, 66 over five days.
    rows = [("A", 1, 100.0), ("A", 2, 110.0), ("A", 4, 121.0), ("A", 5, 133.1),
            ("B", 2, 50.0), ("B", 3, 55.0), ("B", 4, 44.0), ("B", 5, 66.0)]
    got = align_returns(spark, _series(spark, rows)).orderBy("entity", "date").collect()
    assert [(r["entity"], r["date"].day) for r in got] == [("A", 3), ("A", 4), ("A", 5), ("B", 3), ("B", 4), ("B", 5)]
    assert [round(r["return"], 10) for r in got] == [0.0, 0.1, 0.1, 0.1, -0.2, 0.5]

    corr = {(r["entity_a"], r["entity_b"]): r["correlation"]
            for r in correlate_returns(spark, align_returns(spark, _series(spark, rows))).collect()}
    a, b = [0.0, 0.1, 0.1], [0.1, -0.2, 0.5]
    assert corr[("A", "B")] == pytest.approx(float(np.corrcoef(a, b)[0, 1]))
    assert round(corr[("A", "B")], 4) == 0.0822
    assert corr[("A", "B")] == corr[("B", "A")]
    assert corr[("A", "A")] == 1.0 and corr[("B", "B")] == 1.0


def test_correlation_null_for_constant_or_single_date(spark):
    rets = spark.createDataFrame(
        [(dt.date(2024, 1, d), e, r) for d, e, r in
         [(1, "A", 0.1), (2, "A", 0.1), (3, "A", 0.1), (1, "B", 0.2), (2, "B", -0.1), (3, "B", 0.4)]],
        "date date, entity string, return double")
    corr = {(r["entity_a"], r["entity_b"]): r["correlation"] for r in correlate_returns(spark, rets).collect()}
    assert len(corr) == 4
    assert corr[("A", "B")] is None and corr[("A", "A")] is None
    assert corr[("B", "B")] == 1.0

    one_day = rets.where(F.col("date") == dt.date(2024, 1, 2))
    assert all(r["correlation"] is None for r in correlate_returns(spark, one_day).collect())


def test_zero_previous_price_gives_no_return(spark):
    rows = [("A", 1, 0.0), ("A", 2, 5.0), ("A", 3, 6.0)]
    got = align_returns(spark, _series(spark, rows)).collect()
    assert [(r["date"].day, r["return"]) for r in got] == [(3, pytest.approx(0.2))]


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    items = rng.normal(size=(300, 8))
    items[17] = items[5]  # an exact tie, broken by the lower item id
    queries = rng.normal(size=(25, 8))
    queries[0] = items[5]
    idf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "item_id long, vec array<double>")
    qdf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(queries)], "query_id long, vec array<double>")
    # Small blocks force several passes over the items.
    got = nearest(spark, qdf, idf.repartition(4), k=3, max_block_rows=7).collect()
    by_query = {}
    for r in got:
        by_query.setdefault(r["query_id"], []).append((r["rank"], r["item_id"]))
    for q, vec in enumerate(queries):
        d = ((items - vec) ** 2).sum(axis=1)
        want = sorted(range(len(items)), key=lambda i: (d[i], i))[:3]
        assert [i for _, i in sorted(by_query[q])] == want
    assert [i for _, i in sorted(by_query[0])][:2] == [5, 17]


def test_nearest_without_broadcast_matches_broadcast(spark):
    rng = np.random.default_rng(4)
    items = rng.normal(size=(120, 5))
    queries = rng.normal(size=(30, 5))
    idf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "item_id long, vec array<double>")
    qdf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(queries)], "query_id long, vec array<double>")
    cols = ["query_id", "rank", "item_id"]
    small = nearest(spark, qdf, idf.repartition(3), k=4, max_block_rows=8, item_block_rows=11)
    # A zero broadcast limit forces the shuffled pairing of blocks.
    shuffled = nearest(spark, qdf, idf.repartition(3), k=4, max_block_rows=8, item_block_rows=11,
                       broadcast_limit_bytes=0)
    assert sorted(small.select(cols).collect()) == sorted(shuffled.select(cols).collect())
    assert small.count() == 30 * 4


def test_most_vectors_are_ruled_out_by_a_matrix_product(monkeypatch):
    rng = np.random.default_rng(5)
    items, queries = rng.normal(size=(40_000, 32)), rng.normal(size=(2000, 32))
    items[30_000:30_010] = items[7]  # ties, broken by the lower id
    queries[0] = items[7] + 1e-7
    items[100] = np.nan
    found = _Nearest(np.arange(2000), queries, 3)
    measured, keep = [], found._keep
    monkeypatch.setattr(found, "_keep", lambda row, *rest: (measured.append(len(row)), keep(row, *rest)))
    for at in range(0, len(items), 8000):
        found.add(np.arange(at, at + 8000), items[at:at + 8000])
    assert sum(measured) < 80_000_000 / 1000
    for q in range(0, 2000, 100):
        d = ((items - queries[q]) ** 2).sum(axis=1)
        assert found.item[q].tolist() == np.lexsort((np.arange(len(d)), d))[:3].tolist()


def test_few_scores_are_sorted_and_long_vectors_do_no_harm(monkeypatch):
    rng = np.random.default_rng(6)
    items, queries = rng.normal(size=(20_000, 16)), rng.normal(size=(600, 16))
    items[::1000] *= 1e4
    found = _Nearest(np.arange(600), queries, 3)
    keep, partition, measured, ordered = found._keep, np.partition, [], []
    monkeypatch.setattr(found, "_keep", lambda row, *rest: (measured.append(len(row)), keep(row, *rest)))
    monkeypatch.setattr(np, "partition", lambda a, *rest, **named: (ordered.append(a.size), partition(a, *rest, **named))[1])
    found.add(np.arange(20_000), items)
    assert sum(ordered) < 12_000_000 / 20 and sum(measured) < 12_000_000 / 200
    for q in range(0, 600, 50):
        d = ((items - queries[q]) ** 2).sum(axis=1)
        assert found.item[q].tolist() == np.lexsort((np.arange(len(d)), d))[:3].tolist()


def test_nearest_of_single_precision_vectors_with_many_copies(spark):
    rng = np.random.default_rng(8)
    items, queries = rng.normal(size=(40, 6)).astype(np.float32), rng.normal(size=(30, 6)).astype(np.float32)
    items = items[rng.integers(0, 40, 700)]
    idf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "item_id long, vec array<float>")
    qdf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(queries)], "query_id long, vec array<float>")
    found = nearest(spark, qdf, idf, k=3, max_block_rows=4, item_block_rows=9, broadcast_limit_bytes=0).orderBy("query_id", "rank").collect()
    for q, vec in enumerate(queries.astype(np.float64)):
        d = ((items - vec) ** 2).sum(axis=1)
        want = np.lexsort((np.arange(len(d)), d))[:3]
        assert [(r["item_id"], r["distance"]) for r in found[3 * q:3 * q + 3]] == [(i, pytest.approx(d[i])) for i in want]


def test_keyword_hits_are_handed_over_block_by_block():
    pairs = pa.record_batch({"kb": [0, 1, 0], "keywords": [["cash", "debt"], ["risk"], ["cash", "debt"]],
                             "doc_ids": [["b", "a", "c"], ["b", "a", "c"], ["d"]], "texts": [["CASH", "cash debt", "Cash risk"]] * 2 + [["debt"]]})
    found = [sorted(zip(b["keyword"].to_pylist(), b["doc_id"].to_pylist())) for b in _block_first_k(2)(iter([pairs]))]
    assert found == [[("cash", "a"), ("cash", "b"), ("debt", "a")], [("risk", "c")], [("debt", "d")]]


def test_few_pages_are_python_objects_at_once():
    bodies = pa.array(["<p>a</p>", None] * 500)
    tracemalloc.start()
    texts = _each_page(lambda body: body and "x" * 100_000, bodies, pa.string())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(texts) == 1000 and texts.null_count == 500 and peak < 10e6


def test_first_matches_matches_brute_force(spark):
    rnd = random.Random(11)
    words = ["alpha", "beta", "gamma", "delta", "risk", "cash", "debt"]
    docs = [(f"d{i:03d}", " ".join(rnd.choice(words).upper() if rnd.random() < 0.3 else rnd.choice(words)
                                   for _ in range(rnd.randint(0, 6)))) for i in range(120)]
    docs.append(("d999", None))
    ddf = spark.createDataFrame(docs, "doc_id string, text string").repartition(5)
    kws = spark.createDataFrame([(w,) for w in ["alpha", "risk", "ta", "zzz", "", "cash"]], "keyword string")
    got = {}
    for r in first_matches(spark, kws, ddf, k=3, max_block_keywords=2).collect():
        got.setdefault(r["keyword"], []).append(r["doc_id"])
    for kw in ["alpha", "risk", "ta", "zzz", "cash"]:
        want = sorted(d for d, t in docs if t is not None and kw in t.lower())[:3]
        assert sorted(got.get(kw, [])) == want
    # Tiny document blocks and a zero broadcast limit force the shuffled pairing of blocks.
    shuffled = first_matches(spark, kws, ddf, k=3, max_block_keywords=2, max_block_chars=20, broadcast_limit_bytes=0)
    assert sorted(shuffled.collect()) == sorted(first_matches(spark, kws, ddf, k=3).collect())


def test_contained_keywords_matches_brute_force(spark):
    rnd = random.Random(12)
    words = ["APPLE", "APP", "PLE", "BANK OF", "ÉTOILE", "OF", "Z"]
    docs = [(i, " ".join(rnd.choice(words + ["x", "bank", "of"]) for _ in range(rnd.randint(0, 5)))) for i in range(80)]
    docs += [(900, None), (901, "")]
    ddf = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    kws = spark.createDataFrame([(w,) for w in words + ["APP", "", None, "NOWHERE"]], "keyword string")
    want = sorted((w, str(d)) for w in set(words) for d, t in docs if t is not None and w in t)
    for limit in (128 << 20, 0):
        got = contained_keywords(spark, kws, ddf, max_block_keywords=3, max_block_chars=15,
                                 broadcast_limit_bytes=limit).collect()
        assert sorted((r["keyword"], r["doc_id"]) for r in got) == want


def test_require_columns_checks_rows_then_columns(spark):
    from ledgerlake.operators.quality import InvalidFrame, require_columns

    df = spark.createDataFrame([("A", 1.0)], "ticker string, close double")
    assert require_columns(df, ["ticker", "close"]) is df
    with pytest.raises(InvalidFrame, match="missing required columns: date"):
        require_columns(df, ["ticker", "date"])
    # Emptiness is reported before missing columns.
    with pytest.raises(InvalidFrame, match="empty"):
        require_columns(df.limit(0), ["date"])


def test_hashing_vector_is_unit_length_and_deterministic():
    v = hashing_vector("Revenue grew as cash rose")
    assert v == hashing_vector("revenue grew as cash rose")
    assert math.isclose(sum(x * x for x in v), 1.0, rel_tol=1e-9)
    assert hashing_vector("   ") is None and hashing_vector(None) is None


def test_correlation_blocks_match_numpy(spark):
    from ledgerlake.operators.correlation import correlation_pairs

    rng = np.random.default_rng(5)
    n_dates, names = 40, [f"S{i:02d}" for i in range(11)]
    values = rng.normal(size=(len(names), n_dates))
    values[3] = 2.5  # a constant series
    values[7] = values[2] * 3 + 1  # perfectly correlated with S02
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=d), names[i], float(values[i, d]))
            for i in range(len(names)) for d in range(n_dates)]
    series = spark.createDataFrame(rows, "date date, entity string, value double")
    # Blocks of three force pairs within and across blocks.
    got = {(r["entity_a"], r["entity_b"]): r["correlation"] for r in correlation_pairs(series, block_size=3).collect()}
    assert len(got) == len(names) ** 2
    want = np.corrcoef(values)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if 3 in (i, j):
                assert got[(a, b)] is None
            elif i == j:
                assert got[(a, b)] == 1.0
            else:
                assert got[(a, b)] == pytest.approx(want[i, j], abs=1e-12)
                assert got[(a, b)] == got[(b, a)]
    assert got[("S02", "S07")] == pytest.approx(1.0)
