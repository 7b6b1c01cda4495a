"""Versions, nearest days, indicators and text changes over small tables that are made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.history import nearest
from ledgerlake.plans import facts, filing_trends, history

BARS = "ingest_seq bigint, fetched_at timestamp, ticker string, bar_date string, open double, high double, low double, close double, adj_close double, volume bigint"


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _bar(seq, hour, close, volume=None, ticker="AB", day="2024-01-02"):
    return seq, dt.datetime(2024, 2, 1, hour), ticker, day, None, float("nan"), 1.0, close, None, volume


def test_revisions_of_a_bar(spark, scratch):
    rows = [_bar(9, 1, 5.0), _bar(3, 1, 4.0), _bar(4, 2, 4.0), _bar(5, 3, 6.0), _bar(6, 4, 6.0, 10), _bar(7, 5, None), _bar(8, 6, 4.0),
            _bar(8, 6, 4.0), _bar(1, 2, 7.0, ticker=None), _bar(1, 2, 7.0, day="N/A"), _bar(2, 9, 1.0, day="2024-01-03")]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, BARS).repartition(3).write.parquet(f"{scratch}/price_bars.parquet")
    out = history.bar_revision_history(spark, scratch).orderBy("date", "version").collect()
    assert [(r.date.day, r.version, r.known_from.hour, r.known_to and r.known_to.hour, r.close, r.volume, r.high) for r in out] == [
        (2, 1, 1, 3, 4.0, None, None), (2, 2, 3, 4, 6.0, None, None), (2, 3, 4, 6, 6.0, 10, None), (2, 4, 6, None, 4.0, None, None),
        (3, 1, 9, None, 1.0, None, None)]


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_open_versions_are_the_stored_bars(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    current = history.bar_revision_history(spark, data_dir).where("known_to is null").select("ticker", "date", *facts.BAR_MEASURES)
    stored = facts.stored_bars(spark, data_dir).select(*current.columns)
    assert stored.count() > 0 and current.exceptAll(stored).count() == stored.exceptAll(current).count() == 0


def test_indicators():
    rng = random.Random(2)
    closes = [100 + rng.uniform(-5, 5) for _ in range(70)]
    out = history.indicators(pd.DataFrame({"date": range(70), "close": closes}).sample(frac=1, random_state=1))

    def exponential(values, n):
        level = [values[0]]
        for v in values[1:]:
            level.append(level[-1] + 2 / (n + 1) * (v - level[-1]))
        return level

    macd = [a - b for a, b in zip(exponential(closes, 12), exponential(closes, 26), strict=True)]
    assert out["macd"].tolist() == pytest.approx(macd, abs=1e-6)
    assert out["macd_signal"].tolist() == pytest.approx(exponential(macd, 9), abs=1e-6)
    assert out["sma_20"].isna().sum() == 19 and out["sma_20"].iloc[30] == pytest.approx(sum(closes[11:31]) / 20)
    assert out["sma_50"].isna().sum() == 49
    moves = [b - a for a, b in itertools.pairwise(closes)]
    rise, fall = (sum(max(s * m, 0) for m in moves[:14]) / 14 for s in (1, -1))
    want = [100 * rise / (rise + fall)]
    for m in moves[14:]:
        rise, fall = (13 * rise + max(m, 0)) / 14, (13 * fall + max(-m, 0)) / 14
        want.append(100 * rise / (rise + fall))
    assert out["rsi_14"].isna().sum() == 14 and out["rsi_14"].iloc[14:].tolist() == pytest.approx(want)
    flat = history.indicators(pd.DataFrame({"date": range(20), "close": [3.0] * 20}))
    assert flat["rsi_14"].isna().all() and (flat["macd"] == 0).all()


def test_indicators_of_all_stocks(spark, odd_dir):
    out = history.technical_indicators(spark, odd_dir)
    assert out.count() == facts.stock_facts(spark, odd_dir).count()
    assert out.where("isnan(sma_50) or isnan(rsi_14)").count() == 0 and out.where("sma_50 is not null").count() > 0


def test_nearest_days(spark):
    rng = random.Random(3)
    left = [(i, rng.choice(["a", "b", None]), rng.choice([None, *map(_day, range(12))])) for i in range(80)]
    right = [(k, _day(d), f"{k}{d}") for k in "ab" for d in (2, 3, 7)] + [(None, _day(1), "x"), ("a", None, "y")]
    ours, theirs = spark.createDataFrame(left, "id int, k string, day date"), spark.createDataFrame(right, "k string, day date, name string")
    for after, same_day in itertools.product((False, True), repeat=2):
        want = {}
        for i, k, day in left:
            known = [(d, n) for kk, d, n in right if kk == k and k and d and day and ((d > day if after else d < day) or (same_day and d == day))]
            want[i] = (min(known) if after else max(known))[1] if known else None
        got = nearest(ours, theirs, ["k"], "day", {"name": "found"}, after, same_day)
        assert got.columns == ["id", "k", "day", "found"] and {r.id: r.found for r in got.collect()} == want


def test_price_reaction(spark):
    closes = [("AB", 1, 50.0), ("AB", 2, 51.0), ("AB", 3, 55.0), ("^I", 0, 200.0), ("^I", 3, 210.0), ("Z", 1, 0.0), ("Z", 4, 2.0)]
    bars = spark.createDataFrame([(t, _day(d), c) for t, d, c in closes], "ticker string, date date, close double")
    events = spark.createDataFrame([("f1", "AB", _day(2)), ("f2", "AB", _day(1)), ("f3", "Z", _day(2)), ("f4", "ab", _day(2)), ("f5", "AB", None)],
                                   "accession_number string, ticker string, filing_date date")
    out = {r.accession_number: r for r in filing_trends.price_reaction(events, bars, "^I").collect()}
    assert tuple(out["f1"])[3:] == (_day(1), _day(3), pytest.approx(10), pytest.approx(5), pytest.approx(5))
    assert tuple(out["f2"])[3:] == (None, _day(2), None, None, None)
    assert tuple(out["f3"])[3:] == (_day(1), _day(4), None, pytest.approx(5), None)
    assert tuple(out["f4"])[3:] == tuple(out["f5"])[3:] == (None,) * 5


def test_phrase_similarity(spark):
    def shared(a, b, n):
        row = spark.range(1).select(*[filing_trends.phrases(F.split(F.lit(t), " "), n).alias(c) for t, c in ((a, "a"), (b, "b"))])
        return row.select((F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))).alias("s")).first().s
    assert shared("we sell tools.", "we sell new tools.", 2) == 0.25
    assert shared("one two", "one two", 5) == 1 and shared("one two", "one three", 5) == 0


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_section_changes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    from ledgerlake.plans import filings

    info = {r.accession_number: r for r in filings.loaded_filings(spark, data_dir).collect()}
    texts = {(r.accession_number, r.section): r.body.lower().split() for r in filings.filing_sections(spark, data_dir).collect()}
    want = {}
    for (name, section), words in texts.items():
        f = info[name]
        before = [(o.filing_date, o.accession_number) for (other, s), _ in texts.items() if s == section and (o := info[other]).ticker == f.ticker
                  and o.filing_type == f.filing_type and (o.filing_date, other) < (f.filing_date, name)]
        if before:
            old = texts[max(before)[1], section]
            a, b = ({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in (words, old))
            want[name, section] = (max(before)[1], len(words), len(old), len(a & b) / len(a | b))
    got = {(r.accession_number, r.section): tuple(r)[2:] for r in filing_trends.filing_section_changes(spark, data_dir).collect()}
    assert got == want and got
