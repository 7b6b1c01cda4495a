"""Market panels over small price tables that are made up here."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import market

MONDAY = dt.date(2024, 1, 1)


def _day(n: int) -> dt.date:
    return MONDAY + dt.timedelta(days=n)


def test_second_source_fills_gaps(spark):
    schema = "ticker string, date date, source string, open double, high double, low double, close double, volume bigint"
    row = lambda day, source, close, volume=None: ("AB", _day(day), source, None, None, None, close, volume)
    first = spark.createDataFrame([row(0, "quotehub", 51.0), row(1, "quotehub", 5.0), row(3, "quotehub", 7.0)], schema)
    second = spark.createDataFrame([row(0, "avdaily", 50.0, 9), row(1, "avdaily", 0.0), row(2, "avdaily", 6.0, 8)], schema)
    out = market.consolidate(first, second).orderBy("date").collect()
    assert [(r.source, r.close, r.volume, r.other_close, r.difference_percent) for r in out] == [
        ("quotehub", 51, None, 50, 2), ("quotehub", 5, None, 0, None), ("avdaily", 6, 8, None, None), ("quotehub", 7, None, None, None)]


def test_missing_ranges_match_a_plain_count(spark):
    rng = random.Random(4)
    rows = {(t, _day(n)) for t in "ABCDEFGH" for n in range(40) if n not in (9, 10) and rng.random() < (0.15 if n % 7 > 4 else 0.5)}
    rows |= {("X", _day(3)), ("X", _day(8)), ("Y", _day(3)), ("Y", _day(5)), ("Y", _day(8))}
    trading = sorted({d for _, d in rows if d.weekday() < 5})
    want = []
    for t in sorted({t for t, _ in rows}):
        own = {d for u, d in rows if u == t}
        run = []
        for d in [d for d in trading if min(own) < d < max(own)] + [None]:
            if d is not None and d not in own:
                run.append(d)
            elif run:
                want.append((t, run[0], run[-1], len(run)))
                run = []
    got = market.missing_ranges(spark.createDataFrame(sorted(rows), "ticker string, date date"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert ("X", _day(4), _day(7), 2) in want and ("Y", _day(4), _day(7), 2) in want


def test_beta(spark):
    rng = random.Random(3)
    rows = [(t, _day(n), rng.uniform(50, 60)) for t in ("M", "A") for n in range(90) if (t, n) not in (("M", 5), ("A", 7))]
    rows += [("A", _day(200), 0.0), ("M", _day(200), 5.0), ("flat", _day(0), None)] + [("flat", _day(n), 3.0) for n in range(1, 80)]
    out = {(r.ticker, r.date): r for r in market.rolling_beta(spark.createDataFrame(rows, "ticker string, date date, close double"), "M", 70).collect()}
    price = {(t, d): c for t, d, c in rows}
    days = [_day(n) for n in range(90) if n not in (5, 7)]
    moves = lambda t: [price[t, b] / price[t, a] - 1 for a, b in zip(days, days[1:])]
    own, index = moves("A")[-70:], moves("M")[-70:]
    last = out["A", _day(89)]
    assert last.n_returns == 70 and last.beta == pytest.approx(statistics.covariance(own, index) / statistics.variance(index))
    assert last.correlation == pytest.approx(statistics.correlation(own, index))
    assert last.volatility_percent == pytest.approx(statistics.stdev(own) * 252 ** 0.5 * 100)
    assert out["M", _day(89)].beta == pytest.approx(1) and ("A", _day(0)) not in out and ("A", _day(200)) not in out
    assert out["A", days[59]].beta is None and out["A", days[60]].beta is not None
    flat = out["flat", _day(79)]
    assert (flat.beta, flat.correlation, flat.volatility_percent) == (0, None, 0)


def test_values_are_carried_forward(spark):
    days = spark.createDataFrame([(_day(n),) for n in (1, 2, 4, 8)], "date date")
    series = spark.createDataFrame([("i", "a", _day(-30), 1.0), ("i", "a", _day(3), 2.0), ("i", "a", _day(4), None), ("i", "a", _day(9), 3.0),
                                    ("i", "b", _day(2), 5.0), ("j", "b", _day(20), 6.0)], "series_type string, series string, date date, value double")
    out = market.carried_forward(series, days).orderBy("series", "date").collect()
    n = lambda d: (d - MONDAY).days
    assert [(r.series, n(r.date), r.value, n(r.value_date)) for r in out] == [
        ("a", 1, 1, -30), ("a", 2, 1, -30), ("a", 4, 2, 3), ("a", 8, 2, 3), ("b", 2, 5, 2), ("b", 4, 5, 2), ("b", 8, 5, 2)]
    assert market.carried_forward(series, days.where(F.lit(False))).count() == 0
