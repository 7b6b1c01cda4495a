"""Batch rules for stock bars, and reads that are bounded to the newest days, over bars that are made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.plans import analytics, quality

BARS = ("ingest_seq bigint, fetched_at timestamp, ticker string, bar_date string, open double, high double, low double, "
        "close double, adj_close double, volume bigint")


@pytest.fixture()
def landing(spark, scratch, sf_tiny):
    one, two = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)
    rows = [(1, one, "A", "2024-01-02", 10.0, 12.0, 9.0, 11.0, None, 5), (2, one, "B", "2024-01-03", 10.0, 9.5, 9.0, 11.0, None, -5),
            (3, two, "A", "2024-01-03", 20.0, 22.0, 9.0, 21.0, 2e6, 5), (3, two, "A", "2024-01-03", 20.0, 22.0, 9.0, 21.0, 2e6, 5),
            (4, two, None, "N/A", 1.0, 1.0, 2.0, float("nan"), None, None), (5, two, "B", "2024-01-04", 1.0, 1.0, 1.0, None, None, None)]
    spark.createDataFrame(rows, BARS).write.parquet(f"{scratch}/price_bars.parquet")
    spark.read.parquet(f"{sf_tiny}/instrument_catalog.parquet").write.parquet(f"{scratch}/instrument_catalog.parquet")
    return scratch


def test_stock_batch_rules(spark, landing):
    got = {r.rule: (r.severity, r.n_bad, r.n_batches) for r in quality.dq_stock_prices(spark, landing).collect()}
    error, warning = "ERROR", "WARNING"
    assert got == {
        "null_ticker": (error, 1, 1), "invalid_date": (error, 1, 1), "null_close": (error, 2, 1), "negative_price": (error, 0, 0),
        "negative_volume": (error, 1, 1), "high_below_low": (error, 1, 1), "duplicate_ticker_date": (error, 1, 1),
        "tolerated_null_close": (warning, 0, 0), "price_above_million": (warning, 2, 1), "high_below_open_or_close": (warning, 1, 1),
        "low_above_open_or_close": (warning, 1, 1)}


def test_latest_day_reads_no_older_bars(spark, landing):
    latest = analytics.latest_snapshot(spark, landing)
    assert sorted((r.entity, r.value) for r in latest.collect()) == [("A", 21.0), ("B", 11.0)]
    assert "GreaterThanOrEqual(bar_date,2024-01-03)" in latest._jdf.queryExecution().toString()
    assert [(r.entity, r.value) for r in analytics.recent_rows(spark, landing, n=3).collect()] == [("A", 21.0), ("B", 11.0), ("A", 11.0)]
