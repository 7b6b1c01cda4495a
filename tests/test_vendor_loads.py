"""Loads of the second vendor and of company metrics over responses that are made up here."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from ledgerlake.plans import vendor_loads

PAYLOADS = "payload_id bigint, source string, endpoint string, request_key string, request_params string, fetched_at timestamp, http_status int, payload string"


def _prices(days: dict[str, tuple]) -> str:
    names = ["1. open", "2. high", "3. low", "4. close", "5. adjusted close", "6. volume", "7. dividend amount", "8. split coefficient"]
    return json.dumps({"Meta Data": {}, "Time Series (Daily)": {
        day: dict(zip(names, ("1", "9999", "1", close, close, "10.0", "0.5", split), strict=True)) for day, (close, split) in days.items()}})


def _landing(spark, scratch, rows):
    at = lambda day: dt.datetime(2024, 5, day, 23, 30)
    spark.createDataFrame([(i, "v", e, k, "", at(d), status, body) for i, e, k, d, status, body in rows], PAYLOADS).write.parquet(f"{scratch}/vendor_payloads.parquet")


@pytest.mark.parametrize("load", [vendor_loads.etl_adjusted_prices, vendor_loads.etl_company_metrics])
def test_odd_landing(spark, odd_dir, load):
    out = load(spark, odd_dir)
    keys = ["ticker", "date", *(["source"] if "source" in out.columns else [])]
    assert out.count() == out.select(*keys).distinct().count() > 0


@pytest.mark.parametrize("load", [vendor_loads.etl_adjusted_prices, vendor_loads.etl_company_metrics, vendor_loads.etl_company_facts])
def test_nothing_landed(spark, scratch, load):
    _landing(spark, scratch, [])
    assert load(spark, scratch).count() == 0
