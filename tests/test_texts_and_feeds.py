"""Filing feeds, mentions, chunk synchronisation and reported figures over responses and texts that are made up here."""

from __future__ import annotations

import datetime as dt
import json
import re
import time
from ledgerlake.plans import companies
from ledgerlake.sources import payloads

PAYLOADS = "payload_id bigint, source string, endpoint string, request_key string, request_params string, fetched_at timestamp, http_status int, payload string"


def test_feed_fields_are_decoded(spark):
    entry = "<entry><content><x><accession-number><![CDATA[01-2]]></accession-number><filing-date>2024-01-0&#50;</filing-date>" \
            "<filing-href>{}</filing-href></x></content></entry>"
    feed = "<feed>" + "".join(entry.format(h) for h in ("a?b=1&#38;c&#x3D;2&amp;lt;", "a?b=1&c=2", " plain ", "")) + "</feed>"
    df = spark.createDataFrame([(1, "filerfeed", "filing_feed", "ab", "type=10-K", dt.datetime(2024, 2, 1), 200, feed)], PAYLOADS)
    rows = payloads.feed_entries(df).orderBy("entry_pos").collect()
    assert [r.filing_url for r in rows] == ["a?b=1&c=2&lt;", "a?b=1&c=2", "plain", None]
    assert {(r.accession_number, r.filing_date) for r in rows} == {("01-2", dt.date(2024, 1, 2))}


def _facts(entries, unit="USD"):
    return json.dumps({"cik": 7, "facts": {"gaap": {"Revenues": {"label": "R", "units": {unit: entries}}, "Empty": {"label": None}}}})


def test_latest_rows_of_companies(spark):
    day = lambda text: dt.date.fromisoformat(text)
    bars = [("AB", day("2023-01-02"), 9.0), ("AB", day("2023-03-01"), 4.0), ("AB", day("2023-03-02"), 7.0), ("AB", day("2024-02-29"), 5.0),
            ("new", day("2024-01-01"), 1.0), ("zero", day("2020-01-01"), 0.0), ("zero", day("2024-01-01"), 3.0)]
    out = companies.latest_prices(spark.createDataFrame(bars, "ticker string, date date, close double"))
    assert sorted(map(tuple, out.collect())) == [("AB", day("2024-02-29"), 5, 25), ("new", day("2024-01-01"), 1, None), ("zero", day("2024-01-01"), 3, None)]
    loaded = [("AB", "1", "10-K", day("2024-01-01")), ("AB", "3", "10-Q", day("2024-01-01")), ("AB", "4", "10-K", day("2023-01-01")), ("AB", "5", "10-K", None)]
    newest = companies.latest_filings(spark.createDataFrame(loaded, "ticker string, accession_number string, filing_type string, filing_date date"))
    assert [tuple(r) for r in newest.collect()] == [("AB", "3", "10-Q", day("2024-01-01"))]
