"""Warehouse merges: ids, repeated loads, placeholders and state that outlives an application."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.html import html_to_text, table_cells
from ledgerlake.plans.warehouse import export_result
from ledgerlake.session import checkpoint_root, state_dir
from ledgerlake.sources import payloads


def test_state_does_not_depend_on_the_application(spark):
    folder, _, application = spark.sparkContext.getCheckpointDir().removeprefix("file:").rstrip("/").rpartition("/")
    assert application and checkpoint_root(spark).removeprefix("file:").rstrip("/") == folder
    assert state_dir(spark, "x", "s3://landing/a/") == state_dir(spark, "x", "s3://landing/a")


@pytest.mark.parametrize(("body", "valid"), [
    ('{"a":1,"a":2}', True), ('{"a":"' + "x" * 20_000_000 + '"}', True), ('{"a":[1,2', False), ("<html></html>", False), (None, False)])
def test_json_bodies(spark, body, valid):
    row = spark.createDataFrame([(body,)], "payload string").select(payloads.is_json(F.col("payload"))).first()
    assert row[0] is valid


def test_export_keeps_text(spark, scratch):
    # Made-up text that is awkward in CSV.
    rows = spark.createDataFrame([(1, "  a "), (2, 'two\nlines, "quoted"'), (3, ""), (4, None), (5, "back\\slash")], "k int, t string")
    assert sorted(map(tuple, export_result(rows, scratch).collect())) == sorted(map(tuple, rows.collect()))


def test_text_nodes_end_at_tags_only():
    assert html_to_text("<p>margin < 5% of sales</p><p>a<!-- x -->b</p>") == "margin < 5% of sales\na\nb"


def test_file_table_cells():
    page = '<table class="x tableFile"><tr><th>Type</th><th>Document</th></tr><tr><td>10-K</td><td><a href="/ix?doc=/a.htm">a</a></td></tr></table><table class="tableFile"><tr><td>no</td></tr></table>'
    assert table_cells(page, "tableFile") == [
        [{"text": "Type", "links": []}, {"text": "Document", "links": []}],
        [{"text": "10-K", "links": []}, {"text": "a", "links": ["/ix?doc=/a.htm"]}]]


def test_odd_declarations_stop_no_page():
    assert html_to_text("<!DOCTYPE x [<!ENTITY a 'b'>]><p>a<![foo[bar]]>b</p><![if !IE]><p>c<![endif]></p>") == "a\nb\nc"
    assert html_to_text("x<![").startswith("x")
    assert [[c["text"] for c in row] for row in table_cells("<![x[y]]><table class='t'><tr><td>1", "t")] == [["1"]]
