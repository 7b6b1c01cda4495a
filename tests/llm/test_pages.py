"""Page operators over small pages that are made up here."""

from __future__ import annotations

import base64
import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import archives, extract, queries, urls


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""),
    ("<html><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n two<br>three <b>x</b>y.<p>Four</article><footer>End</footer>", "A & B\n\nOne two three xy.\n\nFour"),
    ("<body><ul class='menu'><li><a href='a'>a</a></ul><div id='text'><p>A long first sentence that is here.</p><script>var p = '</p>';</script><p>Another long sentence follows.</p></div>"
     "<div class='comments'><p>Great read, thank you so much for this!</p></div>", "A long first sentence that is here.\n\nAnother long sentence follows."),
    ("<html><head><title>T</title><meta charset=utf-8><body><article><p>Hello world</p></article>", "Hello world"),
    ("<head><title>T</title><p>No body tag.</p>", "No body tag."), ("<head><title>T</title>Bare text.", "Bare text."),
    ("<!DOCTYPE x [<!ENTITY a 'b'>]><article><p>One <![foo[bar]]>two.</p><![endif]-->", "One two."),
    ("<article><b><div>" + "<span>" * 20_000 + "deep" + "</i></b>" * 20_000 + "<p>one" * 20_000, "\n\n".join(["deep", *["one"] * 20_000])),
    ("<article><p>Cut off in an entity &am", "Cut off in an entity &am"),
    ("<div class='layout has-sidebar'><article><p>In a wrapper.</article><div class='sidebar'>Aside</div></div>", "In a wrapper."),
    ("<div class='sidebar'><article><p>In a marked wrapper.</article></div><div class='site-footer'>End of the page</div>", "In a marked wrapper."),
    ("<form id='page'><div><p>A form around the whole page.</p></div></form><footer>End</footer>", "A form around the whole page."),
    ("<article><p>One.</p><h2 id='related-work'>Related work</h2><p>Two.</p><section id='share-price'><h2 id='notice'>Notice</h2><p>Three.</p></section></article>",
     "One.\n\nRelated work\n\nTwo.\n\nNotice\n\nThree."),
    ("<article><p>Short.</p></article><div id='comments'><article class='comment'><p>A reply that is much longer than the page it is about.</article></div>", "Short."),
])
def test_main_text(html, text):
    assert extract.main_text(html) == text


LINKS = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(12))
SENTENCES = [f"Sentence {i} of a text that is long enough to look like an article, with a comma and an end." for i in range(6)]


@pytest.mark.parametrize("page", [
    "<div><div><ul>{links}</ul></div><div><h1>Title</h1>{text}</div><div><ul>{links}</ul></div></div>",
    "<div><ul>{links}</ul><h1>Title</h1>{text}<ul>{links}</ul></div>",
    "<div><div><div><ul>{links}</ul></div><h1>Title</h1><div><div>{text}</div><div><ul>{links}</ul></div></div></div></div>",
    "<main><div><ul>{links}</ul></div><h1><a href='/'>Title</a></h1><div>{text}</div></main>",
])
def test_pages_of_unnamed_elements(page):
    text = "".join(f"<p>{s}</p>" for s in SENTENCES)
    assert extract.main_text(f"<body>{page.format(links=LINKS, text=text)}</body>").split("\n\n") == ["Title", *SENTENCES]


def test_links_inside_text_stay():
    text = f"<p>{SENTENCES[0]}</p><ul>{LINKS}</ul><p>{SENTENCES[1]}</p><p>Short.</p>"
    assert extract.main_text(f"<div><div>{text}</div><p>The end.</p></div>").split("\n\n") == [
        SENTENCES[0], *(f"Topic {i}" for i in range(12)), SENTENCES[1], "Short.", "The end."]


def test_extract_keeps_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>", "c")], "page_id int, html string, chars string")
    assert extract.extract_text(pages).collect()[0].asDict() == {"page_id": 1, "chars": "c", "text": "x"}
    assert extract.extract_text(pages.withColumn("text", F.lit("old"))).first().text == "x"


def _arc(rows):
    """A version 2 archive of made-up pages (name, url, body), as bytes."""
    about = b"2 0 -\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    parts = [b"filedesc://pages.arc 0.0.0.0 20240101000000 text/plain 200 - - 0 - %d\n%s\n" % (len(about), about)]
    for name, url, body in rows:
        payload = (body or "").encode()
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(payload), payload)
        parts.append(b"%s 0.0.0.0 20240101000000 text/html 200 - - 0 %d %d\n%s\n" % (url.replace("\n", "%0A").encode(), name, len(block), block))
    return b"".join(parts)


def test_archive_round_trip(spark):
    bodies = ["<p>é</p>", "WARC/1.1\r\n\r\n", None, "", "<p>é</p>", "<p>é</p>", "x" * 100_000]
    rows = [(i, f"http://a.example/{i} b\n", b) for i, b in enumerate(bodies)]
    legacy = spark.createDataFrame([(_arc(rows[k::3]),) for k in range(3)], "content binary").repartition(3)
    records = archives.mark_revisits(archives.convert(legacy), "cast(name as bigint)")
    folder = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    archives.write_warc(records, folder, records_per_file=2)
    out = {int(r.name): r for r in archives.read_warc(spark, folder).collect()}
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        assert (out[i].payload_bytes, out[i].payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert out[i].payload is None or bytes(out[i].payload) == raw
    assert {i: r.refers_to_name for i, r in out.items() if r.record_type == "revisit"} == {3: "2", 4: "0", 5: "0"}


def test_arc_versions():
    about = b"1 0 X\nURL IP-address Archive-date Content-type Archive-length\n"
    one = b"filedesc://a 0.0.0.0 19970101000000 text/plain %d\n%s\nhttp://a/b c 1.2.3.4 19970102 text/html 5\nab\ncd\n" % (len(about), about)
    (fields, block), = archives.arc_records(one)
    assert block == b"ab\ncd" and fields["URL"] == "http://a/b c" and fields["Archive-date"] == "19970102"
    with pytest.raises(ValueError, match="shorter"):
        list(archives.arc_records(one[:-4]))


RULES = (("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "org", "/bad/"))


def test_url_rules(spark):
    given = [("http://X.A.net/en/1?q#f", "x.a.net", "/en/1", "a.net/en/", "allow"), ("http://a.net/de", "a.net", "/de", "net/", "block"),
             ("http://a.net", "a.net", "", None, "allow"), ("http://planet/x", "planet", "/x", None, "allow"), ("a.net/en/", "", "", None, "allow"), (None, "", "", None, "allow")]
    rows = urls.judge(spark.createDataFrame([(i, g[0]) for i, g in enumerate(given)], "page_id int, url string"), RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == given


def test_judged_urls_keep_their_columns(spark):
    rows = spark.createDataFrame([("http://a.org/bad/1", 1, "x", True, 2), ("http://b.example/1", 3, "y", None, 4)], "leaf string, learned int, Rule_Verdict string, bad boolean, _bad int")
    out = urls.judge(rows, RULES, url_col="leaf", bad_col="bad").orderBy("leaf")
    assert out.columns == ["leaf", "learned", "Rule_Verdict", "_bad", "host", "path", "rule", "verdict"]
    assert [(r.leaf, r.learned, r[2], r[3], r.verdict) for r in out.collect()] == [("http://a.org/bad/1", 1, "x", 2, "block"), ("http://b.example/1", 3, "y", 4, "allow")]


def test_learned_templates(spark):
    # Two sections of a host are blocked by rules throughout, so a third one without labels is taken to be alike.
    rules = [("block", "spam.org", "/a/"), ("block", "spam.org", "/b/"), ("allow", "fine.org", "/a/"), ("allow", "fine.org", "/b/")]
    found = [(f"http://{h}.org/{s}/{i}",) for h in ("spam", "fine") for s in "abc" for i in range(40)]
    out = urls.judge(spark.createDataFrame(found, "url string"), rules).where("rule is null").groupBy("host").agg(F.collect_set("verdict").alias("v")).collect()
    assert {r.host: r.v for r in out} == {"spam.org": ["block"], "fine.org": ["allow"]}


def test_labels_of_documents_judge_sections(spark, scratch):
    # Made-up documents: those of one section are labelled toxic or of low quality, those of the other are good.
    docs = [(i, f"First line {i}.\nSecond  line of {i}.") for i in range(80)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 20), int(20 <= i < 40)) for i in range(80) if i % 40 < 38], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pages = [(i, f"http://plain.example/{'bad' if i < 40 else 'good'}/{i}", f"<nav>Menu</nav><article><h1>Title</h1><p>{'</p><p>'.join(t.splitlines())}</p></article>") for i, t in docs]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    out = queries.url_filter(spark, scratch)
    assert out.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert {r.page_id: r.verdict for r in out.collect()} == {i: "block" if i < 40 else "allow" for i in range(80)}
