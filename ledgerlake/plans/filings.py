"""Filing loads and text mining.

Feeds give filing metadata, the ticker map gives filer ids, index pages name
the main document, and the fetched pages give the text. Section splitting,
statistics, money mentions and risk terms are one narrow projection per
filing (no shuffle); only the joins between filings and pages shuffle, on the
accession number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators.dedup import keep_best
from ..operators.html import file_table, html_text
from ..operators.merge import number_rows
from ..sources import payloads, tables
from .dimensions import company_dimension, filing_types

PRIMARY_FORMS = ("10-K", "10-Q", "8-K", "10-K/A", "10-Q/A")
FILING_COLUMNS = ("accession_number", "ticker", "cik", "filing_type", "filing_date", "accepted_at",
                  "filing_url", "file_number", "document_url")


def _feed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    vp = tables.vendor_payloads(spark, data_dir)
    entries = payloads.feed_entries(vp)
    cols = ["ticker", "filing_type", "filing_date", "accepted_at", "filing_url", "file_number"]
    return keep_best(entries, ["accession_number"],
                     [F.col("fetched_at"), F.col("payload_id"), -F.col("entry_pos")], cols)


def filing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed filings whose ticker has no filer id in the newest ticker map."""
    filings = _feed_filings(spark, data_dir)
    ciks = payloads.latest_ticker_map(tables.vendor_payloads(spark, data_dir))
    return filings.join(ciks, "ticker", "left_anti").select(
        "accession_number", "ticker", "filing_type", F.lit("unmapped_ticker").alias("reason"))


def latest_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The newest fetch of each page of one kind, per accession number (index) or per url (document)."""
    docs = tables.filing_documents(spark, data_dir).where(F.col("page_kind") == kind)
    key = "accession_number" if kind == "index" else "url"
    others = [c for c in ("page_id", "accession_number", "url", "fetched_at", "content_type", "body") if c != key]
    return keep_best(docs, [key], [F.col("fetched_at"), F.col("page_id")], others)


def main_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main document url per filing from its newest index page (NULL when no listed file qualifies)."""
    idx = latest_pages(spark, data_dir, "index")
    listed = idx.select("accession_number", F.col("url").alias("page"), file_table("body").alias("cells"))
    heads = F.transform(F.get("cells", F.lit(0)), lambda c: F.lower(c["text"]))
    rows = listed.withColumn("heads", heads).select("accession_number", "page", "heads", F.posexplode(F.slice("cells", 2, 1 << 20)).alias("pos", "row"))

    def cell(head: str) -> Column:
        return F.get("row", F.array_position("heads", F.lit(head)).cast("int") - 1)

    # The document's own link, or else the first one of the row; the inline viewer names the file behind `doc=`.
    link = F.coalesce(F.get(cell("document")["links"], F.lit(0)), F.get(F.flatten(F.col("row.links")), F.lit(0)))
    rows = rows.withColumns({"link": F.regexp_replace(link, r"^.*/ix\?doc=/?", "/"), "doc_type": F.coalesce(cell("type")["text"], F.lit("")),
                             "desc": F.lower(F.coalesce(cell("description")["text"], F.lit("")))})
    site, folder = F.regexp_extract("page", r"^[A-Za-z]+://[^/]+", 0), F.regexp_extract("page", r"^.*/", 0)
    rows = rows.withColumn("url", F.when(F.col("link").rlike("^[A-Za-z]+://"), F.col("link"))
                           .when(F.col("link").startswith("/"), F.concat(site, "link")).otherwise(F.concat(folder, "link")))
    name, desc = F.lower("link"), F.col("desc")
    html = name.endswith(".htm") | name.endswith(".html")
    rank = (F.when(html & F.col("doc_type").isin(*PRIMARY_FORMS), 1)
            .when(html & ~name.contains("filingsummary") & ~desc.contains("exhibit"), 2)
            .when(name.endswith(".txt") & (desc.contains("complete") | desc.contains("submission")), 3)
            .when(name.endswith(".txt"), 4))
    ranked = rows.select("accession_number", rank.alias("rank"), "pos", "url")
    ranked = ranked.where(F.col("rank").isNotNull())
    best = ranked.groupBy("accession_number").agg(F.min_by("url", F.struct("rank", "pos")).alias("document_url"))
    return idx.select("accession_number").join(best, "accession_number", "left")


def loaded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per filing of a mapped ticker: metadata, filer id and main document url."""
    vp = tables.vendor_payloads(spark, data_dir)
    filings = _feed_filings(spark, data_dir).join(payloads.latest_ticker_map(vp).select("ticker", "cik"), "ticker")
    filings = filings.join(main_documents(spark, data_dir), "accession_number", "left")
    return filings.select(*FILING_COLUMNS)


def filing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each loaded filing from its main document, or from its index page when none is named."""
    filings = loaded_filings(spark, data_dir).select("accession_number", "document_url")
    docs = latest_pages(spark, data_dir, "document").select(
        F.col("url").alias("document_url"), "content_type", "body")
    from_doc = filings.where(F.col("document_url").isNotNull()).join(docs, "document_url") \
        .select("accession_number", F.lit("document").alias("text_source"), "content_type", "body")
    idx = latest_pages(spark, data_dir, "index").select("accession_number", "content_type", "body")
    from_idx = filings.where(F.col("document_url").isNull()).join(idx, "accession_number") \
        .select("accession_number", F.lit("index").alias("text_source"), "content_type", "body")
    pages = from_doc.unionByName(from_idx)
    is_html = F.col("content_type") == "text/html"
    html = pages.where(is_html).select("accession_number", "text_source", html_text("body").alias("text"))
    plain = pages.where(~is_html).select("accession_number", "text_source",
                                         F.translate(F.col("body"), "\u00a0", " ").alias("text"))
    return html.unionByName(plain).withColumn("n_chars", F.length("text").cast("int"))


# ------------------------------------------------------------------ mining

def filing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named report sections of each filing's normalised text."""
    t = filing_text(spark, data_dir)
    return t.select("accession_number", F.inline(tx.sections(tx.normalize(F.col("text")))))


def section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, word, sentence and average-length statistics of every section."""
    s = filing_sections(spark, data_dir)
    return s.select("accession_number", "section", *tx.section_stats(F.col("body")))


def _mda_body(sections_col):
    mda = F.filter(sections_col, lambda s: s["section"] == "mda")
    return F.coalesce(F.get(mda, 0)["body"], F.lit(""))


def _risk_body(sections_col):
    risk = F.filter(sections_col, lambda s: s["section"] == "risk_factors")
    return F.get(risk, 0)["body"]


def financial_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar amounts after revenue, income, EPS, cash and debt cues in each MD&A section."""
    t = filing_text(spark, data_dir).select("accession_number", tx.sections(tx.normalize(F.col("text"))).alias("s"))
    mda = _mda_body(F.col("s"))
    items = [F.struct(F.lit(k).alias("metric"), tx.mentions(mda, k).alias("values")) for k in tx.MENTION_KEYS]
    return t.select("accession_number", F.inline(F.array(*items)))


def risk_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-term counts in each filing's (raw) risk-factors section, ranked."""
    t = filing_text(spark, data_dir).select("accession_number", tx.sections(F.col("text")).alias("s"))
    counts = t.select("accession_number", F.posexplode(tx.risk_counts(_risk_body(F.col("s")))).alias("pos", "k"))
    return counts.select("accession_number", F.col("k.keyword").alias("keyword"), F.col("k.count").alias("count"),
                         (F.col("pos") + 1).cast("int").alias("rank"))


def analyze_text(text_df: DataFrame) -> DataFrame:
    """The stored analysis record of each filing text, computed in one projection."""
    norm = tx.sections(tx.normalize(F.col("text")))
    df = text_df.select("accession_number", "text", norm.alias("s"), tx.sections(F.col("text")).alias("raw_s"))

    def words_of(name):
        body = F.get(F.filter(F.col("s"), lambda s: s["section"] == name), 0)["body"]
        return F.when(body.isNotNull(), tx.word_count(body))

    mda = _mda_body(F.col("s"))
    lists = {k: tx.mentions(mda, k) for k in tx.MENTION_KEYS}
    n_mentions = sum((F.size(v) for v in lists.values()), F.lit(0))
    return df.select(
        "accession_number", F.size("s").cast("int").alias("sections_found"),
        words_of("business").alias("business_word_count"), words_of("risk_factors").alias("risk_factors_word_count"),
        words_of("mda").alias("mda_word_count"), words_of("financials").alias("financials_word_count"),
        tx.word_count(F.col("text")).alias("total_word_count"), F.length("text").cast("int").alias("total_char_count"),
        n_mentions.cast("int").alias("financial_mentions_count"),
        *[v.alias(f"{k}_mentions") for k, v in lists.items()],
        tx.risk_counts(_risk_body(F.col("raw_s"))).alias("risk_keywords"))


def filing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analysis record per filing text: section and word counts, mentions and risk terms."""
    return analyze_text(filing_text(spark, data_dir))


# ----------------------------------------------------------------- reports

def filing_list(spark: SparkSession, data_dir: str, ticker: str | None = None, filing_type: str | None = None,
                only_with_text: bool = False, limit: int | None = 10) -> DataFrame:
    """Loaded filings newest first with text size, filtered and limited."""
    from pyspark.sql import Window

    f = loaded_filings(spark, data_dir)
    if ticker is not None:
        f = f.where(F.col("ticker") == ticker)
    if filing_type is not None:
        f = f.where(F.col("filing_type") == filing_type)
    sizes = filing_text(spark, data_dir).select("accession_number", "n_chars")
    f = f.join(sizes, "accession_number", "left").withColumn("n_chars", F.coalesce("n_chars", F.lit(0)))
    if only_with_text:
        f = f.where(F.col("n_chars") > 0)
    order = [F.col("filing_date").desc(), F.col("accession_number").asc()]
    if limit is not None:
        # At most ``limit`` rows reach the one ordered window.
        f = f.orderBy(*order).limit(int(limit))
        ranked = f.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        # Every filing: numbered over range partitions, not in one task.
        ranked = number_rows(f, order, "rank").withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", "accession_number", "ticker", "filing_type", "filing_date", "filing_url",
                         "n_chars", F.when(F.col("n_chars") > 0, "Yes").otherwise("No").alias("has_text"))


def filings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per form with its catalog description and category, plus the overall total."""
    f = loaded_filings(spark, data_dir)
    from pyspark.sql import Window

    per = f.groupBy("filing_type").agg(F.count(F.lit(1)).alias("n_filings"))
    per = per.join(filing_types(spark, data_dir), "filing_type", "left")
    # One row per form type, so the total is a window over a handful of rows.
    total = F.sum("n_filings").over(Window.partitionBy(F.lit(1))).cast("bigint")
    return per.select("filing_type", "description", "category", "n_filings", total.alias("total_filings"))


def filings_by_company(spark: SparkSession, data_dir: str, only_with_text: bool = False) -> DataFrame:
    """Filings per ticker, in total and with extracted text."""
    f = loaded_filings(spark, data_dir).select("accession_number", "ticker")
    sizes = filing_text(spark, data_dir).select("accession_number", "n_chars")
    df = f.join(sizes, "accession_number", "left")
    out = df.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_filings"),
                                   F.count_if(F.col("n_chars") > 0).cast("bigint").alias("n_with_text"))
    return out.where(F.col("n_with_text") > 0) if only_with_text else out


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyses with their filing, company and calendar quarter, and the top risk term."""
    a = filing_analysis(spark, data_dir).select(
        "accession_number", "sections_found", "mda_word_count", "financial_mentions_count", "revenue_mentions",
        F.get(F.col("risk_keywords"), 0)["keyword"].alias("top_risk_keyword"))
    f = loaded_filings(spark, data_dir).select("accession_number", "ticker", "filing_type", "filing_date")
    c = company_dimension(spark, data_dir).select("ticker", "company_name")
    df = a.join(f, "accession_number").join(c, "ticker", "left")
    return df.select("accession_number", "ticker", "company_name", "filing_type", "filing_date",
                     F.year("filing_date").alias("year"), F.quarter("filing_date").alias("quarter"),
                     "sections_found", "mda_word_count", "financial_mentions_count", "revenue_mentions",
                     "top_risk_keyword")


def analysis_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis counts and means overall and per company."""
    a = filing_analysis(spark, data_dir).join(
        loaded_filings(spark, data_dir).select("accession_number", "ticker"), "accession_number")
    overall = a.agg(F.count(F.lit(1)).alias("n_analyses"), F.avg("sections_found").alias("s"),
                    F.avg("total_word_count").alias("w"), F.avg("financial_mentions_count").alias("m"))
    overall = overall.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("ticker"), "n_analyses",
                             F.coalesce(F.round("s", 1), F.lit(0.0)).alias("avg_sections"),
                             F.coalesce(F.col("w").cast("bigint"), F.lit(0).cast("bigint")).alias("avg_words"),
                             F.coalesce(F.col("m"), F.lit(0.0)).alias("avg_mentions"))
    per = a.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_analyses"), F.avg("sections_found").alias("s"),
                                  F.avg("total_word_count").alias("w"), F.avg("financial_mentions_count").alias("m"))
    per = per.select(F.lit("company").alias("level"), "ticker", "n_analyses", F.round("s", 1).alias("avg_sections"),
                     F.col("w").cast("bigint").alias("avg_words"), F.col("m").alias("avg_mentions"))
    return overall.unionByName(per)


def mda_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean MD&A word count per ticker, year and quarter of filing."""
    a = filing_analysis(spark, data_dir).select("accession_number", "mda_word_count")
    f = loaded_filings(spark, data_dir).select("accession_number", "ticker", "filing_date")
    df = a.join(f, "accession_number")
    return df.groupBy("ticker", F.year("filing_date").alias("year"), F.quarter("filing_date").alias("quarter")).agg(
        F.avg("mda_word_count").alias("avg_mda_words"), F.count(F.lit(1)).alias("n_filings"))


def mentions_by_quarter(analyses: DataFrame, filings: DataFrame) -> DataFrame:
    """Analysed filings and their financial mentions per ticker and quarter of filing, in total and per metric."""
    lengths = {f"n_{k}": F.size(f"{k}_mentions") for k in tx.MENTION_KEYS}
    dated = analyses.select("accession_number", F.col("financial_mentions_count").alias("n_mentions"), *[n.alias(name) for name, n in lengths.items()]).join(
        filings.select("accession_number", "ticker", F.year("filing_date").alias("year"), F.quarter("filing_date").alias("quarter")), "accession_number")
    return dated.groupBy("ticker", "year", "quarter").agg(F.count("*").alias("n_filings"), *[F.sum(c).alias(c) for c in ("n_mentions", *lengths)])


def filing_mentions_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often filings state revenue, income, earnings, cash and debt, by company and quarter."""
    return mentions_by_quarter(filing_analysis(spark, data_dir), loaded_filings(spark, data_dir))
