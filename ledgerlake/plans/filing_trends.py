"""How filings change from one to the next, and how prices moved around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.columns import safe_ratio
from ..operators.history import nearest
from . import facts, filings


def phrases(words: Column, n: int) -> Column:
    """Hashes of the distinct runs of ``n`` consecutive words; all words together where there are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, n))))


def filing_section_changes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Similarity of each section to the same section of the company's previous filing of that form.

    ``similarity`` is the share of ``n``-word phrases that both texts have among those that either has. Filings without a date have no
    place in the order and are left out. Sections are compared by their phrase hashes; texts are not carried along.
    """
    dated = filings.loaded_filings(spark, data_dir).where("filing_date is not null and ticker is not null")
    sections = filings.filing_sections(spark, data_dir).select(
        "accession_number", "section", F.regexp_extract_all(F.lower("body"), F.lit(tx.rx(f"({tx.NOT_WS}+)")), 1).alias("words"))
    rows = sections.select("accession_number", "section", F.inline(F.transform(
        F.array("words"), lambda w: F.struct(F.size(w).alias("word_count"), phrases(w, n).alias("phrases")))))
    rows = rows.join(dated.select("accession_number", "ticker", "filing_type", "filing_date"), "accession_number")
    w = Window.partitionBy("ticker", "filing_type", "section").orderBy("filing_date", "accession_number")
    before = F.lag(F.struct("accession_number", "word_count", "phrases")).over(w)
    pairs = rows.withColumn("before", before).where("before is not null").withColumn("shared", F.size(F.array_intersect("phrases", "before.phrases")))
    return pairs.select("accession_number", "section", F.col("before.accession_number").alias("previous_accession_number"), "word_count",
                        F.col("before.word_count").alias("previous_word_count"),
                        (F.col("shared") / (F.size("phrases") + F.size("before.phrases") - F.col("shared"))).alias("similarity"))


def price_reaction(events: DataFrame, closes: DataFrame, index: str) -> DataFrame:
    """Returns from the last close before each event's ``filing_date`` to the first one after it, for its ticker and an index.

    ``closes`` has ticker, date and close. A missing day or close, or a base of 0, gives NULL.
    """
    bars = closes.withColumn("filing_date", F.col("date"))
    around = nearest(events, bars, ["ticker"], "filing_date", {"date": "before_date", "close": "before_close"})
    around = nearest(around, bars, ["ticker"], "filing_date", {"date": "after_date", "close": "after_close"}, after=True)
    # The index is one series, so each distinct day is looked up once, not each event.
    days = around.select(F.explode(F.array("before_date", "after_date")).alias("day")).where("day is not null").distinct().withColumn("series", F.lit(index))
    levels = nearest(days, closes.where(F.col("ticker") == index).select(F.col("ticker").alias("series"), F.col("date").alias("day"), "close"),
                     ["series"], "day", {"close": "level"}, same_day=True)
    for when in ("before", "after"):
        around = around.join(levels.select(F.col("day").alias(f"{when}_date"), F.col("level").alias(f"{when}_level")), f"{when}_date", "left")
    moved = (safe_ratio(F.col("after_close"), F.col("before_close")) - 1) * 100
    market = (safe_ratio(F.col("after_level"), F.col("before_level")) - 1) * 100
    return around.select(*events.columns, "before_date", "after_date", moved.alias("return_percent"),
                         market.alias("market_return_percent"), (moved - market).alias("excess_percent"))


def filing_price_reaction(spark: SparkSession, data_dir: str, index: str = "^ZCMP") -> DataFrame:
    """How each company's share price moved across the day of a filing, in total and against the market index."""
    events = filings.loaded_filings(spark, data_dir).select("accession_number", "ticker", "filing_type", "filing_date")
    return price_reaction(events, facts.stock_facts(spark, data_dir).select("ticker", "date", "close"), index)
