"""Everything known of a company in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from . import facts, filings, vendor_loads
from .dimensions import company_dimension


def latest_prices(bars: DataFrame, days: int = 365) -> DataFrame:
    """Last close of each ticker and its return since the last row at least ``days`` before, in percent."""
    newest = F.max("date").over(Window.partitionBy("ticker"))
    dated = bars.select("ticker", "date", "close", F.date_sub(newest, days).alias("since"))
    last = dated.groupBy("ticker").agg(F.max("date").alias("price_date"), F.max_by("close", "date").alias("close"),
                                       F.max_by("close", F.when(F.col("date") <= F.col("since"), F.col("date"))).alias("base"))
    return last.select("ticker", "price_date", "close", ((safe_ratio(F.col("close"), F.col("base")) - 1) * 100).alias("return_1y_percent"))


def latest_filings(loaded: DataFrame) -> DataFrame:
    """The newest filing of each ticker; of several on a day, the one with the greatest accession number."""
    newest = F.max_by(F.struct("accession_number", "filing_type", "filing_date"), F.struct("filing_date", "accession_number"))
    return loaded.groupBy("ticker").agg(newest.alias("f")).select("ticker", F.col("f.accession_number").alias("filing_accession"), "f.filing_type", "f.filing_date")


def company_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, last price, yearly return, valuation and newest filing of every company, as facts to answer questions from.

    Only the newest filings are analysed. What is not known of a company is NULL.
    """
    companies = company_dimension(spark, data_dir).where("not is_index").select("ticker", "company_name", "sector")
    metrics = vendor_loads.etl_company_metrics(spark, data_dir).groupBy("ticker").agg(
        F.max_by(F.struct("market_cap", "pe_ratio"), F.struct("date", F.col("source") == "quotehub")).alias("m")).select("ticker", "m.*")
    newest = latest_filings(filings.loaded_filings(spark, data_dir))
    texts = filings.filing_text(spark, data_dir).join(newest.select(F.col("filing_accession").alias("accession_number")), "accession_number", "left_semi")
    analyses = filings.analyze_text(texts).select(F.col("accession_number").alias("filing_accession"), "revenue_mentions",
                                                  F.get("risk_keywords", F.lit(0))["keyword"].alias("top_risk_keyword"))
    sheet = companies.join(latest_prices(facts.stock_facts(spark, data_dir)), "ticker", "left").join(metrics, "ticker", "left")
    return sheet.join(newest.join(analyses, "filing_accession", "left"), "ticker", "left").select(
        "ticker", "company_name", "sector", "price_date", "close", "return_1y_percent", "market_cap", "pe_ratio", "filing_accession", "filing_type",
        "filing_date", "revenue_mentions", "top_risk_keyword")
