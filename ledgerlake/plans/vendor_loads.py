"""Loads of the second price vendor and of company metrics into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.merge import MergeCounts, Warehouse, report
from ..sources import payloads, tables
from . import facts, jobs
from .dimensions import dim_date

METRIC_COLUMNS = ("ticker", "date", "source", "market_cap", "pe_ratio", "dividend_yield", "beta")


def with_split_adjusted_close(prices: DataFrame) -> DataFrame:
    """Add ``split_adjusted_close``: the close divided by all splits on later stored dates of the ticker.

    A coefficient that is NULL, 0 or negative is no split.
    """
    later = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    split = F.when(F.col("split_coefficient") > 0, F.col("split_coefficient")).otherwise(1.0)
    return prices.withColumn("split_adjusted_close", F.col("close") / F.coalesce(F.product(split).over(later), F.lit(1.0)))


def run_adjusted_price_load(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> jobs.LoadResult:
    """Merge the second vendor's daily prices into the stock price fact, next to those of the first.

    Each response is a batch under the rules of the stock load; one that breaks a rule is rejected whole.
    """
    wh = wh or jobs.default_warehouse(spark, data_dir)
    landed = tables.vendor_payloads(spark, data_dir)
    fetched = landed.where("endpoint = 'daily_adjusted'").select("payload_id", "fetched_at")
    # Parsed once for the rules and once more for the rows otherwise.
    rows = payloads.daily_adjusted(landed).join(fetched, "payload_id").withColumn("bar_date", F.col("date").cast("string")).checkpoint()
    errors = jobs.stock_batch_errors(rows, "payload_id").checkpoint()
    good = rows.join(errors.select("payload_id").distinct(), "payload_id", "left_anti").where("close is not null and date is not null")
    # The higher payload id wins a tie, as the lower arrival number does for bars.
    prices = facts.with_intraday_change(good.withColumnRenamed("adjusted_close", "adj_close")).select(
        "ticker", "date", *facts.BAR_MEASURES, "fetched_at", (-F.col("payload_id")).alias("ingest_seq"), "price_change", "price_change_percent",
        F.lit("avdaily").alias("source"), "dividend_amount", "split_coefficient")
    refused = payloads.daily_adjusted_rejects(landed).select("payload_id", "reason")
    rejects = refused.unionByName(errors.select("payload_id", F.col("rule").alias("reason"))).checkpoint()
    fact = jobs.merge_stock_prices(wh, prices)
    counts = [wh.merge_dimension("dim_date", dim_date(prices), "date", "date_key"),
              MergeCounts(fact.table_name, fact.inserted, fact.updated, rejects.select("payload_id").distinct().count())]
    stored = with_split_adjusted_close(wh.read("fact_stock_price", prices).where("source = 'avdaily'"))
    return jobs.LoadResult(stored.select("ticker", "date", "open", "high", "low", "close", F.col("adj_close").alias("adjusted_close"), "volume",
                                         "dividend_amount", "split_coefficient", "split_adjusted_close"), report(spark, counts), rejects)


def etl_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the second vendor's daily prices with dividends and splits, and derive a split-adjusted close."""
    return run_adjusted_price_load(spark, data_dir).stored


def run_metrics_load(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> jobs.LoadResult:
    """Merge company metrics per company, day and source; the newest response of a day replaces the whole row."""
    wh = wh or jobs.default_warehouse(spark, data_dir)
    landed = tables.vendor_payloads(spark, data_dir).where(F.col("endpoint").isin("quote_profile", "company_overview"))
    metrics = payloads.company_metrics(landed)
    rejects = landed.join(metrics.select("payload_id"), "payload_id", "left_anti").select(
        "payload_id", "request_key", F.when(F.col("http_status") != 200, "http_status").otherwise("no_company").alias("reason"))
    fact = wh.upsert_fact("fact_company_metrics", metrics, ["ticker", "date", "source"], [F.col("fetched_at"), F.col("payload_id")],
                          unchanged=("fetched_at", "payload_id"))
    counts = [wh.merge_dimension("dim_date", dim_date(metrics), "date", "date_key"),
              MergeCounts(fact.table_name, fact.inserted, fact.updated, rejects.count())]
    return jobs.LoadResult(wh.read("fact_company_metrics", metrics).select(*METRIC_COLUMNS), report(spark, counts), rejects)


def etl_company_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load market value, price-earnings ratio, dividend yield and beta from both profile vendors."""
    return run_metrics_load(spark, data_dir).stored


FIGURE_KEYS = ("ticker", "taxonomy", "concept", "unit", "period_start", "period_end")


def run_company_facts_load(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> jobs.LoadResult:
    """Merge reported figures per company, concept, unit and period; the newest document that states a figure decides.

    Within a document the latest fiscal year counts, then the later entry. Figures that a later document lacks stay.
    """
    wh = wh or jobs.default_warehouse(spark, data_dir)
    landed = tables.vendor_payloads(spark, data_dir)
    documents = payloads.company_facts(landed)
    figures = payloads.reported_figures(documents).checkpoint()
    good = figures.where("reason is null").drop("reason").join(landed.select("payload_id", "fetched_at"), "payload_id")
    invalid = documents.where("not is_valid").select("payload_id", "ticker", F.lit("invalid_document").alias("reason"))
    rejects = invalid.unionByName(figures.where("reason is not null").drop("value", "fiscal_year", "fiscal_period", "form"), allowMissingColumns=True).checkpoint()
    fact = wh.upsert_fact("fact_company_figure", good, FIGURE_KEYS, [F.col(c) for c in ("fetched_at", "payload_id", "fiscal_year", "pos")],
                          partition=F.year("period_end"), unchanged=("fetched_at", "payload_id", "pos"))
    counts = [MergeCounts(fact.table_name, fact.inserted, fact.updated, rejects.count())]
    return jobs.LoadResult(wh.read("fact_company_figure", good).select(*FIGURE_KEYS, "value", "fiscal_year", "fiscal_period", "form"), report(spark, counts), rejects)


def etl_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reported financial figures of companies, with the latest statement of each period."""
    return run_company_facts_load(spark, data_dir).stored
