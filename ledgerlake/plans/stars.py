"""Facts joined with the attributes of their instruments, companies and dates, ready for reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import catalog, payloads, tables
from . import facts, filings, jobs
from .dimensions import calendar_columns, company_dimension, filing_types

CALENDAR = ("year", "quarter", "month", "week", "day_name")


def _calendar(date: str) -> list[Column]:
    every = dict(zip(("year", "quarter", "month", "day", "week", "day_of_week", "day_name"), calendar_columns(F.col(date)), strict=False))
    return [every[c] for c in CALENDAR]


def instrument_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored crypto, bond, indicator and commodity value with its instrument's name and category and its calendar attributes.

    Instruments are joined on unique keys and from the outside, so that no fact row is lost or doubled.
    """
    def rows(df: DataFrame, asset_class: str, entity: str, source: Column, value: str, name: Column, category: Column) -> DataFrame:
        return df.select(F.lit(asset_class).alias("asset_class"), F.col(entity).alias("entity"), source.alias("source"), "date",
                         name.alias("name"), category.alias("category"), F.col(value).alias("value"))

    unknown = F.lit("Unknown")
    names = (payloads.coin_info(tables.vendor_payloads(spark, data_dir)).groupBy("symbol")
             .agg(F.max_by("name", F.struct("fetched_at", "payload_id")).alias("name")))
    chains = catalog.entries(spark, data_dir, "crypto").groupBy(F.upper("code").alias("symbol")).agg(F.min("chain").alias("chain"))
    crypto = facts.crypto_prices(spark, data_dir).join(names, "symbol", "left").join(chains, "symbol", "left")
    bonds = facts.bond_prices(spark, data_dir).join(jobs.bond_dimension(spark, data_dir).select("isin", "description"), "isin", "left")
    goods = catalog.entries(spark, data_dir, "future", "spot").select(F.col("code").alias("commodity_code"), "name", "category")
    commodities = facts.commodity_prices(spark, data_dir).join(goods, "commodity_code", "left")
    every = [rows(crypto, "crypto", "symbol", F.lit("coinchart"), "price", F.coalesce("name", "symbol"), F.coalesce("chain", unknown)),
             rows(bonds, "bond", "isin", F.col("source_name"), "yield_percent", F.col("description"), F.lit("Government")),
             rows(facts.economic_facts(spark, data_dir), "economic", "indicator_code", F.lit("macroseries"), "value", F.col("indicator_name"), F.col("category")),
             rows(commodities, "commodity", "commodity_code", F.col("source"), "close", F.col("name"), F.coalesce("category", unknown))]
    out = every[0]
    for more in every[1:]:
        out = out.unionByName(more)
    return out.select("*", *_calendar("date"))


def filing_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded filing with the attributes of its company, form and date; those of an unknown company or form are NULL."""
    companies = company_dimension(spark, data_dir).select("ticker", "company_name", "sector", "industry")
    forms = filing_types(spark, data_dir).select("filing_type", F.col("description").alias("type_description"), F.col("category").alias("type_category"))
    loaded = filings.loaded_filings(spark, data_dir).join(companies, "ticker", "left").join(forms, "filing_type", "left")
    return loaded.select("accession_number", "ticker", "company_name", "sector", "industry", "filing_type", "type_description", "type_category",
                         "filing_date", *_calendar("filing_date"), "filing_url")
