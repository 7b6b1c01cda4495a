"""Dimension tables: companies, calendar, exchanges, filing types, assets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import catalog, payloads, tables

TYPE1_FIELDS = ("sector", "industry", "country", "exchange")


def profiled_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 company attributes after applying every landed profile in fetch order.

    The name comes from the newest profile. For sector, industry, country and
    exchange, the newest profile that sent the key decides, even when it sent
    NULL; profiles that left the key out do not touch it. ``_sent_<field>`` tells whether any profile sent it.
    """
    prof = payloads.quote_profiles(tables.vendor_payloads(spark, data_dir))
    name = F.coalesce("longName", "shortName", "ticker")
    aggs = [F.max_by(name, F.struct("fetched_at", "payload_id")).alias("company_name")]
    for f in TYPE1_FIELDS:
        aggs.append(F.max_by(F.col(f), F.when(F.col(f"has_{f}"), F.struct("fetched_at", "payload_id"))).alias(f))
        aggs.append(F.max(f"has_{f}").alias(f"_sent_{f}"))
    return prof.groupBy("ticker").agg(*aggs)


def described_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled companies as dimension members, with ``Unknown`` for missing text."""
    prof = profiled_companies(spark, data_dir)
    return prof.withColumns({f: F.coalesce(F.col(f), F.lit("Unknown")) for f in ("sector", "industry", "country")}
                            | {"is_index": F.col("ticker").startswith("^")})


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current company dimension: profiled companies plus placeholders for bar-only tickers.

    Placeholders are insert-only: a ticker that has a profile is never
    described by its placeholder.
    """
    prof = profiled_companies(spark, data_dir)
    prof = prof.select("ticker", "company_name",
                       *[F.coalesce(F.col(f), F.lit("Unknown")).alias(f) for f in ("sector", "industry", "country")],
                       "exchange")
    bars = tables.price_bars(spark, data_dir).where(F.col("ticker").isNotNull()).select("ticker").distinct()
    bars = bars.join(catalog.non_stock_bar_codes(spark, data_dir), bars["ticker"] == F.col("code"), "left_anti")
    placeholders = bars.join(prof, "ticker", "left_anti").select(
        "ticker", F.col("ticker").alias("company_name"), F.lit("Unknown").alias("sector"),
        F.lit("Unknown").alias("industry"), F.lit("Unknown").alias("country"),
        F.lit(None).cast("string").alias("exchange"))
    dim = prof.unionByName(placeholders)
    return dim.withColumn("is_index", F.col("ticker").startswith("^"))


def calendar_columns(date: Column) -> list[Column]:
    """Calendar attributes of a date: ISO week, Monday = 0, full English day name, 0/1 flags."""
    dow = (F.dayofweek(date) + 5) % 7
    month = F.month(date)
    return [
        F.year(date).alias("year"), F.quarter(date).alias("quarter"), month.alias("month"),
        F.dayofmonth(date).alias("day"), F.weekofyear(date).alias("week"), dow.alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
        (dow >= 5).cast("int").alias("is_weekend"),
        ((F.last_day(date) == date) & month.isin(3, 6, 9, 12)).cast("int").alias("is_quarter_end"),
        ((month == 12) & (F.dayofmonth(date) == 31)).cast("int").alias("is_year_end"),
    ]


def dim_date(dates: DataFrame) -> DataFrame:
    """One row per observed date; the surrogate key is yyyymmdd."""
    d = dates.select(F.col("date")).where(F.col("date").isNotNull()).distinct()
    return d.select((F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).alias("date_id"),
                    "date", *calendar_columns(F.col("date")))


def star_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored stock bar with its company attributes and the calendar attributes of its date."""
    from .facts import stock_facts

    facts = stock_facts(spark, data_dir)
    comp = company_dimension(spark, data_dir).select("ticker", "company_name", "sector")
    df = facts.join(comp, "ticker", "left")
    return df.select("ticker", "company_name", "sector", "date", *calendar_columns(F.col("date")),
                     "close", "volume", "price_change_percent")


def exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogued exchanges, numbered by code from 1 (a fixed list of six)."""
    from pyspark.sql import Window

    ex = catalog.entries(spark, data_dir, "exchange")
    # The exchange catalog is a fixed reference list, so one ordered window is cheap.
    w = Window.orderBy("code")
    return ex.select(F.row_number().over(w).cast("bigint").alias("exchange_id"),
                     F.col("code").alias("exchange_code"), F.col("name").alias("exchange_name"),
                     "country", "timezone", "currency")


def link_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's exchange code and the id of the catalogued exchange with that code."""
    comp = company_dimension(spark, data_dir).select("ticker", F.col("exchange").alias("exchange_code"))
    ex = exchanges(spark, data_dir).select("exchange_code", "exchange_id")
    return comp.join(ex, "exchange_code", "left").select("ticker", "exchange_code", "exchange_id")


def filing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven catalogued filing forms with description and category."""
    ft = catalog.entries(spark, data_dir, "filing_type")
    return ft.select(F.col("name").alias("filing_type"), "description", "category")


def crypto_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crypto asset dimension: catalogued metadata first, then the newest asset-info response.

    Symbols that only appear in quotes get a placeholder named after the symbol
    with chain 'Unknown'; placeholders are reported but not stored as metadata.
    """
    from .facts import crypto_prices

    cat = catalog.entries(spark, data_dir, "crypto").select(
        F.col("code").alias("symbol"), "name", "chain", F.lit(None).cast("string").alias("description"),
        F.lit(1).alias("tier"))
    info = payloads.coin_info(tables.vendor_payloads(spark, data_dir))
    info = info.groupBy("symbol").agg(F.max_by(F.struct("name", "description"), F.struct("fetched_at", "payload_id")).alias("i"))
    info = info.select("symbol", F.col("i.name").alias("name"), F.lit("Unknown").alias("chain"),
                       F.col("i.description").alias("description"), F.lit(2).alias("tier"))
    quoted = crypto_prices(spark, data_dir).select("symbol").distinct()
    placeholder = quoted.select("symbol", F.col("symbol").alias("name"), F.lit("Unknown").alias("chain"),
                                F.lit("").alias("description"), F.lit(3).alias("tier"))
    allm = cat.unionByName(info).unionByName(placeholder)
    best = allm.groupBy("symbol").agg(F.min_by(F.struct("name", "chain", "description", "tier"), "tier").alias("b"))
    return best.select("symbol", F.coalesce(F.col("b.name"), F.col("symbol")).alias("name"),
                       F.coalesce(F.col("b.chain"), F.lit("Unknown")).alias("chain"),
                       F.coalesce(F.col("b.description"), F.lit("")).alias("description"),
                       (F.col("b.tier") == 3).alias("is_placeholder"))
