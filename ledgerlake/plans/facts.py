"""The warehouse fact tables, as plans over the landed data.

Every fact is "current state": one row per natural key, chosen from all the
landed deliveries by an explicit precedence (newest fetch wins, with a fixed
tie-breaker). Because the precedence is a max over an ordering, applying the
deliveries in any grouping, in any order, or twice, gives the same table; the
batch plans here and the streaming loads in ``ledgerlake.streaming`` share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import intraday_change, iso_date, safe_ratio, to_whole
from ..operators.dedup import keep_best
from ..sources import catalog, payloads, tables

BAR_MEASURES = ("open", "high", "low", "close", "adj_close", "volume")
STORED_BAR_COLUMNS = ("ticker", "date", *BAR_MEASURES, "price_change", "price_change_percent")

# ------------------------------------------------------------------- bars


def bar_candidates(bars: DataFrame, since: str | None = None, until: str | None = None) -> DataFrame:
    """Landed bars that can become stored bars: a ticker, a real date and a close.

    ``since`` / ``until`` (ISO days, inclusive) limit the raw ``bar_date`` text
    before it is parsed. A valid bar date is exactly ``YYYY-MM-DD``, whose text
    order is its date order, so the bound is exact for every row that can be
    stored, and as a plain column comparison it reaches the Parquet scan and
    skips row groups outside the range.
    """
    if since is not None:
        bars = bars.where(F.col("bar_date") >= since)
    if until is not None:
        bars = bars.where(F.col("bar_date") <= until)
    return (bars.withColumn("date", iso_date(F.col("bar_date")))
            .where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull()))


def bar_precedence():
    """Newest fetch first, then the lowest arrival number."""
    return [F.col("fetched_at"), -F.col("ingest_seq")]


def current_bars(candidates: DataFrame) -> DataFrame:
    """Newest delivery per (ticker, date), ties to the lowest arrival number.

    Keeps ``fetched_at`` and ``ingest_seq`` so a later merge can compare.
    """
    cols = [*BAR_MEASURES, "fetched_at", "ingest_seq"]
    return keep_best(candidates, ["ticker", "date"], bar_precedence(), cols)


def with_intraday_change(bars: DataFrame) -> DataFrame:
    change, pct = intraday_change(F.col("open"), F.col("close"))
    return bars.withColumn("price_change", change).withColumn("price_change_percent", pct)


def stored_bars_state(spark: SparkSession, data_dir: str, since: str | None = None,
                      until: str | None = None) -> DataFrame:
    """Stored daily bars with their precedence columns, optionally for days ``since`` .. ``until``."""
    bars = bar_candidates(tables.price_bars(spark, data_dir), since, until)
    return with_intraday_change(current_bars(bars))


def stored_bars(spark: SparkSession, data_dir: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """One current bar per (ticker, date) over every ticker in the bar feed."""
    return stored_bars_state(spark, data_dir, since, until).select(*STORED_BAR_COLUMNS)


def stock_facts(spark: SparkSession, data_dir: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Stored bars of company stocks and market indexes (not futures, funds or yield indexes).

    ``since`` / ``until`` bound the days read, at the scan.
    """
    bars = stored_bars(spark, data_dir, since, until)
    stocks = bars.join(catalog.non_stock_bar_codes(spark, data_dir),
                       bars["ticker"] == F.col("code"), "left_anti")
    return stocks.withColumn("source", F.lit("quotehub"))


def day_from_newest(spark: SparkSession, data_dir: str, n: int) -> str | None:
    """The n-th newest day with a stock fact as ISO text, or the oldest one if there are fewer; None without any."""
    bars = bar_candidates(tables.price_bars(spark, data_dir)).select("ticker", "date").distinct()
    stocks = bars.join(catalog.non_stock_bar_codes(spark, data_dir), bars["ticker"] == F.col("code"), "left_anti")
    newest = stocks.select("date").distinct().orderBy(F.col("date").desc()).limit(max(n, 1))
    day = newest.agg(F.min("date")).first()[0]
    return None if day is None else day.isoformat()


def catalogued_bars(spark: SparkSession, data_dir: str, *catalogs: str) -> DataFrame:
    bars = stored_bars(spark, data_dir)
    return bars.join(catalog.codes(spark, data_dir, *catalogs), bars["ticker"] == F.col("code"), "left_semi")


# ----------------------------------------------------------------- crypto

def crypto_precedence():
    """Newest response first (ties to the higher payload id), then the earliest quote of the day."""
    return [F.col("fetched_at"), F.col("payload_id"), -F.col("quoted_ms"), -F.col("pos")]


def crypto_quote_state(quotes: DataFrame) -> DataFrame:
    """Per (symbol, date): the newest response's earliest priced quote of that day."""
    priced = quotes.where(F.col("price").isNotNull() & F.col("date").isNotNull())
    priced = priced.withColumn("quoted_ms", F.unix_micros("quoted_at"))
    cols = ["quoted_at", "price", "market_cap", "volume", "fetched_at", "payload_id", "quoted_ms", "pos"]
    return keep_best(priced, ["symbol", "date"], crypto_precedence(), cols)


def crypto_fact_columns(state: DataFrame) -> DataFrame:
    return state.select("symbol", "date", "quoted_at", "price",
                        to_whole(F.col("market_cap")).alias("market_cap"),
                        to_whole(F.col("volume")).alias("trading_volume"))


def crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crypto prices: symbol, date, quote time, price, market cap, traded volume."""
    quotes = payloads.market_chart_quotes(tables.vendor_payloads(spark, data_dir))
    return crypto_fact_columns(crypto_quote_state(quotes))


# ------------------------------------------------------------ observations

def observation_precedence():
    """Newest fetch first, ties to the higher payload id, then the first listing within a response."""
    return [F.col("fetched_at"), F.col("payload_id"), -F.col("obs_pos")]


def current_observations(spark: SparkSession, data_dir: str, *catalogs: str) -> DataFrame:
    """Per (code, date) of the given catalogs: the value of the newest fetch."""
    obs = payloads.observations(tables.vendor_payloads(spark, data_dir))
    obs = obs.join(catalog.codes(spark, data_dir, *catalogs), "code", "left_semi")
    return keep_best(obs, ["code", "date"], observation_precedence(), ["value", "fetched_at", "payload_id", "obs_pos"])


# ------------------------------------------------------------------- bonds

def bond_prices(spark: SparkSession, data_dir: str, source: str = "macroseries") -> DataFrame:
    """Canonical treasury bonds per tenor with their daily yields, from one source.

    ``macroseries`` reads the official yield series; ``quotehub`` reads the
    closes of the market yield indexes. Both map to one ISIN per tenor.
    """
    if source == "macroseries":
        yields = current_observations(spark, data_dir, "treasury").select(
            "code", "date", F.col("value").alias("yield_percent"))
        tenors = catalog.entries(spark, data_dir, "treasury")
    elif source == "quotehub":
        yields = catalogued_bars(spark, data_dir, "treasury_index").select(
            F.col("ticker").alias("code"), "date", F.col("close").alias("yield_percent"))
        tenors = catalog.entries(spark, data_dir, "treasury_index")
    else:
        raise ValueError(f"unknown bond source {source!r}")
    df = yields.join(tenors.select("code", "tenor"), "code")
    return df.select(F.concat(F.lit("US_TREASURY_"), F.col("tenor")).alias("isin"), "tenor", "date",
                     F.lit(f"{source}_bonds").alias("source_name"), F.lit(100.0).alias("price"), "yield_percent")


# ---------------------------------------------------------------- economic

def economic_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator observations with the indicator's catalogued attributes."""
    obs = current_observations(spark, data_dir, "indicator")
    ind = catalog.entries(spark, data_dir, "indicator").select(
        "code", F.col("name").alias("indicator_name"),
        F.coalesce("category", F.lit("General")).alias("category"),
        F.coalesce("unit", F.lit("Number")).alias("unit"),
        F.coalesce("frequency", F.lit("Unknown")).alias("frequency"))
    df = obs.join(ind, "code")
    return df.select(F.col("code").alias("indicator_code"), "date", "value",
                     "indicator_name", "category", "unit", "frequency")


# -------------------------------------------------------------- commodities

COMMODITY_COLUMNS = ("commodity_code", "date", "source", "open", "high", "low", "close", "volume",
                     "price_change", "price_change_percent")


def futures_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = catalogued_bars(spark, data_dir, "future")
    valid = (F.col("open").isNotNull() & (F.col("open") != 0) & F.col("close").isNotNull() & (F.col("close") != 0))
    change = F.when(valid, F.col("close") - F.col("open"))
    return bars.select(F.col("ticker").alias("commodity_code"), "date", F.lit("quotehub").alias("source"),
                       "open", "high", "low", "close", "volume", change.alias("price_change"),
                       (change / F.col("open") * 100).alias("price_change_percent"))


def spot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot series as closes, with the change from the series' previous stored date.

    The change is computed over the whole stored history of the series, so a
    reload never blanks the change of its first row. Each series has one row
    per date, so the window partition is bounded by the calendar.
    """
    from pyspark.sql import Window

    obs = current_observations(spark, data_dir, "spot")
    w = Window.partitionBy("code").orderBy("date")
    prev = F.lag("value").over(w)
    change = F.col("value") - prev
    return obs.select(F.col("code").alias("commodity_code"), "date", F.lit("macroseries").alias("source"),
                      F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
                      F.lit(None).cast("double").alias("low"), F.col("value").alias("close"),
                      F.lit(None).cast("bigint").alias("volume"), change.alias("price_change"),
                      (safe_ratio(change, prev) * 100).alias("price_change_percent"))


def commodity_prices(spark: SparkSession, data_dir: str, kind: str = "both") -> DataFrame:
    parts = []
    if kind in ("futures", "both"):
        parts.append(futures_prices(spark, data_dir))
    if kind in ("spot", "both"):
        parts.append(spot_prices(spark, data_dir))
    if not parts:
        raise ValueError(f"unknown commodity kind {kind!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*COMMODITY_COLUMNS)
