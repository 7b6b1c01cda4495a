"""Price, series and market analytics over the stored facts.

Every query runs over all entities at once and takes an optional entity
filter, rather than answering one ticker at a time. Look-back windows end at
an explicit ``as_of`` day, never at the wall clock. Per-entity windows are
partitioned by entity and ordered by date; since a fact holds one row per
entity and day, each window partition is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import lit_date, safe_ratio
from ..operators.correlation import correlation_pairs
from ..sources import catalog
from . import facts
from .dimensions import company_dimension

AS_OF = "2024-12-31"


# --------------------------------------------------------------- helpers

def class_series(spark: SparkSession, data_dir: str, asset_class: str, newest_days: int | None = None) -> DataFrame:
    """Long-format facts of one asset class: entity, source, date, value, change_percent.

    With ``newest_days``, stock rows older than the class's newest so many days are not read; other classes are whole.
    """
    if asset_class == "stock":
        since = None if newest_days is None else facts.day_from_newest(spark, data_dir, newest_days)
        df = facts.stock_facts(spark, data_dir, since)
        return df.select(F.col("ticker").alias("entity"), "source", "date", F.col("close").alias("value"),
                         F.col("price_change_percent").alias("change_percent"))
    if asset_class == "crypto":
        df = facts.crypto_prices(spark, data_dir)
        return df.select(F.col("symbol").alias("entity"), F.lit("coinchart").alias("source"), "date",
                         F.col("price").alias("value"), F.lit(None).cast("double").alias("change_percent"))
    if asset_class == "commodity":
        df = facts.commodity_prices(spark, data_dir, "both")
        return df.select(F.col("commodity_code").alias("entity"), "source", "date", F.col("close").alias("value"),
                         F.col("price_change_percent").alias("change_percent"))
    if asset_class == "economic":
        df = facts.economic_facts(spark, data_dir)
        return df.select(F.col("indicator_code").alias("entity"), F.lit("macroseries").alias("source"), "date",
                         "value", F.lit(None).cast("double").alias("change_percent"))
    if asset_class == "bond":
        df = facts.bond_prices(spark, data_dir)
        return df.select(F.col("isin").alias("entity"), "source_name", "date", F.col("yield_percent").alias("value"),
                         F.lit(None).cast("double").alias("change_percent")).withColumnRenamed("source_name", "source")
    raise ValueError(f"unknown asset class {asset_class!r}")


def _in_window(date_col, as_of, days: int):
    end = lit_date(as_of)
    return date_col.between(F.date_sub(end, int(days)), end)


def _iso_day(value, minus_days: int = 0) -> str | None:
    """``value`` (a date or ISO text) less some days, as ISO text; None when it is not a plain day."""
    try:
        day = value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
    except ValueError:
        return None
    return (day - dt.timedelta(days=minus_days)).isoformat()


def _window_facts(spark: SparkSession, data_dir: str, as_of, days: int) -> DataFrame:
    """Stock facts dated as_of - days .. as_of, bounded at the scan and filtered exactly."""
    df = facts.stock_facts(spark, data_dir, _iso_day(as_of, int(days)), _iso_day(as_of))
    return df.where(_in_window(F.col("date"), as_of, days))


def _only(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    return df if values is None else df.where(F.col(column).isin(list(values)))


# ------------------------------------------------------------- price views

def price_history(spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None,
                  days: int = 30, as_of: str = AS_OF, tickers: Sequence[str] | None = None) -> DataFrame:
    """Stock and index bars between two dates, from a start date, or for the last N days (inclusive)."""
    if start_date:
        until = end_date if end_date else as_of
        df = facts.stock_facts(spark, data_dir, _iso_day(start_date), _iso_day(until))
        df = df.where(F.col("date").between(lit_date(start_date), lit_date(until)))
    else:
        df = _window_facts(spark, data_dir, as_of, days)
    df = _only(df, "ticker", tickers)
    return df.select("ticker", "date", "open", "high", "low", "close", "volume")


def series_history(spark: SparkSession, data_dir: str, asset_class: str = "stock",
                   entities: Sequence[str] | None = None) -> DataFrame:
    """Long (entity, date, value) series of one class; commodity entities read ``code|source``."""
    df = _only(class_series(spark, data_dir, asset_class), "entity", entities)
    entity = F.concat_ws("|", "entity", "source") if asset_class == "commodity" else F.col("entity")
    return df.select(entity.alias("entity"), "date", "value")


def price_statistics(spark: SparkSession, data_dir: str, days: int = 30, as_of: str = AS_OF) -> DataFrame:
    """Per stock over the look-back: level statistics, total return, return volatility, mean volume."""
    df = _window_facts(spark, data_dir, as_of, days)
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    df = df.withColumn("ret", (safe_ratio(F.col("close"), prev) - 1) * 100)
    first = F.min_by("close", "date")
    last = F.max_by("close", "date")
    agg = df.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trading_days"), F.avg("close").alias("avg_price"),
        F.min("close").alias("min_price"), F.max("close").alias("max_price"),
        last.alias("current_price"), first.alias("first_price"),
        F.stddev_pop("ret").alias("vol"), F.avg("volume").alias("avg_volume"))
    ret = F.when(F.col("first_price") == 0, F.lit(0.0)).otherwise(
        (F.col("current_price") - F.col("first_price")) / F.col("first_price") * 100)
    return agg.select(
        "ticker", "trading_days", F.round("avg_price", 2).alias("avg_price"),
        F.round("min_price", 2).alias("min_price"), F.round("max_price", 2).alias("max_price"),
        F.round("current_price", 2).alias("current_price"), F.round(ret, 2).alias("total_return_percent"),
        F.round(F.coalesce("vol", F.lit(0.0)), 2).alias("volatility_percent"),
        F.col("avg_volume").cast("bigint").alias("average_volume"))


RANGE_MONTHS = {"1m": 1, "3m": 3, "6m": 6, "1y": 12, "2y": 24, "5y": 60}


def stock_detail_stats(spark: SparkSession, data_dir: str, range: str = "all", as_of: str = AS_OF) -> DataFrame:
    """Per stock over a named range (1m .. 5y, all): last close, mean close, high, low, volume in millions."""
    end = lit_date(as_of)
    # A month is at most 31 days, so the scan bound never cuts into the range.
    since = None if range == "all" else _iso_day(as_of, 31 * RANGE_MONTHS[range])
    df = facts.stock_facts(spark, data_dir, since, _iso_day(as_of)).where(F.col("date") <= end)
    if range != "all":
        df = df.where(F.col("date") >= F.add_months(end, -RANGE_MONTHS[range]))
    agg = df.groupBy("ticker").agg(
        F.max_by("close", "date").alias("last_close"), F.avg("close").alias("avg_close"),
        F.max("high").alias("high_max"), F.min("low").alias("low_min"), F.avg("volume").alias("avg_volume"))
    return agg.select("ticker", *[F.round(c, 2).alias(c) for c in ("last_close", "avg_close", "high_max", "low_min")],
                      F.round(F.col("avg_volume") / 1_000_000, 2).alias("avg_volume_millions"))


def recent_price_summary(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None,
                         n: int = 100) -> DataFrame:
    """The n newest bars across the chosen tickers together, summarised per ticker."""
    df = _only(facts.stock_facts(spark, data_dir), "ticker", tickers)
    newest = df.orderBy(F.col("date").desc(), F.col("ticker").asc()).limit(int(n))
    agg = newest.groupBy("ticker").agg(
        F.max_by("close", "date").alias("latest_close"), F.min_by("close", "date").alias("oldest_close"),
        F.avg("close").alias("avg_close"), F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.count(F.lit(1)).alias("n_rows"))
    change = F.col("latest_close") - F.col("oldest_close")
    return agg.select("ticker", "latest_close", "oldest_close", change.alias("change"),
                      (safe_ratio(change, F.col("oldest_close")) * 100).alias("change_percent"),
                      "avg_close", "min_close", "max_close", "n_rows")


def price_range_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock over all history: days and mean, min and max close (highest mean first)."""
    agg = facts.stock_facts(spark, data_dir).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"), F.round(F.avg("close"), 2).alias("avg_price"),
        F.round(F.min("close"), 2).alias("min_price"), F.round(F.max("close"), 2).alias("max_price"))
    return agg.orderBy(F.col("avg_price").desc(), "ticker")


def most_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks ranked by mean absolute intraday percent change."""
    agg = facts.stock_facts(spark, data_dir).groupBy("ticker").agg(
        F.round(F.avg(F.abs("price_change_percent")), 2).alias("avg_abs_change"), F.count(F.lit(1)).alias("days"))
    return agg.orderBy(F.col("avg_abs_change").desc_nulls_last(), "ticker")


def volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks ranked by mean daily traded volume in millions."""
    agg = facts.stock_facts(spark, data_dir).groupBy("ticker").agg(
        F.round(F.avg("volume") / 1_000_000, 2).alias("avg_volume_millions"))
    return agg.orderBy(F.col("avg_volume_millions").desc_nulls_last(), "ticker")


# ------------------------------------------------------------------ crypto

def last_n_stats(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Per crypto asset over its last n stored days: current, mean, high, low, sample stddev."""
    df = facts.crypto_prices(spark, data_dir)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    df = df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= int(n))
    return df.groupBy("symbol").agg(
        F.max_by("price", "date").alias("current_price"), F.avg("price").alias("avg_price"),
        F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.stddev_samp("price").alias("stddev_price"), F.count(F.lit(1)).alias("n_rows"))


def range_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crypto asset: lowest and highest price and the spread as a percent of the low."""
    agg = facts.crypto_prices(spark, data_dir).groupBy("symbol").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return agg.withColumn("pct_change", safe_ratio(F.col("max_price") - F.col("min_price"), F.col("min_price")) * 100)


def first_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against last price per crypto asset with at least two stored days."""
    agg = facts.crypto_prices(spark, data_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("price", "date").alias("first_price"), F.max_by("price", "date").alias("last_price"))
    pct = F.when(F.col("first_price") > 0,
                 (F.col("last_price") - F.col("first_price")) / F.col("first_price") * 100).otherwise(F.lit(0.0))
    return agg.where(F.col("n") >= 2).select("symbol", "first_date", "last_date", "first_price", "last_price",
                                             pct.alias("change_percent"))


def market_cap_ranking(spark: SparkSession, data_dir: str, mode: str = "latest") -> DataFrame:
    """Crypto rows by market cap: the latest snapshot ranked, or the ten largest of all history."""
    df = facts.crypto_prices(spark, data_dir)
    if mode == "latest":
        df = df.join(df.agg(F.max("date").alias("date")), "date", "left_semi")
    order = [F.col("market_cap").desc_nulls_last(), F.col("symbol").asc(), F.col("date").desc()]
    if mode == "history":
        df = df.orderBy(*order).limit(10)
    elif mode != "latest":
        raise ValueError(f"unknown mode {mode!r}")
    w = Window.orderBy(*order)
    # Ranked rows are a single snapshot day or the ten kept rows, both small.
    return df.select(F.row_number().over(w).alias("rank"), "symbol", "date", "price", "market_cap")


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap and volume over the latest crypto snapshot."""
    df = facts.crypto_prices(spark, data_dir)
    latest = df.join(df.agg(F.max("date").alias("date")), "date", "left_semi")
    snap = latest.agg(F.max("date").alias("snapshot_date"), F.count(F.lit(1)).alias("n_assets"),
                      F.sum("market_cap").alias("total_market_cap"), F.sum("trading_volume").alias("total_volume"))
    return snap


# -------------------------------------------------------------- commodities

def commodity_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity over all stored history: mean, high and low close and mean volume."""
    df = facts.commodity_prices(spark, data_dir, "both")
    agg = df.groupBy("commodity_code").agg(
        F.avg("close").alias("avg_price"), F.max("close").alias("high_price"),
        F.min("close").alias("low_price"), F.avg("volume").alias("avg_volume"))
    names = catalog.entries(spark, data_dir, "future", "spot").select(F.col("code").alias("commodity_code"), "name")
    return agg.join(names, "commodity_code", "left").select(
        "commodity_code", "name", "avg_price", "high_price", "low_price", "avg_volume")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded commodity and economic instruments per catalog category."""
    cat = catalog.entries(spark, data_dir, "future", "spot", "indicator").select("code", "category")
    com = facts.commodity_prices(spark, data_dir, "both").select(F.col("commodity_code").alias("code")).distinct()
    com = com.join(cat, "code", "left").select(F.lit("commodity").alias("domain"),
                                               F.coalesce("category", F.lit("Unknown")).alias("category"), "code")
    eco = facts.economic_facts(spark, data_dir).select(F.col("indicator_code").alias("code"), "category").distinct()
    eco = eco.select(F.lit("economic").alias("domain"), "category", "code")
    return com.unionByName(eco).groupBy("domain", "category").agg(F.count(F.lit(1)).alias("n_instruments"))


def futures_spot_basis(spark: SparkSession, data_dir: str,
                       pairs: Sequence[tuple[str, str]] = (("XCR=F", "SP_CRUDE_L"),)) -> DataFrame:
    """Futures-minus-spot basis on the five latest common dates of each (future, spot) pair."""
    df = facts.commodity_prices(spark, data_dir, "both").select("commodity_code", "date", "close")
    pair_df = spark.createDataFrame(list(pairs), "future_code string, spot_code string")
    fut = df.select(F.col("commodity_code").alias("future_code"), "date", F.col("close").alias("futures_close"))
    spot = df.select(F.col("commodity_code").alias("spot_code"), "date", F.col("close").alias("spot_close"))
    common = pair_df.join(fut, "future_code").join(spot, ["spot_code", "date"])
    w_all = Window.partitionBy("future_code", "spot_code")
    w = w_all.orderBy(F.col("date").desc())
    common = common.withColumn("n_common_dates", F.count(F.lit(1)).over(w_all)) \
        .withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 5)
    return common.select("future_code", "spot_code", "date", "futures_close", "spot_close",
                         (F.col("futures_close") - F.col("spot_close")).alias("basis"), "n_common_dates")


# ---------------------------------------------------------------- snapshots

def latest_snapshot(spark: SparkSession, data_dir: str, asset_class: str = "stock") -> DataFrame:
    """Rows of one class dated on that class's latest stored date."""
    df = class_series(spark, data_dir, asset_class, newest_days=1)
    latest = df.join(df.agg(F.max("date").alias("date")), "date", "left_semi")
    return latest.select("entity", "source", "date", "value", "change_percent")


def latest_per_series(spark: SparkSession, data_dir: str, asset_class: str = "stock", as_of: str = AS_OF) -> DataFrame:
    """Each entity's own newest value up to as_of (30-day look-back for indicators, 7 for spot series)."""
    end = lit_date(as_of)
    df = class_series(spark, data_dir, asset_class).where(F.col("date") <= end)
    if asset_class == "economic":
        df = df.where(F.col("date") >= F.date_sub(end, 30))
    if asset_class == "commodity":
        df = df.where((F.col("source") != "macroseries") | (F.col("date") >= F.date_sub(end, 7)))
    best = df.groupBy("entity", "source").agg(F.max_by(F.struct("date", "value"), "date").alias("b"))
    return best.select("entity", "source", F.col("b.date").alias("date"), F.col("b.value").alias("value"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best and five worst intraday percent changes on the latest stock date."""
    snap = latest_snapshot(spark, data_dir, "stock").where(F.col("change_percent").isNotNull())
    out = None
    for name, order in (("gainer", F.col("change_percent").desc()), ("loser", F.col("change_percent").asc())):
        top = snap.orderBy(order, F.col("entity").asc()).limit(5)
        w = Window.orderBy(order, F.col("entity").asc())
        # Five rows per list: a global window here is bounded by the limit above.
        part = top.select(F.lit(name).alias("list"), F.row_number().over(w).alias("rank"),
                          F.col("entity").alias("ticker"), F.col("value").alias("close"), "change_percent")
        out = part if out is None else out.unionByName(part)
    return out


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per entity among each class's newest rows (30, or 20 for indicators)."""
    out = None
    for cls, n in (("stock", 30), ("crypto", 30), ("commodity", 30), ("economic", 20)):
        df = class_series(spark, data_dir, cls, newest_days=n)  # each day has a row at least
        order = [F.col("date").desc(), F.col("entity").asc(), F.col("source").asc()]
        newest = df.orderBy(*order).limit(n)
        # At most n rows reach this window: the limit above is the snapshot itself.
        newest = newest.withColumn("ord", F.row_number().over(Window.orderBy(*order)))
        agg = newest.groupBy("entity").agg(
            F.min_by(F.struct("date", "value"), "ord").alias("latest"),
            F.max_by(F.struct("date", "value"), "ord").alias("oldest"), F.count(F.lit(1)).alias("n"))
        econ = F.lit(cls == "economic") & (F.col("n") >= 2)
        part = agg.select(
            F.lit(cls).alias("asset_class"), "entity", F.col("latest.date").alias("latest_date"),
            F.col("latest.value").alias("latest_value"),
            F.when(econ, F.col("oldest.date")).alias("oldest_date"),
            F.when(econ, F.col("latest.value") - F.col("oldest.value")).alias("change"))
        out = part if out is None else out.unionByName(part)
    return out


def year_over_year(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per indicator: latest value against the newest value at least a year older."""
    end = lit_date(as_of)
    cutoff = F.date_sub(end, 365)
    df = facts.economic_facts(spark, data_dir).where(F.col("date").between(F.date_sub(end, 730), end))
    agg = df.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct("date", "value"), "date").alias("latest"),
        F.max_by(F.struct("date", "value"), F.when(F.col("date") <= cutoff, F.col("date"))).alias("base"))
    agg = agg.where((F.col("n") >= 2) & F.col("base").isNotNull() & F.col("base.date").isNotNull())
    change = F.col("latest.value") - F.col("base.value")
    pct = F.when(F.col("base.value") == 0, F.lit(0.0)).otherwise(change / F.col("base.value") * 100)
    return agg.select("indicator_code", F.col("latest.date").alias("latest_date"),
                      F.col("latest.value").alias("latest_value"), F.col("base.date").alias("base_date"),
                      F.col("base.value").alias("base_value"), change.alias("change"), pct.alias("change_percent"))


def reconcile_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenor: market-index yield against the official yield, each on its own latest date."""
    def latest(source: str, prefix: str) -> DataFrame:
        df = facts.bond_prices(spark, data_dir, source)
        b = df.groupBy("tenor").agg(F.max_by(F.struct("date", "yield_percent"), "date").alias("b"))
        return b.select("tenor", F.col("b.date").alias(f"{prefix}_date"), F.col("b.yield_percent").alias(f"{prefix}_yield"))

    df = latest("quotehub", "market").join(latest("macroseries", "official"), "tenor")
    diff = F.col("market_yield") - F.col("official_yield")
    pct = F.when(F.col("official_yield") == 0, F.lit(0.0)).otherwise(diff / F.col("official_yield") * 100)
    return df.select("tenor", "market_date", "market_yield", "official_date", "official_yield",
                     diff.alias("difference"), pct.alias("difference_percent"))


def record_breakdown(spark: SparkSession, data_dir: str, fact: str = "crypto") -> DataFrame:
    """Totals, per-asset and per-source row counts and date spans of one price fact."""
    if fact == "crypto":
        df = facts.crypto_prices(spark, data_dir).select(F.col("symbol").alias("asset"),
                                                         F.lit("coinchart").alias("source"), "date")
    elif fact == "bond":
        df = facts.bond_prices(spark, data_dir, "macroseries").unionByName(
            facts.bond_prices(spark, data_dir, "quotehub"))
        df = df.select(F.col("isin").alias("asset"), F.col("source_name").alias("source"), "date")
    else:
        raise ValueError(f"unknown fact {fact!r}")
    rolled = df.rollup("asset").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("asset").alias("n_assets"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.grouping("asset").alias("g"))
    by_asset = rolled.select(F.when(F.col("g") == 1, F.lit("total")).otherwise(F.lit("asset")).alias("level"),
                             F.when(F.col("g") == 0, F.col("asset")).alias("name"),
                             "n_rows", "n_assets", "first_date", "last_date")
    by_source = df.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("asset").alias("n_assets"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    by_source = by_source.select(F.lit("source").alias("level"), F.col("source").alias("name"),
                                 "n_rows", "n_assets", "first_date", "last_date")
    return by_asset.unionByName(by_source)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known instrument: stored points and latest date, members without data included."""
    members = [
        ("stock", company_dimension(spark, data_dir).select(F.col("ticker").alias("entity"))),
        ("crypto", catalog.codes(spark, data_dir, "crypto").select(F.col("code").alias("entity"))
         .unionByName(facts.crypto_prices(spark, data_dir).select(F.col("symbol").alias("entity")))),
        ("commodity", catalog.codes(spark, data_dir, "future", "spot").select(F.col("code").alias("entity"))),
        ("economic", catalog.codes(spark, data_dir, "indicator").select(F.col("code").alias("entity"))),
    ]
    out = None
    for cls, m in members:
        pts = class_series(spark, data_dir, cls).groupBy("entity").agg(
            F.count(F.lit(1)).alias("n_points"), F.max("date").alias("latest_date"))
        part = m.distinct().join(pts, "entity", "left").select(
            F.lit(cls).alias("asset_class"), "entity", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
            "latest_date")
        out = part if out is None else out.unionByName(part)
    return out


def asset_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct entities, stored rows and latest date per asset class and for filings."""
    from .filings import loaded_filings

    parts = [(cls, class_series(spark, data_dir, cls).select("entity", "date"))
             for cls in ("stock", "crypto", "bond", "economic", "commodity")]
    parts.append(("filing", loaded_filings(spark, data_dir).select(F.col("ticker").alias("entity"),
                                                                  F.col("filing_date").alias("date"))))
    out = None
    for cls, df in parts:
        agg = df.agg(F.count_distinct("entity").alias("n_entities"), F.count(F.lit(1)).alias("n_rows"),
                     F.max("date").alias("latest_date"))
        part = agg.select(F.lit(cls).alias("asset_class"), "n_entities", "n_rows", "latest_date")
        out = part if out is None else out.unionByName(part)
    return out


def recent_rows(spark: SparkSession, data_dir: str, fact: str = "stock", n: int = 10,
                category: str | None = None) -> DataFrame:
    """Newest n stored rows of one fact by date, then entity, then source."""
    df = class_series(spark, data_dir, fact, newest_days=int(n))  # each day has a row at least
    if fact == "commodity" and category is not None:
        cat = catalog.entries(spark, data_dir, "future", "spot").where(F.col("category") == category)
        df = df.join(cat.select(F.col("code").alias("entity")), "entity", "left_semi")
    order = [F.col("date").desc(), F.col("entity").asc(), F.col("source").asc()]
    top = df.orderBy(*order).limit(int(n))
    # At most n rows reach this window: the limit above is the top-k itself.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "entity", "source", "date", "value")


# ------------------------------------------------------------------ sectors

def sector_daily(spark: SparkSession, data_dir: str, days: int = 30, as_of: str = AS_OF) -> DataFrame:
    """Per sector and day in the window: mean close, mean intraday change, total volume of its stocks."""
    df = _window_facts(spark, data_dir, as_of, days)
    comp = company_dimension(spark, data_dir).select("ticker", "sector")
    df = df.join(comp, "ticker").where(~F.col("ticker").startswith("^") & F.col("sector").isNotNull()
                                       & (F.col("sector") != ""))
    return df.groupBy("sector", "date").agg(
        F.avg("close").alias("avg_close"), F.avg("price_change_percent").alias("avg_change_percent"),
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("n_stocks"))


def sector_performance(spark: SparkSession, data_dir: str, days: int = 30, as_of: str = AS_OF,
                       normalize: bool = True) -> DataFrame:
    """Cumulative percent performance of each sector's mean close since the window start."""
    df = sector_daily(spark, data_dir, days, as_of)
    if not normalize:
        return df.select("sector", "date", F.col("avg_close").alias("performance"))
    w = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first("avg_close").over(w)
    return df.select("sector", "date", ((safe_ratio(F.col("avg_close"), first) - 1) * 100).alias("performance"))


def rebase_100(spark: SparkSession, data_dir: str, group: str = "indexes", days: int = 30, as_of: str = AS_OF,
               normalize: bool = True) -> DataFrame:
    """Closes of the market indexes, or of one sector's stocks, rebased to 100 at the window start."""
    bars = facts.stored_bars(spark, data_dir, _iso_day(as_of, int(days)), _iso_day(as_of))
    bars = bars.where(_in_window(F.col("date"), as_of, days))
    if group == "indexes":
        members = catalog.codes(spark, data_dir, "index").select(F.col("code").alias("ticker"))
    else:
        comp = company_dimension(spark, data_dir)
        members = comp.where((F.col("sector") == group) & ~F.col("ticker").startswith("^")).select("ticker")
    df = bars.join(members, "ticker", "left_semi")
    if not normalize:
        return df.select("ticker", "date", F.col("close").alias("value"))
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first("close").over(w)
    return df.select("ticker", "date", (safe_ratio(F.col("close"), first) * 100).alias("value"))


# ----------------------------------------------------------- returns, corr

def _chosen_series(spark: SparkSession, data_dir: str, asset_class: str, entities: Sequence[str] | None) -> DataFrame:
    if asset_class not in ("stock", "crypto"):
        raise ValueError("aligned returns are defined for 'stock' and 'crypto'")
    return _only(class_series(spark, data_dir, asset_class), "entity", entities).select("entity", "date", "value")


def aligned_returns(spark: SparkSession, data_dir: str, asset_class: str = "stock",
                    entities: Sequence[str] | None = None) -> DataFrame:
    """Daily simple returns of the chosen series on their common date grid, prices carried forward.

    The grid is the union of the series' dates. Each own row of an entity
    spans the days up to its next row (the last one up to the grid's end);
    exploding those spans and joining the grid on the day yields every
    entity's carried price per grid date through an equi-join, with no
    date-by-entity cross product. Only grid dates on which every chosen entity
    has a return are kept.
    """
    return align_returns(spark, _chosen_series(spark, data_dir, asset_class, entities))


def align_returns(spark: SparkSession, series: DataFrame) -> DataFrame:
    """Aligned returns of a long (entity, date, value) series; see ``aligned_returns``."""
    df = series.where(F.col("date").isNotNull())
    bounds = df.agg(F.max("date").alias("last_day"), F.count_distinct("entity").alias("n")).first()
    if bounds["n"] == 0:
        return spark.createDataFrame([], "date date, entity string, return double")
    grid = df.select("date").distinct()
    w_own = Window.partitionBy("entity").orderBy("date")
    nxt = F.lead("date").over(w_own)
    spans = df.select("entity", "date", "value", nxt.alias("next_date"))
    end = F.coalesce(F.date_sub(F.col("next_date"), 1), lit_date(bounds["last_day"]))
    days = spans.select("entity", "value", F.explode(F.sequence(F.col("date"), end)).alias("day"))
    carried = days.join(grid, days["day"] == grid["date"]).select("entity", "date", "value")
    w = Window.partitionBy("entity").orderBy("date")
    rets = carried.select("entity", "date", (safe_ratio(F.col("value"), F.lag("value").over(w)) - 1).alias("return"))
    rets = rets.where(F.col("return").isNotNull())
    full = rets.groupBy("date").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") == bounds["n"])
    return rets.join(full.select("date"), "date", "left_semi").select("date", "entity", "return")


def return_correlation(spark: SparkSession, data_dir: str, asset_class: str = "stock",
                       entities: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of the aligned returns for every ordered pair of chosen entities.

    Each entity's returns become one standardised vector; blocks of vectors
    are multiplied pairwise on the executors, so neither the data nor the
    matrix passes through the driver. NULL for a constant column or fewer
    than two dates; the diagonal is 1 unless NULL.
    """
    return correlate_returns(spark, aligned_returns(spark, data_dir, asset_class, entities))


def correlate_returns(spark: SparkSession, returns: DataFrame) -> DataFrame:
    """Pearson correlation matrix of long (date, entity, return) rows with no gaps, as ordered pairs."""
    series = returns.select("date", "entity", F.col("return").alias("value"))
    return correlation_pairs(series)


def approx_return_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each stock's close-to-close returns.

    Uses a mergeable quantile sketch per ticker (relative rank error
    1/accuracy), so a ticker with a very long history never has to be sorted
    in one task.
    """
    df = facts.stock_facts(spark, data_dir)
    w = Window.partitionBy("ticker").orderBy("date")
    ret = (safe_ratio(F.col("close"), F.lag("close").over(w)) - 1) * 100
    rets = df.select("ticker", ret.alias("ret")).where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy)
    agg = rets.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("q"))
    return agg.select("ticker", "n_returns", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p95"))


def crypto_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's share of the crypto volume traded on a day; NULL without a volume or a total."""
    quotes = facts.crypto_prices(spark, data_dir).select("date", "symbol", "trading_volume")
    # A day has one row per asset, so its window is small.
    total = F.sum("trading_volume").over(Window.partitionBy("date")).alias("total_volume")
    return quotes.select("*", total).withColumn(
        "share_percent", F.when(F.col("total_volume") != 0, F.col("trading_volume") / F.col("total_volume") * 100))


def stock_returns_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close of each stock's last day in a week, its trading days, and the return since the stock's week before."""
    weeks = (facts.stock_facts(spark, data_dir).groupBy("ticker", F.date_trunc("week", "date").cast("date").alias("week_start"))
             .agg(F.count("*").alias("trading_days"), F.max_by("close", "date").alias("close")))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("week_start"))
    return weeks.withColumn("return_percent", F.when(before != 0, (F.col("close") / before - 1) * 100))
