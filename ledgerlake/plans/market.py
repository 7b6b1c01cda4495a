"""Price series ready for models: one series from both vendors, gaps to fetch again, market risk and a macro panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from . import facts, vendor, vendor_loads

MARKET_INDEX = "^ZCMP"
PRICES = ("open", "high", "low", "close", "volume")


def consolidate(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per ticker and date of either source; the first one's row wins as a whole, NULLs included.

    ``other_close`` is the second source's close on days that both have, and ``difference_percent`` how far the first one's lies from it.
    """
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select("ticker", "date", F.struct(F.col("source"), *PRICES).alias(name))

    both = packed(first, "a").join(packed(second, "b"), ["ticker", "date"], "full_outer")
    chosen = both.select("ticker", "date", F.coalesce("a", "b").alias("row"), F.when(F.col("a").isNotNull(), F.col("b.close")).alias("other_close"))
    return chosen.select("ticker", "date", "row.*", "other_close",
                         (safe_ratio(F.col("row.close") - F.col("other_close"), F.col("other_close")) * 100).alias("difference_percent"))


def consolidated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily series per stock from both price vendors: the second fills the gaps of the first."""
    second = vendor_loads.etl_adjusted_prices(spark, data_dir).withColumn("source", F.lit("avdaily"))
    return consolidate(facts.stock_facts(spark, data_dir), second)


def missing_ranges(bars: DataFrame) -> DataFrame:
    """Runs of trading days without a row of a ticker, between its first and its last row.

    Trading days are the weekdays on which any ticker has a row. Rows on other days only count as a ticker's first or last.
    """
    rows = bars.select("ticker", "date").distinct()
    # One row per calendar day with bars, so the windows over all days are small.
    days = rows.select("date").distinct().withColumn("trading", F.when(F.weekday("date") < 5, F.col("date")))
    up, down = Window.orderBy("date"), Window.orderBy(F.col("date").desc())
    earlier = Window.unboundedPreceding, -1
    days = days.select("date", "trading", F.count("trading").over(up).alias("upto"),
                       F.last("trading", ignorenulls=True).over(up.rowsBetween(*earlier)).alias("day_before"),
                       F.last("trading", ignorenulls=True).over(down.rowsBetween(*earlier)).alias("day_after"))
    w = Window.partitionBy("ticker").orderBy("date")
    ends = F.lag("date").over(w).isNull() | F.lead("date").over(w).isNull()
    marks = rows.join(days, "date").withColumn("ends", ends).where("trading is not null or ends")
    before = marks.withColumns({"from": F.lag("day_after").over(w), "seen": F.lag("upto").over(w)})
    missing = F.col("upto") - F.count("trading").over(w.rowsBetween(0, 0)) - F.col("seen")
    return (before.withColumn("missing_days", missing).where("missing_days > 0")
            .select("ticker", F.col("from").alias("first_day"), F.col("day_before").alias("last_day"), "missing_days"))


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date ranges of missing stock bars, to be fetched again."""
    return missing_ranges(facts.stock_facts(spark, data_dir))


def rolling_beta(closes: DataFrame, index: str, returns: int = 252, least: int = 60) -> DataFrame:
    """Beta, correlation and yearly volatility of each ticker over its last ``returns`` daily returns.

    Returns run from one day to the next on which both the ticker and the index have a close above 0. With fewer than ``least``
    the three are NULL. Each frame is summed anew: running sums would lose the small differences that variances are made of.
    """
    priced = closes.where("close > 0").select("ticker", "date", "close")
    market = priced.where(F.col("ticker") == index).select("date", F.col("close").alias("level"))
    w = Window.partitionBy("ticker").orderBy("date")
    change = lambda c: F.col(c) / F.lag(c).over(w) - 1
    moves = priced.join(market, "date").select("ticker", "date", change("close").alias("own"), change("level").alias("market")).where("own is not null")
    last = w.rowsBetween(1 - returns, 0)
    stats = moves.select("ticker", "date", F.count("*").over(last).cast("int").alias("n_returns"), F.covar_samp("own", "market").over(last).alias("shared"),
                         F.stddev_samp("own").over(last).alias("spread"), F.stddev_samp("market").over(last).alias("market_spread"))
    known = F.col("n_returns") >= least
    return stats.select("ticker", "date", "n_returns",
                        F.when(known, safe_ratio(F.col("shared"), F.col("market_spread") * F.col("market_spread"))).alias("beta"),
                        F.when(known, safe_ratio(F.col("shared"), F.col("spread") * F.col("market_spread"))).alias("correlation"),
                        F.when(known, F.col("spread") * F.sqrt(F.lit(252.0)) * 100).alias("volatility_percent"))


def market_beta(spark: SparkSession, data_dir: str, index: str = MARKET_INDEX) -> DataFrame:
    """Risk of every stock against the market index over a moving year."""
    return rolling_beta(facts.stock_facts(spark, data_dir), index)


def carried_forward(series: DataFrame, days: DataFrame) -> DataFrame:
    """Each series' newest value on every one of ``days`` (column ``date``), with the date it is from.

    ``series`` has one value per series_type, series and date. A value is laid out over the days up to the next one and
    joined by day, so the rows made are those of the panel and its weekends.
    """
    first, last = days.agg(F.min("date"), F.max("date")).first()
    w = Window.partitionBy("series_type", "series").orderBy("date")
    until = F.least(F.date_sub(F.lead("date").over(w), 1), F.lit(last).cast("date"))
    spans = series.where("value is not null and date is not null").select(
        "series_type", "series", "value", F.col("date").alias("value_date"), F.greatest("date", F.lit(first).cast("date")).alias("since"), until.alias("until"))
    held = spans.where("since <= until").select("series_type", "series", "value", "value_date", F.explode(F.sequence("since", "until")).alias("date"))
    return held.join(days.distinct(), "date").select("date", "series_type", "series", "value", "value_date")


def macro_daily_panel(spark: SparkSession, data_dir: str, index: str = MARKET_INDEX) -> DataFrame:
    """Market index, yields, credit spreads and indicators on every trading day, each carried forward from its last value."""
    level = facts.stock_facts(spark, data_dir).where(F.col("ticker") == index).select("ticker", "date", "close")
    parts = {
        "index": (level, "ticker", "close"),
        "treasury": (facts.bond_prices(spark, data_dir), "isin", "yield_percent"),
        "corporate_yield": (vendor.src_corporate_yields(spark, data_dir), "series_id", "yield"),
        "credit_spread": (vendor.src_credit_spreads(spark, data_dir), "series_id", "spread"),
        "indicator": (facts.economic_facts(spark, data_dir), "indicator_code", "value"),
    }
    long = [df.select(F.lit(kind).alias("series_type"), F.col(name).alias("series"), "date", F.col(value).alias("value"))
            for kind, (df, name, value) in parts.items()]
    series = long[0]
    for part in long[1:]:
        series = series.unionByName(part)
    return carried_forward(series, level.select("date"))
