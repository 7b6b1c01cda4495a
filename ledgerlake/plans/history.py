"""What the stored bars looked like over time: revisions, and indicators that carry a state from day to day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import keep_best
from ..operators.history import version_intervals
from ..sources import tables
from . import facts


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of values that each daily bar has had, with the period in which it was current.

    The versions with an open end are the stored bars. A fetch that repeats the current values begins no version.
    """
    fetches = keep_best(facts.bar_candidates(tables.price_bars(spark, data_dir)), ["ticker", "date", "fetched_at"],
                        [-F.col("ingest_seq")], facts.BAR_MEASURES)
    versions = version_intervals(fetches, ["ticker", "date"], "fetched_at", facts.BAR_MEASURES)
    return versions.select("ticker", "date", "version", "known_from", "known_to", *facts.BAR_MEASURES)


def strength_index(closes: pd.Series, days: int = 14) -> pd.Series:
    """Relative strength index: smoothed average rise as a percent of average rise plus average fall.

    The averages start as plain means over the first ``days`` changes; from there each new change weighs 1 / ``days``.
    """
    change = closes.diff()
    averages = []
    for moves in (change.clip(lower=0), -change.clip(upper=0)):
        seeded = moves.copy()
        seeded.iloc[:days] = np.nan
        if len(moves) > days:
            seeded.iloc[days] = moves.iloc[1:days + 1].mean()
        averages.append(seeded.ewm(alpha=1 / days, adjust=False).mean())
    rise, fall = averages
    return (100 * rise / (rise + fall)).where(rise + fall > 0)


def indicators(series: pd.DataFrame) -> pd.DataFrame:
    """Moving averages, strength index and MACD of one series with the columns date and close."""
    series = series.sort_values("date", ignore_index=True)
    close = series["close"]
    macd = close.ewm(span=12, adjust=False).mean() - close.ewm(span=26, adjust=False).mean()
    return series.assign(sma_20=close.rolling(20).mean(), sma_50=close.rolling(50).mean(), rsi_14=strength_index(close),
                         macd=macd.round(6), macd_signal=macd.ewm(span=9, adjust=False).mean().round(6))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages, relative strength index and MACD for every stock and day.

    An exponential average needs the one of the day before, so a ticker's days are read in order by one task; a ticker has
    one row per day, which the calendar bounds.
    """
    closes = facts.stock_facts(spark, data_dir).select("ticker", "date", "close")
    columns = "ticker string, date date, close double, sma_20 double, sma_50 double, rsi_14 double, macd double, macd_signal double"
    # NaN marks a missing average in pandas.
    averages = [F.nanvl(c, F.lit(None)).alias(c) for c in ("sma_20", "sma_50", "rsi_14", "macd", "macd_signal")]
    return closes.groupBy("ticker").applyInPandas(indicators, columns).select("ticker", "date", "close", *averages)
