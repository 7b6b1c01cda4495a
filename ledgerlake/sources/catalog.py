"""Lookups into the instrument catalog (reference lists of fixed size).

The catalog is a small reference table; joins against it are left to Spark,
which broadcasts it from its measured size when it fits under the
broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import instrument_catalog

# Catalogs whose tickers appear in the bar feed but are not company stocks.
NON_STOCK_BAR_CATALOGS = ("future", "bond_fund", "treasury_index")


def entries(spark: SparkSession, data_dir: str, *catalogs: str) -> DataFrame:
    cat = instrument_catalog(spark, data_dir)
    return cat.where(F.col("catalog").isin(list(catalogs)))


def codes(spark: SparkSession, data_dir: str, *catalogs: str) -> DataFrame:
    """One column ``code`` for the given catalogs."""
    return entries(spark, data_dir, *catalogs).select("code").distinct()


def non_stock_bar_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes(spark, data_dir, *NON_STOCK_BAR_CATALOGS)
