"""Warehouse maintenance and access: ad-hoc SQL, copies, exports, migrations and company lookups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import state_dir
from ..sources import tables
from . import analytics, facts
from .dimensions import company_dimension


# ----------------------------------------------------------- company lookup

def company_search(spark: SparkSession, data_dir: str, q: str = "") -> DataFrame:
    """Companies whose ticker, name, sector or industry contains ``q`` (literal, any case); first 20 by ticker."""
    comp = company_dimension(spark, data_dir)
    needle = F.lower(F.lit(q))
    match = F.lit(False)
    for c in ("ticker", "company_name", "sector", "industry"):
        match = match | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
    top = comp.where(match).orderBy("ticker").limit(20)
    # Twenty rows at most reach this window.
    return top.select(F.row_number().over(Window.orderBy("ticker")).cast("int").alias("rank"),
                      "ticker", "company_name", "sector", "industry")


def company_directory(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """Companies, their distinct non-empty sectors and the market index tickers."""
    comp = company_dimension(spark, data_dir)
    companies = comp if ticker is None else comp.where(F.col("ticker") == ticker)
    rows = companies.select(F.lit("company").alias("kind"), F.col("ticker").alias("value"),
                            F.col("company_name").alias("label"))
    sectors = comp.where(F.col("sector").isNotNull() & (F.col("sector") != "")).select(
        F.lit("sector").alias("kind"), F.col("sector").alias("value"), F.lit(None).cast("string").alias("label")).distinct()
    indexes = comp.where(F.col("ticker").startswith("^")).select(
        F.lit("index").alias("kind"), F.col("ticker").alias("value"), F.col("company_name").alias("label"))
    return rows.unionByName(sectors).unionByName(indexes)


# -------------------------------------------------------------- ad-hoc SQL

def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the warehouse's facts and dimensions as temporary views for SQL access."""
    from . import dimensions, jobs
    from .filings import filing_analysis, loaded_filings
    from .quality import fact_tables

    views = dict(fact_tables(spark, data_dir))
    views["dim_company"] = company_dimension(spark, data_dir)
    views["fact_sec_filing"] = loaded_filings(spark, data_dir)
    views["fact_filing_analysis"] = filing_analysis(spark, data_dir)
    views["stored_bars"] = facts.stored_bars(spark, data_dir)
    views["dim_date"] = dimensions.dim_date(views["stored_bars"])
    views["dim_exchange"] = dimensions.exchanges(spark, data_dir)
    views["dim_crypto_asset"] = dimensions.crypto_assets(spark, data_dir)
    views["dim_bond"] = jobs.bond_dimension(spark, data_dir)
    views["dim_economic_indicator"] = views["fact_economic_indicator"].select(
        "indicator_code", "indicator_name", "category", "unit", "frequency").distinct()
    views["dim_commodity"] = jobs.commodity_dimension(spark, data_dir)
    views["dim_filing_type"] = dimensions.filing_types(spark, data_dir)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


DEFAULT_SQL = """
SELECT c.sector, COUNT(*) AS n_rows, ROUND(AVG(f.close), 2) AS avg_close, MAX(f.date) AS latest_date
FROM fact_stock_price f JOIN dim_company c ON f.ticker = c.ticker
GROUP BY c.sector
ORDER BY n_rows DESC, c.sector
"""


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL, limit: int = 100) -> DataFrame:
    """Run a caller's query over the warehouse views and cap the rows returned.

    The query runs as a subquery, so WITH clauses and the caller's own LIMIT
    work and the cap always applies. This is a convenience, not a security
    boundary.
    """
    register_views(spark, data_dir)
    body = sql.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM ({body}) AS q LIMIT {int(limit)}")


# ------------------------------------------------------------ copy, export

def copy_tables(spark: SparkSession, data_dir: str, target_dir: str,
                names=tables.LANDED_TABLES) -> DataFrame:
    """Copy each table to ``target_dir`` (replacing earlier copies) and compare row counts."""
    rows = []
    for name in names:
        src = tables.read_table(spark, data_dir, name)
        src.write.mode("overwrite").parquet(f"{target_dir}/{name}")
        back = spark.read.parquet(f"{target_dir}/{name}")
        s_count = src.agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        t_count = back.agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        rows.append(s_count.withColumnRenamed("n", "source_rows").join(
            t_count.withColumnRenamed("n", "target_rows"), "table_name"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "source_rows", "target_rows",
                      (F.col("source_rows") == F.col("target_rows")).alias("matches"))


def warehouse_copy_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six landed tables to a second store and verify row counts table by table."""
    return copy_tables(spark, data_dir, state_dir(spark, "copy", data_dir))


def export_result(df: DataFrame, out_dir: str) -> DataFrame:
    """Write a result as CSV with a header and as JSON records; return the CSV read back with the same types."""
    # Spaces, line breaks, quotes, and empty strings beside NULLs all survive the way back.
    text = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"',
            "nullValue": "\\N"}
    df.write.mode("overwrite").options(**text).csv(f"{out_dir}/csv")
    df.write.mode("overwrite").json(f"{out_dir}/json")
    return df.sparkSession.read.schema(df.schema).options(**text, multiLine=True).csv(f"{out_dir}/csv")


def result_export(spark: SparkSession, data_dir: str,
                  query: Callable[[SparkSession, str], DataFrame] = analytics.price_statistics) -> DataFrame:
    """Export a query result (price statistics by default) as CSV and JSON and read the CSV back."""
    return export_result(query(spark, data_dir), state_dir(spark, "export", data_dir))


# --------------------------------------------------------------- migration

def add_exchange_id_column(spark: SparkSession, table_dir: str) -> DataFrame:
    """Add a nullable ``exchange_id`` to a stored company dimension once; rerunning is a no-op.

    The migration appends an empty file carrying the wider schema, so readers
    that merge schemas see the new column; files written before the change
    read NULL in it, and nothing is rewritten.
    """
    stored = spark.read.option("mergeSchema", True).parquet(table_dir)
    if "exchange_id" not in stored.columns:
        wider = stored.schema.add("exchange_id", T.LongType(), True)
        spark.createDataFrame([], wider).coalesce(1).write.mode("append").parquet(table_dir)
    return spark.read.option("mergeSchema", True).parquet(table_dir)


def add_column_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the company dimension without exchange ids, migrate it twice, return ticker and exchange_id."""
    path = f"{state_dir(spark, 'migration', data_dir)}/dim_company"
    company_dimension(spark, data_dir).write.mode("overwrite").parquet(path)
    add_exchange_id_column(spark, path)
    migrated = add_exchange_id_column(spark, path)
    return migrated.select("ticker", "exchange_id")
