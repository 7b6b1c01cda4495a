"""Data-quality checks on landed feeds and on the stored warehouse facts.

Each check returns a small report DataFrame whose ``severity`` column is NULL
for a passing row. ``warehouse_audit`` tallies every check into one verdict,
and ``run_warehouse_audit`` writes the issue list and fails on a critical one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import iso_date, lit_date
from ..operators.quality import extra_rows, repeated_groups, rule_report
from ..sources import catalog, payloads, tables
from . import facts

AS_OF = "2024-12-31"
EXPECTED_SOURCES = ("quotehub", "avdaily", "coinchart", "macroseries", "filerfeed")
FACT_TABLES = ("fact_stock_price", "fact_crypto_price", "fact_bond_price", "fact_economic_indicator",
               "fact_commodity_price")


def fact_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five stored market facts under their warehouse names."""
    return {
        "fact_stock_price": facts.stock_facts(spark, data_dir),
        "fact_crypto_price": facts.crypto_prices(spark, data_dir),
        "fact_bond_price": facts.bond_prices(spark, data_dir),
        "fact_economic_indicator": facts.economic_facts(spark, data_dir),
        "fact_commodity_price": facts.commodity_prices(spark, data_dir, "both"),
    }


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- warehouse

REQUIRED_MEASURE = {"fact_stock_price": "close", "fact_crypto_price": "price", "fact_bond_price": "yield_percent",
                    "fact_economic_indicator": "value", "fact_commodity_price": "close"}

# Plausibility rules per fact (WARNING); NULL measures never count.
RANGE_RULES = {
    "fact_stock_price": {"negative_stock_price": lambda: F.col("close") < 0,
                         "high_stock_price": lambda: F.col("close") > 100000},
    "fact_crypto_price": {"negative_crypto_price": lambda: F.col("price") < 0},
    "fact_commodity_price": {"negative_commodity_price": lambda: F.col("close") < 0},
    "fact_bond_price": {"low_yield": lambda: F.col("yield_percent") < -10,
                        "high_yield": lambda: F.col("yield_percent") > 50},
}
RANGE_ORDER = ("negative_stock_price", "high_stock_price", "negative_crypto_price", "negative_commodity_price",
               "low_yield", "high_yield")
OHLC_TABLES = ("fact_stock_price", "fact_commodity_price")
OHLC_RULES = ("high_below_low", "close_outside_range")


def _ohlc(rule: str, t: float):
    if rule == "high_below_low":
        return F.col("high") < F.col("low") - t
    return (F.col("close") < F.col("low") - t) | (F.col("close") > F.col("high") + t)


def fact_profile(spark: SparkSession, data_dir: str, tolerance: float = 0.0001) -> DataFrame:
    """One row per market fact with every statistic the warehouse checks need, in one pass per fact.

    Columns: table_name, row_count, measure, n_null, latest_date, and one
    count per range and OHLC rule (NULL where a rule does not apply).
    """
    parts = []
    for name, df in fact_tables(spark, data_dir).items():
        m = REQUIRED_MEASURE[name]
        aggs = [F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(m).isNull()).alias("n_null"),
                F.max("date").alias("latest_date")]
        rules = RANGE_RULES.get(name, {})
        for r in RANGE_ORDER:
            aggs.append((F.count_if(F.coalesce(rules[r](), F.lit(False))) if r in rules
                         else F.lit(None).cast("bigint")).alias(r))
        for r in OHLC_RULES:
            aggs.append((F.count_if(F.coalesce(_ohlc(r, tolerance), F.lit(False))) if name in OHLC_TABLES
                         else F.lit(None).cast("bigint")).alias(r))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), F.lit(m).alias("measure"), "*"))
    return _union(parts)


def _profile(spark, data_dir, profile):
    return profile if profile is not None else fact_profile(spark, data_dir)


def dq_record_counts(spark: SparkSession, data_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Rows per market fact; CRITICAL on every row when stock, crypto and commodity facts are all empty."""
    p = _profile(spark, data_dir, profile)
    market = F.sum(F.when(F.col("table_name").isin("fact_stock_price", "fact_crypto_price", "fact_commodity_price"),
                          F.col("row_count")).otherwise(0)).over(Window.partitionBy(F.lit(1)))
    # Five rows, one per fact table, so the window above is tiny.
    return p.select("table_name", F.col("row_count").cast("bigint").alias("row_count"),
                    F.when(market == 0, F.lit("CRITICAL")).alias("severity"))


def dq_nulls(spark: SparkSession, data_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Missing required measures per fact table, CRITICAL when any."""
    p = _profile(spark, data_dir, profile)
    return p.select("table_name", "measure", F.col("n_null").cast("bigint").alias("n_null"),
                    F.when(F.col("n_null") > 0, F.lit("CRITICAL")).alias("severity"))


def dq_ranges(spark: SparkSession, data_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Implausible stored prices and yields, as WARNING counts per rule."""
    p = _profile(spark, data_dir, profile)
    totals = p.agg(*[F.sum(r).cast("bigint").alias(r) for r in RANGE_ORDER])
    rows = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("n_bad"),
                     F.lit("WARNING").alias("severity")) for r in RANGE_ORDER]
    return totals.select(F.inline(F.array(*rows)))


def dq_ohlc(spark: SparkSession, data_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Broken open-high-low-close relationships in stock and commodity prices, CRITICAL when any."""
    p = _profile(spark, data_dir, profile).where(F.col("table_name").isin(*OHLC_TABLES))
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_bad")) for r in OHLC_RULES]
    out = p.select("table_name", F.inline(F.array(*rows)))
    return out.withColumn("severity", F.when(F.col("n_bad") > 0, F.lit("CRITICAL")))


def dq_freshness(spark: SparkSession, data_dir: str, as_of: str = AS_OF, profile: DataFrame | None = None) -> DataFrame:
    """Age of each fact's latest date: FRESH (7 days), STALE (30), OLD (WARNING) or NO DATA (CRITICAL)."""
    p = _profile(spark, data_dir, profile)
    out = p.select("table_name", "latest_date", F.datediff(lit_date(as_of), F.col("latest_date")).alias("age_days"))
    status = (F.when(F.col("latest_date").isNull(), F.lit("NO DATA")).when(F.col("age_days") <= 7, F.lit("FRESH"))
              .when(F.col("age_days") <= 30, F.lit("STALE")).otherwise(F.lit("OLD")))
    sev = F.when(status == "NO DATA", F.lit("CRITICAL")).when(status == "OLD", F.lit("WARNING"))
    return out.select("table_name", "latest_date", "age_days", status.alias("status"), sev.alias("severity"))


def missing_sources(spark: SparkSession, data_dir: str, expected: Sequence[str] = EXPECTED_SOURCES) -> DataFrame:
    """Each expected source name marked Present or Missing (INFO) in the landed data."""
    seen = tables.vendor_payloads(spark, data_dir).select(F.col("source").alias("source_name")).distinct()
    bars = tables.read_table(spark, data_dir, "price_bars").limit(1).select(F.lit("quotehub").alias("source_name"))
    seen = seen.unionByName(bars).withColumn("present", F.lit(True))
    exp = spark.createDataFrame([(s,) for s in expected], "source_name string")
    present = seen.groupBy("source_name").agg(F.max("present").alias("present"))
    df = exp.join(present, "source_name", "left")
    ok = F.coalesce(F.col("present"), F.lit(False))
    return df.select("source_name", F.when(ok, F.lit("Present")).otherwise(F.lit("Missing")).alias("status"),
                     F.when(~ok, F.lit("INFO")).alias("severity"))


def audit_issues(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                 expected: Sequence[str] = EXPECTED_SOURCES) -> DataFrame:
    """Every warehouse issue: check, table, severity and a message.

    The fact statistics are computed once and checkpointed; every check reads
    that five-row profile instead of rescanning the facts.
    """
    profile = fact_profile(spark, data_dir).checkpoint()
    rc = dq_record_counts(spark, data_dir, profile).where(F.col("severity").isNotNull())
    rc = rc.groupBy("severity").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("record_counts").alias("check"), F.lit("market facts").alias("table_name"), "severity",
        F.lit("stock, crypto and commodity facts are all empty").alias("message"))
    nulls = dq_nulls(spark, data_dir, profile).where(F.col("severity").isNotNull()).select(
        F.lit("nulls").alias("check"), "table_name", "severity",
        F.format_string("%d rows lack %s", F.col("n_null"), F.col("measure")).alias("message"))
    ranges = dq_ranges(spark, data_dir, profile).where(F.col("n_bad") > 0).select(
        F.lit("ranges").alias("check"), F.col("rule").alias("table_name"), "severity",
        F.format_string("%d rows break %s", F.col("n_bad"), F.col("rule")).alias("message"))
    ohlc = dq_ohlc(spark, data_dir, profile).where(F.col("severity").isNotNull()).select(
        F.lit("ohlc").alias("check"), "table_name", "severity",
        F.format_string("%d rows break %s", F.col("n_bad"), F.col("rule")).alias("message"))
    dups = dq_duplicates(spark, data_dir).where(F.col("severity").isNotNull()).select(
        F.lit("duplicates").alias("check"), F.col("feed").alias("table_name"), "severity",
        F.format_string("%d repeated key groups", F.col("duplicate_groups")).alias("message"))
    fresh = dq_freshness(spark, data_dir, as_of, profile).where(F.col("severity").isNotNull()).select(
        F.lit("freshness").alias("check"), "table_name", "severity",
        F.concat(F.lit("status "), F.col("status")).alias("message"))
    miss = missing_sources(spark, data_dir, expected).where(F.col("severity").isNotNull()).select(
        F.lit("sources").alias("check"), F.col("source_name").alias("table_name"), "severity",
        F.lit("no landed data from this source").alias("message"))
    return _union([rc, nulls, ranges, ohlc, dups, fresh, miss])


def warehouse_audit(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                    expected: Sequence[str] = EXPECTED_SOURCES) -> DataFrame:
    """Issue tallies by severity and one verdict: NEEDS ATTENTION, GOOD or EXCELLENT."""
    issues = audit_issues(spark, data_dir, as_of, expected)
    t = issues.agg(F.count_if(F.col("severity") == "CRITICAL").cast("bigint").alias("n_critical"),
                   F.count_if(F.col("severity") == "WARNING").cast("bigint").alias("n_warning"),
                   F.count_if(F.col("severity") == "INFO").cast("bigint").alias("n_info"))
    verdict = (F.when(F.col("n_critical") > 0, F.lit("NEEDS ATTENTION"))
               .when(F.col("n_warning") > 0, F.lit("GOOD")).otherwise(F.lit("EXCELLENT")))
    return t.withColumn("verdict", verdict)


class AuditFailed(RuntimeError):
    """Raised when the warehouse audit finds a critical issue."""


def run_warehouse_audit(spark: SparkSession, data_dir: str, issues_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Write the issue list, return the verdict, and fail when any issue is critical."""
    issues = audit_issues(spark, data_dir, as_of)
    issues.write.mode("overwrite").parquet(issues_dir)
    stored = spark.read.parquet(issues_dir)
    verdict = warehouse_audit(spark, data_dir, as_of)
    n_critical = stored.where(F.col("severity") == "CRITICAL").count()
    if n_critical:
        raise AuditFailed(f"{n_critical} critical warehouse issues; see {issues_dir}")
    return verdict


# ---------------------------------------------------------------- landings

def _stock_bar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = tables.price_bars(spark, data_dir).where(F.col("ticker").isNotNull())
    return bars.join(catalog.non_stock_bar_codes(spark, data_dir), bars["ticker"] == F.col("code"), "left_anti")


def feed_keys(spark: SparkSession, data_dir: str) -> dict[str, list[tuple[DataFrame, list[str]]]]:
    """Landed rows of each market feed with the columns that key a delivery (entity, date text)."""
    vp = tables.vendor_payloads(spark, data_dir)
    raw = payloads.raw_observations(vp)
    stock = _stock_bar_rows(spark, data_dir).select(F.col("ticker").alias("entity"), F.col("bar_date").alias("day"))
    bars = tables.price_bars(spark, data_dir).where(F.col("ticker").isNotNull())
    fut_rows = bars.join(catalog.codes(spark, data_dir, "future"), bars["ticker"] == F.col("code"), "left_semi") \
        .select(F.col("ticker").alias("entity"), F.col("bar_date").alias("day"))
    spot = payloads.observations(vp).join(catalog.codes(spark, data_dir, "spot"), "code", "left_semi") \
        .select(F.col("code").alias("entity"), F.col("date_text").alias("day"))
    crypto = payloads.market_chart_quotes(vp).select(F.col("symbol").alias("entity"), F.col("date").cast("string").alias("day"))
    econ = raw.join(catalog.codes(spark, data_dir, "indicator"), "code", "left_semi").select(
        F.col("code").alias("entity"), F.col("date_text").alias("day"))
    bond = raw.join(catalog.codes(spark, data_dir, "treasury"), "code", "left_semi").select(
        F.col("code").alias("entity"), F.col("date_text").alias("day"))
    return {"stock": [stock], "commodity": [fut_rows, spot], "crypto": [crypto], "economic": [econ], "bond": [bond]}


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key groups delivered more than once in each landed feed (WARNING when any)."""
    parts = []
    for feed, frames in feed_keys(spark, data_dir).items():
        counts = [repeated_groups(f.dropna(subset=["entity", "day"]), ["entity", "day"]) for f in frames]
        total = _union(counts).agg(F.sum("n_groups").cast("bigint").alias("duplicate_groups"))
        parts.append(total.select(F.lit(feed).alias("feed"), "duplicate_groups"))
    out = _union(parts)
    return out.withColumn("severity", F.when(F.col("duplicate_groups") > 0, F.lit("WARNING")))


def approx_asset_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct entities and entity-days per landed feed.

    Exact row counts ride along; the distinct estimates use a fixed-size sketch
    per partition, so their cost does not grow with the number of keys.
    """
    parts = []
    for feed, frames in feed_keys(spark, data_dir).items():
        rows = _union([f.dropna(subset=["entity", "day"]).withColumn("part", F.lit(i)) for i, f in enumerate(frames)])
        day_key = F.when(F.col("day").isNotNull(), F.concat_ws("\u0001", F.col("part").cast("string"), "entity", "day"))
        agg = rows.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.approx_count_distinct("entity", rsd).alias("approx_entities"),
                       F.approx_count_distinct(day_key, rsd).alias("approx_entity_days"))
        parts.append(agg.select(F.lit(feed).alias("feed"), "n_rows", "approx_entities", "approx_entity_days"))
    return _union(parts)


def dq_company_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quote profiles: missing and repeated tickers, as ERROR counts."""
    prof = payloads.quote_profiles(tables.vendor_payloads(spark, data_dir))
    rules = {"null_ticker": F.col("symbol").isNull()}
    report = rule_report(prof, rules, "ERROR")
    extra = extra_rows(prof.select(F.col("symbol").alias("ticker")), ["ticker"]).select(
        F.lit("duplicate_ticker").alias("rule"), F.col("n_extra").alias("n_bad"), F.lit("ERROR").alias("severity"))
    return report.unionByName(extra)


def dq_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed stock bars by fetch batch: errors that reject a batch and warnings that do not.

    One row per rule with the offending rows (``n_bad``) and the batches that have any (``n_batches``). NULL closes are
    an error in batches where they exceed 0.1 % of the rows, and a warning in the others.
    """
    bars = tables.price_bars(spark, data_dir)
    rows = bars.join(catalog.non_stock_bar_codes(spark, data_dir), bars["ticker"] == F.col("code"), "left_anti")
    prices = [F.col(c) for c in ("open", "high", "low", "close", "adj_close")]

    def most(test):
        return F.greatest(*[F.coalesce(test(p), F.lit(False)) for p in prices])

    counted = {
        "null_ticker": F.col("ticker").isNull(), "invalid_date": iso_date(F.col("bar_date")).isNull(),
        "negative_price": most(lambda p: p < 0), "negative_volume": F.col("volume") < 0,
        "high_below_low": F.col("high") < F.col("low"), "price_above_million": most(lambda p: p > 1_000_000),
        "high_below_open_or_close": F.coalesce(F.col("high") < F.col("open"), F.lit(False)) | (F.col("high") < F.col("close")),
        "low_above_open_or_close": F.coalesce(F.col("low") > F.col("open"), F.lit(False)) | (F.col("low") > F.col("close"))}
    # Per key first: rows beyond the first of a key are repeats.
    per_key = rows.groupBy("fetched_at", "ticker", "bar_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("close").isNull()).alias("no_close"), *[F.count_if(c).alias(k) for k, c in counted.items()])
    batches = per_key.groupBy("fetched_at").agg(
        F.sum("n").alias("n"), F.sum("no_close").alias("no_close"), F.sum(F.col("n") - 1).alias("duplicate_ticker_date"),
        *[F.sum(k).alias(k) for k in counted])
    too_many = F.col("no_close") > 0.001 * F.col("n")
    batches = batches.withColumns({"null_close": F.when(too_many, F.col("no_close")).otherwise(0),
                                   "tolerated_null_close": F.when(too_many, 0).otherwise(F.col("no_close"))})
    errors = ("null_ticker", "invalid_date", "null_close", "negative_price", "negative_volume", "high_below_low", "duplicate_ticker_date")
    warnings = ("tolerated_null_close", "price_above_million", "high_below_open_or_close", "low_above_open_or_close")
    total = batches.agg(*[F.struct(F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias("n_bad"), F.count_if(F.col(k) > 0).alias("n_batches")).alias(k)
                          for k in (*errors, *warnings)])
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("rule"), F.lit("ERROR" if k in errors else "WARNING").alias("severity"), F.col(k)["n_bad"].alias("n_bad"),
                 F.col(k)["n_batches"].alias("n_batches")) for k in (*errors, *warnings)])))


def dq_crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed crypto quotes: missing fields, negative values and repeated symbol-days, as ERROR counts."""
    q = payloads.market_chart_quotes(tables.vendor_payloads(spark, data_dir))
    rules = {"null_symbol": F.col("symbol").isNull(), "null_date": F.col("date").isNull(),
             "null_price": F.col("price").isNull(), "negative_price": F.col("price") < 0,
             "negative_market_cap": F.col("market_cap") < 0, "negative_volume": F.col("volume") < 0}
    extra = extra_rows(q, ["symbol", "date"]).select(
        F.lit("duplicate_symbol_date").alias("rule"), F.col("n_extra").alias("n_bad"), F.lit("ERROR").alias("severity"))
    return rule_report(q, rules, "ERROR").unionByName(extra)


def treasury_yield_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed treasury observations as bond rows, every fetch kept."""
    obs = payloads.raw_observations(tables.vendor_payloads(spark, data_dir)).where(F.col("value").isNotNull())
    tenors = catalog.entries(spark, data_dir, "treasury").select("code", "tenor")
    df = obs.join(tenors, "code")
    return df.select(F.concat(F.lit("US_TREASURY_"), F.col("tenor")).alias("isin"), "date",
                     F.lit(100.0).alias("price"), F.col("value").alias("yield"),
                     F.lit(None).cast("double").alias("duration"))


def dq_bond_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed treasury yields: missing fields and repeats as errors, implausible values as warnings."""
    df = treasury_yield_rows(spark, data_dir)
    rules = {"null_isin": F.col("isin").isNull(), "null_date": F.col("date").isNull(),
             "null_price": F.col("price").isNull(), "null_yield": F.col("yield").isNull(),
             "negative_duration": F.col("duration") < 0,
             "price_out_of_range": (F.col("price") < 0) | (F.col("price") > 200),
             "yield_out_of_range": (F.col("yield") < 0) | (F.col("yield") > 50)}
    sev = {k: "ERROR" for k in rules}
    sev.update({"price_out_of_range": "WARNING", "yield_out_of_range": "WARNING"})
    dup = df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct("isin", "date"))).cast("bigint").alias("n_bad")).select(
        F.lit("duplicate_isin_date").alias("rule"), "n_bad", F.lit("ERROR").alias("severity"))
    return rule_report(df, rules, sev).unionByName(dup)


def dq_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the landed bars: missing values (NULL or NaN), with row, column and date-range totals."""
    raw = tables.read_table(spark, data_dir, "price_bars")
    kinds = dict(raw.dtypes)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in raw.columns:
        missing = F.col(c).isNull()
        if kinds[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"null_{c}"))
    d = iso_date(F.col("bar_date"))
    aggs += [F.min(d).alias("min_date"), F.max(d).alias("max_date")]
    prof = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").cast("bigint").alias("null_count")) for c in raw.columns]
    return prof.select(F.inline(F.array(*rows)), "row_count", F.lit(len(raw.columns)).alias("column_count"),
                       "min_date", "max_date")
