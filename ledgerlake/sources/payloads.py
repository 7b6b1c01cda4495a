"""Parsers for raw vendor API responses landed in ``vendor_payloads``.

Each parser is a projection over the payload table: ``from_json`` with an
explicit schema, ``explode`` of nested collections and typed conversions.
Bad responses are not silently skipped; every parser that can refuse a
payload has a companion that lists the refused payloads with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import iso_date, json_number, plain_number, to_whole, utc_date_from_millis


def endpoint(payloads: DataFrame, name: str, ok_only: bool = True) -> DataFrame:
    df = payloads.where(F.col("endpoint") == name)
    return df.where(F.col("http_status") == 200) if ok_only else df


def is_json(payload: Column) -> Column:
    """Whether a body parses as JSON, whatever its size and even if a key repeats."""
    return F.get_json_object(payload, "$").isNotNull()


def top_level_keys(payload: Column) -> Column:
    """Keys of a JSON object body; NULL when the body is not a JSON object."""
    return F.when(is_json(payload), F.json_object_keys(payload))


def has_key(payload: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(top_level_keys(payload), key), F.lit(False))


# ---------------------------------------------------------------- profiles

PROFILE_FIELDS = ("symbol", "longName", "shortName", "sector", "industry", "country",
                  "exchange", "currency", "marketCap", "trailingPE", "dividendYield", "beta")


def quote_profiles(payloads: DataFrame) -> DataFrame:
    """Company profiles of the tabular quote vendor, one row per response.

    ``has_<field>`` tells whether the key was present in the body, which is
    what separates "set to NULL" from "not sent" in a type-1 update.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in PROFILE_FIELDS])
    df = endpoint(payloads, "quote_profile").select(
        "payload_id", "fetched_at", F.col("request_key").alias("ticker"),
        F.from_json("payload", schema).alias("p"), top_level_keys(F.col("payload")).alias("keys"))
    cols = [F.col(f"p.{f}").alias(f) for f in PROFILE_FIELDS]
    flags = [F.coalesce(F.array_contains("keys", f), F.lit(False)).alias(f"has_{f}")
             for f in ("sector", "industry", "country", "exchange")]
    return df.select("payload_id", "fetched_at", "ticker", *cols, *flags)


def company_overviews(payloads: DataFrame) -> DataFrame:
    """Profiles of the second vendor, mapped onto the profile columns with typed numbers."""
    names = ("Symbol", "Name", "Sector", "Industry", "Country", "Exchange", "Currency",
             "MarketCapitalization", "PERatio", "DividendYield", "Beta")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = endpoint(payloads, "company_overview").where(has_key(F.col("payload"), "Symbol"))
    p = F.from_json("payload", schema)
    return df.select(
        "payload_id",
        p["Symbol"].alias("ticker"), p["Name"].alias("company_name"),
        p["Sector"].alias("sector"), p["Industry"].alias("industry"),
        p["Country"].alias("country"), p["Exchange"].alias("exchange"),
        p["Currency"].alias("currency"),
        to_whole(plain_number(p["MarketCapitalization"])).alias("market_cap"),
        plain_number(p["PERatio"]).alias("pe_ratio"),
        plain_number(p["DividendYield"]).alias("dividend_yield"),
        plain_number(p["Beta"]).alias("beta"))


def company_metrics(payloads: DataFrame) -> DataFrame:
    """Market value, price-earnings ratio, dividend yield and beta from both profile vendors, one row per response.

    A metric that is missing or not a number is NULL. Bodies without a company give no row.
    """
    def parsed(name: str, source: str, fields: dict[str, str], ticker: Column, number) -> DataFrame:
        schema = T.StructType([T.StructField(f, T.StringType()) for f in ("Symbol", *fields)])
        rows = endpoint(payloads, name).where(top_level_keys(F.col("payload")).isNotNull()).withColumn("p", F.from_json("payload", schema))
        values = {alias: number(F.col(f"p.{f}")) for f, alias in fields.items()}
        return rows.select("payload_id", "fetched_at", ticker.alias("ticker"), utc_date_from_millis(F.unix_millis("fetched_at")).alias("date"),
                           F.lit(source).alias("source"), to_whole(values.pop("market_cap")).alias("market_cap"),
                           *[value.alias(alias) for alias, value in values.items()])

    quotes = parsed("quote_profile", "quotehub", {"marketCap": "market_cap", "trailingPE": "pe_ratio", "dividendYield": "dividend_yield", "beta": "beta"},
                    F.col("request_key"), json_number)
    overviews = parsed("company_overview", "avdaily", {"MarketCapitalization": "market_cap", "PERatio": "pe_ratio", "DividendYield": "dividend_yield",
                                                       "Beta": "beta"}, F.col("p.Symbol"), plain_number)
    return quotes.unionByName(overviews).where("ticker is not null")


# ------------------------------------------------------------ daily prices

DAILY_FIELDS = (("1. open", "open"), ("2. high", "high"), ("3. low", "low"), ("4. close", "close"),
                ("5. adjusted close", "adjusted_close"), ("6. volume", "volume"),
                ("7. dividend amount", "dividend_amount"), ("8. split coefficient", "split_coefficient"))

_SERIES_KEY = "Time Series (Daily)"


def daily_adjusted_rejects(payloads: DataFrame) -> DataFrame:
    """Daily-adjusted responses that carry no prices, with the reason."""
    df = endpoint(payloads, "daily_adjusted", ok_only=False)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(top_level_keys(F.col("payload")).isNull(), F.lit("invalid_body"))
              .when(has_key(F.col("payload"), "Error Message"), F.lit("vendor_error"))
              .when(has_key(F.col("payload"), "Note"), F.lit("throttled"))
              .when(~has_key(F.col("payload"), _SERIES_KEY), F.lit("no_time_series")))
    return df.select("payload_id", "request_key", "fetched_at", reason.alias("reason")).where("reason IS NOT NULL")


def daily_adjusted(payloads: DataFrame) -> DataFrame:
    """One typed row per (payload, date) of the date-keyed price object."""
    df = endpoint(payloads, "daily_adjusted", ok_only=False)
    ok = (has_key(F.col("payload"), _SERIES_KEY) & ~has_key(F.col("payload"), "Error Message")
          & ~has_key(F.col("payload"), "Note"))
    schema = T.StructType([T.StructField(_SERIES_KEY, T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))])
    rows = df.where(ok).select(
        "payload_id", F.col("request_key").alias("ticker"),
        F.explode(F.from_json("payload", schema)[_SERIES_KEY]).alias("day", "fields"))
    typed = [plain_number(F.col("fields")[src]).alias(dst) for src, dst in DAILY_FIELDS if dst != "volume"]
    out = rows.select("payload_id", "ticker", iso_date(F.col("day")).alias("date"), *typed,
                      to_whole(plain_number(F.col("fields")["6. volume"])).alias("volume"))
    return out.select("payload_id", "ticker", "date", "open", "high", "low", "close", "adjusted_close",
                      "volume", "dividend_amount", "split_coefficient")


# ------------------------------------------------------------------ crypto

_PAIRS = T.ArrayType(T.ArrayType(T.DoubleType()))
_CHART_SCHEMA = T.StructType([T.StructField(n, _PAIRS) for n in ("prices", "market_caps", "total_volumes")])


def chart_lengths_match(chart: Column) -> Column:
    return (chart["prices"].isNotNull() & chart["market_caps"].isNotNull() & chart["total_volumes"].isNotNull()
            & (F.size(chart["prices"]) == F.size(chart["market_caps"]))
            & (F.size(chart["prices"]) == F.size(chart["total_volumes"])))


def market_chart_quotes(payloads: DataFrame) -> DataFrame:
    """Every quote of every accepted market-chart response, priceless ones included.

    The i-th entries of the three lists form quote i; a response whose lists
    differ in length contributes nothing. An empty pair or a null reads NULL.
    """
    df = endpoint(payloads, "market_chart").select(
        "payload_id", "fetched_at", F.upper("request_key").alias("symbol"),
        F.from_json("payload", _CHART_SCHEMA).alias("c"))
    df = df.where(chart_lengths_match(F.col("c")))
    q = df.select("payload_id", "fetched_at", "symbol", "c",
                  F.posexplode("c.prices").alias("pos", "price_pair"))
    ms = F.get(F.col("price_pair"), 0)
    return q.select(
        "payload_id", "fetched_at", "symbol", "pos",
        F.timestamp_millis(ms.cast("bigint")).alias("quoted_at"),
        utc_date_from_millis(ms).alias("date"),
        F.get(F.col("price_pair"), 1).alias("price"),
        F.get(F.get(F.col("c.market_caps"), F.col("pos")), 1).alias("market_cap"),
        F.get(F.get(F.col("c.total_volumes"), F.col("pos")), 1).alias("volume"))


_COIN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StructType([T.StructField("en", T.StringType())])),
    T.StructField("market_data", T.StructType(
        [T.StructField(n, T.StructType([T.StructField("usd", T.DoubleType())]))
         for n in ("current_price", "market_cap", "total_volume", "ath", "atl")]
        + [T.StructField(n, T.DoubleType()) for n in
           ("circulating_supply", "total_supply", "max_supply", "price_change_percentage_24h",
            "price_change_percentage_7d", "price_change_percentage_30d", "price_change_percentage_1y")])),
])


def coin_info(payloads: DataFrame) -> DataFrame:
    """Asset metadata and vendor-reported changes, one row per accepted response."""
    df = endpoint(payloads, "coin_info").select(
        "payload_id", "fetched_at", F.upper("request_key").alias("symbol"),
        F.from_json("payload", _COIN_SCHEMA).alias("c"))
    md = F.col("c.market_data")
    return df.select(
        "payload_id", "fetched_at", "symbol",
        F.col("c.id").alias("vendor_id"), F.col("c.name").alias("name"),
        F.col("c.description.en").alias("description"),
        md["current_price"]["usd"].alias("current_price"), md["market_cap"]["usd"].alias("market_cap"),
        md["total_volume"]["usd"].alias("total_volume"), md["circulating_supply"].alias("circulating_supply"),
        md["total_supply"].alias("total_supply"), md["max_supply"].alias("max_supply"),
        md["ath"]["usd"].alias("ath"), md["atl"]["usd"].alias("atl"),
        md["price_change_percentage_24h"].alias("change_24h"), md["price_change_percentage_7d"].alias("change_7d"),
        md["price_change_percentage_30d"].alias("change_30d"), md["price_change_percentage_1y"].alias("change_1y"))


# ------------------------------------------------------------ observations

_OBS_SCHEMA = T.StructType([
    T.StructField("units", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("observations", T.ArrayType(T.StructType([
        T.StructField("realtime_start", T.StringType()), T.StructField("realtime_end", T.StringType()),
        T.StructField("date", T.StringType()), T.StructField("value", T.StringType())])))])


def raw_observations(payloads: DataFrame) -> DataFrame:
    """Every observation of every accepted series response, as landed text."""
    df = endpoint(payloads, "series_observations").select(
        "payload_id", "fetched_at", F.col("request_key").alias("code"),
        F.posexplode(F.from_json("payload", _OBS_SCHEMA)["observations"]).alias("obs_pos", "o"))
    return df.select("payload_id", "fetched_at", "code", "obs_pos",
                     F.col("o.date").alias("date_text"), F.col("o.value").alias("value_text"),
                     iso_date(F.col("o.date")).alias("date"), json_number(F.col("o.value")).alias("value"))


def observations(payloads: DataFrame) -> DataFrame:
    """Observations with a real date and a numeric value ('.' marks a missing value)."""
    return raw_observations(payloads).where(F.col("value").isNotNull() & F.col("date").isNotNull())


def observation_rejects(payloads: DataFrame) -> DataFrame:
    """Series responses refused by the vendor, with the reason."""
    df = endpoint(payloads, "series_observations", ok_only=False)
    return df.where(F.col("http_status") != 200).select(
        "payload_id", F.col("request_key").alias("code"), "fetched_at", "http_status",
        F.lit("http_status").alias("reason"))


# ----------------------------------------------------------------- filings

def latest_ticker_map(payloads: DataFrame) -> DataFrame:
    """Upper-cased ticker to a 10-digit filer id from the newest ticker map.

    Within the map a repeated ticker resolves to its later entry.
    """
    entry = T.StructType([T.StructField("cik_str", T.StringType()), T.StructField("ticker", T.StringType()),
                          T.StructField("title", T.StringType())])
    maps = endpoint(payloads, "ticker_map")
    newest = maps.agg(F.max_by("payload", F.struct("fetched_at", "payload_id")).alias("payload"))
    pairs = newest.select(F.explode(F.from_json("payload", T.MapType(T.StringType(), entry))).alias("k", "v"))
    pairs = pairs.select(F.upper(F.col("v.ticker")).alias("ticker"), F.col("k").try_cast("bigint").alias("pos"),
                         F.regexp_replace(F.trim(F.col("v.cik_str")), r"\.0+$", "").alias("cik_raw"),
                         F.col("v.title").alias("title"))
    pairs = pairs.where(F.col("ticker").isNotNull() & F.col("cik_raw").rlike(r"^\d+$"))
    best = pairs.groupBy("ticker").agg(F.max_by(F.struct("cik_raw", "title"), "pos").alias("b"))
    return best.select("ticker", F.lpad(F.col("b.cik_raw"), 10, "0").alias("cik"), F.col("b.title").alias("title"))


def _xml_text(entry: Column, tag: str) -> Column:
    """Text of the first element ``tag`` at any depth, with references and CDATA read by Spark's XML reader.

    Text that is not well-formed, such as a link with a bare ampersand, stays as it is written.
    """
    raw = F.regexp_extract(entry, rf"(?s)<{tag}(?:\s[^>]*)?>\s*(.*?)\s*</{tag}>", 1)
    read = F.from_xml(F.concat(F.lit("<r><v>"), raw, F.lit("</v></r>")), "v string")["v"]
    text = F.when(raw.rlike("[&<]"), F.coalesce(read, raw)).otherwise(raw)
    return F.when(text != "", text)


def request_param(params: Column, name: str) -> Column:
    value = F.regexp_extract(params, rf"(?:^|&){name}=([^&]*)", 1)
    return F.when(value != "", value)


def feed_entries(payloads: DataFrame) -> DataFrame:
    """One row per Atom entry of the filing feeds, at whatever depth its fields sit.

    The form type is the one requested (``type=``), not the entry's category.
    Entries without a filing date or dated before the requested start are dropped.
    """
    feeds = endpoint(payloads, "filing_feed")
    e = feeds.select(
        "payload_id", "fetched_at", F.upper("request_key").alias("ticker"),
        request_param(F.col("request_params"), "type").alias("filing_type"),
        iso_date(request_param(F.col("request_params"), "start")).alias("start_date"),
        F.posexplode(F.regexp_extract_all("payload", F.lit(r"(?s)<entry[\s>].*?</entry>"), 0)).alias("entry_pos", "entry"))
    out = e.select(
        "payload_id", "fetched_at", "entry_pos", "ticker", "filing_type", "start_date",
        _xml_text(F.col("entry"), "accession-number").alias("accession_number"),
        iso_date(_xml_text(F.col("entry"), "filing-date")).alias("filing_date"),
        _xml_text(F.col("entry"), "filing-href").alias("filing_url"),
        _xml_text(F.col("entry"), "file-number").alias("file_number"),
        _xml_text(F.col("entry"), "accepted").try_cast("timestamp").alias("accepted_at"))
    keep = (F.col("filing_date").isNotNull() & F.col("accession_number").isNotNull()
            & (F.col("start_date").isNull() | (F.col("filing_date") >= F.col("start_date"))))
    return out.where(keep)


def company_facts(payloads: DataFrame) -> DataFrame:
    """Company-facts documents kept as text, with their filer id and a validity flag."""
    df = endpoint(payloads, "company_facts", ok_only=False)
    valid = is_json(F.col("payload"))
    cik = F.regexp_replace(F.get_json_object("payload", "$.cik"), r"\.0+$", "")
    return df.select(
        "payload_id", F.col("request_key").alias("ticker"),
        F.when(valid & cik.rlike(r"^\d+$"), F.lpad(cik, 10, "0")).alias("cik"),
        valid.alias("is_valid"), F.when(valid, F.col("payload")).alias("facts"))


FACT_ENTRY = "struct<end:string, start:string, val:variant, fy:int, fp:string, form:string>"


def reported_figures(documents: DataFrame) -> DataFrame:
    """One row per figure in the valid documents of ``company_facts``, with its place in the unit's list.

    ``reason`` tells why a figure cannot be stored: a period that is no date, or a value that is no number.
    """
    tree = f"struct<facts: map<string, map<string, struct<units: map<string, array<{FACT_ENTRY}>>>>>>"
    taxonomies = documents.where("is_valid").select("payload_id", "ticker", F.explode(F.from_json("facts", tree)["facts"]).alias("taxonomy", "concepts"))
    concepts = taxonomies.select("payload_id", "ticker", "taxonomy", F.explode("concepts").alias("concept", "c"))
    units = concepts.select("payload_id", "ticker", "taxonomy", "concept", F.explode("c.units").alias("unit", "entries"))
    rows = units.select("payload_id", "ticker", "taxonomy", "concept", "unit", F.posexplode("entries").alias("pos", "e"))
    number = F.schema_of_variant("e.val").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    rows = rows.select("payload_id", "ticker", "taxonomy", "concept", "unit", "pos", iso_date(F.coalesce("e.start", "e.end")).alias("period_start"),
                       iso_date(F.col("e.end")).alias("period_end"), F.when(number, F.try_variant_get("e.val", "$", "double")).alias("value"),
                       F.col("e.fy").alias("fiscal_year"), F.col("e.fp").alias("fiscal_period"), F.col("e.form").alias("form"))
    reason = F.when(F.col("period_start").isNull() | F.col("period_end").isNull(), "bad_period").when(F.col("value").isNull(), "no_number")
    return rows.withColumn("reason", reason)
