"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "ledgerlake" / "plans" / "sql"
VIEWS = ("price_bars", "vendor_payloads", "filing_documents", "instrument_catalog", "questions", "chunk_vectors")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{data_dir}/{v}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def assert_same(spark_df, data_dir: str, name: str) -> None:
    cols, expected = duckdb_rows(data_dir, oracle_sql(name))
    got_df = spark_df.select(*cols)
    got = normalise([tuple(r) for r in got_df.collect()])
    exp = normalise(expected)
    assert len(got) == len(exp), f"{name}: {len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        assert g == e, f"{name}: {g} != {e}"
