"""Rule evaluation for data-quality checks.

A rule is a boolean Column that marks a bad row. All rules of a table fold
into a single aggregation (one pass, map-side partial counts) and the result
is turned into one report row per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_report(df: DataFrame, rules: Mapping[str, Column], severity: str | Mapping[str, str],
                extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``n_bad`` (rows where the rule is true) and ``severity``.

    ``extra`` adds named aggregate counts (for rules that are not per-row, such
    as repeated keys); NULL rule values never count.
    """
    aggs = [F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in rules.items()]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    names = list(rules) + list(extra or {})
    sev = (lambda n: severity) if isinstance(severity, str) else (lambda n: severity[n])
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("n_bad"), F.lit(sev(n)).alias("severity"))
            for n in names]
    return counts.select(F.inline(F.array(*rows)))


def extra_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first of each key (NULL keys excluded), as a one-row count ``n_extra``."""
    per_key = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_extra"))


def repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key groups that occur more than once, as a one-row count ``n_groups``."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("n_groups"))


class InvalidFrame(ValueError):
    """Raised when a conformed frame is empty or lacks required columns."""


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Check a conformed frame before it is loaded: it must have rows, then every required column.

    Emptiness is tested first and costs one row (``isEmpty`` stops at the
    first row found); the column check reads only the schema. Returns ``df``
    unchanged so it can sit inside a chain.
    """
    if df.isEmpty():
        raise InvalidFrame("frame is empty")
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise InvalidFrame(f"missing required columns: {', '.join(missing)}")
    return df
