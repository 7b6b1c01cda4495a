"""Keep one row per key, chosen by an explicit ordering.

This is a grouped ``max_by`` rather than a window ``row_number``: the
aggregate runs map-side before the shuffle, so a key holding a large share of
the rows (a refetched index, a hot symbol) is collapsed inside each input task
and never piles up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` compares lexicographically; negate a column to prefer its
    smallest value. Rows whose tuple is entirely equal are interchangeable.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), rank).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
