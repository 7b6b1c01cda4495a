"""Operators over series of dated rows: versions of a value, and the nearest row before or after a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(states: DataFrame, keys: Sequence[str], time: str, values: Sequence[str]) -> DataFrame:
    """One row per run of equal ``values`` of a key, in the order of ``time``.

    ``states`` has one row per key and time. ``version`` counts from 1, ``known_from`` is the time that began the run and
    ``known_to`` the start of the next one, NULL for the last. Only times decide, so arrival order has no say.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    value = F.struct(*values)
    began = states.withColumn("_same", value.eqNullSafe(F.lag(value).over(w))).where("not _same")
    return began.select(*keys, F.row_number().over(w).alias("version"), F.col(time).alias("known_from"),
                        F.lead(time).over(w).alias("known_to"), *values)


def nearest(left: DataFrame, right: DataFrame, by: Sequence[str], day: str, columns: dict[str, str],
            after: bool = False, same_day: bool = False) -> DataFrame:
    """Add to each left row the nearest right row before (or ``after``) its ``day``; NULLs where there is none.

    Both sides have the columns ``by`` and ``day``; ``columns`` maps right columns to the names they get. ``same_day`` lets a
    row of the same day count. The two sides are read once together in date order, so no pairs of days are made, and
    a group is as long as its days.
    """
    found = F.struct(*[F.col(c).alias(name) for c, name in columns.items()])
    own = left.select(*by, F.col(day).alias("_day"), F.struct(*left.columns).alias("_row"))
    other = right.where(" and ".join(f"{c} is not null" for c in (*by, day))).select(*by, F.col(day).alias("_day"), found.alias("_found"))
    both = own.unionByName(other, allowMissingColumns=True)
    is_left = F.col("_row").isNotNull()
    order = [F.col("_day").desc() if after else F.col("_day").asc(), is_left.asc() if same_day else is_left.desc()]
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    hit = F.when(F.col("_day").isNotNull(), F.last("_found", ignorenulls=True).over(w))
    return both.withColumn("_hit", hit).where(is_left).select("_row.*", *[F.col(f"_hit.{name}").alias(name) for name in columns.values()])
