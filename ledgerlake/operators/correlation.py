"""Pearson correlation matrix of many aligned series, computed in blocks on the executors.

Each series is standardised once (mean removed, scaled to unit norm), so a
correlation is the dot product of two standardised vectors. Series are hashed
into blocks of about ``block_size``; every block pair (I <= J) becomes one
task input holding the two blocks' vectors, and numpy multiplies them into the
block of the matrix. Nothing passes through the driver, a task holds at most
two blocks of vectors (block size x number of dates), and the only pairing is
of block ids, never of data rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "entity_a string, entity_b string, correlation double"


def _stack(vectors) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the non-NULL vectors as one matrix, and the mask of which inputs they are."""
    mask = np.array([v is not None for v in vectors], dtype=bool)
    rows = [np.asarray(v, dtype=np.float64) for v in vectors if v is not None]
    return (np.vstack(rows) if rows else np.zeros((0, 0))), mask


def _block_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for a_names, a_vecs, b_names, b_vecs, same in batch.itertuples(index=False):
            a, a_ok = _stack(a_vecs)
            b, b_ok = _stack(b_vecs)
            corr = np.full((len(a_names), len(b_names)), np.nan)
            if a.size and b.size:
                corr[np.ix_(a_ok, b_ok)] = np.clip(a @ b.T, -1.0, 1.0)
            ia, ib = np.meshgrid(np.arange(len(a_names)), np.arange(len(b_names)), indexing="ij")
            if same:
                np.fill_diagonal(corr, np.where(a_ok, 1.0, np.nan))
                # Within one block, take the upper triangle and mirror it, so both orders agree exactly.
                keep = ia <= ib
                ia, ib = ia[keep], ib[keep]
                off = ia != ib
                ia, ib = np.concatenate([ia, ib[off]]), np.concatenate([ib, ia[off]])
                values = corr[np.minimum(ia, ib), np.maximum(ia, ib)]
                names_a = np.asarray(a_names, dtype=object)[ia]
                names_b = np.asarray(a_names, dtype=object)[ib]
            else:
                ia, ib = ia.ravel(), ib.ravel()
                values = np.concatenate([corr[ia, ib], corr[ia, ib]])
                na = np.asarray(a_names, dtype=object)[ia]
                nb = np.asarray(b_names, dtype=object)[ib]
                names_a, names_b = np.concatenate([na, nb]), np.concatenate([nb, na])
            # NaN marks a NULL correlation; it becomes NULL on the way back to Spark.
            yield pd.DataFrame({"entity_a": names_a, "entity_b": names_b, "correlation": values})


def correlation_pairs(series: DataFrame, block_size: int = 512) -> DataFrame:
    """Correlation of every ordered pair of entities of a long ``(date, entity, value)`` table.

    Every entity must have a non-NULL value on the same set of dates. The
    result holds both orders of each pair and the diagonal; a correlation is
    NULL when either series is constant or there are fewer than two dates,
    and the diagonal is 1 unless NULL.
    """
    stats = series.groupBy("entity").agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"),
                                         (F.max("value") > F.min("value")).alias("varies"))
    centred = series.join(stats, "entity").select(
        "entity", "date", "n", "varies", (F.col("value") - F.col("mean")).alias("dev"))
    # One vector per entity in date order; an entity's rows are one per date, bounded by the calendar.
    vectors = centred.groupBy("entity").agg(
        F.first("n").alias("n"), F.first("varies").alias("varies"),
        F.transform(F.array_sort(F.collect_list(F.struct("date", "dev"))), lambda s: s["dev"]).alias("dev"))
    norm = F.sqrt(F.aggregate("dev", F.lit(0.0), lambda acc, x: acc + x * x))
    # A constant series is recognised exactly (max = min), not by a rounded deviation.
    ok = (F.col("n") >= 2) & F.col("varies") & (norm > 0)
    vectors = vectors.select("entity", F.when(ok, F.transform("dev", lambda x: x / norm)).alias("z"))

    # One row per entity: written once to the shared checkpoint folder, so the
    # count below and the block products read it instead of recomputing the input.
    vectors = vectors.checkpoint()
    n_entities = vectors.count()
    if n_entities == 0:
        return series.sparkSession.createDataFrame([], PAIR_SCHEMA)
    n_blocks = max(1, math.ceil(n_entities / block_size))
    blocks = vectors.withColumn("block", F.pmod(F.xxhash64("entity"), F.lit(n_blocks))).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("entity", "z"))).alias("members"))
    blocks = blocks.select("block", F.col("members.entity").alias("names"), F.col("members.z").alias("vecs"))
    # Block pairs (I, J) with I <= J, made from the block ids alone.
    pairs = blocks.select(F.col("block").alias("a"), F.explode(F.sequence("block", F.lit(n_blocks - 1))).alias("b"))
    left = blocks.select(F.col("block").alias("a"), F.col("names").alias("a_names"), F.col("vecs").alias("a_vecs"))
    right = blocks.select(F.col("block").alias("b"), F.col("names").alias("b_names"), F.col("vecs").alias("b_vecs"))
    work = pairs.join(left, "a").join(right, "b").select(
        "a_names", "a_vecs", "b_names", "b_vecs", (F.col("a") == F.col("b")).alias("same"))
    # One block pair per task keeps each task's memory at two blocks of vectors.
    work = work.repartition(n_blocks * (n_blocks + 1) // 2)
    return work.mapInPandas(_block_products, PAIR_SCHEMA)
