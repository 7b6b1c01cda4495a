"""Exact nearest-neighbour search and text encoding.

Exact k-nearest search compares every query with every stored vector, so the
work is arranged as pairs of blocks, never pairs of rows, and runs entirely on
the executors:

* queries are dealt into groups and stored vectors into parts, each cut into
  blocks that are one row with the bytes of their vectors;
* every group meets every part in a task of its own. The task holds the queries
  and reads the stored vectors block by block. Groups are few, since each query
  starts anew in every part, and each is bounded by ``GROUP_QUERIES``.

A matrix product rules out nearly all pairs. numpy computes exact squared
differences of the others in double precision, and each task
keeps only its own k best per query, so a final per-query window sees at most
k candidates per part. Nothing passes through the driver but two counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIT_SCHEMA = "query_id bigint, item_id bigint, distance double"
BLOCK_SCHEMA = "ids binary, vecs binary"

#: Queries that a task holds at most, give or take one per input partition.
GROUP_QUERIES = 1 << 17
#: Queries and stored vectors that are multiplied at once; their products fit in a core's cache.
_TILE = 512


def _packed(batch: pa.RecordBatch, dim: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch; vectors are never NULL here."""
    vecs = batch["vec"].flatten().to_numpy(zero_copy_only=False).astype(kind)
    return batch["id"].to_numpy(zero_copy_only=False).astype(np.int64), vecs.reshape(-1, dim)


def _blocks(rows_per_block: int, dim: int, kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each input partition into rows holding up to ``rows_per_block`` vectors, as the bytes of two arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vecs = np.zeros(0, dtype=np.int64), np.zeros((0, dim), dtype=kind)
        for batch in batches:
            more = _packed(batch, dim, kind)
            ids, vecs = np.concatenate([ids, more[0]]), np.concatenate([vecs, more[1]])
            while len(ids) >= rows_per_block:
                yield block(ids[:rows_per_block], vecs[:rows_per_block])
                ids, vecs = ids[rows_per_block:], vecs[rows_per_block:]
        if len(ids):
            yield block(ids, vecs)

    def block(ids: np.ndarray, vecs: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"ids": pa.array([ids.tobytes()], pa.binary()), "vecs": pa.array([vecs.tobytes()], pa.binary())})
    return run


def _true_at(mask: np.ndarray) -> np.ndarray:
    """Flat positions of the few true values: words of eight are looked through first."""
    if mask.size % 8:
        return np.flatnonzero(mask)
    words = np.flatnonzero(mask.reshape(-1).view(np.uint64))
    word, at = np.nonzero(mask.reshape(-1, 8)[words])
    return words[word] * 8 + at


class _Nearest:
    """The k nearest items so far for a group of queries."""

    def __init__(self, ids: np.ndarray, vecs: np.ndarray, k: int):
        self.ids, self.vecs, self.k = ids, vecs, k
        self.norms = np.einsum("ij,ij->i", vecs, vecs, dtype=np.float64)
        self.distance = np.full((len(ids), k), np.inf)
        self.item = np.full((len(ids), k), np.iinfo(np.int64).max, dtype=np.int64)
        self.seen = 0

    def add(self, ids: np.ndarray, vecs: np.ndarray) -> None:
        """Look at more items, at most as many at once as were seen before, so that about k of them come nearer to a query."""
        norms = np.einsum("ij,ij->i", vecs, vecs, dtype=np.float64)
        usable = np.isfinite(norms)
        ids, vecs, norms = ids[usable], vecs[usable], norms[usable]
        at = 0
        while at < len(ids):
            some = slice(at, at + max(_TILE, self.seen))
            self._compare(ids[some], vecs[some], norms[some])
            self.seen += len(ids[some])
            at = some.stop

    def _compare(self, ids: np.ndarray, vecs: np.ndarray, norms: np.ndarray) -> None:
        """Measure the items that may be among the k nearest.

        The score q.x - x.x / 2 is (q.q - distance) / 2. A matrix product gives it with an error of at most
        ``slack * (q.q + x.x)``; the part of x is added to the product, so that no score comes out too low by it.
        """
        largest = max(norms.max(), np.max(self.norms, where=np.isfinite(self.norms), initial=0.0))
        kind = np.float32 if 1e-20 < largest < 1e30 else np.float64
        slack = 4 * (vecs.shape[1] + 8) * np.finfo(kind).eps
        wide = np.c_[vecs, norms * (slack - 0.5)].astype(kind)
        # Written over for each tile, since fresh memory takes longer than the product.
        scores, masks = np.empty(_TILE * _TILE, dtype=kind), np.empty(_TILE * _TILE, dtype=bool)
        for q in range(0, len(self.ids), _TILE):
            own = slice(q, q + _TILE)
            queries = np.c_[self.vecs[own], np.ones(len(self.ids[own]))].astype(kind)
            error = slack * self.norms[own]
            least = (self.norms[own] - self.distance[own, -1]) / 2 - error
            found = []
            for i in range(0, len(ids), _TILE):
                shape = len(queries), len(wide[i:i + _TILE])
                score = np.matmul(queries, wide[i:i + _TILE].T, out=scores[:math.prod(shape)].reshape(shape))
                if i == 0 and score.shape[1] >= self.k and np.isinf(self.distance[own, -1]).any():
                    sure = score - (2 * slack * norms[:_TILE]).astype(kind)
                    least = np.maximum(least, np.partition(sure, -self.k, axis=1)[:, -self.k] - 2 * error)
                near = _true_at(np.greater_equal(score, least.astype(kind)[:, None], out=masks[:score.size].reshape(shape)))
                if len(near):
                    row, col = np.divmod(near, score.shape[1])
                    apart = self.vecs[row + q].astype(np.float64) - vecs[col + i]
                    found.append((row + q, ids[col + i], (apart ** 2).sum(axis=1)))
            if found:
                self._keep(*map(np.concatenate, zip(*found)))

    def _keep(self, row: np.ndarray, item: np.ndarray, distance: np.ndarray) -> None:
        rows = np.unique(row)
        row = np.r_[np.repeat(rows, self.k), row]
        item, distance = np.r_[self.item[rows].ravel(), item], np.r_[self.distance[rows].ravel(), distance]
        order = np.lexsort((item, distance, row))
        first = np.searchsorted(row[order], rows)
        best = order[first[:, None] + np.arange(self.k)]
        self.item[rows], self.distance[rows] = item[best], distance[best]


def _group_topk(k: int, dim: int, kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For blocks of queries, followed by blocks of items, each query's k nearest of these items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, found = [], None
        for batch in batches:
            for is_item, ids, vecs in zip(batch["is_item"].to_pylist(), batch["ids"], batch["vecs"]):
                block = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(vecs.as_buffer(), kind).reshape(-1, dim)
                if not is_item:
                    queries.append(block)
                elif queries:
                    found = found or _Nearest(*map(np.concatenate, zip(*queries)), k)
                    found.add(*block)
        if found:
            rows, cols = np.nonzero(np.isfinite(found.distance))
            yield pa.record_batch({"query_id": found.ids[rows], "item_id": found.item[rows, cols], "distance": found.distance[rows, cols]})
    return run


def nearest(spark: SparkSession, queries: DataFrame, items: DataFrame, k: int = 3,
            max_block_rows: int = 16384, item_block_rows: int = 8192,
            broadcast_limit_bytes: int = 1 << 20) -> DataFrame:
    """The k items nearest to each query by squared Euclidean distance, ties to the lower item id.

    ``queries`` has ``query_id, vec``; ``items`` has ``item_id, vec``. Every
    vector must have the same length. Queries of up to ``broadcast_limit_bytes`` all go
    to every task. Returns ``query_id, item_id, distance, rank``.
    """
    queries = queries.where(F.col("vec").isNotNull()).select(F.col("query_id").alias("id"), "vec")
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("dim")).first()
    n_queries, dim = size["n"], size["dim"] or 0
    if n_queries == 0:
        return spark.createDataFrame([], HIT_SCHEMA + ", rank int")
    items = items.where(F.col("vec").isNotNull()).select(F.col("item_id").alias("id"), "vec")
    kind = np.float32 if all(df.schema["vec"].dataType.elementType == T.FloatType() for df in (queries, items)) else np.float64
    # Equal vectors are equally near to any query, so only the k with the lowest ids can be hits.
    copies = Window.partitionBy("vec").orderBy("id")
    items = items.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).select("id", "vec")

    tasks = 4 * max(1, spark.sparkContext.defaultParallelism)
    groups = min(math.isqrt(tasks), math.ceil(n_queries * (dim * 8 + 16) / max(1, broadcast_limit_bytes)))
    groups = max(groups, math.ceil(n_queries / GROUP_QUERIES))
    parts = math.ceil(tasks / groups)
    # Blocks are dealt out as a grid: those of a query group go to all parts, those of a part to all groups.
    qblocks = (queries.repartition(groups).mapInArrow(_blocks(max_block_rows, dim, kind), BLOCK_SCHEMA)
               .select(F.lit(False).alias("is_item"), "ids", "vecs", F.spark_partition_id().alias("group"))
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    iblocks = (items.repartition(parts).mapInArrow(_blocks(item_block_rows, dim, kind), BLOCK_SCHEMA)
               .select(F.lit(True).alias("is_item"), "ids", "vecs", F.spark_partition_id().alias("part"))
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))
    work = qblocks.unionByName(iblocks).repartitionById(groups * parts, F.col("group") * parts + F.col("part"))
    hits = work.sortWithinPartitions("is_item").select("is_item", "ids", "vecs").mapInArrow(_group_topk(k, dim, kind), HIT_SCHEMA)
    # Each query has at most k candidates per part, so its window partition is bounded.
    w = Window.partitionBy("query_id").orderBy("distance", "item_id")
    return hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ------------------------------------------------------------------ encoders

def hashing_vector(text: str | None, dim: int = 32) -> list[float] | None:
    """Deterministic bag-of-words vector: each lower-cased token adds ±1 to a hashed slot, then unit length.

    A stand-in encoder for pipelines and tests: it checks the plumbing, not
    semantic quality. Empty text has no vector.
    """
    if text is None:
        return None
    tokens = text.lower().split()
    if not tokens:
        return None
    v = np.zeros(dim)
    for t in tokens:
        h = zlib.crc32(t.encode("utf-8"))
        v[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
    n = np.linalg.norm(v)
    return (v / n).astype(float).tolist() if n > 0 else None


def encoder_udf(encode: Callable[[str], list[float] | None]):
    """Wrap a text-to-vector function as an Arrow-batched UDF; a text that fails to encode gets NULL."""
    def safe(t):
        try:
            return encode(t)
        except Exception:
            return None

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode_batch(texts: pd.Series) -> pd.Series:
        return texts.map(safe)

    return encode_batch


hashing_encoder = encoder_udf(hashing_vector)
