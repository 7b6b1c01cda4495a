"""Substring search of many keywords over large texts.

Two searches share one layout: each keyword's first k matching documents (by
document id), and every keyword each document contains. Both take one pass
over the documents, entirely on the executors:

* keywords are hashed into blocks of at most ``max_block_keywords`` (one row
  per block, built by a small shuffle of the keywords);
* documents are cut into blocks of about ``max_block_chars`` characters inside
  each input partition, without a shuffle;
* every document block meets every keyword block. When all keywords fit in
  ``broadcast_limit_bytes`` (checked from their count and total length), the
  keyword blocks are broadcast and the documents never move; beyond that both
  sides are shuffled on (keyword block, salt).

A task compiles a keyword block into an Aho-Corasick automaton and keeps only
the latest one. The first-k search finds the k smallest matching ids per keyword
and pair of blocks, and a per-keyword window keeps the global k. A caller joins keywords back to
whatever owns them. Nothing ever
pairs every keyword with every document, and nothing passes through the
driver but two counts.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MATCH_SCHEMA = "keyword string, doc_id string"
DOC_BLOCK_SCHEMA = "doc_ids array<string>, texts array<string>"


def _doc_blocks(max_chars: int):
    """Cut each input partition into rows of documents holding about ``max_chars`` characters."""
    def block(ids: list[str], texts: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"doc_ids": pa.array([ids], pa.list_(pa.string())), "texts": pa.array([texts], pa.list_(pa.string()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[str] = []
        texts: list[str] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if not text.is_valid:
                    continue
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= max_chars:
                    yield block(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield block(ids, texts)
    return run


def _block_hits(batches: Iterator[pa.RecordBatch], fold: bool) -> Iterator[Iterator[tuple[str, str]]]:
    """For each pair of blocks, every (keyword, document) where the text holds the keyword; with `fold` the text is lower-cased.

    Only the automaton of the latest keyword block is kept, and only one text at a time is a Python string.
    """
    import ahocorasick

    built, automaton = None, None
    for batch in batches:
        for kb, keywords, doc_ids, texts in zip(batch["kb"], batch["keywords"], batch["doc_ids"], batch["texts"]):
            if kb.as_py() != built:
                built, automaton = kb.as_py(), ahocorasick.Automaton()
                for kw in keywords.as_py():
                    automaton.add_word(kw, kw)
                automaton.make_automaton()
            yield ((kw, doc_id.as_py()) for doc_id, text in zip(doc_ids.values, texts.values)
                   for kw in {kw for _, kw in automaton.iter(text.as_py().lower() if fold else text.as_py())})


def _matches(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch({"keyword": pa.array([kw for kw, _ in rows], pa.string()), "doc_id": pa.array([d for _, d in rows], pa.string())})


def _block_first_k(k: int):
    """Per pair of blocks, the k smallest ids of the documents whose lower-cased text holds each keyword."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in _block_hits(batches, fold=True):
            best: dict[str, list[str]] = {}
            for kw, doc_id in hits:
                ids = best.setdefault(kw, [])
                if len(ids) < k or doc_id < ids[-1]:
                    bisect.insort(ids, doc_id)
                    del ids[k:]
            yield _matches([(kw, doc_id) for kw, ids in best.items() for doc_id in ids])
    return run


def _block_all_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every (keyword, document) pair where the document's text, as given, holds the keyword."""
    for hits in _block_hits(batches, fold=False):
        while rows := list(itertools.islice(hits, 100_000)):
            yield _matches(rows)


def _paired_blocks(spark: SparkSession, keywords: DataFrame, docs: DataFrame, max_block_keywords: int,
                   max_block_chars: int, broadcast_limit_bytes: int) -> DataFrame | None:
    """Rows pairing every keyword block with every document block; None when there are no keywords."""
    kws = keywords.select("keyword").where(F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct()
    size = kws.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("keyword")).alias("bytes")).first()
    n, kw_bytes = size["n"], size["bytes"] or 0
    if n == 0:
        return None
    n_kb = max(1, math.ceil(n / max_block_keywords))
    kblocks = kws.groupBy(F.pmod(F.xxhash64("keyword"), F.lit(n_kb)).alias("kb")).agg(
        F.collect_list("keyword").alias("keywords"))
    dblocks = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(
        _doc_blocks(max_block_chars), DOC_BLOCK_SCHEMA)
    if kw_bytes + 16 * n <= broadcast_limit_bytes:
        # Every document block meets every keyword block in place; the documents are not shuffled.
        work = dblocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_kb - 1))).alias("kb")).join(
            F.broadcast(kblocks), "kb")
    else:
        # Too many keywords to broadcast: the document blocks of each keyword block are
        # split over ``salts`` tasks, so no single task reads every document.
        salts = max(1, spark.sparkContext.defaultParallelism)
        tagged = dblocks.withColumn("salt", F.pmod(F.xxhash64("doc_ids"), F.lit(salts)))
        work = tagged.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_kb - 1))).alias("kb")).join(
            kblocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")), ["kb", "salt"])
    return work.select("kb", "keywords", "doc_ids", "texts")


def first_matches(spark: SparkSession, keywords: DataFrame, docs: DataFrame, k: int,
                  max_block_keywords: int = 50000, max_block_chars: int = 8 << 20,
                  broadcast_limit_bytes: int = 128 << 20) -> DataFrame:
    """For each distinct keyword, the k smallest ``doc_id`` whose lower-cased text contains it.

    ``keywords`` has a ``keyword`` column (already lower-cased); ``docs`` has
    ``doc_id, text``. Returns ``keyword, doc_id``.
    """
    work = _paired_blocks(spark, keywords, docs, max_block_keywords, max_block_chars, broadcast_limit_bytes)
    if work is None:
        return spark.createDataFrame([], MATCH_SCHEMA)
    hits = work.mapInArrow(_block_first_k(k), MATCH_SCHEMA)
    # At most k ids per keyword and pair of blocks reach this window.
    w = Window.partitionBy("keyword").orderBy("doc_id")
    return hits.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).drop("r")


def contained_keywords(spark: SparkSession, keywords: DataFrame, docs: DataFrame,
                       max_block_keywords: int = 50000, max_block_chars: int = 8 << 20,
                       broadcast_limit_bytes: int = 128 << 20) -> DataFrame:
    """Every (keyword, doc_id) where the text holds the keyword, matched exactly as given (no case folding).

    ``keywords`` has ``keyword``; ``docs`` has ``doc_id, text``. Empty keywords
    are left to the caller, since they occur in every text. The output grows
    with the matches, not with keywords times documents.
    """
    work = _paired_blocks(spark, keywords, docs, max_block_keywords, max_block_chars, broadcast_limit_bytes)
    if work is None:
        return spark.createDataFrame([], MATCH_SCHEMA)
    return work.mapInArrow(_block_all_hits, MATCH_SCHEMA).distinct()
