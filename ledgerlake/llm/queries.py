"""Ready-made jobs over the tables `documents`, `benchmark`, `labels` and `pages` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import audit, automata, decontaminate, extract, jaccard, licenses, pieces, quality, suffixes, toxicity, urls

#: Domains and paths that are allowed or blocked by hand: (verdict, domain, path prefix).
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 % alike.

    One row per document: doc_id, n_shingles and component_id, the smallest doc_id of its group.
    """
    groups = jaccard.similarity_groups(_table(spark, data_dir, "documents"), n=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to, as digests.

    One row per document: doc_id, n_tokens, ids_sha256 (decimal ids joined by a space) and decoded_sha256.
    The model is piece_bpe_32k.model in `tokenizer_dir`, by default the folder in TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = pieces.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    return pieces.decode(ids, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page without what surrounds it: page_id, url, text and n_chars."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract.extract_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known license text as a whole, and license notices that are a line of a document.

    One row per document: doc_id, canonical_sha256, license_id and notices.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan(docs, licenses.known_licenses(spark)).drop("text")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page: page_id, host, path, rule and verdict.

    Sections of a host without a rule are judged by the labels of the documents that their pages show.
    """
    documents, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    pages = urls.with_labels(_table(spark, data_dir, "pages").select("page_id", "url", "html"), documents, labels)
    # Judging reads its input twice; pages should be parsed once.
    return urls.judge(pages.checkpoint(), URL_RULES, bad_col="bad").drop("url")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a verdict for every document.

    One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    the distances from the usual characters and words of its language.
    """
    judged = quality.assess(_table(spark, data_dir, "documents").select("doc_id", "lang", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in 10-word passages of benchmark items.

    One row per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the items' ids, comma-joined) and contaminated.
    """
    found = decontaminate.find(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def shared_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that a document before it has.

    One row per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    return suffixes.remove_shared_bytes(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that occurred before.

    One row per document: doc_id, n_words, n_removed and kept_sha256.
    """
    return automata.remove_repeated_words(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, by language.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capitals A-Z. D: any of #$%&*|. E: the text of an
    earlier document. One row per part (language, empty if NULL), filter_order and step.
    """
    text = F.coalesce("text", F.lit(""))
    words = quality.let(F.array_remove(F.split(text, quality.SPACE), ""), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flagged = (_table(spark, data_dir, "documents")
               .select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"), words.alias("words"),
                       (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text)).alias("capitals"), text.rlike(r"[#$%&*|]").alias("symbols"))
               .withColumns({"short": F.col("words.n") < 100, "repetitive": 100 * F.col("words.distinct") < 80 * F.col("words.n")})
               .join(labels, "doc_id", "left"))
    filters = {"A": "short", "B": "repetitive", "C": "capitals", "D": "symbols", "E": ""}
    counted = audit.count_failures(flagged, "part", filters, ["good", "toxic"], key="text_key", doc_id="doc_id", repeats="E")
    return audit.every_order(counted, "".join(filters), ["good", "toxic"]).drop("filter")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to be labelled toxic: doc_id, held_out, score and predicted (1 from 0.5 on).

    A fifth of the documents, by checksum of the id, is held out: their labels are never learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    weights = toxicity.fit(toxicity.sample(documents, _table(spark, data_dir, "labels").where(~held_out)))
    return toxicity.score(documents, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
