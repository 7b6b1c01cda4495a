"""Benchmark decontamination: words of benchmark items that occur in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.quality import let, renamed

#: ASCII characters other than letters and digits separate words; all others belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same before lower-casing, and what they leave.
SEPARATORS_CASED, WORD_CASED = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A set of benchmark n-grams is broadcast up to this many; a larger one is joined by a shuffle.
BROADCAST_NGRAMS = 1_000_000


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def _windows(hashes: Column, sizes: list[int]) -> Column:
    """(key, at, size) of every window of hashed words, for each size."""
    def of(n: int) -> Column:
        return F.when(F.size(hashes) >= n, F.transform(F.sequence(F.lit(0), F.size(hashes) - n), lambda i: F.struct(
            F.xxhash64(*[F.get(hashes, i + k) for k in range(n)]).alias("key"), i.alias("at"), F.lit(n).alias("size")))).otherwise(
            F.array().cast("array<struct<key:bigint,at:int,size:int>>"))
    return F.concat(*map(of, sizes))


def benchmark_ngrams(items: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows of n words, and whole items of fewer words: key, size, ngram and the items that hold it."""
    listed = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where("size(w) > 0")
    listed = listed.withColumn("size", F.least(F.size("w"), F.lit(n)))
    windows = listed.select("item", "size", F.explode(F.expr("transform(sequence(1, size(w) - size + 1), i -> slice(w, i, size))")).alias("ngram"))
    return windows.groupBy("ngram", "size").agg(F.collect_set("item").alias("items"))


def _match(docs: DataFrame, items: DataFrame, n: int = 10, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What `find` adds, and `found`, the windows whose hashes match: NULL for most documents."""
    docs = docs.drop("n_words", "n_hit", "item_ids", "hits")
    ngrams = benchmark_ngrams(items, n, item_id, item_text).checkpoint()
    sizes = sorted(r[0] for r in ngrams.select("size").distinct().collect()) or [n]
    keyed = ngrams.withColumn("hashes", F.expr("transform(ngram, x -> xxhash64(x))"))
    keyed = keyed.select("size", "ngram", "items", F.expr("case size " + " ".join(
        f"when {k} then xxhash64({', '.join(f'hashes[{i}]' for i in range(k))})" for k in sizes) + " end").alias("key"))
    if ngrams.count() <= BROADCAST_NGRAMS:
        keyed = F.broadcast(keyed)
    hashed = docs.select(F.xxhash64(text_col).alias("text_key"), let(
        F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)), lambda h: _windows(h, sizes)).alias("windows"))
    found = (hashed.select("text_key", F.explode("windows").alias("window"))
             .select("text_key", "window.*").join(keyed, ["key", "size"]).select("text_key", "at", "size", "ngram", "items").distinct()
             .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("at", "size", "ngram", "items"))).alias("found")))
    def true_hits(w: Column) -> Column:
        return F.struct(F.size(w).cast("bigint").alias("n_words"), F.transform(
            F.filter(F.coalesce("found", F.array().cast("array<struct<at:int,size:int,ngram:array<string>,items:array<string>>>")),
                     lambda f: F.slice(w, f["at"] + 1, f["size"]) == f["ngram"]),
            lambda f: F.struct(f["at"].alias("at"), f["size"].alias("size"), f["items"].alias("items"))).alias("hits"))

    joined = docs.withColumn("text_key", F.xxhash64(text_col)).join(found, "text_key", "left").withColumn(
        "_true", let(words(F.col(text_col)), true_hits)).withColumn("hits", F.col("_true.hits"))
    covered = F.expr("reduce(hits, named_struct('n', 0L, 'end', 0), (s, h) -> named_struct("
                     "'n', s.n + greatest(0, h.at + h.size - greatest(s.end, h.at)), 'end', greatest(s.end, h.at + h.size)), s -> s.n)")
    return joined.select(*docs.columns, F.col("_true.n_words").alias("n_words"), covered.alias("n_hit"),
                         F.expr("array_sort(array_distinct(flatten(transform(hits, h -> h.items))))").alias("item_ids"), "hits", "found")


def find(docs: DataFrame, items: DataFrame, n: int = 10, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `hits` to every document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A document word is hit
    if it lies in an occurrence of n consecutive words of an item, or of a whole item that has fewer. `hits` are
    the occurrences (at, size, items), in order; `item_ids` the items found, sorted as strings. NULL and empty
    texts have no words. Items with a NULL id count as hits without being named. Documents are matched by their
    text, so repeated rows and ids do not matter.
    """
    own = renamed(docs, "text_key", "found", "_true")
    found = _match(docs.withColumnsRenamed(own), items, n, own.get(text_col, text_col), item_id, item_text).drop("found")
    return found.withColumnsRenamed({new: old for old, new in own.items()})


def clean(docs: DataFrame, items: DataFrame, n: int = 10, most: float = 0.2, text_col: str = "text", **columns: str) -> DataFrame:
    """Cut benchmark passages out of documents, and drop documents of which more than the share `most` was hit.

    The other columns stay as they are. Clean documents keep their exact text; so do documents without words.
    """
    whole = docs.select(F.struct(*docs.columns).alias("row"), text_col)
    # Documents without a matching hash are passed on before their words are looked at again.
    found = _match(whole, items, n, text_col, **columns).where(f"found is null or n_hit <= {most} * n_words")
    # Each piece is a word with the separators before it; what follows the last word stays.
    pieces = F.regexp_extract_all(text_col, F.lit(f"(?s){SEPARATORS_CASED[:-1]}*{WORD_CASED}"), F.lit(0))
    cut = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))
    rest = let(F.array_distinct(cut), lambda c: F.filter(pieces, lambda _, i: ~F.array_contains(c, i)))
    tail = F.regexp_extract(text_col, f"{SEPARATORS_CASED[:-1]}*$", 0)
    cleaned = F.when(F.col("found").isNotNull() & (F.col("n_hit") > 0), F.concat(F.array_join(rest, ""), tail)).otherwise(F.col(text_col))
    return found.select(*[cleaned.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
