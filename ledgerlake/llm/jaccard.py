"""Exact Jaccard join of documents on word n-grams, with copies and near copies grouped.

Two documents link when the Jaccard similarity of their sets of word n-grams reaches a threshold.
The join works on an inverted index of each set's rarest n-grams:

* Positions in the index are kept in one global order, rare n-grams first. A pair is skipped when the
  positions at which it meets, or all that the indexed parts share, leave too few n-grams for the needed overlap.
* In a long index list, every set is compared with one pivot, the list's most typical set. The answers
  of all other pairs follow from how both sets differ from the pivot: if two sets share none of these
  differences, they can only link when both link to the pivot, and then they are in one group already.
  Only pairs that share differences are looked at, again by their rarest differences first.

So a group of near copies costs one comparison per copy and a few more, not one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import flat
from ledgerlake.llm.components import connected_components

FREQUENCY_BITS = 20
_CHUNKS = 64
#: Lists up to this length are compared pair by pair; longer ones through their pivot.
SHORT_LIST = 30
#: Up to this many text hashes (8 bytes each) are broadcast to find the texts of sets that have candidates; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def _shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of a block and the number before each text. A shorter text has one, of all its words."""
    starts, ends, before = flat.words(data, offsets)
    hashes = flat.word_hashes(data, starts, ends)
    counts = np.diff(before)
    runs, owner = flat.run_hashes(hashes, n), flat.run_starts(before, n)
    owner[max(0, len(hashes) - n + 1):] = False
    parts = [runs[owner[:len(runs)]]]
    places = [np.flatnonzero(owner)]
    for short in range(1, n):
        at = before[:-1][counts == short]
        if len(at):
            total = np.full(len(at), short, dtype=np.uint64)
            for k in range(short):
                total = flat.mix(total + hashes[at + k])
            parts.append(total)
            places.append(at)
    place = np.concatenate(places)
    order = np.argsort(place, kind="stable")
    made = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    return np.concatenate(parts)[order], np.concatenate([[0], np.cumsum(made)])


def ngram_frequencies(texts: DataFrame, column: str, n: int) -> np.ndarray:
    """How common n-grams are, as 2**20 hashed counters on a logarithmic scale of 0 to 127 (1 MB at any input size)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in flat.text_blocks(batch, column):
                hashes, _ = _shingles(flat.LOWER[data], offsets, n)
                total += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        yield _packed(dict(enumerate(total.reshape(_CHUNKS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, dtype=np.int64)
        yield _packed(total)

    def _packed(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"chunk": pa.array(total, pa.int32()),
                                "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())})

    schema = "chunk int, counts binary"
    rows = texts.select(column).mapInArrow(flat.releasing(count), schema).repartition(_CHUNKS, "chunk").mapInArrow(flat.releasing(add), schema).collect()
    total = np.zeros((_CHUNKS, (1 << FREQUENCY_BITS) // _CHUNKS), dtype=np.int64)
    for row in rows:
        total[row.chunk] = np.frombuffer(row.counts, dtype=np.int64)
    return np.minimum(127, 3 * np.log2(1 + total.ravel())).astype(np.uint64)


def _sets(texts: DataFrame, column: str, n: int, common: np.ndarray, percent: int | None) -> DataFrame:
    """Each row with `n_shingles`, a digest of its set and the set in index order, or only its prefix for `percent`."""
    kept = [f for f in texts.schema.fields if f.name != column]
    spark = texts.sparkSession
    table = spark.sparkContext.broadcast(common)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in flat.text_blocks(batch, column):
                hashes, before = _shingles(flat.LOWER[data], offsets, n)
                rank = table.value[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                tokens = ((rank << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))).view(np.int64)
                sizes, keys, lists = [], [], []
                for i, j in zip(before[:-1], before[1:], strict=True):
                    own = np.unique(tokens[i:j])
                    sizes.append(len(own))
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    lists.append(own if percent is None else own[:len(own) - (percent * len(own) + 99) // 100 + 1])
                ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                columns = {f.name: rows.column(f.name) for f in kept}
                columns |= {"n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
                            "tokens": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists), pa.int64()))}
                yield pa.record_batch(columns)

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return texts.mapInArrow(flat.releasing(build), schema + "n_shingles bigint, set_key binary, tokens array<bigint>")


def similarity_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of `percent` / 100 or more.

    Words are runs of anything but white space, with A-Z lower-cased. A text with fewer than n words has
    one n-gram, all its words; a text without words, or NULL, has none and links with nothing.
    Returns one row per input row: the id, `text_key` (a hash of the text), `n_shingles` and `component_id`,
    the smallest id of the documents reachable by links. Repeated rows are returned as often as they
    came; rows with a NULL id take part and are grouped with the ids of their links, if any.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    common = ngram_frequencies(texts, "text", n)
    prefixes = _sets(texts, "text", n, common, percent)
    # Prefixes are the bulk of what is made here. Only those of distinct sets are written; hashing the texts again is cheaper.
    rows = prefixes.drop("tokens").checkpoint()
    sets = (prefixes.where("set_key is not null").groupBy("set_key")
            .agg(F.min(F.struct(F.col("id").isNull(), F.col("id").alias("id"), "text_key")).alias("first"),
                 F.first("n_shingles").alias("n"), F.first("tokens").alias("prefix"))
            .select("set_key", F.col("first.id").alias("first_id"), F.col("first.text_key").alias("first_key"), "n", "prefix",
                    F.expr("cast(reduce(prefix, 0L, (s, x) -> s + shiftright(x, 56)) / size(prefix) as int)").alias("typical"))
            .withColumn("sid", F.monotonically_increasing_id()).checkpoint())
    links = _links(sets, texts, n, common, percent)
    groups = connected_components(links)
    first = sets.select("sid", "set_key", "first_id")
    rooted = first.join(groups, first.sid == groups.node).select("set_key", "first_id", "root")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("low"))
    grouped = rooted.join(lowest, "root").select("set_key", "low")
    classes = first.join(grouped, "set_key", "left").select("set_key", F.coalesce("low", "first_id").alias("low"))
    return (rows.join(classes, "set_key", "left")
            .select(F.col("id").alias(id_col), "text_key", "n_shingles", F.coalesce("low", "id").alias("component_id")))


def _links(sets: DataFrame, texts: DataFrame, n: int, common: np.ndarray, percent: int) -> DataFrame:
    """Links between sets, enough to connect every group of linked sets."""
    def compare(pairs: DataFrame) -> DataFrame:
        """Add the sizes and the sets of both sides, made anew from the texts of just these sets."""
        members = pairs.select(F.explode(F.array("a", "b")).alias("sid")).distinct().join(sets.select("sid", "set_key", "first_id", "first_key"), "sid").checkpoint()
        keys, sids = members.select("first_id", "first_key"), members.select("sid", "set_key")
        if members.count() <= BROADCAST_KEYS:
            keys, sids = F.broadcast(keys), F.broadcast(sids)
        # Only one copy of a text is wanted; a repeated row would do no harm.
        wanted = texts.join(keys, texts.id.eqNullSafe(keys.first_id) & (texts.text_key == keys.first_key), "left_semi").select("text")
        tokens = _sets(wanted, "text", n, common, None).join(sids, "set_key")
        left = tokens.select(F.col("sid").alias("a"), F.col("n_shingles").alias("na"), F.col("tokens").alias("ta"))
        right = tokens.select(F.col("sid").alias("b"), F.col("n_shingles").alias("nb"), F.col("tokens").alias("tb"))
        return pairs.join(left, "a").join(right, "b")

    # The index is shuffled once, in rows of three numbers: `about` holds how typical the set is, its size and the position.
    entries = sets.select("sid", "n", "typical", F.posexplode("prefix").alias("at", "token")).select(
        "token", "sid", F.expr("shiftleft(cast(typical as bigint), 56) | shiftleft(n, 28) | at").alias("about"))
    own_list = Window.partitionBy("token")
    shared = (entries.withColumns({"length": F.count("*").over(own_list), "pivot": F.max_by("sid", "about").over(own_list)})
              .where("length > 1")
              .select("token", "length", "pivot", "sid", F.expr("shiftright(about, 28) & 268435455").alias("n"),
                      F.expr("cast(about & 268435455 as int)").alias("at")).checkpoint())

    # A pair's shared entries say how much the indexed parts have in common; entries of long lists may come on top. What
    # follows after the indexed part of either set is bounded by its length.
    long_entries = shared.where(F.col("length") > SHORT_LIST).groupBy("sid").agg(F.count("*").alias("more"))
    short = shared.where(F.col("length") <= SHORT_LIST).join(long_entries, "sid", "left").select(
        "token", "sid", "n", "at", F.coalesce("more", F.lit(0)).alias("more"))
    one, two = short.alias("x"), short.alias("y")
    met = one.join(two, F.expr(f"x.token = y.token and x.sid < y.sid and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"))
    direct = (met.groupBy(F.col("x.sid").alias("a"), F.col("y.sid").alias("b"))
              .agg(F.count("*").alias("common"),
                   F.max(F.expr("least(x.n - x.at, y.n - y.at)")).alias("left"), F.max(F.expr("least(x.more, y.more)")).alias("more"),
                   F.max(F.expr("greatest(x.n, y.n)")).alias("larger"), F.max(F.expr("x.n + y.n")).alias("both"))
              .withColumn("needed", F.expr(f"ceil({percent} * both / {100 + percent})"))
              .where(f"left >= needed and common + more + ceil({percent} * larger / 100) - 1 >= needed").select("a", "b"))
    around = shared.where((F.col("length") > SHORT_LIST) & (F.col("sid") != F.col("pivot"))).select("pivot", "sid").distinct()
    pairs = direct.withColumn("is_pivot", F.lit(False)).unionByName(
        around.select(F.col("sid").alias("a"), F.col("pivot").alias("b"), F.lit(True).alias("is_pivot"))).checkpoint()

    compared = compare(pairs).withColumn("overlap", F.expr("size(array_intersect(ta, tb))"))
    similar = F.expr(f"100 * overlap >= {percent} * (na + nb - overlap)")
    first = compared.select("a", "b", "is_pivot", "na", similar.alias("linked"), F.when(
        F.col("is_pivot"), F.expr("sort_array(concat(array_except(ta, tb), array_except(tb, ta)))")).alias("apart"))
    first = first.withColumn("size", F.size("apart")).withColumn(
        "apart", F.expr(f"slice(apart, 1, cast({100 - percent} * na / {percent} as int) + 1)")).checkpoint()

    differing = first.where("is_pivot").select("b", "a", "na", "linked", "size", F.posexplode("apart").alias("at", "token"))
    one, two = differing.where("not linked").alias("x"), differing.alias("y")
    needed = f"(x.size + y.size - {100 - percent} * (x.na + y.na) / {100 + percent}) / 2"
    derived = one.join(two, F.expr(
        f"x.b = y.b and x.token = y.token and x.a <> y.a and (y.linked or x.a < y.a)"
        f" and 100 * least(x.na, y.na) >= {percent} * greatest(x.na, y.na)"
        f" and least(x.size - x.at, y.size - y.at) >= {needed}")).select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct()
    second = (compare(derived.checkpoint()).withColumn("overlap", F.expr("size(array_intersect(ta, tb))"))
              .where(similar).select("a", "b"))
    return first.where("linked").select("a", "b").unionByName(second)


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of similar documents: the one with the smallest id.

    All columns are kept. A document without words is kept. Of repeated rows with that id one stays.
    """
    groups = similarity_groups(docs, n, percent, id_col, text_col)
    worded = groups.where("n_shingles > 0")
    best = worded.groupBy(F.coalesce("component_id", "text_key").alias("of")).agg(
        F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "text_key")).alias("best"))
    named = worded.withColumn("of", F.coalesce("component_id", "text_key")).join(best, "of")
    stays = F.col(id_col).eqNullSafe(F.col("best.id")) & (F.col("text_key") == F.col("best.text_key"))
    verdict = named.groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).agg(
        F.max(stays).alias("_stays"), F.count("*").alias("_times")).where("not _stays or _times > 1")
    judged = docs.withColumn("_text_key", F.xxhash64(text_col)).join(
        verdict, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    once = judged.where("_times is null")
    repeated = judged.where("_stays and _times > 1").dropDuplicates(["_id", "_key"])
    return once.unionByName(repeated).select(*docs.columns)
