"""Text operators against brute-force versions over small rows that are made up here."""

from __future__ import annotations

import hashlib
import os
import pathlib
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import automata, components, decontaminate, flat, jaccard, licenses, pieces, quality, repeats, suffixes

SCHEMA = "doc_id bigint, text string, lang string, rows string, hits string"
VOCABULARY = [a + b + c for a in ("ka", "to", "mi", "é") for b in ("ra", "lu", "n") for c in ("", "s", "ti", "🙂")]


def _texts(seed: int) -> list[tuple]:
    """Random texts with copies, near copies, shared passages and odd rows; two columns have names that operators use."""
    rng = random.Random(seed)
    word = lambda: rng.choice(VOCABULARY) + rng.choice(VOCABULARY)
    passage = " ".join(word() for _ in range(30))
    base = [word() for _ in range(120)]
    texts = ["", None, " \n\t", "one", "one two", "One  TWO", passage, passage]
    for k in range(40):  # near copies of one text, with up to 8 words changed
        own = base.copy()
        for _ in range(k % 9):
            own[rng.randrange(len(own))] = word()
        texts.append(" ".join(own))
    for _ in range(20):
        own = [word() for _ in range(rng.randrange(1, 80))]
        texts.append(" ".join(own[:20]) + rng.choice(["\n", " "]) + passage[rng.randrange(60):] + " " + " ".join(own[20:]))
    rows = [(i, t, rng.choice(["en", None]), "r", "h") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], rows[1], (None, passage, "en", None, None), (None, texts[10], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(5), SCHEMA).repartition(3).persist()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(("n", "percent", "short"), [(3, 90, 100), (5, 80, 100), (3, 90, 1), (5, 80, 2)])
def test_similarity_groups(spark, docs, monkeypatch, n, percent, short):
    monkeypatch.setattr(jaccard, "SHORT_LIST", short)  # with short lists, pivots decide
    rows = docs.collect()
    sets = []
    for r in rows:
        w = _words((r.text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    lowest = {r: min((rows[i].doc_id for i, x in enumerate(root) if x == r and rows[i].doc_id is not None), default=None) for r in root}
    want = sorted((str(r.doc_id), len(s), str(lowest[x])) for r, s, x in zip(rows, sets, root, strict=True))
    got = jaccard.similarity_groups(docs, n, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted((str(a), b, str(c)) for a, b, c in got) == want


def test_copies_take_little_space(spark):
    """Only one of many copies has its n-grams written."""
    size = lambda: sum(f.stat().st_size for f in pathlib.Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("*") if f.is_file())
    text = " ".join(f"word{i}" for i in range(5000))
    before = size()
    groups = jaccard.similarity_groups(spark.createDataFrame([(i, text) for i in range(300)], "doc_id bigint, text string"))
    assert {r.component_id for r in groups.collect()} == {0}
    assert size() - before < 500_000  # 300 times 1000 n-grams are 2.4 MB


def test_one_of_similar_stays(docs):
    docs = docs.withColumns({"times": F.lit(1), "stays": F.lit(False)})  # names of what documents are joined with
    kept = jaccard.drop_similar(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.where("length(trim(text)) > 20").collect()]
    assert len(ids) == len(set(ids)) and 6 in ids and 7 not in ids and 8 in ids and None not in ids


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(100, 50), (50, 100), (7, 7), (None, 3)], "a bigint, b bigint")
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert roots == {**dict.fromkeys(range(1, 31), 1), 50: 50, 100: 50}


def test_small_messages_stay_small():
    """Blocks send one message to each partition, so what a message of few rows takes counts most in large runs."""
    few = pa.record_batch({name: pa.array(range(10), pa.int64()) for name in ("fragment", "offset", "count", "doc", "place")})
    message = repeats.to_bytes(few)
    assert repeats.unpack(message) == few and len(message) < 700


def test_fragments_are_resolved_in_slices(docs, monkeypatch):
    want = sorted(suffixes.remove_shared_bytes(docs).select("n_bytes", "n_removed", "kept_sha256").collect())
    monkeypatch.setattr(repeats, "SLICE_BYTES", 200)
    assert sorted(suffixes.remove_shared_bytes(docs).select("n_bytes", "n_removed", "kept_sha256").collect()) == want


@pytest.mark.parametrize("crowd", [1, 5, 1000])
def test_shared_bytes(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)  # with small crowds, single windows decide
    last, first = 10**9, {}
    rows = [(last if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for i, b in rows:
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], last))
    want = []
    for i, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"x" * 50
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        want.append((i, len(b), sum(map(bool, gone)), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(kept).hexdigest()))
    out = suffixes.remove_shared_bytes(docs)
    assert out.columns == [*docs.columns, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    got = out.select(F.coalesce("doc_id", F.lit(last)), "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("crowd", [1, 5, 1000])
def test_repeated_words(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    last, first = 10**9, {}
    rows = [(last if r.doc_id is None else r.doc_id, _words(r.text)) for r in docs.collect()]
    for i, w in rows:
        for k in range(len(w) - 19):
            key = tuple(w[k:k + 20])
            first[key] = min((i, k), first.get(key, (last + 1,)))
    want = []
    for i, w in rows:
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            if first[tuple(w[k:k + 20])] < (i, k):
                gone[k:k + 20] = [True] * 20
        want.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    got = automata.remove_repeated_words(docs).select(F.coalesce("doc_id", F.lit(last)), "n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_common_passage_spreads(spark, monkeypatch):
    # Every text has the same passage between words of its own, so windows over its edges differ from text to text.
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(k, " ".join([*(f"a{k}x{i}" for i in range(25)), passage, *(f"b{k}x{i}" for i in range(25))])) for k in range(400)]
    most = spark.sparkContext.accumulator(0)
    resolve = repeats._resolve

    def watched(messages, windows, width):
        anchors = [a for m in messages["message"] for a in repeats.unpack(m.as_py())["anchor"].to_pylist()]
        most.add(sum(1 for a in set(anchors) if anchors.count(a) > 50))
        return resolve(messages, windows, width)

    monkeypatch.setattr(repeats, "CROWD", 50, raising=False)
    monkeypatch.setattr(repeats, "_resolve", watched)
    out = automata.remove_repeated_words(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()
    assert {r.doc_id: r.n_removed for r in out} == {k: 60 if k else 0 for k in range(400)}
    assert most.value == 0


def test_suffix_automaton():
    rng = random.Random(2)
    for _ in range(200):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(1, 12))] for _ in range(4)]
        shard, at, ends = automata.SuffixAutomaton(), 0, {}
        for t in texts:
            shard.add(t, at)
            for k in range(len(t) - 3):
                ends.setdefault(tuple(t[k:k + 4]), at + k + 3)
            at += len(t)
        for t in [*texts, [rng.randrange(3) for _ in range(15)]]:
            assert shard.first_ends(t, 4) == [ends.get(tuple(t[k:k + 4]), -1) for k in range(len(t) - 3)]


def test_benchmark_words(spark, docs):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    source = next(r.text for r in docs.collect() if r.doc_id == 6)
    items = [(1, source.upper()), (2, "ONE"), (3, None), (4, "!?"), (None, "one two"), (5, source[40:160])]
    grams = {}
    for i, t in items:
        w = words(t)
        for k in range(max(0, len(w) - 9) or bool(w)):
            grams.setdefault(tuple(w[k:k + 10]), set()).add(i)
    want = []
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for size in {len(g) for g in grams}:
            for k in range(len(w) - size + 1):
                if names := grams.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        want.append((str(r.doc_id), len(w), len(hit), sorted(str(x) for x in found if x)))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.find(docs, bench).select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted((str(a), b, c, d) for a, b, c, d in got) == sorted(want)
    clean = decontaminate.clean(docs, bench, most=1.0)
    assert clean.count() == len(want) and decontaminate.find(clean, bench).where("n_hit > n_words / 2").count() == 0


def test_matched_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "x a b c", 5, "own"), (2, None, None, None)], "doc_id bigint, Found string, text_key int, _true string")
    items = spark.createDataFrame([(7, "A b, c")], "item_id bigint, text string")
    out = decontaminate.find(docs, items, text_col="Found").orderBy("doc_id")
    assert out.columns == [*docs.columns, "n_words", "n_hit", "item_ids", "hits"]
    assert [tuple(r)[:7] for r in out.collect()] == [(1, "x a b c", 5, "own", 4, 3, ["7"]), (2, None, None, None, 0, 0, [])]


def test_license_texts(spark):
    known = licenses.known_licenses(spark)
    mit = known.where("license_id = 'MIT'").orderBy(F.length("text").desc()).first().text
    texts = [mit.replace("<year> <copyright holders>", "2021 A. Nobody").upper(), mit + " more", "Text.\n  released under the MIT licence", None, ""]
    out = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), known).orderBy("doc_id").collect()
    assert [r.license_id for r in out] == ["MIT", None, None, None, None]
    assert [r.notices for r in out] == [[], [], ["MIT"], [], []]


def test_common_licenses(spark):
    known = licenses.known_licenses(spark)
    whole = {r.license_id: r.text for r in known.where("length(text) > 5000").orderBy(F.length("text")).collect()}
    ids = ["GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    lines = {"Licensed under the GPL-2.0 license": "GPL-2.0-only", "This library is released under the LGPLv2.1+.": "LGPL-2.1-or-later",
             "Distributed under the terms of the GNU General Public License v3.0 or any later version.": "GPL-3.0-or-later",
             "SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "# Licensed under the MIT license. See LICENSE for details.": "MIT",
             "Available under the Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
             "License: BSD-3-Clause": "BSD-3-Clause", "Licensed under the GPL": None, "The license of the driver was lost.": None}
    rows = list(enumerate([*(whole[i] for i in ids), *lines]))
    out = licenses.scan(spark.createDataFrame(rows, "doc_id int, text string"), known).orderBy("doc_id").collect()
    assert [r.license_id for r in out[:len(ids)]] == ids
    assert [r.notices for r in out[len(ids):]] == [[i] if i else [] for i in lines.values()]


def test_quality(spark, docs):
    rng = random.Random(3)
    common = quality.COMMON_WORDS["en"].split()
    usual = [1 / k for k in range(1, len(common) + 1)]
    good = [" ".join(rng.choices(common, usual)[0] if rng.random() < 0.2 else rng.choice(VOCABULARY) for _ in range(200)) for _ in range(40)]
    # Made-up junk: a good text in capitals with symbols after every word.
    rows = [(i, t, "en") for i, t in enumerate([*good, good[0].upper().replace(" ", "$$# "), "a b c " * 60, "short", None])]
    out = {r.doc_id: r for r in quality.assess(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert [i for i, r in out.items() if not r.kept and i < 40] == []
    assert not any(out[i].kept for i in (40, 41, 42, 43)) and not out[40].base_failed
    assert out[41].n_repeat_words == 180 and out[43].n_words == 0
    alone = spark.createDataFrame([(40, rows[40][1], "en")], "doc_id int, text string, lang string")
    assert quality.assess(alone).first() == out[40]  # other documents have no say


def test_quality_counts(spark, docs):
    rng = random.Random(9)
    texts = [r.text for r in docs.collect()] + ["\n".join(rng.choice(["a b", "a  b c", "", " \t", "x#<$ é 🙂"]) for _ in range(n)) for n in range(40)]
    want = []
    for i, text in enumerate(t or "" for t in texts):
        w, lines = _words(text), [x for x in text.split("\n") if _words(x)]
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        repeated = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        want.append((i, len(w), len("".join(w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), len(w) < 50 or 2 * len(repeated) > len(w)))
    rows = spark.createDataFrame([(i, t, "xx", "old") for i, t in enumerate(texts)], "doc_id int, text string, lang string, kept string")
    got = quality.assess(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want


def test_repeats_in_a_very_long_text(spark):
    words = F.expr("concat(transform(sequence(1, 4000000), x -> cast(x as string)), array('1', '2', '3'))")
    assert spark.range(1).select(quality._repeated(words).alias("n")).first().n == 6


def test_pieces(spark, docs):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    extra = ["▁ a ▁▁b  ", "日本語 x\x00y", "a" * 300, " " * 40 + "z", "<s> <0x0A>"]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(extra)), "doc_id bigint, text string"))
    for r in pieces.decode(pieces.encode(rows, model), model).collect():
        assert r.ids == [*library.encode(r.text or ""), library.eos_id()]
        assert r.decoded == library.decode(r.ids)


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "".join(map(chr, range(0x4E00, 0x5500))), "ab"])
def test_pieces_of_long_texts_without_spaces(letters):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as f:
        vocabulary = pieces.Vocabulary(f.read())
    text = "".join(random.Random(6).choices(letters, k=320_000 if len(letters) > 2 else 20_000))
    start = time.monotonic()
    ids = vocabulary.encode(pa.array([text]))[0].as_py()
    assert time.monotonic() - start < 10
    assert ids[:-1] == sentencepiece.SentencePieceProcessor(model_file=model).encode(text)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    for out in (jaccard.drop_similar(none), suffixes.remove_shared_bytes(none), automata.remove_repeated_words(none), pieces.encode(none, model),
                decontaminate.clean(none, bench), quality.assess(none), licenses.scan(none, licenses.known_licenses(spark))):
        assert out.count() == 0
    assert decontaminate.find(docs, bench).where("n_hit > 0").count() == 0


def test_workers_give_back_their_tables_after_a_partition(spark):
    def fill(batches):
        flat.powers(3, 10)
        yield from batches

    released = flat.releasing(fill)

    def look(batches):
        rows = sum(batch.num_rows for batch in released(batches))
        yield pa.record_batch({"rows": [rows], "tables": [len(flat._powers)]})

    assert spark.range(0, 9, numPartitions=1).mapInArrow(look, "rows bigint, tables bigint").collect() == [(9, 0)]
