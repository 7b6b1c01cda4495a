"""Quality rules for documents: repetition, length, and divergence from the language's usual characters and words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words, whose shares are compared.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist nicht ein",
    "en": "the of and to a in is that for it was on with as by this",
    "es": "de la que el en y los se del las un por con no una para",
    "fr": "de la le et les des en un du une que pour est par dans qui",
}
#: Characters other than letters in lower case, which are the rest.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "mark": r"[^\p{L}\p{M}\p{N}\s]"}
SPACE = r"[\x20\x09-\x0D]+"
#: Most that both Jensen-Shannon distances, each from 0 to 1, may add up to. A text of n words gets ROOM / sqrt(n) more, as
#: shares vary by chance in short texts.
MOST_DISTANCE, ROOM = 0.33, 1.0
LEAST_WORDS = 50
#: In texts with more words, windows are compared by their whole hash, as part of it would be the same by chance.
LONG = 1 << 15
#: Usual shares of the character classes in the words of prose. Of its common words, the k-th makes up USUAL_FIRST / k.
USUAL_CHARACTERS = {"upper": 0.02, "digit": 0.005, "mark": 0.03}
USUAL_FIRST = 0.05


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once per row however often `use` names it, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def renamed(df: DataFrame, *taken: str) -> dict[str, str]:
    """Free names for the columns of `df` that are called like one of `taken`, by their present names."""
    used = {*taken, *(c.lower() for c in df.columns)}
    new = {}
    for c in df.columns:
        if c.lower() in taken:
            new[c] = next(name for k in range(len(used) + 1) if (name := f"{c.lower()}_{k}") not in used)
            used.add(new[c])
    return new


def _repeated(words: Column) -> Column:
    """Words that lie in a 3-word window which the text has more than once."""
    def positions(keys: Column) -> Column:
        # Numbers sort much faster than structs: the high bits of a window's hash, then its position.
        bits = F.ceil(F.log2(F.size(keys) + 1.0)).cast("int")
        placed = F.sort_array(F.transform(keys, lambda k, i: F.call_function("shiftleft", k, bits) + i))
        return let(F.struct(placed.alias("p"), bits.alias("bits"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bits).alias("step")), lambda x: F.sort_array(F.transform(
            F.filter(x["p"], lambda k, j: ((k - F.pmod(k, x["step"])) <= F.get(x["p"], j - 1)) | ((k - F.pmod(k, x["step"]) + x["step"]) > F.get(x["p"], j + 1))),
            lambda k: F.pmod(k, x["step"]).cast("int"))))

    def exact_positions(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        return let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, j: x["k"].eqNullSafe(F.get(p, j - 1)["k"]) | x["k"].eqNullSafe(F.get(p, j + 1)["k"])), lambda x: x["i"])))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.reduce(at, start, lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n"), (i + 3).alias("end")), lambda s: s["n"])

    def hashed(n: Column) -> Column:
        two = F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(two, F.slice(words, 3, n), lambda a, b: F.xxhash64(a, b))

    windows = hashed(F.greatest(F.size(words) - 2, F.lit(0)))
    return let(windows, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0)
               .when(F.size(k) > LONG, covered(exact_positions(k))).otherwise(covered(positions(k))))


def _counts(text: Column, lang: Column) -> Column:
    """The basic counts of a text, and how often it has each character class (`chars`) and each common word (`common`)."""
    listed = F.create_map(*[F.lit(x) for lang, words in COMMON_WORDS.items() for x in (lang, words)])[lang]

    def of_words(words: Column) -> Column:
        common = let(F.split(listed, " "), lambda c: F.transform(c, lambda x: F.size(words) - F.size(F.array_remove(words, x))))
        return F.struct(F.size(words).cast("bigint").alias("n_words"), F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
                        _repeated(words).cast("bigint").alias("n_repeat_words"), common.alias("common"))

    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(let(F.array_remove(F.split(text, SPACE), ""), of_words).alias("words"),
                    F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                    F.array(*[F.regexp_count(text, F.lit(p)) for p in CHARACTER_CLASSES.values()]).alias("chars"))


def _distance(counts: Column, total: Column, usual: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, between usual shares and those of some counts, each with the rest as a last share."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(shares: Column) -> Column:
        rest = F.greatest(F.lit(0.0), 1 - F.reduce(shares, F.lit(0.0), lambda s, x: s + x))
        both = F.zip_with(F.concat(shares, F.array(rest)), F.array(*[F.lit(float(x)) for x in (*usual, 1 - sum(usual))]), lambda p, q: part(p, q) + part(q, p))
        return F.sqrt(F.greatest(F.lit(0.0), F.reduce(both, F.lit(0.0), lambda s, x: s + x) / 2))
    return let(F.transform(counts, lambda n: n / F.greatest(total, F.lit(1))), distance)


def _judged(found: Column) -> Column:
    """All columns that `assess` adds, from the counts of a text."""
    n_words = found["words"]["n_words"]
    ranks = range(1, len(COMMON_WORDS["en"].split()) + 1)
    distances = F.struct(_distance(found["chars"], found["words"]["word_chars"], list(USUAL_CHARACTERS.values())).alias("char"),
                         _distance(found["words"]["common"], n_words, [USUAL_FIRST / k for k in ranks]).alias("word"),
                         ((n_words < LEAST_WORDS) | (100 * found["words"]["n_repeat_words"] > 50 * n_words)).alias("base_failed"))

    def verdict(d: Column) -> Column:
        near = d["char"] + F.coalesce(d["word"], F.lit(0.0)) <= MOST_DISTANCE + ROOM / F.sqrt(F.greatest(n_words, F.lit(1)))
        return F.struct(n_words.alias("n_words"), found["words"]["word_chars"].alias("word_chars"), found["n_symbols"].alias("n_symbols"),
                        found["n_dup_lines"].alias("n_dup_lines"), found["words"]["n_repeat_words"].alias("n_repeat_words"), d["base_failed"].alias("base_failed"),
                        d["char"].alias("char_distance"), d["word"].alias("word_distance"), (~d["base_failed"] & near).alias("kept"))
    return let(distances, verdict)


ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "char_distance", "word_distance", "kept")


def assess(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the basic counts, `base_failed`, `char_distance`, `word_distance` and `kept` to every document.

    A document stays if it passes the basic rules and is near the usual shares of character classes and of its language's
    common words. Other documents have no say in that. Where the language is NULL or has no word list, `word_distance` is NULL
    and characters alone are compared. A NULL text is empty. Input columns with the names of added ones are replaced.
    """
    # One expression, so that a filter on `kept` that Spark moves to the scan counts each text once.
    judged = let(_counts(F.coalesce(F.col(text_col), F.lit("")), F.col(lang_col)), _judged)
    own = [c for c in docs.columns if c not in ADDED]
    return docs.select(*own, judged.alias("_judged")).select(*own, *[F.col(f"_judged.{c}").alias(c) for c in ADDED])
