"""License scans: whole texts are brought to a canonical form and looked up by digest."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that stand for the same word or mark in license texts.
SAME = {r"licence": "license", r"sub-license": "sublicense", r"non-commercial": "noncommercial", r"organisation": "organization",
        r"merchantibility": "merchantability", r"fulfilment": "fulfillment", r"whilst": "while", r"acknowledgement": "acknowledgment",
        r"judgement": "judgment", r"per cent": "percent", r"favour": "favor", r"centre": "center", r"http://": "https://", r"&": " and "}
#: Lines that name a holder or a year, or reserve rights, differ from copy to copy.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{4}|\(c\)|©|<|\[)[^\n]*|all rights reserved\.?[^\p{L}\p{N}\n]*)$"

#: The end of the terms in licenses that add how to apply them; copies often stop here.
END = "END OF TERMS AND CONDITIONS"
#: A notice in canonical form: what is granted, the name of the license, and where to read on.
NOTICE = (r"^(?:.{0,60}\b)?(?:(?:licensed|released|distributed|available|published|provided) under(?: the)?(?: terms(?: and conditions)? of)?|"
          r"spdx license identifier|^license) (.{2,120}?)(?: (?:see|you may|as published by|a copy) .*)?$")
#: Lines that may hold a notice.
HINT = r"(?i)licen[sc]e|(?:released|distributed|available|published|provided) under"


def _names() -> dict[str, str]:
    """Names in notices, without the words that _plain_name drops, and the licenses they stand for."""
    names = {"mit": "MIT", "expat": "MIT", "mit expat": "MIT", "isc": "ISC", "unlicense": "Unlicense", "apache 2": "Apache-2.0", "apache software 2": "Apache-2.0",
             "bsl 1": "BSL-1.0", "boost software 1": "BSL-1.0", "zlib": "Zlib", "cc0": "CC0-1.0", "cc0 1": "CC0-1.0", "creative commons zero 1": "CC0-1.0",
             "artistic 2": "Artistic-2.0"}
    for clauses, words in (("2", ("simplified", "freebsd")), ("3", ("new", "modified", "revised"))):
        names |= dict.fromkeys([f"bsd {clauses} clause", f"{clauses} clause bsd", *(f"{w} bsd" for w in words)], f"BSD-{clauses}-Clause")
    for short, long, versions in (("MPL", "mozilla public", ("1.1", "2.0")), ("EPL", "eclipse public", ("1.0", "2.0"))):
        names |= {f"{n} {v.removesuffix('.0').replace('.', ' ')}": f"{short}-{v}" for v in versions for n in (short.lower(), long)}
    for short, long, versions in (("GPL", ["general public"], ("1.0", "2.0", "3.0")), ("LGPL", ["lesser general public", "library general public"], ("2.0", "2.1", "3.0")),
                                  ("AGPL", ["affero general public"], ("3.0",)), ("GFDL", ["free documentation", "fdl"], ("1.1", "1.2", "1.3"))):
        for v in versions:
            for n in (short.lower(), *long):
                name = f"{n} {v.removesuffix('.0').replace('.', ' ')}"
                names |= {name: f"{short}-{v}-only", f"{name} or later": f"{short}-{v}-or-later"}
    for short, long in (("BY", "attribution"), ("BY-SA", "attribution sharealike"), ("BY-NC", "attribution noncommercial"), ("BY-ND", "attribution noderivatives"),
                        ("BY-NC-SA", "attribution noncommercial sharealike"), ("BY-NC-ND", "attribution noncommercial noderivatives")):
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            end = v.removesuffix(".0").replace(".", " ")
            names |= dict.fromkeys([f"cc {short.lower().replace('-', ' ')} {end}", f"creative commons {long} {end}"], f"CC-{short}-{v}")
    return names


def _plain_name(name: Column) -> Column:
    """A license name without words that make no difference; `or later` stands for all wordings of it."""
    name = F.regexp_replace(name, r"(?<=[a-z])v(?=[0-9])|\bv ?(?=[0-9])", " ")
    name = F.regexp_replace(name, r" (?:or|and) (?:at your option )?(?:any )?(?:later|newer|higher)\b.*$", " or later")
    name = F.regexp_replace(name, r"\b(?:the|an?|gnu|licenses?|version|only|international|universal|unported|generic)\b", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(name, r"\b([0-9]) 0\b", "$1"), r" +", " "))


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, one spelling, and one space for everything that isn't a letter or a number."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    for spelling, usual in SAME.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def known_licenses(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """License texts (license_id, text) from a folder of `<id>.txt` and `<id>--<variant>.txt`; by default those of this package."""
    files = sorted(Path(folder or Path(__file__).parent / "license_texts").glob("*.txt"))
    texts = [(f.stem.split("--")[0], f.read_text()) for f in files]
    texts += [(name, text[:text.index(END) + len(END)]) for name, text in texts if END in text]
    return spark.createDataFrame(texts, "license_id string, text string")


def scan(docs: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `canonical_sha256`, `license_id` and `notices` to every document.

    `license_id` is the known license whose text the whole document is, else NULL. `notices` are the licenses
    whose text is a line of the document or which a line grants by name and version, sorted. A line that grants a
    choice of licenses, or one without its version, names none. NULL and empty texts, and
    texts of copyright lines alone, match nothing. Where two licenses have the same canonical text, the first id counts.
    """
    digests = (known.select("license_id", canonical(F.col("text")).alias("form")).where("form <> ''")
               .groupBy(F.sha2("form", 256).alias("canonical_sha256")).agg(F.min("license_id").alias("license_id"))).checkpoint()
    # A license registry has some hundred entries, so its lines can be looked up in a literal map.
    by_digest = F.create_map(*[F.lit(v) for row in digests.collect() for v in row])
    docs = docs.drop("canonical_sha256", "license_id", "notices")
    by_name = F.create_map(*[F.lit(v) for name in _names().items() for v in name])
    # A plus sign after a version means that later ones are granted too.
    lines = F.transform(F.filter(F.split(text_col, "\n"), lambda s: s.rlike(HINT)), lambda s: canonical(F.regexp_replace(s, r"(?<=[0-9])\+", " or later")))
    found = F.concat(F.transform(lines, lambda s: F.element_at(by_digest, F.sha2(s, 256))),
                     F.transform(lines, lambda s: F.element_at(by_name, _plain_name(F.regexp_extract(s, NOTICE, 1)))))
    return (docs.withColumn("canonical_sha256", F.sha2(canonical(F.col(text_col)), 256))
            .withColumn("notices", F.coalesce(F.array_sort(F.array_distinct(F.array_compact(found))), F.array().cast("array<string>")))
            .join(digests, "canonical_sha256", "left")
            .select(*docs.columns, "canonical_sha256", "license_id", "notices"))
