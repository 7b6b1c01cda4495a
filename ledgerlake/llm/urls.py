"""URL filters: written rules first, then templates of paths learned for each host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import extract
from ledgerlake.llm.quality import renamed

#: Path segments below this depth are one wildcard.
DEPTH = 4
#: A position with more distinct segments than this, below the same host and parents, holds values and not names.
VARIETY = 50


def with_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add `host` (lower-case, up to `/`, `?` or `#`) and `path` (up to `?` or `#`); both are empty without `://`."""
    def ascii_lower(c: Column) -> Column:
        return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    # (?s): a line feed inside a URL is part of it.
    url = F.coalesce(F.col(url_col), F.lit(""))
    return urls.withColumns({"host": ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)),
                             "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)})


def with_rule(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add `rule` (domain and path prefix) and `rule_verdict` of the longest rule that fits, else NULL.

    A rule is (verdict, domain, path prefix). It fits its domain and all subdomains.
    """
    fits = [F.when(((F.col("host") == domain) | F.col("host").endswith("." + domain)) & F.col("path").startswith(prefix),
                   F.struct(F.lit(len(domain + prefix)).alias("length"), F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, domain, prefix in rules]
    best = F.array_max(F.array_compact(F.array(*fits)))
    return urls.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "rule_verdict": F.col("_best.verdict")}).drop("_best")


#: Numbers, hexadecimal ids, names with a long number and slugs, before a file ending or the end.
VALUE = r"^(?:[0-9][0-9._-]*|[0-9a-fA-F-]{16,}|[^.]*[0-9]{4,}[^.]*|[^.]{40,})(?=\.[A-Za-z]+$|$)"


def _leaf() -> Column:
    """The first DEPTH path segments, with values as wildcards; a file ending stays."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    parts = F.when(F.size(parts) > DEPTH, F.concat(F.slice(parts, 1, DEPTH - 1), F.array(F.lit("**")))).otherwise(parts)
    return F.transform(parts, lambda s: F.regexp_replace(s, VALUE, "*"))


def path_templates(urls: DataFrame, bad: Column, prior: float = 0.5, weight: float = 4.0) -> tuple[DataFrame, Column]:
    """Learn the path templates of each host; `bad` is true or false for labelled URLs and NULL for others.

    Returns the templates (host, leaf, template, n, labelled, bad, purity) and the column that gives a URL's leaf.
    Segments are generalised where they are values by form or by variety. From the deepest position up, sibling
    branches merge into a wildcard when their labels agree: a chi-square sum over the labelled siblings that stays
    within its expected range. `purity` is the share of bad labels under a template, smoothed by `weight` labels
    of `prior`; a template without labels has just the prior.
    """
    leaf = _leaf()
    tree = (urls.where("host <> ''").groupBy("host", leaf.alias("leaf"))
            .agg(F.count("*").alias("n"), F.count(bad).alias("labelled"), F.count_if(bad).alias("bad"))
            .withColumn("template", F.col("leaf")))
    for at in reversed(range(DEPTH)):
        above, below = F.slice("template", 1, at), F.slice("template", at + 2, DEPTH)
        here = F.get("template", F.lit(at))
        tree = tree.withColumn("siblings", F.when(here.isNotNull(), F.struct(above.alias("above"), below.alias("below")))).withColumn("here", here)
        branches = tree.where("siblings is not null").groupBy("host", "siblings", "here").agg(F.sum("labelled").alias("l"), F.sum("bad").alias("b"))
        # Sum of (b - l p)^2 / (l p (1 - p)) over branches, with p the share over all of them.
        sums = branches.groupBy("host", "siblings").agg(
            F.count("*").alias("width"), F.count_if(F.col("l") > 0).alias("k"), F.sum("l").alias("l"), F.sum("b").alias("b"),
            F.sum(F.expr("if(l > 0, b * b / l, 0)")).alias("squares"))
        p = F.expr("b / l")
        spread = F.when((F.col("b") > 0) & (F.col("b") < F.col("l")), (F.col("squares") - F.col("l") * p * p) / (p * (1 - p))).otherwise(0.0)
        alike = (F.col("k") >= 2) & (spread <= F.col("k") - 1 + 2 * F.sqrt(2.0 * (F.col("k") - 1)))
        merged = sums.where((F.col("width") > VARIETY) | alike).select("host", "siblings", F.lit(True).alias("merge"))
        tree = (tree.join(merged, ["host", "siblings"], "left")
                .withColumn("template", F.when(F.col("merge"), F.concat(above, F.array(F.lit("*")), below)).otherwise(F.col("template")))
                .drop("siblings", "here", "merge"))
    total = tree.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    judged = total.withColumn("purity", (F.col("bad") + prior * weight) / (F.col("labelled") + weight))
    return tree.select("host", "leaf", "template").join(judged, ["host", "template"]), leaf


def with_labels(pages: DataFrame, documents: DataFrame, labels: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the HTML of pages by `bad`, from the labels of documents that have the text of the page's article.

    A document is bad if it is toxic or of low quality; of several with the same text, one such is enough. The
    article's heading need not be part of the document. Pages without a labelled document get NULL.
    """
    def key(text: Column) -> Column:
        plain = F.trim(F.regexp_replace(text, r"[\s\x1C-\x1F\x85\p{Z}]+", " "))
        return F.when(plain != "", F.sha2(plain, 256))

    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    known = documents.select("doc_id", key(F.col("text")).alias("key")).join(judged, "doc_id").where("key is not null").groupBy("key").agg(F.max("bad").alias("bad"))
    found = extract.extract_text(pages.drop("bad"), html_col, "_text")
    found = found.withColumns({"_whole": key(F.col("_text")), "_body": key(F.get(F.split("_text", "\n\n", 2), F.lit(1)))}).drop("_text")
    for name in ("_whole", "_body"):
        found = found.join(known.select(F.col("key").alias(name), F.col("bad").alias(f"{name}_bad")), name, "left")
    return found.withColumn("bad", F.coalesce("_whole_bad", "_body_bad")).drop("_whole", "_body", "_whole_bad", "_body_bad")


def judge(urls: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url", limit: float = 0.9, bad_col: str | None = None) -> DataFrame:
    """Add host, path, rule and `verdict`, `allow` or `block`, to every URL.

    The longest fitting rule decides. A URL without a rule is blocked if the smoothed share of bad URLs under its path
    template is over `limit`. Which URLs are bad is told by `bad_col`, which is dropped, and where that is NULL or not
    given, by the rules. A URL without a host is allowed. Repeated rows are judged alike.
    """
    own = renamed(urls, "rule_verdict", "leaf", "learned", "_bad", "_best")
    urls, url_col, bad_col = urls.withColumnsRenamed(own), own.get(url_col, url_col), own.get(bad_col, bad_col)
    kept = [c for c in urls.columns if c not in (bad_col, "host", "path", "rule", "verdict")]
    given = F.col(bad_col) if bad_col else F.lit(None).cast("boolean")
    ruled = with_rule(with_parts(urls.select(*kept, given.alias("_bad")), url_col), rules)
    templates, leaf = path_templates(ruled, F.coalesce("_bad", F.col("rule_verdict") == "block"))
    rejected = templates.where(F.col("purity") > limit).select("host", "leaf", F.lit("block").alias("learned"))
    return (ruled.withColumn("leaf", leaf).join(rejected, ["host", "leaf"], "left")
            .withColumn("verdict", F.coalesce("rule_verdict", "learned", F.lit("allow")))
            .select(*kept, "host", "path", "rule", "verdict").withColumnsRenamed({new: old for old, new in own.items()}))
