"""URL filtering by rules, and by gradient-boosted trees where no rule speaks.

Rules block or allow a host with its subdomains, below a path. The URLs that a rule decides are
also the labelled examples from which the trees learn to judge the others by lexical features:
lengths, depth, digit share, entropy, parameter counts and how often URLs with the same host
suffix, or the same first folder, were blocked.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.tables import sample_per_class, table

BLOCK, ALLOW = "block", "allow"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def host_of(url: Column) -> Column:
    """Text after the first :// up to /, ?, # or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text between the host and the first ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules `host/path` that covers a URL; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, below = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe the characters of a URL."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    chars = F.split(url, "")
    share = F.transform(F.array_distinct(chars), lambda c: (size - F.char_length(F.replace(url, c, F.lit("")))) / size)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {
        "url_length": size.cast("double"), "host_length": F.char_length(host).cast("double"),
        "path_length": F.char_length(path).cast("double"), "depth": count(path, "/[^/]"), "labels": count(host, r"[^.]+"),
        "digit_share": count(url, "[0-9]") / size, "hyphens": count(url, "[-_]"),
        "parameters": count(query, "[^&;]+"), "fragment": F.contains(url, F.lit("#")).cast("double"),
        "entropy": F.aggregate(share, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
    }


@dataclass
class UrlModel:
    trees: GBTClassificationModel | None
    counts: dict[str, DataFrame]    # for suffix and folder: its value, URLs seen and blocked
    prior: float                    # share of labelled URLs that are blocked


def _groups() -> dict[str, Column]:
    """The last two labels of the host, at which sites are registered, and the path's first folder."""
    return {"suffix": F.substring_index("host", ".", -2), "folder": F.regexp_extract("path", "^/([^/]*)/", 1)}


def _features(urls: DataFrame, counts: dict[str, DataFrame], prior: float, own: Column | None = None) -> DataFrame:
    """`urls` with feature columns; own: a row's label, if it must not count in its own shares."""
    rows = urls.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path"))).withColumns(_groups())
    less, by = (F.lit(0), F.lit(0)) if own is None else (F.lit(1), own)
    for name, group in counts.items():
        seen, blocked = F.coalesce("seen", F.lit(0)) - less, F.coalesce("blocked", F.lit(0)) - by
        rows = rows.join(group, name, "left").withColumns({
            f"{name}_share": (F.when(seen >= 0, blocked).otherwise(0) + 5 * prior) / (F.greatest(seen, F.lit(0)) + 5),
            f"{name}_seen": F.log1p(F.greatest(seen, F.lit(0)))}).drop("seen", "blocked")
    return rows


FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digit_share", "hyphens", "parameters",
            "fragment", "entropy", "suffix_share", "suffix_seen", "folder_share", "folder_seen"]


def fit_url_model(labelled: DataFrame, per_class: int = 5000, trees: int = 12, depth: int = 4) -> UrlModel:
    """Learn from the columns url, host, path and label (1: block, 0: allow).

    The shares of blocked URLs cover all labelled ones; the trees see about `per_class` URLs of
    each label, chosen by their hash. With fewer than two labels there are no trees and every URL
    gets the only label's verdict, or `allow` without any.
    """
    keyed = labelled.withColumns(_groups())
    counts = {name: keyed.groupBy(name).agg(F.count("*").alias("seen"), F.sum("label").alias("blocked")) for name in _groups()}
    seen, blocked = labelled.agg(F.count("*"), F.sum("label")).first()
    prior = (blocked or 0) / (seen or 1)
    if not 0 < prior < 1:
        return UrlModel(None, counts, prior)
    sample = sample_per_class(labelled, "label", "url", per_class)
    rows = _features(sample, counts, prior, F.col("label"))
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=3).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("label", "features"))
    return UrlModel(model, counts, prior)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """page_id, host, path, rule, verdict and score of every row of `pages` (page_id, url).

    verdict is the rule's; without a rule it is `block` where the trees' probability, score, is
    over one half. A null url, or one without ://, has an empty host and path and is judged by
    the trees. Repeated rows are judged each.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = _features(rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)), model.counts, model.prior)
    if model.trees is None:
        rows = rows.withColumn("score", F.lit(float(model.prior)))
    else:
        rows = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        rows = rows.withColumn("score", vector_to_array("probability")[1])
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    verdict = F.coalesce(by_rule, F.when(F.col("score") > 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page; the URLs that the rules decide are the labelled examples."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    known = pages.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = rule_for(F.col("host"), F.col("path"), RULES)
    blocked = rule.isin([r for r, verdict in RULES.items() if verdict == BLOCK])
    labelled = known.where(rule.isNotNull()).withColumn("label", blocked.cast("int"))
    return judge_urls(pages, RULES, fit_url_model(labelled))
