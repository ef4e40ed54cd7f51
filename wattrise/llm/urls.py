"""Allow or block pages by their URL alone: hand-written rules, and boosted trees for the rest.

A rule names a host and the start of a path. It holds for the host and all its subdomains,
and the longest rule that fits decides. URLs that a rule decides are the examples from which
gradient-boosted trees learn to judge all others by how they look: length, depth, share of
digits, entropy of the characters, parameters, and how often their host's suffix was blocked.

Everything runs in Spark's own functions and its tree learner. A null URL, or one without
``://``, has an empty host and path, fits no rule, and is judged by the trees like any other.
Where the rules have decided only one way, so does the method; where they have decided
nothing, it allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattrise.llm.common import stage_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: At most so many URLs decided by rules are learned from, chosen by hash.
FIT_ROWS = 20_000
#: A suffix seen this often weighs as much as the share of blocked URLs over all suffixes.
SUFFIX_PRIOR = 10
FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_depth", "digit_share", "hyphens", "entropy", "parameters",
    "suffix_count", "suffix_blocked",
]


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def rule_of(verdict: str, text: str) -> Rule:
    """A rule from its written form, such as ``example.org/es/``."""
    host, slash, path = text.partition("/")
    return Rule(verdict, host, slash + path)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``length, rule, verdict``; null if none does."""
    fits = []
    for rule in rules:
        found = F.struct(
            F.lit(len(rule.host + rule.path)).alias("length"),
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        own = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        fits.append(F.when(own & F.startswith(path, F.lit(rule.path)), found))
    return F.array_max(F.array(*fits)).cast("struct<length:int,rule:string,verdict:string>")


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def with_features(df: DataFrame, url: str) -> DataFrame:
    """Add the lexical features and ``_suffix``; those of the suffix need :func:`suffix_shares`."""
    whole, host, path = F.coalesce(F.col(url), F.lit("")), F.col("host"), F.col("path")
    size = F.length(whole)
    # Entropy from the number of times each distinct character stands in the URL.
    counts = F.transform(F.array_distinct(F.split(whole, "")), lambda c: size - F.length(F.replace(whole, c, F.lit(""))))
    weighted = F.aggregate(counts, F.lit(0.0), lambda s, n: s + F.when(n > 0, n * F.log2(n)).otherwise(0.0))
    features = {
        "url_length": size,
        "host_length": F.length(host),
        "path_length": F.length(path),
        "depth": _count(path, "/"),
        "host_depth": _count(host, "[.]"),
        "digit_share": F.coalesce(F.try_divide(_count(whole, "[0-9]"), size), F.lit(0.0)),
        "hyphens": _count(whole, "-"),
        "entropy": F.when(size > 0, F.log2(size) - weighted / size).otherwise(0.0),
        "parameters": _count(whole, "[?&]"),
    }
    numbers = (column.cast("double").alias(name) for name, column in features.items())
    return df.select("*", *numbers, F.substring_index(host, ".", -1).alias("_suffix"))


def suffix_shares(examples: DataFrame) -> DataFrame:
    """How many examples each host suffix has and the share of them that is blocked."""
    overall = examples.agg(F.avg("label")).first()[0] or 0.0
    counts = examples.groupBy("_suffix").agg(F.count("*").cast("double").alias("suffix_count"), F.sum("label").alias("_blocked"))
    share = (F.col("_blocked") + F.lit(overall * SUFFIX_PRIOR)) / (F.col("suffix_count") + SUFFIX_PRIOR)
    return counts.select("_suffix", "suffix_count", share.alias("suffix_blocked"))


class UrlModel(NamedTuple):
    """Trees and suffix statistics, or the one verdict that all examples had."""

    trees: PipelineModel | None
    suffixes: DataFrame | None
    only: str


def _with_suffixes(df: DataFrame, suffixes: DataFrame) -> DataFrame:
    # No more suffixes than examples, and so few enough to send to every executor.
    joined = df.join(F.broadcast(suffixes), "_suffix", "left")
    return joined.fillna({"suffix_count": 0.0, "suffix_blocked": 0.5})


def fit_urls(judged: DataFrame, rows: int = FIT_ROWS) -> UrlModel:
    """Learn from at most ``rows`` URLs with a verdict, those with the smallest hashes.

    Suffix statistics come from one half of the examples and the trees from the other, so
    that no example's own verdict stands among its features.
    """
    examples = judged.select("*", (F.col("verdict") == "block").cast("double").alias("label"))
    place = F.xxhash64("host", "path")
    examples = stage_table(examples.orderBy(place, "host", "path").limit(rows).withColumn("_half", F.pmod(place, F.lit(2))), "url-examples")
    verdicts = [r.verdict for r in examples.select("verdict").distinct().collect()]  # two at most
    if len(verdicts) < 2:
        return UrlModel(None, None, verdicts[0] if verdicts else "allow")
    suffixes = stage_table(suffix_shares(examples.where("_half = 0")), "url-suffixes")
    rest = examples.where("_half = 1")
    if rest.select("label").distinct().count() < 2:
        rest = examples
    learner = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1)
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]
    return UrlModel(Pipeline(stages=steps).fit(_with_suffixes(rest, suffixes).coalesce(1)), suffixes, "")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict`` and ``blocked``, the trees' probability, for every row.

    ``rule`` is null and the verdict the trees' where no rule fits. Other columns are not read.
    """
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"))
    rows = rows.select("*", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
    rows = rows.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    featured = with_features(rows, "_url")
    model = fit_urls(featured.where("_rule is not null").withColumn("verdict", F.col("_rule.verdict")))
    if model.trees is None:
        guessed, verdict, share = featured, F.lit(model.only), F.lit(float(model.only == "block"))
    else:
        guessed = model.trees.transform(_with_suffixes(featured, model.suffixes))
        verdict = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
        share = vector_to_array(F.col("probability"))[1]
    return guessed.select(
        F.col("_key").alias(key),
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), verdict).alias("verdict"),
        share.alias("blocked"),
    )
