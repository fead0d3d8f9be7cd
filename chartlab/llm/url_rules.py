"""Url filtering: a list of rules for hosts and paths, extended by rules mined from its own verdicts.

The list decides the urls it names. Their verdicts are the labels from which FP-growth learns
which combinations of url words go with being blocked or allowed; combinations with enough
support and confidence become rules for the urls that the list leaves open. Confidence counts all
urls with those words, open ones included. So a list that names just one section of a site says
little about the rest of it, while a site that is mostly blocked is blocked as a whole.

Mined rules are filed under one of their words each. A url looks up its own words only and then
checks that the rest of each rule found is there too. The best rule decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.tables import ASCII_LOWER, ASCII_UPPER, ship

BLOCK, ALLOW = "block", "allow"
# Host, start of the path, and verdict. A rule holds for the host and all its subdomains.
HOST_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Urls with more words are mined in pieces of this many, which bounds how many combinations a url
# has. So at most 2**PIECE_WORDS / min_support rules exist, however many urls there are.
PIECE_WORDS = 10


class MinedRule(NamedTuple):
    words: frozenset[str]
    verdict: str
    confidence: float
    support: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)://(.*)", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ASCII_UPPER, ASCII_LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule of the list that fits, as host and path joined, and its verdict; else NULL."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, start, says in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(start))
        rule, verdict = F.when(fits, rule_host + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def url_words(url: Column) -> Column:
    """The distinct words of a url: runs of letters and digits in lower case, marked as part of the
    host or of what follows it. Plain numbers tell urls apart, not kinds of url, and are left out."""
    host, _ = url_parts(url)
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)://[^/?#]*(.*)", 1)

    def marked(text: Column, mark: str) -> Column:
        return F.transform(F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: F.rlike(w, F.lit("\\p{L}"))),
                           lambda w: F.concat(F.lit(mark), w))

    return F.array_distinct(F.concat(marked(host, "host:"), marked(rest, "path:")))


def mine_rules(urls: DataFrame, min_support: float, min_confidence: float) -> list[MinedRule]:
    """Rules from word combinations to verdicts, best first. ``urls`` has an array ``words`` and a
    ``verdict``, which is NULL where unknown.

    A rule is dropped if part of its words gives the same verdict with no less confidence.
    """
    pieces = urls.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE_WORDS)),
        lambda start: F.concat(F.slice("words", start + 1, PIECE_WORDS),
                               F.array_compact(F.array(F.concat(F.lit("verdict:"), "verdict")))))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(pieces)
    found = model.associationRules.filter(F.startswith(F.col("consequent")[0], F.lit("verdict:"))).collect()
    rules = [MinedRule(frozenset(r.antecedent), r.consequent[0].removeprefix("verdict:"), r.confidence, r.support)
             for r in found]
    kept: list[MinedRule] = []
    shorter: dict[str, list[tuple[int, frozenset[str]]]] = {}
    for rule in sorted(rules, key=lambda r: (len(r.words), sorted(r.words))):
        if not any(kept[i].verdict == rule.verdict and kept[i].confidence >= rule.confidence
                   for i in matching(shorter, rule.words)):
            shorter.setdefault(min(rule.words), []).append((len(kept), rule.words))
            kept.append(rule)
    return sorted(kept, key=lambda r: (-r.confidence, -r.support, r.verdict != BLOCK, sorted(r.words)))


def index_rules(rules: Sequence[MinedRule]) -> dict[str, list[tuple[int, frozenset[str]]]]:
    """Rule numbers and words, each filed under the word that the fewest rules hold."""
    common = Counter(word for rule in rules for word in rule.words)
    index: dict[str, list[tuple[int, frozenset[str]]]] = {}
    for number, rule in enumerate(rules):
        index.setdefault(min(rule.words, key=lambda w: (common[w], w)), []).append((number, rule.words))
    return index


def matching(index: dict[str, list[tuple[int, frozenset[str]]]], words: frozenset[str]) -> list[int]:
    """Numbers of the indexed rules whose words are all among ``words``."""
    return [number for word in words for number, needed in index.get(word, ()) if needed <= words]


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES, id_col: str = "page_id",
               url_col: str = "url", min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """One row per input row: id, host, path, rule, verdict and because.

    ``rule`` is the longest rule of the list that fits and gives the verdict. Where none fits, the
    best mined rule gives it and ``because`` holds its words; urls without any are allowed, as are
    NULL urls and those without ``://``. Repeated urls count each time. Ids are only passed on.
    """
    host, path = url_parts(F.col(url_col))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    parsed = urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"),
                         url_words(F.col(url_col)).alias("words")).withColumns({"rule": rule, "verdict": verdict})
    mined = mine_rules(parsed.select("words", "verdict"), min_support, min_confidence)
    index = index_rules(mined)
    answers = [(r.verdict, " ".join(sorted(r.words))) for r in mined] + [(ALLOW, None)]
    ship(__name__)

    @F.pandas_udf("verdict string, because string")
    def best_rule(words: pd.Series) -> pd.DataFrame:
        found = [min(matching(index, frozenset(w)), default=-1) for w in words]
        return pd.DataFrame([answers[i] for i in found], columns=["verdict", "because"])

    opened = F.when(F.col("verdict").isNull(), F.col("words")).otherwise(F.array().cast("array<string>"))
    return parsed.withColumn("best", best_rule(opened)).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", "best.verdict").alias("verdict"),
        "best.because")


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page by its url."""
    return judge_urls(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
