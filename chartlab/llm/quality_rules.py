"""Quality rules as weak supervision: rules vote, and a fitted model weighs their votes.

Each rule looks at simple statistics of a text and votes for good, for bad, or abstains. No
rule is right always, so instead of demanding that all pass, expectation-maximisation
estimates from the votes alone how often each rule votes either way on good and on bad
documents. Bayes' rule then gives every document a probability of being good.

Spark counts how often each combination of votes occurs; there are at most 3**7 = 2187
of them, whatever the number of documents, and the estimation runs over those counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, let, words, written

# What each rule measures, the value up to which it votes good, and from which it votes bad.
# A measure that is NULL makes the rule abstain: a text none of whose lines ends a sentence may be
# in a script without such marks.
RULES = {
    "symbols": (lambda s: s.n_symbols / s.n_words, 0.05, 0.2),
    "plain_words": (lambda s: s.n_bare_words / s.n_words, 0.1, 0.2),
    "word_length": (lambda s: s.word_chars / s.n_words, 7.0, 7.5),
    "line_ends": (lambda s: 1 - F.nullif(s.n_ended_lines, F.lit(0.0)) / s.n_lines, 0.1, 0.25),
    "shouting": (lambda s: s.n_capitals / s.word_chars, 0.2, 0.5),
    "repeated_words": (lambda s: s.n_repeat_words / s.n_words, 0.2, 0.4),
    "repeated_lines": (lambda s: s.n_dup_lines / s.n_lines, 0.2, 0.3),
}
MIN_WORDS = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_bare_words", "n_ended_lines")
_SPACE = r"\x20\x09-\x0D"
BARE_WORD = rf"(?<![^{_SPACE}])[^\p{{L}}{_SPACE}]++(?![^{_SPACE}])"            # no letter in it
ENDED_LINE = r"[.!?…。][\"'”’)\]]*+[\x20\x09\x0B-\x0D]*+(?:\n|\z)"       # ends with a sentence


class _Fields:
    """Attribute access to the fields of a struct column, as doubles for ratios."""

    def __init__(self, struct: Column):
        self._struct = struct

    def __getattr__(self, name: str) -> Column:
        return self._struct[name].cast("double")


def _alike(items: Column, same) -> Column:
    """Elements of a sorted array that are the ``same`` as the one before or after them."""
    return F.filter(items, lambda x, i: F.coalesce(same(x, F.get(items, i + 1)), F.lit(False))
                    | F.coalesce(same(x, F.get(items, i - 1)), F.lit(False)))


def _repeat_words(tokens: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text.

    Windows are compared by hash first, and only those whose hash repeats as text. For that,
    34 bits of the hash are sorted together with the position, which takes up to 30.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(h, 30) + i))
        maybe = let(placed, lambda p: _alike(p, lambda x, y: F.shiftright(x, 30) == F.shiftright(y, 30)))
        texts = F.sort_array(F.transform(F.transform(maybe, lambda x: x.bitwiseAND((1 << 30) - 1).cast("int")), lambda i: F.struct(
            F.concat_ws(" ", F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("w"), i.alias("i"))))
        starts = F.sort_array(F.transform(let(texts, lambda t: _alike(t, lambda x, y: x.w == y.w)), lambda x: x.i))
        return let(starts, lambda s: F.aggregate(F.transform(
            s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda a, x: a + x))

    hashes = F.transform(F.slice(tokens, 3, F.greatest(F.size(tokens) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), w))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(text: Column) -> Column:
    """A struct of the counts in ``STATISTICS``; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit("[^\\x20\\x09-\\x0D]")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).alias("n"), F.char_length(F.concat_ws("", w)).alias("chars"), _repeat_words(w).alias("rep")))
    return let(F.struct(of_lines.alias("lines"), of_words.alias("words")), lambda x: F.struct(*[
        v.cast("bigint").alias(name) for name, v in zip(STATISTICS, (
            x["words"]["n"], x["words"]["chars"], F.regexp_count(text, F.lit("[#*$%&|<>]")),
            x["lines"]["dup"], x["words"]["rep"], x["lines"]["n"],
            F.regexp_count(text, F.lit("\\p{Lu}")), F.regexp_count(text, F.lit(BARE_WORD)),
            F.regexp_count(text, F.lit(ENDED_LINE))))]))


def failed_outright(statistics: Column) -> Column:
    """Too short to judge, or over half of the words lie in repeated three-word windows."""
    return (statistics["n_words"] < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > 50 * statistics["n_words"])


def rule_votes(statistics: Column) -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 to abstain. Texts without words get 0."""
    fields = _Fields(statistics)
    has_words = statistics["n_words"] > 0
    return {name: F.when(has_words, F.when(measure(fields) <= good, 1).when(measure(fields) >= bad, -1)
                         .otherwise(0)).otherwise(0)
            for name, (measure, good, bad) in RULES.items()}


def fit_votes(counts: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over (votes, number of documents).

    Returns the log-odds of a good document before any vote, and for each rule the log-odds
    that its vote 1 or -1 adds. Abstaining adds nothing. Pseudo-counts state what is
    expected of rules that have voted little: a false alarm on one good document in a thousand,
    and an alarm on two bad ones in ten, as a bad document tends to break one rule only.
    """
    n_rules = len(RULES)
    good = [0.1 if -1 in votes else 0.99 for votes, _ in counts]
    prior, weights = 0.0, [{0: 0.0, 1: 0.0, -1: 0.0} for _ in range(n_rules)]
    for _ in range(rounds):
        total = sum(n for _, n in counts)
        share = (9 + sum(g * n for g, (_, n) in zip(good, counts))) / (10 + total)
        prior = math.log(share / (1 - share))
        for r in range(n_rules):
            votes = {(v, y): sum((g if y else 1 - g) * n for g, (p, n) in zip(good, counts) if p[r] == v)
                     for v in (1, -1) for y in (True, False)}
            right = {True: (999 + votes[1, True]) / (1000 + votes[1, True] + votes[-1, True]),
                     False: (2 + votes[-1, False]) / (10 + votes[1, False] + votes[-1, False])}
            weights[r] = {0: 0.0, 1: math.log(right[True] / (1 - right[False])),
                          -1: math.log((1 - right[True]) / right[False])}
        good = [1 / (1 + math.exp(-prior - sum(w[v] for w, v in zip(weights, votes)))) for votes, _ in counts]
    return prior, weights


def vote_model(statistics: DataFrame, column: str = "statistics") -> tuple[float, list[dict[int, float]]]:
    """The model fitted to a table with a statistics column. Documents that fail outright are
    decided without it and would only blur it, so they take no part."""
    votes = [v.cast("int").alias(name) for name, v in rule_votes(F.col(column)).items()]
    rows = statistics.filter(~failed_outright(F.col(column))).select(*votes).groupBy(*RULES).count().collect()
    return fit_votes(sorted((tuple(r)[:-1], r["count"]) for r in rows))


def quality_probability(statistics: Column, model: tuple[float, list[dict[int, float]]]) -> Column:
    """Probability that a document is good, given its rules' votes."""
    prior, weights = model
    odds = F.lit(prior)
    for vote, weight in zip(rule_votes(statistics).values(), weights):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """One row per input row: id, the statistics, base_failed, probability and kept.

    ``kept`` is false where ``base_failed`` is, and else tells whether the probability reaches
    ``threshold``. NULL, empty and blank texts have zero counts and fail; ids are only passed
    on, so NULL and repeated ids are fine.
    """
    measured = written(docs.select(F.col(id_col), text_statistics(F.col(text_col)).alias("statistics")), "statistics")
    statistics = F.col("statistics")
    judged = measured.select(id_col, "statistics.*", failed_outright(statistics).alias("base_failed"),
                             quality_probability(statistics, vote_model(measured)).alias("probability"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))


def keep_good(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged. NULL, empty and short texts go.

    Rows that don't fail outright are written with their statistics, which are thus computed once.
    """
    measured = written(docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
                                   text_statistics(F.col(text_col)).alias("statistics"))
                       .filter(~failed_outright(F.col("statistics"))), "statistics")
    good = quality_probability(F.col("statistics"), vote_model(measured)) >= threshold
    return measured.filter(good).select("row.*")


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judge_quality(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "probability")
