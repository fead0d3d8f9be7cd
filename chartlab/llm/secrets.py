"""Secret scan with a trigram index.

Every rule is a regular expression. From its pattern follows a condition on trigrams that any
matching text must meet: each fixed part of the pattern needs all trigrams of one of its
spellings. An index from those trigrams to the documents that hold them gives, per rule, the
documents worth a look, and only there the expression runs. A rule whose pattern has no
mandatory trigram, such as a run of hexadecimal digits, is run on every document.

Text is compared in lower case for the index, so one condition serves all spellings by case.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, let, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` count when group ``group`` (0 for all of the
    match) has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
)
_MARK, _OTHER = "\x01", "\x02"   # no rule matches either


def _spellings(parsed, limit: int = 64) -> list[set[str]]:
    """The fixed parts of a parsed pattern, in order, each as the set of its spellings in
    lower case. What varies without bound separates parts."""
    parts, now = [], {""}

    def end_part():
        nonlocal now
        parts.append(now)
        now = {""}

    for op, value in parsed:
        name = str(op)
        inner: set[str] | None = None
        if name == "LITERAL":
            inner = {chr(value).lower()}
        elif name == "BRANCH":
            options = [_spellings(option) for option in value[1]]
            if all(len(o) == 1 for o in options):
                inner = set().union(*(o[0] for o in options))
        elif name == "SUBPATTERN":
            within = _spellings(value[3])
            if len(within) == 1:
                inner = within[0]
            else:
                end_part()
                parts.extend(within)
                continue
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            within = _spellings(value[2])
            if len(within) == 1 and within[0] != {""}:
                inner = within[0] | {""}
        if inner is None or len(now) * len(inner) > limit:
            end_part()
        if inner is not None:
            now = {a + b for a in now for b in inner}
    return parts + [now]


def trigram_condition(pattern: str) -> list[list[list[str]]]:
    """What the trigrams of a matching text must meet: for every part, all trigrams of at least
    one spelling. Empty when the pattern has no mandatory trigram."""
    condition = []
    for part in _spellings(patterns.parse(pattern)):
        needed = sorted({tuple(sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in part})
        if all(needed):
            condition.append([list(n) for n in needed])
    return condition


def trigram_postings(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(trigram, id, text_hash) for the trigrams that the rules ask for."""
    wanted = sorted({t for r in rules for part in trigram_condition(r.pattern) for n in part for t in n})
    present = let(F.lower("text"), lambda text: F.filter(
        F.array(*[F.lit(t) for t in wanted]), lambda t: F.contains(text, t)))
    return docs.select(F.explode(present).alias("trigram"), "id", "text_hash")


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, text_hash, kinds) for documents in the intersection of some rule's postings."""
    def holds(part: list[list[str]]) -> Column:
        options = [F.size(F.array_except(F.array(*[F.lit(t) for t in needed]), "have")) == 0 for needed in part]
        return F.array_contains(F.array(*options), True)

    conditions = {r.kind: trigram_condition(r.pattern) for r in rules}
    kinds = F.array_compact(F.array(*[
        F.when(~F.array_contains(F.array(*[holds(part) for part in condition]), False), F.lit(kind))
        for kind, condition in conditions.items() if condition]))
    return (postings.groupBy("id", "text_hash").agg(F.collect_set("trigram").alias("have"))
            .select("id", "text_hash", kinds.alias("kinds")).filter(F.size("kinds") > 0))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of one rule as structs (start, kind number, end), in code points, end exclusive.

    Every match is put between marks, followed by the part whose length counts, so splitting at
    the marks gives gap, match, part, gap and so on, and their lengths add up to positions.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), F.lit(rule.pattern),
                              F.lit(f"{_MARK}$0{_MARK}${rule.group}{_MARK}"))

    def found(pieces: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.char_length(F.get(pieces, 3 * i))
            end = start + F.char_length(F.get(pieces, 3 * i + 1))
            span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"))
            long_enough = F.char_length(F.get(pieces, 3 * i + 2)) >= rule.min_length
            return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(span)))
                            .otherwise(state["spans"]).alias("spans"))

        none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
        matches = F.floor(F.size(pieces) / 3).cast("int")
        return F.when(matches == 0, none).otherwise(F.aggregate(
            F.sequence(F.lit(0), matches - 1), F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"])

    return let(F.split(marked, _MARK), found)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(row, text, spans) per input row. ``row`` is a struct of the ``carry`` columns (default:
    the id) and spans an array of (start, kind, end) sorted by start and then rule number.

    Per rule, matches are leftmost and do not overlap; spans of different rules may. A NULL
    text is empty. Rows with NULL or repeated ids are told apart by their text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.struct(*[F.col(c) for c in carry or [id_col]]).alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text).alias("text_hash"), text.alias("text"))
    postings = written(trigram_postings(slim, rules), "postings")
    # An index only tells where to look, so the kinds of a document come back to its row.
    found = candidates(postings, rules).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "kinds")
    joined = slim.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = []
    for order, rule in enumerate(rules):
        worth = (F.array_contains("kinds", rule.kind) if trigram_condition(rule.pattern)
                 else F.rlike("text", F.lit(rule.pattern)))
        spans.append(F.when(worth, _spans(F.col("text"), rule, order)).otherwise(none))
    return joined.select("row", "text", F.sort_array(F.concat(*spans)).alias("spans"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: tuple[Rule, ...] = RULES, replacement: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span replaced; overlapping spans become one. Other texts, NULL ones
    included, stay as they are."""
    found = secret_spans(docs, id_col, text_col, docs.columns, rules)

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        fresh = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit(replacement))).otherwise(state["out"]).alias("out"))

    clean = let(F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut),
                lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text"))))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("row")[text_col])
    return found.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def _listing(spans: Column, rules: tuple[Rule, ...]) -> Column:
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind, with a digest of the base kinds' spans."""
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] != k), True)).cast("bigint")
              .alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)]
    return secret_spans(documents(spark, data_dir)).select(
        F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(_listing(base, RULES).cast("binary"), 256).alias("base_sha256"),
        _listing(F.col("spans"), RULES).alias("spans"))
