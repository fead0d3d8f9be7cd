"""Main-artist cleaning against hand-traced pairs and a plain-Python statement of the rule."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from chartlab.functions.names import clean_artist, fold_key

PAIRS = [
    (None, None), ("", ""), ("   ", ""), ("Tate McRae", "Tate McRae"), ("BigXthaPlug", "BigXthaPlug"),
    ('Nat "King" Cole', 'Nat "King" Cole'), ("HUNTR/X: EJAE, Audrey Nuna & REI AMI", "HUNTR"),
    ("Saja Boys: A, B", "Saja Boys"), ("Morgan WallenFeaturingTate McRae", "Morgan Wallen"),
    ("Ann feat. Bob", "Ann"), ("Ann With Bob", "Ann"), ("Ann, & Bob", "Ann"), ("Tyler, The Creator", "Tyler"),
    ("AC/DC", "AC"), ("Bill Withers", "Bill"), ("Little Feat", "Little &"), ("With Confidence", "& Confidence"),
    ("DrakeAnd Future", "Drake And Future"), ("Tate McRaeAnd Bob", "Tate McRaeAnd Bob"),
    ("Ann And Bob", "Ann And Bob"), ("Ann x Bob", "Ann x Bob"), ("ANN FEATURING BOB", "ANN FEATURING BOB"),
    (":abc", ""), (" Ann \tLee ", "Ann Lee"), ("Ann: x\nBob", "Ann: x Bob"),
]


SEPARATORS = ("Featuring", "featuring", "Feat.", "feat.", "Feat", "feat", "With", "with", "&", ",", "/")


def _is(char, first, last):
    return first <= char <= last


def python_clean(raw):
    """The cleaning rule as a scanner over characters, as a brute-force check."""
    if raw is None:
        return None
    text = raw.strip()
    for at, char in enumerate(text):
        if char == ":" and "\n" not in text[at:]:
            text = text[:at].strip()
            break
    parted, at = "", 0
    while at < len(text):
        found = next((s for s in SEPARATORS if text.startswith(s, at)), None)
        parted += " & " if found else text[at]
        at += len(found) if found else 1
    spaced, at = "", 0
    while at < len(parted):
        end = at + 2
        while end < len(parted) and _is(parted[end], "a", "z"):
            end += 1
        if end > at + 2 and _is(parted[at], "a", "z") and _is(parted[at + 1], "A", "Z"):
            word = parted[at + 1:end]
            spaced += parted[at] + (" " if word[:3] == "And" else "") + word
            at = end
        else:
            spaced += parted[at]
            at += 1
    name, _, _ = " ".join(spaced.split()).partition(" & ")
    return name.strip()


def _clean_all(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r.a for r in df.select("i", clean_artist(F.col("raw")).alias("a")).orderBy("i").collect()]


def test_hand_traced_pairs(spark):
    assert _clean_all(spark, [p[0] for p in PAIRS]) == [p[1] for p in PAIRS]


def test_python_statement_agrees_on_pairs():
    assert [python_clean(p[0]) for p in PAIRS] == [p[1] for p in PAIRS]


_PIECES = st.sampled_from(["Ann", "bob", "McRae", "And", "Featuring", "feat.", "Feat", "with", "With",
                           "&", ",", "/", ":", " ", "  ", "\t", "\n", "x", "DJ", "é", " ", "\x1c",
                           "Lee", "aB", "cDe", "ENTRY", "Wi", "th"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_PIECES, max_size=9).map("".join), min_size=20, max_size=20))
def test_matches_python_statement(spark, texts):
    assert _clean_all(spark, texts) == [python_clean(t) for t in texts]


def test_fold_key(spark):
    df = spark.createDataFrame([("  Ann  LEE ",), ("ÉMILE\tx",)], "s string")
    assert [r.f for r in df.select(fold_key(F.col("s")).alias("f")).collect()] == ["ann lee", "émile x"]
