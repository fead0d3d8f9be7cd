"""Stored names that may be misspellings of each other: all pairs within a few edits.

Two names within k edits become equal when at most k characters are deleted from each. So every
name is filed under all texts that deleting up to k characters gives, and only names that meet under
such a text are compared. A name of n characters has about n**k / k! of them. Longer names are
filed by their two ends instead: of k edits, one end has half at most, so deleting up to k / 2
characters within a fixed piece of that end does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of more characters than this are filed by their ends.
WHOLE_LENGTH = 40
_END_LENGTH = 16


def _deletions(text: Column, edits: int) -> Column:
    """All texts that deleting up to ``edits`` characters gives, the text itself included."""
    def each_shorter(t: Column) -> Column:
        places = F.when(F.char_length(t) > 0, F.sequence(F.lit(1), F.char_length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))

    found = last = F.array(text)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, each_shorter)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def _end_keys(text: Column, side: str, edits: int) -> Column:
    """What an end piece gives when ``edits`` characters or fewer are deleted, cut to one length: an
    insertion in one name pushes a character out of the piece, which the cut allows for."""
    keep = _END_LENGTH - edits
    cut = (lambda t: F.substring(t, 1, keep)) if side == "start" else (lambda t: F.right(t, F.lit(keep)))
    return F.array_distinct(F.transform(_deletions(text, edits), lambda t: F.struct(F.lit(side).alias("kind"), cut(t).alias("text"))))


def near_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs (name_a, name_b, edits) of different names that 1 to ``max_edits`` edits turn into each
    other; an edit inserts, deletes or replaces one character. ``names`` has a column ``name``;
    repeated names count once and NULLs not at all. name_a is the smaller in binary order."""
    name, length = F.col("name"), F.char_length("name")
    whole = F.transform(_deletions(name, max_edits), lambda t: F.struct(F.lit("whole").alias("kind"), t.alias("text")))
    half = max_edits // 2
    ends = F.concat(_end_keys(F.substring(name, 1, _END_LENGTH), "start", half),
                    _end_keys(F.right(name, F.lit(_END_LENGTH)), "end", half))
    # Lengths near the limit are filed both ways, since a pair's lengths differ by max_edits at most.
    distinct = names.filter(name.isNotNull()).select("name").distinct()
    keys = distinct.filter(length <= WHOLE_LENGTH + max_edits).select("name", F.explode(whole).alias("key")).unionByName(
        distinct.filter(length > WHOLE_LENGTH).select("name", F.explode(ends).alias("key")))
    hashed = keys.select("name", F.xxhash64("key.kind", "key.text").alias("key"))
    # Spark expects the keys to be as small as the names, and would broadcast them. Both sides are
    # shuffled instead.
    pairs = hashed.withColumnRenamed("name", "name_a").hint("merge").join(hashed.withColumnRenamed("name", "name_b"), "key").filter(
        F.col("name_a") < F.col("name_b")).withColumn("edits", F.levenshtein("name_a", "name_b", max_edits))
    return pairs.filter(F.col("edits") >= 1).select("name_a", "name_b", "edits").distinct()
