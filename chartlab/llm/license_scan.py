"""License scan: phrases, and text blocks that contain most of a known license notice.

The second part is an exact set-similarity join between the blocks of all documents and the
templates. Blocks are the lines and, as notices are often wrapped, runs of words that cross line
breaks, a little longer than the longest template. A block matches when it holds at least
``CONTAINMENT`` of a template's distinct words. Words are ordered by how many blocks of the corpus hold them. A
block that reaches the threshold must then hold one of the template's rarest few words, its
prefix, so only blocks with such a word are candidates (prefix filter), if they are long enough
(length filter) and the template's words from there on can still suffice (positional filter).
Candidates are then compared in full. The filters lose no match.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.decontaminate import plain_words
from chartlab.llm.tables import documents, let, written

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Label and notice, one line per notice.
TEMPLATES = (
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
)
CONTAINMENT = 0.9


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """A struct with n_words, and per label a struct (n, first, last) of the phrase's places.

    Each word gets a space on either side, so places of a phrase never share a character, and
    the words before a place can be counted by their spaces.
    """
    def spaces(text: Column) -> Column:
        return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))

    def places(text: Column, size: Column, phrase: str) -> Column:
        padded = "".join(f" {w} " for w in phrase.split())
        n = F.floor((F.char_length(text) - F.char_length(F.replace(text, F.lit(padded), F.lit("")))) / len(padded))
        first = spaces(F.substring_index(text, padded, 1)) / 2
        last = size - len(phrase.split()) - spaces(F.substring_index(text, padded, -1)) / 2
        return F.when(F.contains(text, F.lit(padded)), F.struct(
            n.cast("bigint").alias("n"), first.cast("bigint").alias("first"), last.cast("bigint").alias("last")))

    def scan(w: Column) -> Column:
        # Only texts that hold a phrase's last word can hold the phrase.
        ends = F.array(*[F.lit(phrase.split()[-1]) for phrase in phrases.values()])
        text = F.when(F.arrays_overlap(ends, w), F.concat(F.lit(" "), F.array_join(w, "  "), F.lit(" "))).otherwise("")
        return let(text, lambda t: F.struct(F.size(w).cast("bigint").alias("n_words"), *[
            places(t, F.size(w), phrase).alias(label) for label, phrase in phrases.items()]))

    return let(words, scan)


def _prefixes(frequency: dict[str, int], templates: list[tuple[str, list[str]]], containment: float) -> list[tuple]:
    """(word, template number, words from there on, needed) for the prefix words of templates."""
    rows = []
    for t, (_, tokens) in enumerate(templates):
        ordered = sorted(tokens, key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(containment * len(ordered) - 1e-9)
        rows += [(w, t, len(ordered) - i, needed) for i, w in enumerate(ordered[:len(ordered) - needed + 1])]
    return rows


def template_matches(docs: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(id, text_hash, label, containment) for every document with a block that holds enough of a
    template, with the largest containment per label. ``docs`` has columns id, text_hash, text."""
    spark = docs.sparkSession
    texts = [plain_words(F.lit(text)) for _, text in templates]
    tokens = spark.range(1).select(F.array(*texts).alias("t")).first()["t"]
    known = [(label, list(dict.fromkeys(words))) for (label, _), words in zip(templates, tokens)]
    longest = max(map(len, tokens))
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, words in known for w in words})])
    shortest = min(math.ceil(containment * len(words) - 1e-9) for _, words in known)

    # A block can't hold more of a template than its document does, so few documents are cut up.
    enough = [F.size(F.array_intersect("held", F.array(*[F.lit(w) for w in words]))) >= math.ceil(containment * len(words) - 1e-9)
              for _, words in known]
    whole = (docs.withColumn("held", F.array_intersect(plain_words(F.col("text")), vocabulary))
             .filter(F.size("held") >= shortest).filter(reduce(or_, enough)).drop("held"))
    # Every run of words as long as the longest template lies within one of the overlapping runs.
    step = max(1, longest // 4)
    runs = let(plain_words(F.col("text")), lambda words: F.transform(
        F.sequence(F.lit(0), F.size(words), F.lit(step)), lambda at: F.slice(words, at + 1, longest + step)))
    lines = F.transform(F.split("text", "\n"), plain_words)
    # A block is represented by the template words it holds; other words can't add to a match.
    held = written(whole.select("id", "text_hash", F.explode(F.concat(lines, runs)).alias("block"))
                   .select("id", "text_hash", F.array_intersect("block", vocabulary).alias("held"))
                   .filter(F.size("held") > 0)
                   .groupBy("id", "text_hash", "held").count(), "blocks")
    # One row per word of the templates.
    counts = held.select(F.explode("held").alias("word"), "count").groupBy("word").agg(F.sum("count").alias("n"))
    prefixes = _prefixes({r["word"]: r["n"] for r in counts.collect()}, known, containment)
    postings = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(t).alias("t"), F.lit(rest).alias("rest"),
                                  F.lit(needed).alias("needed")) for w, t, rest, needed in prefixes])
    postings = spark.range(1).select(F.inline(postings))
    candidates = (held.filter(F.size("held") >= shortest)
                  .select("id", "text_hash", "held", F.explode("held").alias("word"))
                  .join(F.broadcast(postings), "word")
                  .filter((F.size("held") >= F.col("needed")) & (F.col("rest") >= F.col("needed"))))
    sets = F.array(*[F.array(*[F.lit(w) for w in words]) for _, words in known])
    labels = F.array(*[F.lit(label) for label, _ in known])
    share = F.size(F.array_intersect("held", F.get(sets, F.col("t")))) / F.size(F.get(sets, F.col("t")))
    return (candidates.select("id", "text_hash", F.get(labels, F.col("t")).alias("label"), share.alias("share"))
            .filter(F.col("share") >= containment - 1e-9)
            .groupBy("id", "text_hash", "label").agg(F.max("share").alias("containment")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=None,
                  templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per input row: id, n_words, n_base (places of all phrases), first_word and
    last_word (their smallest and largest start, else NULL), base_labels (of phrases), labels
    (of templates too), and score: 1 with a phrase, else the largest containment, else 0.

    A NULL text is empty. Rows with NULL or repeated ids are told apart by their text.
    """
    phrases = phrases or PHRASES
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = (template_matches(slim, templates, containment).groupBy("id", "text_hash")
             .agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
             .select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "found", "best"))
    scanned = slim.select("id", "text_hash", phrase_places(plain_words(F.col("text")), phrases).alias("p"))
    joined = scanned.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    places = [F.col("p")[label] for label in phrases]
    base = F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(label)) for label, p in zip(phrases, places)]))
    nothing = F.lit(None).cast("bigint")
    return joined.select(
        F.col("id").alias(id_col), F.col("p.n_words").alias("n_words"),
        sum((F.coalesce(p["n"], F.lit(0)) for p in places), F.lit(0)).cast("bigint").alias("n_base"),
        F.least(*[p["first"] for p in places], nothing).alias("first_word"),
        F.greatest(*[p["last"] for p in places], nothing).alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(documents(spark, data_dir))
