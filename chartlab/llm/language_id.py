"""Language identification by cross-parsing.

Each language is represented by a suffix automaton of sample text, which recognises every
substring of it. A text is parsed against it into phrases, each the longest match from where
the last one ended. Text of the same language needs few phrases, as its letter sequences occur
in the sample; the language that needs the fewest, normalised by sample size, wins.

Automata are held as tables, so numpy advances many pieces of text by one character at once. Only
the states that can go on by several characters have a table row, over the characters of their own
language, so languages with thousands of characters fit beside many others.
Texts are cut into pieces of a fixed length for that; a cut adds at most one phrase, and the
same ones for every language.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, ship

SAMPLE_CHARS = 30_000    # sample text per language, at most
SAMPLE_DOCS = 60         # distinct texts per language that the sample is taken from
PIECE = 256
UNKNOWN = "und"


def normalise(text: str) -> str:
    """Lower case, with every run of non-letters as one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``, from
    state 0."""
    moves, link, length, last = [{}], [-1], [0], 0
    for char in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and char not in moves[at]:
            moves[at][char] = new
            at = link[at]
        if at != -1:
            target = moves[at][char]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at != -1 and moves[at].get(char) == target:
                    moves[at][char] = copy
                    at = link[at]
        last = new
    return moves


class Automaton:
    """The suffix automaton of one language's sample, as arrays.

    An entry is twice the next state, plus 1 if a phrase ended. ``only`` has the one symbol by which
    a state goes on and ``after`` the entry it leads to. ``rows`` tells where the entries of all
    symbols begin in ``table``; for states with at most one way on, that is the first row, by which a
    phrase ends and the next one starts.
    """

    def __init__(self, sample: str, index: dict[str, int], symbols: int):
        alphabet = sorted(set(sample))
        self.local = np.ones(symbols, np.uint16)    # 0 pads pieces, 1 is any character not in the sample
        self.local[0] = 0
        self.local[[index[char] for char in alphabet]] = np.arange(len(alphabet)) + 2
        own, size = {char: i + 2 for i, char in enumerate(alphabet)}, len(alphabet) + 2
        moves = suffix_automaton(sample)
        start = np.ones(size, np.int32)
        start[0] = 0
        for char, target in moves[0].items():
            start[own[char]] = 2 * target + 1
        branching = [step for step in moves if len(step) > 1]
        self.table = np.tile(start, (1 + len(branching), 1))
        for row, step in zip(self.table[1:], branching):
            for char, target in step.items():
                row[own[char]] = 2 * target
        self.table = self.table.ravel()
        self.only = np.full(len(moves), size, np.uint16)
        self.after, self.rows = np.zeros(len(moves), np.int32), np.zeros(len(moves), np.int32)
        row = 0
        for state, step in enumerate(moves):
            if len(step) > 1:
                row += size
                self.rows[state] = row
            for char, target in step.items() if len(step) == 1 else ():
                self.only[state], self.after[state] = own[char], 2 * target

    def phrases(self, steps: np.ndarray) -> np.ndarray:
        """Number of phrases that ended in each piece; ``steps`` has a row of symbols per position."""
        state, ended = np.zeros(steps.shape[1], np.int32), np.zeros(steps.shape[1], np.int32)
        for step in steps:
            symbol = self.local.take(step)
            entry = np.where(self.only.take(state) == symbol, self.after.take(state),
                             self.table.take(self.rows.take(state) + symbol))
            ended += entry & 1
            state = entry >> 1
        return ended


class Parser:
    """Counts the phrases of texts against the samples of several languages."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        index = {char: i + 2 for i, char in enumerate(sorted(set("".join(samples.values())) | {" "}))}
        self.symbol = np.ones(0x110000, np.uint16)
        for char, i in index.items():
            for variant in {char, char.upper()}:
                if len(variant) == 1:
                    self.symbol[ord(variant)] = i
        self.symbol[:128][[not chr(c).isalpha() for c in range(128)]] = index[" "]
        self.automata = [Automaton(samples[language], index, len(index) + 2) for language in self.languages]
        self.scale = [math.log(len(samples[language]) + 2) for language in self.languages]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrase counts, one row per text and one column per language."""
        pieces = [max(1, -(-len(t) // PIECE)) for t in texts]
        padded = np.zeros((sum(pieces), PIECE), np.uint16)
        flat, at = padded.ravel(), 0
        for text, n in zip(texts, pieces):
            codes = self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
            flat[at:at + len(codes)] = codes
            at += n * PIECE
        steps, first = np.ascontiguousarray(padded.T), np.cumsum(pieces) - pieces
        result = np.empty((len(texts), len(self.automata)))
        for i, (automaton, scale) in enumerate(zip(self.automata, self.scale)):
            result[:, i] = (np.add.reduceat(automaton.phrases(steps), first) + 1) * scale
        return result


def sample_text(texts: list[str], room: int = SAMPLE_CHARS) -> str:
    """At most ``room`` characters of normalised texts. Each may give an equal part, and
    what short ones leave is shared among the longer ones."""
    texts, parts = [normalise(t) for t in texts], {}
    for left, i in zip(range(len(texts), 0, -1), sorted(range(len(texts)), key=lambda i: len(texts[i]))):
        parts[i] = texts[i][:max(room // left - 1, 0)]
        room -= len(parts[i]) + 1
    return " ".join(parts[i] for i in range(len(texts)) if parts[i])


def detect_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``, learned from the text and language of
    ``labelled``.

    Score is by how much fewer phrases the winner needs than the next, as a share, and 1 if
    only one language is known. Ties go to the first name. ``und`` with score 0 is returned
    for texts that are NULL or hold no letter, and for all texts when no language is known.
    The sample of a language is taken from the ``sample_docs`` distinct texts with the lowest hashes,
    of those that hold a letter, and has at most ``sample_chars`` characters.
    """
    ship(__name__)
    usable = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(
        "lang is not null and text is not null")
    hashed = usable.filter(F.col("text").rlike("\\p{L}")).withColumn("hash", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = hashed.select("lang", "hash").distinct().withColumn("rank", rank).filter(F.col("rank") <= sample_docs)
    letters = F.substring(F.regexp_replace("text", "\\P{L}+", " "), 1, sample_chars)
    rows = (hashed.join(F.broadcast(chosen.drop("rank")), ["lang", "hash"])
            .groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "hash", letters.alias("text")).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows):
        texts.setdefault(row["lang"], []).append(row["text"])
    samples = {lang: sample_text(some, sample_chars) for lang, some in texts.items()}
    made: list[Parser] = []

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(Parser(samples))
        parser, out = made[0], []
        for at in range(0, len(texts), 1000):
            part = ["" if t is None or not any(map(str.isalpha, t)) else t for t in texts[at:at + 1000]]
            if not parser.languages:
                out += [(UNKNOWN, 0.0)] * len(part)
                continue
            counts = parser.phrases(part)
            best = counts.argmin(axis=1)
            lowest = np.sort(counts, axis=1)
            lead = 1 - lowest[:, 0] / lowest[:, 1] if counts.shape[1] > 1 else np.ones(len(part))
            out += [(parser.languages[b], float(s)) if t else (UNKNOWN, 0.0) for t, b, s in zip(part, best, lead)]
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.select(id_col, detect(F.col(text_col)).alias("d")).select(id_col, "d.lang_pred", "d.score")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = documents(spark, data_dir)
    return detect_languages(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
