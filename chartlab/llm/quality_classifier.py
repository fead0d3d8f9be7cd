"""Quality classifier on learned subword embeddings.

A text is the average of the vectors of its words, word pairs and the character n-grams inside
words, hashed into a fixed number of buckets, with a softmax over the two classes on top. Vectors and
output weights are learned together by stochastic gradient descent in numpy, on a bounded
sample of labelled documents. As the output is linear in the average, scoring needs one number
per bucket: a text's odds are the average of its buckets' numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, ship

BUCKET_BITS = 17
N_GRAMS = (2, 3, 4)
SAMPLE_DOCS = 3000       # labelled documents to learn from, at most
_MIX = np.random.default_rng(5).integers(1, 1 << 32, 64, dtype=np.uint32) | np.uint32(1)


def features(text: str | None) -> np.ndarray:
    """Bucket numbers of a text's words, pairs of neighbouring words and character n-grams,
    repeats included. A character n-gram may begin with the space before a word but holds no
    other."""
    codes = np.frombuffer((" " + (text or "") + " ").encode("utf-32-le", "replace"), np.uint32)
    gap = codes <= 32
    gaps = np.cumsum(gap, dtype=np.int32)
    found = []
    for n in N_GRAMS:
        size = len(codes) - n + 1
        if size > 0:
            mixed = codes[:size] * _MIX[n]
            for k in range(1, n):
                mixed = (mixed ^ (mixed >> np.uint32(15))) * _MIX[k] + codes[k:k + size]
            found.append(mixed[gaps[n - 1:] == gaps[:size]] * _MIX[10 + n])
    starts = np.flatnonzero(~gap[1:] & gap[:-1]) + 1
    if len(starts):
        lengths = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1 - starts
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        mixed = (codes[~gap] + np.uint32(7)) * _MIX[place & 63]
        words = np.add.reduceat(mixed ^ (mixed >> np.uint32(13)), np.cumsum(lengths) - lengths, dtype=np.uint32) * _MIX[30]
        # Pairs are hashed by difference, so all words that follow themselves share a bucket.
        pairs = words[1:] - words[:-1] + _MIX[31]
        found += [words, pairs * _MIX[32]]
    return np.concatenate(found) >> np.uint32(32 - BUCKET_BITS) if found else np.empty(0, np.uint32)


def train(texts: list[str], labels: list[int], dim: int = 8, epochs: int = 8, rate: float = 20.0,
          seed: int = 11) -> np.ndarray:
    """Learn from labelled texts; returns one number per bucket and, last, the constant.

    Every document counts, whatever its class, and the step size falls to zero over the run.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    output, constant = rng.normal(0, 0.1, (2, dim)).astype(np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        bucket, count = np.unique(features(text), return_counts=True)
        bags.append((bucket, (count / max(count.sum(), 1)).astype(np.float32)))
    step, steps = 0, epochs * len(texts)
    for _ in range(epochs):
        for d in rng.permutation(len(texts)):
            bucket, share = bags[d]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[bucket]
            logits = output @ mean + constant
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[d]] -= 1
            back = error @ output
            output -= 0.02 * now * np.outer(error, mean)
            constant -= 0.002 * now * error
            vectors[bucket] -= now * np.minimum(share * 20, 1)[:, None] * back[None, :] * 0.05
    side = output[1] - output[0]
    return np.append(vectors @ side, constant[1] - constant[0]).astype(np.float32)


def quality_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(id, score) for every row of ``docs``: the probability that its label is 1.

    ``labelled`` has ids and labels to learn from; NULLs in either are left out. At most
    ``sample_docs`` of them are used, picked by a hash of the id. Of several texts under one id, the
    first by alphabet is learned from. NULL and empty texts score by
    the learned constant alone, and so does everything when there are no labels (0.5).
    """
    ship(__name__)
    chosen = (labelled.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .filter("_id is not null and _label in (0, 1)")
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_docs))
    rows = (docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("_text"))
            .join(F.broadcast(chosen), F.col("_key") == F.col("_id"))
            .groupBy("_id", "_label").agg(F.min("_text").alias("_text")).collect())
    rows.sort(key=lambda r: (r["_id"], r["_text"] or "", r["_label"]))
    if rows:
        weights = train([r["_text"] for r in rows], [r["_label"] for r in rows])
    else:
        weights = np.zeros((1 << BUCKET_BITS) + 1, np.float32)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = [weights[-1] + (weights[f].mean() if len(f := features(t)) else 0.0) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.array(odds, np.float64))))

    return docs.select(id_col, score(F.col(text_col)).alias("score"))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter(~held_out)
    return quality_scores(documents(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
