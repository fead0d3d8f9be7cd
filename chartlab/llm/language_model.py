"""Document scores from a Katz backoff language model.

The model predicts each token from the one before it. A pair of tokens seen in the training
documents gets its relative frequency, discounted by Good-Turing estimates where counts are
small. What the discounts free is shared among all tokens not seen after that context, in
proportion to their own probability; the backoff weight that does so is computed exactly, so
probabilities after any context sum to one. A text ends with an end token, which is also the
context of the next text's first token.

Documents are cut into tokens once, in blocks, and each block's distinct words and pairs are
stored by bucket. Counts are added up per bucket into a table of counts. To score, a bucket's
blocks stream past its part of that table, one at a time, so a word that makes up a third of the
corpus takes no more memory than a rare one; buckets with many tokens are dealt out in several
shares, each with a copy of the counts. The vocabulary of the pairs is bounded by hashing words
into a fixed number of symbols. A base score, from add-one estimates of single words, uses the
words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlab.llm.tables import documents, ship, written

SYMBOL_BITS = 20              # the vocabulary of pairs: the leading bits of a word's key
TOP = 5                       # counts above this are taken as they are
BLOCK_BYTES = 12_000_000      # text per block, about
BUCKET_TOKENS = 4_000_000     # tokens per bucket, and per share of a bucket, about
_END = xxhash.xxh3_64_intdigest(b" ")
_DOC = np.uint64(20)          # bits for a document's place in its block
_SMALL = [f"n{r}" for r in range(1, TOP + 2)]


def word_keys(text: bytes | None) -> np.ndarray:
    """64-bit keys of a text's words, with A-Z as a-z, and of the end token."""
    words = text.lower().split() if text else []
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.append(keys, np.uint64(_END))


def symbols(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - SYMBOL_BITS)


def squeeze(values: np.ndarray) -> bytes:
    """An array in few bytes; those of equal weight stand together, which compresses best."""
    turned = values.view(np.uint8).reshape(len(values), -1).T.copy()
    return len(values).to_bytes(8, "little") + pa.compress(turned, "zstd", asbytes=True)


def expand(packed: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    body = pa.decompress(packed[8:], n * width, "zstd", asbytes=True)
    return np.frombuffer(body, np.uint8).reshape(width, n).T.copy().view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        block = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES + np.arange(len(texts)) // (1 << 16)
        edges = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(texts)).tolist()
        for s, e in zip(edges, edges[1:]):
            yield batch.slice(s, e - s), texts[s:e]


def _pack(buckets: int, schema: pa.Schema):
    """Per block, a row for each document, and one for each kind and bucket with its distinct
    keys, their training counts, and in which documents they are how often."""
    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                           for f in schema], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, texts in _blocks(batches):
            number += 1
            found = [word_keys(t) for t in texts]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
            yield rows(len(sizes), kind=np.zeros(len(sizes)), block=np.full(len(sizes), number), place=np.arange(len(sizes)),
                       id=batch.column("id"), train=batch.column("train"), tokens=sizes)
            distinct, rank = np.unique(np.concatenate(found), return_inverse=True)
            doc = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
            now = symbols(distinct)[rank]
            before = np.append(symbols(np.uint64(_END)), now[:-1])
            for kind, key in ((1, rank.astype(np.uint64)), (2, before << np.uint64(SYMBOL_BITS) | now)):
                uses, times = np.unique(key << _DOC | doc, return_counts=True)
                key, place = uses >> _DOC, (uses & np.uint64((1 << 20) - 1)).astype(np.int64)
                first = np.flatnonzero(np.diff(key, prepend=~key[0]))
                key = distinct[key[first].astype(np.int64)] if kind == 1 else key[first]
                count = np.add.reduceat(times * train[place], first)
                lead = key >> np.uint64(64 - SYMBOL_BITS if kind == 1 else SYMBOL_BITS)
                bucket = (lead * np.uint64(buckets) >> np.uint64(SYMBOL_BITS)).astype(np.int64)
                edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                first = np.append(first, len(uses))
                parts = [(slice(s, e), slice(first[s], first[e])) for s, e in zip(edges.tolist(), edges[1:].tolist())]
                yield rows(len(parts), kind=np.full(len(parts), kind), block=np.full(len(parts), number), bucket=bucket[edges[:-1]],
                           tokens=[times[u].sum() for _, u in parts],
                           keys=[squeeze(np.diff(key[k], prepend=np.uint64(0))) for k, _ in parts],
                           counts=[squeeze(count[k]) for k, _ in parts],
                           spread=[squeeze(np.diff(first[k.start:k.stop + 1]).astype(np.uint32)) for k, _ in parts],
                           places=[squeeze(place[u].astype(np.uint16)) for _, u in parts],
                           times=[squeeze(times[u].astype(np.uint32)) for _, u in parts])

    return pack


def _keys(packed: bytes) -> np.ndarray:
    return np.cumsum(expand(packed, np.uint64), dtype=np.uint64)


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    return [distinct], [np.bincount(back, np.concatenate(counts), len(distinct)).astype(np.int64)]


def _add_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per kind and bucket with all its keys and counts; rows come sorted by these."""
    now, keys, counts, tokens = None, [], [], 0

    def finish() -> pd.DataFrame:
        [key], [count] = _added(keys, counts)
        small = np.bincount(np.minimum(count, TOP + 2), minlength=TOP + 3)[1:TOP + 2]
        return pd.DataFrame({"kind": [now[0]], "bucket": [now[1]], "shares": [1 + tokens // BUCKET_TOKENS],
                             "keys": [squeeze(np.diff(key, prepend=np.uint64(0)))], "counts": [squeeze(count)],
                             "total": [count.sum()], "known": [(count > 0).sum()]} | {n: [v] for n, v in zip(_SMALL, small)})

    for batch in batches:
        for kind, bucket, size, key, count in batch.itertuples(index=False):
            if (kind, bucket) != now and keys:
                yield finish()
                keys, counts, tokens = [], [], 0
            now = kind, bucket
            keys.append(_keys(key))
            counts.append(expand(count, np.int64))
            tokens += size
            if sum(map(len, keys[1:])) > max(1_000_000, len(keys[0])):
                keys, counts = _added(keys, counts)
    if keys:
        yield finish()


def _symbol_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, count in batch.itertuples(index=False):
            symbol, back = np.unique(symbols(_keys(key)), return_inverse=True)
            yield pd.DataFrame({"symbol": symbol.astype(np.int64), "n": np.bincount(back, expand(count, np.int64)).astype(np.int64)})


def discounts(seen: np.ndarray) -> np.ndarray:
    """Factors for counts 0 to TOP + 1 from the numbers of keys seen once, twice and so on up to
    TOP + 1 times. Where there are too few for a Good-Turing estimate, half a count is taken off."""
    factor = np.ones(TOP + 2)
    n = np.append(0.0, seen.astype(float))
    common = (TOP + 1) * n[TOP + 1] / n[1] if n[1] else 1.0
    for r in range(1, TOP + 1):
        good = (((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)) if n[r] and common < 1 else 0.0
        factor[r] = good if 0 < good < 1 else (r - 0.5) / r
    return factor


def single_probabilities(counts: np.ndarray) -> np.ndarray:
    """Probability of each symbol by itself: discounted counts, and what that frees for symbols
    never seen, in equal parts. Without such symbols, the counts share it."""
    factor = discounts(np.bincount(np.minimum(counts, TOP + 2), minlength=TOP + 3)[1:TOP + 2])
    mass = counts * factor[np.minimum(counts, TOP + 1)]
    unseen = counts == 0
    if unseen.any():
        mass[unseen] = max(counts.sum() - mass.sum(), 0.5) / unseen.sum()
    return mass / mass.sum()


def pair_probabilities(keys: np.ndarray, counts: np.ndarray, single: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Probability of each pair's token after its context. ``keys`` has all pairs seen in
    training of every context in it; a pair with count 0 backs off to the token by itself."""
    context, back = np.unique(keys >> np.uint64(SYMBOL_BITS), return_inverse=True)
    alone = single[(keys & np.uint64((1 << SYMBOL_BITS) - 1)).astype(np.int64)]
    reduced = counts * factor[np.minimum(counts, TOP + 1)]
    # One more than was seen, so that contexts without small counts free something too.
    total = np.bincount(back, counts, len(context)) + 1
    freed = total - np.bincount(back, reduced, len(context))
    backoff = freed / np.maximum(1 - np.bincount(back, alone * (counts > 0), len(context)), 1e-12)
    return np.where(counts > 0, reduced, backoff[back] * alone) / total[back]


def _score(single, factor: np.ndarray):
    """Per block and bucket, the sums over each document's tokens. A bucket's counts come first,
    then its blocks."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for kind, block, key, count, spread, places, times in batch[
                    ["kind", "block", "keys", "counts", "spread", "places", "times"]].itertuples(index=False):
                if block < 0:
                    table, seen = _keys(key), expand(count, np.int64)
                    value = np.log10(seen + 1.0 if kind == 1 else pair_probabilities(table, seen, single.value, factor))
                    continue
                at = np.repeat(np.searchsorted(table, _keys(key)), expand(spread, np.uint32))
                place, n = expand(places, np.uint16), expand(times, np.uint32)
                inside, back = np.unique(place, return_inverse=True)
                out.append((kind, block, squeeze(inside), squeeze(np.bincount(back, n * value[at])),
                            squeeze(np.bincount(back, n * (seen[at] > 0)).astype(np.int64))))
            yield pd.DataFrame(out, columns=["kind", "block", "places", "sums", "known"])

    return score


def _add_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document; rows come sorted by block."""
    now = None

    def finish() -> pd.DataFrame:
        n = 1 + np.flatnonzero(sums[1])[-1]     # every document has an end token, which scores below 0
        return pd.DataFrame({"block": now, "place": np.arange(n), "base": sums[0, :n], "score": sums[1, :n], "known": known[:n]})

    for batch in batches:
        for kind, block, places, part, seen in batch.itertuples(index=False):
            if block != now:
                if now is not None:
                    yield finish()
                now, sums, known = block, np.zeros((2, 1 << 16)), np.zeros(1 << 16, np.int64)
            place = expand(places, np.uint16)
            sums[kind - 1, place] += expand(part, np.float64)
            if kind == 1:
                known[place] += expand(seen, np.int64)
    if now is not None:
        yield finish()


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, train, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score (the model's log10 probability of the text).

    ``train`` tells which rows to learn from. A NULL or blank text is just an end token.
    Repeated rows count as often as they occur. Contexts never seen leave the token to its own
    probability.
    """
    ship(__name__)
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    schema = StructType([*StructType.fromDDL("kind int, block bigint, place int"), rows.schema["id"], *StructType.fromDDL(
        "train boolean, bucket bigint, tokens bigint, keys binary, counts binary, spread binary, places binary, times binary")])
    arrow = pa.schema([("kind", pa.int32()), ("block", pa.int64()), ("place", pa.int32()),
                       ("id", spark.createDataFrame([], schema).select("id").toArrow().schema.field(0).type),
                       ("train", pa.bool_()), ("bucket", pa.int64()), ("tokens", pa.int64()),
                       *((c, pa.binary()) for c in ("keys", "counts", "spread", "places", "times"))])
    buckets = 1 + size // (6 * BUCKET_TOKENS)
    stored = written(rows.mapInArrow(_pack(buckets, arrow), schema), "tokens")
    blocks = stored.filter("kind > 0")

    def dealt(df: DataFrame, *keys: str, order: tuple[str, ...] = ()) -> DataFrame:
        return df.repartition(parts, *keys).sortWithinPartitions(*keys, *order)

    counts = written(dealt(blocks.select("kind", "bucket", "tokens", "keys", "counts"), "kind", "bucket").mapInPandas(
        _add_counts, "kind int, bucket bigint, shares bigint, keys binary, counts binary, total bigint, known bigint, "
        + ", ".join(f"{n} bigint" for n in _SMALL)), "counts")
    tokens, vocabulary = counts.filter("kind = 1").agg(F.sum("total"), F.sum("known")).first()
    tokens, vocabulary = tokens or 0, vocabulary or 0
    factor = discounts(np.array([n or 0 for n in counts.filter("kind = 2").agg(*map(F.sum, _SMALL)).first()]))
    table = (counts.filter("kind = 1").select("keys", "counts").mapInPandas(_symbol_counts, "symbol bigint, n bigint")
             .toArrow())    # at most one row per symbol, as buckets share none
    by_symbol = np.zeros(1 << SYMBOL_BITS, np.int64)
    by_symbol[table["symbol"].to_numpy()] = table["n"].to_numpy()
    single = spark.sparkContext.broadcast(single_probabilities(by_symbol))

    large = written(counts.filter("shares > 1").select("kind", "bucket", "shares"), "shares")
    shared = (blocks.join(large, ["kind", "bucket"], "left")
              .withColumn("share", F.pmod(F.xxhash64("block"), F.coalesce("shares", F.lit(1)))))
    columns = ["kind", "bucket", "share", "block", "keys", "counts", "spread", "places", "times"]
    first = counts.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)))
    none = F.lit(None).cast("binary")
    both = (shared.withColumn("counts", none).select(columns)
            .unionByName(first.select("kind", "bucket", "share", F.lit(-1).cast("bigint").alias("block"), "keys", "counts",
                                      none.alias("spread"), none.alias("places"), none.alias("times"))))
    sums = dealt(both, "kind", "bucket", "share", order=("block",)).mapInPandas(
        _score(single, factor), "kind int, block bigint, places binary, sums binary, known binary")
    scores = dealt(sums, "block").mapInPandas(_add_scores, "block bigint, place int, base double, score double, known bigint")
    return (stored.filter("kind = 0").select("block", "place", "id", "train", "tokens").join(scores, ["block", "place"])
            .select(F.col("id").alias(id_col), "train", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
                    F.lit(tokens).cast("bigint").alias("train_tokens"),
                    (F.col("base") - F.col("tokens") * F.log10(F.lit(float(tokens + vocabulary + 1)))).alias("base_score"), "score"))


def run_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return score_documents(documents(spark, data_dir), ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
