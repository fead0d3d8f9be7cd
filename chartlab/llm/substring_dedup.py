"""Removal of repeated passages, by counting all word windows exactly.

A window is a fixed number of consecutive words. Instead of sending every window through a
shuffle, consecutive windows travel together: each window has a minimiser, the smallest hash
among the short word sequences inside it, and a run of windows with the same minimiser is one
string of words (a super-k-mer). Equal windows have equal minimisers, so they end up in the
same bucket, where sorting finds those that occur more than once. Buckets hold a bounded number
of strings, whatever the size of the corpus.

Passages that very many documents share would make their minimisers' buckets large, so
minimisers are counted first. Windows of frequent ones, of which there can only be few, travel
alone as digests of 16 bytes and are dealt out by that digest instead. Documents read together
are compared first and send one digest for all their copies of a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, ship, written

WINDOW = 35
SEED_WORDS = 4            # words in the sequences that a minimiser is chosen from
BUCKET_STRINGS = 30_000   # strings per bucket, about
FREQUENT_SHARE = 1 / 4000  # minimisers of more than this share of all strings are frequent
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def _hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive elements."""
    out = hashes[:len(hashes) - size + 1].copy()
    for k in range(1, size):
        out = out * _ODD + hashes[k:k + len(out)]
    return _mix(out)


def super_strings(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, number of windows) of each run of windows with one minimiser."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    low = _hash_runs(hashes, min(SEED_WORDS, window))
    size, span = 1, window - min(SEED_WORDS, window) + 1
    while size < span:
        step = min(size, span - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    first = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1))
    return low[first].view(np.int64), first, np.diff(np.append(first, len(low)))


def _minimisers(window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [super_strings(w, window)[0] for t in batch.column(0).to_pylist()
                     if t and len(w := t.split()) >= window]
            keys, n = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["minimiser", "n"])

    return count


def _runs(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, n) of the runs of consecutive windows in a list of windows in reading order."""
    begins = np.ones(len(docs), bool)
    begins[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(begins)
    return docs[first], starts[first], np.diff(np.append(first, len(docs)))


def _pack(window: int, frequent: np.ndarray, buckets: int):
    """Per batch of documents and bucket, one row with all strings bound for the bucket: the key of
    the document, the first window, the number of windows and the words.

    Windows that travel alone have the complement of their position as start and a digest as text.
    Those found twice or more in the batch are settled: one of each goes out, with 0 windows to tell
    about, and so do the runs that they form, without text."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                bucket, doc, start, size, texts = [], [], [], [], []
                alone_doc, alone_start, digests = [], [], []
                for text, key in zip(batch.column("text").to_pylist(), batch.column("key").to_pylist()):
                    words = text.split() if text else []
                    if len(words) < window:
                        continue
                    low, first, n = super_strings(words, window)
                    alone = np.isin(low, frequent)
                    one = [s for f, c in zip(first[alone].tolist(), n[alone].tolist()) for s in range(f, f + c)]
                    digests += [hashlib.blake2b(b" ".join(words[s:s + window]), digest_size=16).digest() for s in one]
                    alone_doc += [key] * len(one)
                    alone_start += one
                    low, first, n = low[~alone], first[~alone], n[~alone]
                    texts += [b" ".join(words[s:e + window - 1]) for s, e in zip(first.tolist(), (first + n).tolist())]
                    bucket.append(_mix(low.view(np.uint64)) % np.uint64(buckets))
                    doc.append(np.full(len(low), key))
                    start.append(first)
                    size.append(n)
                if digests:
                    keys, places = np.array(alone_doc, np.int64), np.array(alone_start, np.int64)
                    pairs = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
                    _, one, back, n = np.unique(pairs, axis=0, return_index=True, return_inverse=True, return_counts=True)
                    again = n[back.ravel()] > 1
                    run_doc, run_start, run_size = _runs(keys[again], places[again])
                    texts += [digests[i] for i in one.tolist()] + [None] * len(run_doc)
                    bucket += [pairs[one, 0] % np.uint64(buckets), _mix(run_doc.view(np.uint64)) % np.uint64(buckets)]
                    doc += [keys[one], run_doc]
                    start += [~places[one], run_start]
                    size += [n == 1, run_size]
                if not texts:
                    continue
                bucket, doc, start, size = (np.concatenate(x).astype(np.int64) for x in (bucket, doc, start, size))
                order = np.argsort(bucket, kind="stable")
                bucket, doc, start, size = bucket[order], doc[order], start[order], size[order]
                edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)).tolist()
                order = order.tolist()
                packed = []
                for s, e in zip(edges, edges[1:]):
                    column = pa.array([texts[i] for i in order[s:e]], pa.binary())
                    out = pa.BufferOutputStream()
                    table = pa.table({"doc": doc[s:e], "start": start[s:e], "n": size[s:e], "text": column})
                    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as w:
                        w.write_table(table)
                    packed.append(out.getvalue().to_pybytes())
                yield pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]]), pa.array(packed, pa.binary())],
                                                 ["bucket", "packed"])

    return pack


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which rows of a two-dimensional array, or elements of a flat one, occur more than once."""
    _, back, n = np.unique(keys, axis=0, return_inverse=True, return_counts=True)
    return n[back.ravel()] > 1


def repeated_windows(strings: pa.Table, window: int) -> pd.DataFrame:
    """(key, start, n) runs of windows that occur more than once in a bucket of strings, as packed
    by ``_pack``."""
    docs, starts, n = (strings[c].to_numpy() for c in ("doc", "start", "n"))
    settled, alone = strings["text"].is_null().to_numpy(), starts < 0
    out = [(docs[settled], starts[settled], n[settled])]
    if alone.any():
        digests = b"".join(strings["text"].filter(pa.array(alone)).to_pylist())
        again = np.flatnonzero(alone)[_repeated(np.frombuffer(digests, np.uint64).reshape(-1, 2))]
        again = again[n[again] > 0]
        out.append((docs[again], ~starts[again], n[again]))
    rest = ~alone & ~settled
    if rest.any():
        docs, starts, n = docs[rest], starts[rest], n[rest]
        # All windows of equal strings are repeated. Only different strings are compared by window.
        coded = strings["text"].filter(pa.array(rest)).combine_chunks().dictionary_encode()
        which = coded.indices.to_numpy()
        _, one, times = np.unique(which, return_index=True, return_counts=True)
        copied = times[which] > 1
        out.append((docs[copied], starts[copied], n[copied]))
        docs, starts = docs[one], starts[one]
        split = [t.split() for t in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(crc32, chain.from_iterable(split)), np.uint64, sizes.sum())
        inside = np.ones(len(words), bool)
        tails = (np.cumsum(sizes)[:, None] - np.arange(1, window)).ravel()
        inside[tails] = False
        at = np.flatnonzero(inside)
        hashes = _hash_runs(_mix(words), window)[at]
        # Sorting by hash finds the candidates, sorting them as whole windows decides.
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        maybe = np.zeros(len(at), bool)
        maybe[order[1:][same]] = maybe[order[:-1][same]] = True
        at, hashes = at[maybe], hashes[maybe]
        if len(at):
            # In parts by hash, so that the windows written out take little memory.
            part = (hashes >> np.uint64(32)) % np.uint64(1 + len(at) // 200_000)
            again = np.zeros(len(at), bool)
            # Words are numbered, not hashed, where it decides; strings without candidates need none.
            begins = np.cumsum(sizes) - sizes
            numbers: dict[bytes, int] = {}
            for i in np.unique(np.searchsorted(begins, at, side="right") - 1).tolist():
                words[begins[i]:begins[i] + sizes[i]] = [numbers.setdefault(w, len(numbers)) for w in split[i]]
            for p in np.unique(part):
                rows = np.flatnonzero(part == p)
                windows = np.ascontiguousarray(words[at[rows][:, None] + np.arange(window)].astype(np.int32))
                again[rows] = _repeated(windows.view(np.dtype((np.void, 4 * window))).ravel())
            at = at[again]
            owner = np.searchsorted(begins, at, side="right") - 1
            at, owner = at[times[owner] == 1], owner[times[owner] == 1]
            owner, first, n = _runs(owner, at - begins[owner])
            out.append((docs[owner], starts[owner] + first, n))
    return pd.DataFrame(dict(zip(("key", "start", "n"), (np.concatenate(c) for c in zip(*out)))))


def _count(window: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, held = None, []

        def finish():
            return repeated_windows(pa.concat_tables([pa.ipc.open_stream(p).read_all() for p in held]), window)

        for batch in batches:   # sorted by bucket
            for bucket, packed in zip(batch["bucket"], batch["packed"]):
                if bucket != now and held:
                    yield finish()
                    held = []
                now = bucket
                held.append(packed)
        if held:
            yield finish()

    return count


def strip_repeats(text: bytes | None, starts, sizes, window: int) -> tuple[int, int, bytes]:
    """(number of words, number removed, kept words joined by a space) of a text without the
    words of the windows in the given runs."""
    words = text.split() if text else []
    if starts is None or len(starts) == 0:
        return len(words), 0, b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.asarray(starts) + np.asarray(sizes) + window - 1, -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row: its text without each word covered by a
    window of ``window`` words that also starts anywhere else, in this or another row.

    All windows are judged on the input, so every copy of a repeated passage goes. Texts that
    are NULL or shorter than a window lose nothing. Rows are told apart by id and text; of rows
    equal in both, each counts as a copy of the other.
    """
    ship(__name__)
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # Equal rows get one key; their number tells whether all their windows are repeated.
    key = F.xxhash64("id", "text")
    counts = written(rows.select("text").mapInArrow(_minimisers(window), "minimiser bigint, n bigint")
                     .groupBy("minimiser").agg(F.sum("n").alias("n")), "minimisers")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most 1 / FREQUENT_SHARE minimisers can have that share.
    frequent = np.array([r[0] for r in counts.filter(
        F.col("n") > max(100, total * FREQUENT_SHARE)).select("minimiser").collect()], np.int64)
    buckets = 1 + total // BUCKET_STRINGS
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = (rows.select("text", key.alias("key")).mapInArrow(_pack(window, frequent, buckets), "bucket bigint, packed binary")
            .repartition(parts, "bucket").sortWithinPartitions("bucket")
            .mapInPandas(_count(window), "key bigint, start bigint, n bigint"))
    covered = written(runs.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
                      .select("key", "runs.start", "runs.n"), "repeats")

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def strip(text: pd.Series, start: pd.Series, n: pd.Series) -> pd.DataFrame:
        out = [strip_repeats(*row, window) for row in zip(text, start, n)]
        return pd.DataFrame([(w, r, kept.decode("utf-8", "replace")) for w, r, kept in out],
                            columns=["n_words", "n_removed", "kept"])

    return (rows.select("id", "text", key.alias("key")).join(covered, "key", "left")
            .select("id", strip("text", "start", "n").alias("s")).select(F.col("id").alias(id_col), "s.*"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of what is kept."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
