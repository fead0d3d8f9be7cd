"""Near-duplicate documents by SimHash, with an exact comparison of all fingerprints in tiles.

A fingerprint summarises a text's word shingles in 64 bits; similar texts differ in few bits.
Equal fingerprints are merged first. The distinct ones are laid out in tiles by their
population counts: the number of set bits in each quarter of the fingerprint. Two fingerprints
differ in at least as many bits as their counts differ in total, so a pair of tiles whose
counts are further apart than the radius is skipped, and every other pair is compared in full
with numpy, by exclusive-or and bit counts. No link is missed.

A tile holds a bounded number of fingerprints, however many share its counts, and a compared
pair of tiles reports a spanning forest of its links, never all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.components import connected_components
from chartlab.llm.tables import documents, ship, written

QUARTERS = 4        # parts of a fingerprint with a population count of their own
TILE = 1024         # expected fingerprints in a full tile
_STEP = 32          # counts per quarter run from 0 to 16, and neighbours reach 15 beyond


def fingerprint(text: bytes | None, shingle: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: a bit is set when it is set in over half of the XXH64 hashes
    of the text's word shingles, repeats included. A-Z count as a-z. A text with fewer words
    than a shingle has one shingle, all of it; a text without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = np.zeros(64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += np.ones(len(bits), np.float32) @ bits.astype(np.float32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: str | Column, shingle: int) -> Column:
    """The signed 64-bit fingerprint of a text column."""
    ship(__name__)

    @F.pandas_udf("bigint")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return column(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same rows and columns as the true cells of ``near``, at most one
    per row and column."""
    rows, cols = np.nonzero(near)
    if len(rows) <= sum(near.shape):
        return rows, cols
    # Each node takes the smallest row number it can reach; rows and columns take turns.
    far = near.shape[0]
    by_row = np.arange(far)
    while True:
        by_col = np.where(near, by_row[:, None], far).min(axis=0)
        reached = np.minimum(by_row, np.where(near, by_col[None, :], far).min(axis=1))
        if (reached == by_row).all():
            break
        by_row = reached
    # A row's link to its root goes through columns: the first column of a row, and the root.
    linked = near.any(axis=1)
    first_col = near.argmax(axis=1)
    cols = np.flatnonzero(by_col < far)
    return (np.concatenate((np.flatnonzero(linked), by_col[cols])),
            np.concatenate((first_col[linked], cols)))


def _links(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = {}
            for name in ("prints_a", "ids_a", "prints_b", "ids_b"):
                column = batch.column(name)
                sides[name] = (column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False))
            out_a, out_b = [], []
            (off_a, prints_a), (_, ids_a) = sides["prints_a"], sides["ids_a"]
            (off_b, prints_b), (_, ids_b) = sides["prints_b"], sides["ids_b"]
            prints_a, prints_b = prints_a.view(np.uint64), prints_b.view(np.uint64)
            for a, a_end, b, b_end in zip(off_a[:-1].tolist(), off_a[1:].tolist(),
                                          off_b[:-1].tolist(), off_b[1:].tolist()):
                near = np.bitwise_count(prints_a[a:a_end, None] ^ prints_b[None, b:b_end]) <= radius
                if near.any():
                    rows, cols = _forest(near)
                    out_a.append(ids_a[a:a_end][rows])
                    out_b.append(ids_b[b:b_end][cols])
            if out_a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_a)), pa.array(np.concatenate(out_b))], ["a", "b"])

    return compare


def _neighbour_steps(radius: int) -> list[int]:
    """Key differences between a tile and those within the radius, one of each opposite pair."""
    steps = {sum(d * _STEP**q for q, d in enumerate(diff))
             for diff in product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, diff)) <= radius}
    return sorted(s for s in steps if s >= 0)


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b) ids whose fingerprints differ in at most ``radius`` bits, from rows (print, id)
    with distinct fingerprints. The pairs connect all that are linked, without listing every
    link of a group."""
    if not 0 <= radius < 16:
        raise ValueError("radius must be from 0 to 15 bits")
    ship(__name__)
    width = 64 // QUARTERS
    quarter = [F.bit_count(F.shiftrightunsigned("print", q * width).bitwiseAND((1 << width) - 1))
               for q in range(QUARTERS)]
    keyed = prints.withColumn("key", sum((c * _STEP**q for q, c in enumerate(quarter)), F.lit(0)).cast("int"))
    # At most 17**4 = 83,521 different counts exist, so this table is always small.
    sizes = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    tiles = (keyed.join(F.broadcast(sizes), "key")
             .groupBy("key", F.pmod(F.xxhash64("print"), "parts").alias("part"))
             .agg(F.collect_list(F.struct("print", "id")).alias("t"))
             .select("key", "part", F.col("t.print").alias("prints"), F.col("t.id").alias("ids")))
    tiles = written(tiles, "tiles")
    steps = F.explode(F.array(*[F.lit(s) for s in _neighbour_steps(radius)]))
    left = (tiles.select("key", "part", "prints", "ids", steps.alias("step"))
            .select((F.col("key") + F.col("step")).alias("key"), "step", F.col("part").alias("part_a"),
                    F.col("prints").alias("prints_a"), F.col("ids").alias("ids_a")))
    right = tiles.select("key", "part", F.col("prints").alias("prints_b"), F.col("ids").alias("ids_b"))
    # Comparing costs far more than its input's size tells, so the pairs keep all partitions.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(parts, "key").join(right, "key").filter((F.col("step") > 0) | (F.col("part_a") <= F.col("part")))
    return (pairs.select("prints_a", "ids_a", "prints_b", "ids_b")
            .mapInArrow(_links(radius), "a bigint, b bigint").filter("a != b"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """(id, print, text_hash, component_id) for every row."""
    prints = written(docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                 fingerprint_column(text_col, shingle).alias("print")), "fingerprints")
    distinct = written(prints.filter("id is not null").groupBy("print").agg(F.min("id").alias("id")), "distinct")
    roots = connected_components(near_fingerprints(distinct, radius))
    groups = (distinct.join(roots, distinct["id"] == roots["node"], "left")
              .select("print", F.coalesce("root", "id").alias("component_id")))
    return prints.join(groups, "print", "left")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 4, radius: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row: documents whose fingerprints differ in at
    most ``radius`` bits are linked, and component_id is the smallest id that links lead to.

    Texts that are NULL, empty or blank have fingerprint 0 and link like any other. Repeated
    rows are each returned. A row with a NULL id is returned with its fingerprint, takes the
    component of rows with the same fingerprint if there are any, else NULL, and makes no links.
    """
    return _grouped(docs, id_col, text_col, shingle, radius).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    If several rows have that id, one stays for each of their fingerprints: repeated rows are
    merged, and unrelated texts under one id all stay. So do rows with a NULL id, which cannot be
    told apart."""
    groups = _grouped(docs, id_col, text_col, shingle, radius)
    keep = (groups.filter("id = component_id").groupBy("id", "print").agg(F.min("text_hash").alias("text_hash"))
            .select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")))
    kept = docs.join(keep, (docs[id_col] == keep["_id"]) & (F.xxhash64(docs[text_col]) == keep["_hash"]), "left_semi")
    return kept.dropDuplicates([id_col, text_col]).unionByName(docs.filter(F.col(id_col).isNull())).select(docs.columns)


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return simhash_groups(documents(spark, data_dir))
