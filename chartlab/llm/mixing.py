"""Mixing sources to target weights by systematic sampling.

Every source has a target size. A document of a source is expected in target / size copies,
the same for all of the source's documents, and may come less than once or several times. To
turn expected copies into whole ones, documents stand in a row, their expected copies are
summed up along it from one random offset, and a document is emitted once for each whole
number its stretch crosses. So no count is off by more than one, and because documents stand
in order of size, each source's total comes out near its target.

The running sum needs no source in one task: documents are counted by source, size class and
a hash, offsets are summed over those counts, and only documents of one such group are
numbered together. The number of groups grows with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, written

WEIGHTS = (5.0, 2.0, 1.0)   # by order of source name, repeating
MAX_REPEATS = 3.0           # a target is at most this many times its source's size
_CLASSES = 8                # size classes per doubling of size
_SPREAD = 64                # groups per size class, and one more for each
_GROUP_ROWS = 5_000_000     # this many documents


def target_sizes(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows (source, source_size), one per source.

    Sources share the total size by weight, given in order of their names, NULL last. No
    target is above ``max_repeats`` times its source's size; what is cut off goes to the other
    sources by weight. Filling sources up in order of how soon they reach that bound finds
    the share at which all rules hold at once.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(names) - 1, len(weights)))
    filled = (sources.withColumn("weight", weight)
              .withColumn("bound", max_repeats * F.col("source_size"))
              .withColumn("full_at", F.col("bound") / F.col("weight"))
              .withColumn("per_weight",
                          (F.sum("source_size").over(every) - F.coalesce(F.sum("bound").over(earlier), F.lit(0.0)))
                          / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))))
    level = F.min(F.when(F.col("per_weight") <= F.col("full_at"), F.struct("full_at", "per_weight"))).over(every)
    return filled.select("source", "source_size",
                         F.least(F.col("bound"), F.col("weight") * level["per_weight"]).alias("target"))


def systematic_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      source_col: str = "source", carry: list[str] | None = None, seed: int = 7) -> DataFrame:
    """(row, size, source_size, target, copies) for every row of ``docs``.

    ``row`` is a struct of the ``carry`` columns (default: the id), size the number of words.
    Rows without words, or with a NULL text, have size 0; they count as documents of their
    source but add nothing. A NULL source is a source of its own. Rows that are equal in id,
    size and text are interchangeable, so reruns agree.
    """
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]++")).cast("bigint")
    slim = docs.select(F.struct(*[F.col(c) for c in carry or [id_col]]).alias("row"), F.col(source_col).alias("source"),
                       F.col(id_col).alias("key"), F.xxhash64(text_col).alias("text_hash"), size.alias("size"))
    # Written once, so that texts are read and their words counted a single time.
    slim = written(slim, "sizes")
    groups = _SPREAD + slim.count() // _GROUP_ROWS
    slim = slim.select("*", F.floor(F.log2(F.col("size") + 1) * _CLASSES).cast("int").alias("size_class"),
                       F.pmod(F.xxhash64("key", "text_hash"), F.lit(groups)).cast("int").alias("spread"))
    group = ["source", "size_class", "spread"]
    counts = written(slim.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")), "counts")
    targets = target_sizes(counts.groupBy("source").agg(F.sum("size").alias("source_size")))
    ahead = Window.partitionBy("source").orderBy("size_class", "spread").rowsBetween(Window.unboundedPreceding, -1)
    c, t = counts.alias("c"), targets.alias("t")
    offsets = (c.select("*", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
               .join(t, F.col("c.source").eqNullSafe(F.col("t.source")))
               .select(*[F.col(f"c.{g}").alias(f"_{g}") for g in group], "ahead", "source_size", "target"))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("key", "size", "text_hash"))
    placed = slim.withColumn("number", number).join(offsets, (
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("size_class") == F.col("_size_class"))
        & (F.col("spread") == F.col("_spread"))))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    end = F.col("ahead") + F.col("number")
    copies = F.floor(end * rate + start) - F.floor((end - 1) * rate + start)
    return placed.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 7) -> DataFrame:
    """``docs`` resampled to the target sizes: each row occurs as often as it was drawn."""
    drawn = systematic_copies(docs, id_col, text_col, source_col, docs.columns, seed).filter("copies > 0")
    return (drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mixture takes."""
    return systematic_copies(documents(spark, data_dir)).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")
