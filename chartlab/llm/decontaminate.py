"""Benchmark decontamination by spaced seeds.

A copied test passage may have single words changed, so runs of equal words can be short. A
spaced seed is a fixed mask over consecutive words that hashes only some positions and ignores
the others; it still matches when the changed words fall on ignored ones. The seeds of all test
passages are joined with those of all documents, and around each hit the passage is laid over
the document and compared word by word. A hit counts if most of the passage stands there, or
most of a long enough stretch of it.

Short passages leave less room between changed words, so the masks depend on a passage's length.
Wherever the tolerated changes fall, at least one mask still matches.

Words here are runs of letters and digits, so case and punctuation don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, let, written

# Masks by the fewest words of the passages they are for. 1: the word counts, 0: it is ignored.
MASKS = {
    1: ("1",), 2: ("11",), 3: ("111",), 4: ("1111",),
    5: ("1111", "11101", "11011", "10111"),
    10: ("1101101", "11010011", "110001011", "100010111"),
    15: ("1011011", "111011"),
}
MIN_OVERLAP = 0.8                      # share of words that must agree; the masks are made for it
MIN_STRETCH = 15                       # words of a passage that are reported without the rest
MIN_WORDS = 8                          # passages below this don't make a longer document go
BLOCK_SEEDS = 1_000_000                # seeds of test passages that one join holds in memory
_SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _seeds(rows: DataFrame, hashes: str, at: str, masks: dict[int, tuple[str, ...]], size: str | None = None) -> DataFrame:
    """``rows`` with the columns ``at`` and seed: one row per mask and position of the word
    hashes, with the masks for passages of ``size`` words, or all. The mask is hashed too, so seeds
    of different masks don't meet. Positions are listed before anything is hashed, which keeps the
    hashing in compiled code."""
    places = rows.filter(F.size(hashes) > 0).withColumn(at, F.explode(F.sequence(F.lit(0), F.size(hashes) - 1)))
    seeds = []
    for least, below in zip(sorted(masks), [*sorted(masks)[1:], None]):
        meant = F.lit(True) if size is None else F.col(size) >= least
        if size is not None and below is not None:
            meant &= F.col(size) < below
        seeds += [F.when(meant & (F.col(at) + len(mask) <= F.size(hashes)), F.xxhash64(
            F.lit(f"{least} {mask}"), *[F.get(hashes, F.col(at) + k) for k, on in enumerate(mask) if on == "1"]))
            for mask in masks[least]]
    return places.withColumn("seed", F.explode(F.array(*seeds))).filter("seed is not null")


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", masks: dict[int, tuple[str, ...]] = MASKS,
                 min_overlap: float = MIN_OVERLAP, min_stretch: int = MIN_STRETCH,
                 block_seeds: int = BLOCK_SEEDS) -> DataFrame:
    """(id, text_hash, item_id, n_matched, n_words) for every document and test passage of which
    at least ``min_overlap`` of the words stand in the document, in place, or of any stretch of at
    least ``min_stretch`` words. n_matched counts such words in the whole passage. If too few
    are in place, words one place off count too, as after an inserted or a missing word.

    The passage set is joined in blocks that hold about ``block_seeds`` seeds each, so a block
    always fits in memory however large the set is. Passages of a few words match wherever these
    words stand; NULL texts match nothing. Repeated documents are reported once per id and text.
    """
    items = benchmark.select(F.col(item_id_col).alias("item_id"), plain_words(F.col(item_text_col)).alias("w"))
    items = written(items.select("item_id", F.size("w").alias("n_words"), _hashed(F.col("w")).alias("item"))
                    .filter(F.col("n_words") > 0).distinct()
                    .withColumn("item_key", F.monotonically_increasing_id()), "passages")
    total = items.agg(F.sum("n_words")).first()[0] or 0
    lengths = F.array(*[F.lit(least) for least in masks])
    used = items.select(F.array_max(F.filter(lengths, lambda least: least <= F.col("n_words"))).alias("least")).distinct()
    used = {r["least"] for r in used.collect()} or {max(masks)}
    blocks = 1 + total * max(len(masks[least]) for least in used) // block_seeds
    result = None
    for block in range(blocks):
        chosen = items if blocks == 1 else items.filter(
            F.pmod(F.xxhash64("item_key"), F.lit(blocks)) == block)
        found = _hits(docs, chosen, id_col, text_col, masks, used, min_overlap, min_stretch)
        result = found if result is None else result.union(found)
    return (result.groupBy("id", "text_hash", "item_id", "n_words").agg(F.max("n_matched").alias("n_matched"))
            .select(F.col("id").alias(id_col), "text_hash", "item_id", "n_matched", "n_words"))


def _stretch(agree: Column, min_overlap: float, min_stretch: int) -> Column:
    """Whether at least ``min_overlap`` of some ``min_stretch`` or more consecutive flags are 1."""
    def step(state: Column, i: Column) -> Column:
        # window: the last min_stretch flags. best: the best stretch that ends here, as its surplus
        # of flags over what is needed.
        flag = F.get(agree, i)
        window = state["window"] + flag - F.coalesce(F.get(agree, i - min_stretch), F.lit(0))
        best = F.when(i >= min_stretch - 1, F.greatest(window - min_overlap * min_stretch, state["best"] + flag - min_overlap))
        return F.struct(window.alias("window"), best.alias("best"),
                        (state["found"] | F.coalesce(best >= -1e-9, F.lit(False))).alias("found"))

    start = F.struct(F.lit(0).alias("window"), F.lit(None).cast("double").alias("best"), F.lit(False).alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.size(agree) - 1), start, step, lambda state: state["found"])


def _matched(min_overlap: float, min_stretch: int) -> Column:
    """Words of ``item`` that stand in ``doc`` from ``start`` on, or NULL if these are too few."""
    def agree(*shifts: int) -> Column:
        def same(word: Column, i: Column) -> Column:
            hits = [F.coalesce(F.get("doc", F.col("start") + i + shift) == word, F.lit(False)) for shift in shifts]
            return F.when(F.greatest(*hits) if len(hits) > 1 else hits[0], 1).otherwise(0)
        return F.transform("item", same)

    def judged(flags: Column, otherwise: Column) -> Column:
        count = F.aggregate(flags, F.lit(0), lambda n, flag: n + flag)
        return let(count, lambda n: F.when(n >= min_overlap * F.size("item") - 1e-9, n).when(
            (n >= min_overlap * min_stretch - 1e-9) & _stretch(flags, min_overlap, min_stretch), n).otherwise(otherwise))

    near = let(agree(-1, 0, 1), lambda flags: judged(flags, F.lit(None).cast("int")))
    return let(agree(0), lambda flags: judged(flags, near))


def _hits(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, masks: dict[int, tuple[str, ...]],
          used: set[int], min_overlap: float, min_stretch: int) -> DataFrame:
    # Seeds name their passage and place; the passage's words are looked up for hits only.
    seeds = (_seeds(items.select("item_key", "item", "n_words"), "item", "item_at", masks, "n_words")
             .groupBy("seed").agg(F.collect_list(F.struct("item_key", "item_at")).alias("items")))
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
                         _hashed(plain_words(F.col(text_col))).alias("doc"))
    hits = (_seeds(hashed, "doc", "doc_at", {least: masks[least] for least in used})
            .join(F.broadcast(seeds), "seed")
            .select("id", "text_hash", "doc", "doc_at", F.inline("items"))
            .join(F.broadcast(items), "item_key")
            .withColumn("start", F.col("doc_at") - F.col("item_at")))
    return (hits.select("id", "text_hash", "item_id", "n_words", _matched(min_overlap, min_stretch).alias("n_matched"))
            .filter("n_matched is not null"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a test passage; the others are unchanged.

    Passages of fewer than ``min_words`` words, such as the answer "Yes", stand in ordinary texts
    too. They count only where they make up the whole document."""
    bad = contaminated(docs, benchmark, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("n_words").alias("_words")).distinct()
    return docs.join(bad, docs[id_col].eqNullSafe(bad["_id"])
                     & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == bad["_hash"])
                     & ((bad["_words"] >= min_words) | (F.size(plain_words(docs[text_col])) == bad["_words"])), "left_anti")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and the words matched."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return contaminated(documents(spark, data_dir), benchmark).drop("text_hash")
