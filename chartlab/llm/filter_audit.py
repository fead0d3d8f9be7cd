"""How text filters interact: what each one removes, for every order they can be applied in.

A document matters only by the set of filters it fails, so documents are first counted by that
set (a bit mask) and by part of the corpus. That leaves at most 2**k cells per part for k filters,
whatever the number of documents. Each cell is then folded across all k! orders: walking along an
order tells at which step its documents go, and which later filters would have removed them too.
The folded cells of a part are added up step by step.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, let, words

# When a text fails each filter, given the text and its words.
CHECKS: dict[str, Callable[[Column, Column], Column]] = {
    "A": lambda text, words: F.size(words) < 200,
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
    "C": lambda text, words: 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.char_length(text),
    "D": lambda text, words: F.rlike(text, F.lit("[#$%&*|]")),
}
# The filter that keeps one document of each group with equal texts; it comes after the checks.
COPIES = "E"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_STEP = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"


def failed_checks(text: Column, checks: dict[str, Callable[[Column, Column], Column]]) -> Column:
    """A bit mask of the checks that a text fails, the first check being bit 0."""
    return let(words(text), lambda w: sum(
        (F.when(check(text, w), 1 << bit).otherwise(0) for bit, check in enumerate(checks.values())), F.lit(0)))


def failure_cells(docs: DataFrame, labels: DataFrame, checks: dict[str, Callable[[Column, Column], Column]] = CHECKS,
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents counted by part and failed filters: part, mask, n, good, toxic.

    The copies filter, the bit after the checks, fails every document whose text a smaller id has
    too. Copies are counted before they meet, so a text that a third of all documents share is a
    few rows. If rows share the lowest id, one of them passes; a NULL id counts as the largest.
    ``good`` and ``toxic`` count documents with the labels quality = 1 and toxic = 1.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), failed_checks(text, checks).alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    copies = measured.join(marks, "id", "left").groupBy("digest", "mask", "part", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("id"), "part", "good", "toxic")
    first = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    split = copies.withColumn("first", first).select("part", "good", "toxic", F.inline(F.array(
        F.struct("mask", F.col("first").cast("bigint").alias("n")),
        F.struct(F.col("mask").bitwiseOR(1 << len(checks)).alias("mask"), (F.col("n") - F.col("first")).alias("n")))))
    return split.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("n") * F.col("toxic")), F.lit(0)).alias("toxic")).filter("n > 0")


def _fold_order(cell: Column, order: Column) -> Column:
    """What happens to the documents of one cell at each step of one order, as an array."""
    def step(state: Column, filter_no: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1), filter_no)
        fails = cell["mask"].bitwiseAND(bit) != 0
        here = F.when(state["left"] & fails, cell["n"]).otherwise(0)
        goes = here > 0
        return F.struct(
            (state["left"] & ~fails).alias("left"),
            F.concat(state["steps"], F.array(F.struct(
                F.when(state["left"] & ~fails, cell["n"]).otherwise(0).alias("kept"),
                here.alias("removed"),
                F.when(~state["left"] & fails, cell["n"]).otherwise(0).alias("redundant"),
                F.when(cell["mask"] == bit, cell["n"]).otherwise(0).alias("unique_fails"),
                F.when(goes, cell["good"]).otherwise(0).alias("good_lost"),
                F.when(goes, cell["toxic"]).otherwise(0).alias("toxic_lost")))).alias("steps"))

    start = F.struct(F.lit(True).alias("left"), F.array().cast(f"array<{_STEP}>").alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def filter_interactions(cells: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters ``names`` (one letter each) and step of that order.

    ``cells`` come from ``failure_cells``. ``shapley`` is what the step's filter removes, summed
    over all orders. A part's cells are at most 2**k rows, so they fit in one row.
    """
    k = len(names)
    numbers = list(itertools.permutations(range(k)))
    orders = F.from_json(F.lit(str([list(order) for order in numbers])), "array<array<int>>")

    def add(total: Column, cell: Column) -> Column:
        steps = F.flatten(F.transform(orders, lambda order: _fold_order(cell, order)))
        return F.zip_with(total, steps, lambda x, y: F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS]))

    zero = F.array_repeat(F.struct(*[F.lit(0).cast("bigint").alias(c) for c in COUNTS]), k * len(numbers))
    merged = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).select(
        "part", F.posexplode(F.aggregate("cells", zero, add)).alias("place", "counts"))
    steps = merged.select(
        "part", F.get(F.lit(["".join(names[i] for i in order) for order in numbers]),
                      F.floor(F.col("place") / k).cast("int")).alias("filter_order"),
        (F.col("place") % k + 1).cast("int").alias("step"), "counts.*")
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(same_filter))


def audit_filters(docs: DataFrame, labels: DataFrame,
                  checks: dict[str, Callable[[Column, Column], Column]] = CHECKS, id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``filter_interactions`` of the checks and the copies filter over ``docs``.

    NULL texts count as empty and a NULL part as the empty string. Labels of unknown documents are
    ignored; if a document has several, any one with quality = 1 or toxic = 1 counts. An empty
    table has no parts and gives no rows.
    """
    return filter_interactions(failure_cells(docs, labels, checks, id_col, text_col, part_col),
                               "".join(checks) + COPIES)


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per language, order of the five filters and step."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return audit_filters(documents(spark, data_dir), labels)
