"""How varied the charts are over time, from one small sketch per chart week.

Each chart week is summed up once as two HyperLogLog sketches, of its artists and of its songs.
Sketches merge, so any range of weeks is answered from the stored sketches alone, without going
back to the entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**13 registers: a standard error of 0.9%, so 5% is over five standard errors away.
SKETCH_BITS = 13


def weekly_sketches(positions: DataFrame) -> DataFrame:
    """Per (market, chart, chart_date): sketches ``artists`` and ``songs`` of the week's entries.
    Entries without a chart_date are left out."""
    return positions.filter(F.col("chart_date").isNotNull()).groupBy("market", "chart", "chart_date").agg(
        F.hll_sketch_agg("artist", SKETCH_BITS).alias("artists"),
        F.hll_sketch_agg(F.xxhash64("title", "artist"), SKETCH_BITS).alias("songs"))


def rolling_distincts(sketches: DataFrame, days: int = 364) -> DataFrame:
    """Per chart week, and per date over all charts (market and chart NULL): estimated distinct
    artists and songs in the ``days`` days up to and including that date.

    Each sketch goes to the weeks of its own chart that it counts for: a calendar's worth of weeks
    at most. Over all charts, the sketches of a date are merged first.
    """
    def merged(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.hll_union_agg("artists").alias("artists"), F.hll_union_agg("songs").alias("songs"))

    total = merged(sketches, ["chart_date"]).select(
        F.lit(True).alias("all_charts"), F.lit(None).cast("string").alias("market"),
        F.lit(None).cast("string").alias("chart"), "chart_date", "artists", "songs")
    summaries = sketches.withColumn("all_charts", F.lit(False)).unionByName(total)
    group = ["all_charts", "market", "chart"]
    weeks = summaries.select(*[F.col(c).alias(f"w_{c}") for c in group], F.col("chart_date").alias("week"))
    same = [F.col(c).eqNullSafe(F.col(f"w_{c}")) for c in group]
    within = (F.col("chart_date") <= F.col("week")) & (F.col("chart_date") > F.date_sub("week", days))
    covered = summaries.join(weeks, [*same, within])
    return merged(covered, [*group, "week"]).select(
        "market", "chart", F.col("week").alias("chart_date"), F.hll_sketch_estimate("artists").alias("artists_est"),
        F.hll_sketch_estimate("songs").alias("songs_est"))
