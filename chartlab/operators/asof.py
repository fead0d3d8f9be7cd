"""Chart entries with the play statistics that were known when their week began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlab.sources.responses import with_stats_decoded

_PLAYS = ("fetched_at", "listeners", "playcount")


def plays_asof(positions: DataFrame, responses: DataFrame) -> DataFrame:
    """``positions`` with fetched_at, listeners and playcount of the latest usable response for the
    same title and artist from before chart_date; NULLs where there is none.

    Only whole days matter, so each song's responses are first reduced to the last of each day, and
    its entries to their distinct weeks. What meets per song is a calendar's worth of rows at most,
    however often it charted or was asked for.
    """
    hits = with_stats_decoded(responses.select("response_id", "title", "artist", "fetched_at", "body")).filter(
        F.col("s").isNotNull())
    daily = hits.groupBy("title", "artist", F.date_add(F.to_date("fetched_at"), 1).alias("day")).agg(
        F.max_by(F.struct("fetched_at", "s.listeners", "s.playcount"), F.struct("fetched_at", "response_id")).alias("plays"))
    weeks = positions.filter(F.col("chart_date").isNotNull()).select("title", "artist", F.col("chart_date").alias("day")).distinct()
    both = daily.withColumn("asked", F.lit(False)).unionByName(weeks.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("title", "artist").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("plays", F.last("plays", ignorenulls=True).over(so_far)).filter(
        F.col("asked") & F.col("plays").isNotNull()).select("title", "artist", F.col("day").alias("chart_date"), "plays")
    return positions.join(known, ["title", "artist", "chart_date"], "left").select(
        *positions.columns, *[F.col(f"plays.{c}").alias(c) for c in _PLAYS])
