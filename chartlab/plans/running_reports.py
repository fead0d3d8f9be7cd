"""The five reports, kept up to date as songs and statistics are appended.

What the reports need from songs and statistics are sums per artist and per album, and these add up.
So each append is summed up alone and merged into the stored sums of all earlier ones; the reports
then come from the sums, and no stored song or statistics row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.operators import reports
from chartlab.plans.export import REPORT_FILES, long_form
from chartlab.sources.store import TableStore

# One row per fact and id: the sum and the number of values. ``version`` is the last append in it.
TOTALS = "fact string, id bigint, total bigint, n bigint, version int"
_TABLE = "report_totals"


def report_totals(songs: DataFrame, stats: DataFrame) -> DataFrame:
    """(fact, id, total, n) of new songs and statistics rows."""
    def whole(df: DataFrame, fact: str, column: str) -> DataFrame:
        return df.agg(F.sum(column).alias("total"), F.count(column).alias("n")).select(
            F.lit(fact).alias("fact"), F.lit(None).cast("bigint").alias("id"), "total", "n")

    def per_id(df: DataFrame, fact: str, key: str, total: str, n: str) -> DataFrame:
        return df.select(F.lit(fact).alias("fact"), F.col(key).alias("id"), F.expr(total).alias("total"), F.expr(n).alias("n"))

    parts = [
        whole(songs, "duration", "spotify_duration_ms"), whole(stats, "playcount", "playcount"),
        whole(stats, "listeners", "listeners"),
        per_id(reports.plays_by_artist(stats), "artist_plays", "artist_id", "total", "cast(null as bigint)"),
        per_id(reports.ranks_by_artist(songs), "artist_ranks", "artist_id", "total", "n"),
        per_id(reports.songs_by(songs, "artist_id"), "artist_songs", "artist_id", "cast(null as bigint)", "n"),
        per_id(reports.songs_by(songs, "album_id"), "album_songs", "album_id", "cast(null as bigint)", "n"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reports_from_totals(totals: DataFrame, artists: DataFrame, albums: DataFrame) -> DataFrame:
    """The five reports in long form: report, position, name, value."""
    def of(fact: str, key: str) -> DataFrame:
        return totals.filter(F.col("fact") == fact).select(F.col("id").alias(key), "total", "n")

    def mean(fact: str):
        here = F.col("fact") == fact
        return F.try_divide(F.sum(F.when(here, F.col("total"))), F.sum(F.when(here, F.col("n"))))

    facts = ("duration", "playcount", "listeners")
    summary = totals.filter(F.col("fact").isin(*facts)).agg(*[mean(f).alias(f) for f in facts]).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(metric).alias("metric"), F.col(fact).alias("value"))
        for i, (fact, metric) in enumerate(zip(facts, reports.SUMMARY_METRICS), 1)])))
    computed = {
        "summary_stats": summary,
        "artist_playcounts": reports.top_plays(artists, of("artist_plays", "artist_id")),
        "avg_artist_ranks": reports.top_mean_ranks(of("artist_ranks", "artist_id"), artists),
        "artist_frequency": reports.top_artist_songs(of("artist_songs", "artist_id"), artists),
        "album_frequency": reports.top_album_songs(of("album_songs", "album_id"), albums),
    }
    out = None
    for name, name_col, value_col, _ in REPORT_FILES:
        part = long_form(name, computed[name], name_col, value_col)
        out = part if out is None else out.unionByName(part)
    return out


def refresh_reports(store: TableStore, version: int, songs: DataFrame, stats: DataFrame, artists: DataFrame,
                    albums: DataFrame) -> DataFrame:
    """Add append number ``version`` (counted from 1), given as its new rows alone, and return the
    reports after it. An append that is in the stored sums already is not added again."""
    before = store.read(_TABLE, TOTALS)
    if version > (before.agg(F.max("version")).first()[0] or 0):
        merged = before.drop("version").unionByName(report_totals(songs, stats)).groupBy("fact", "id").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n"))
        store.write(_TABLE, merged.withColumn("version", F.lit(version)), mode="replace")
    return reports_from_totals(store.read(_TABLE, TOTALS), artists, albums)
