"""The data behind the charts: popularity by explicit flag, songs per year and decade, the
log-log fit of plays on listeners with its trend, play shares and the frequency series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlab.functions.text import decade, percent_label


def explicit_popularity(songs: DataFrame) -> DataFrame:
    """Mean popularity per explicit flag; unenriched songs form the NULL ('Unknown') group."""
    flag = F.col("spotify_explicit")
    return (songs.groupBy("spotify_explicit")
            .agg(F.avg("spotify_track_popularity").alias("avg_popularity"))
            .select("spotify_explicit",
                    F.when(flag.isNull(), "Unknown").when(flag == 0, "Non-Explicit")
                    .otherwise("Explicit").alias("label"),
                    "avg_popularity"))


def songs_per_year(songs: DataFrame) -> DataFrame:
    """Songs per known release year, ascending."""
    return (songs.filter(F.col("spotify_release_year").isNotNull())
            .groupBy(F.col("spotify_release_year").alias("release_year"))
            .agg(F.count(F.lit(1)).alias("songs")).orderBy("release_year"))


def songs_per_decade(songs: DataFrame) -> DataFrame:
    """Songs per release decade, ascending; decades without songs are absent."""
    return (songs.filter(F.col("spotify_release_year").isNotNull())
            .groupBy(decade(F.col("spotify_release_year")).alias("decade"))
            .agg(F.count(F.lit(1)).alias("songs")).orderBy("decade"))


def _loglog_points(stats: DataFrame) -> DataFrame:
    return (stats.filter((F.col("listeners") > 0) & (F.col("playcount") > 0))
            .withColumn("x", F.log10("listeners")).withColumn("y", F.log10("playcount")))


def listeners_playcount_fit(stats: DataFrame) -> DataFrame:
    """One row: least-squares slope and intercept of log10(plays) on log10(listeners), points.

    A single partial-and-final aggregate; the fit is NULL with fewer than two points or
    when every x is equal.
    """
    pts = _loglog_points(stats)
    return pts.agg(F.regr_slope("y", "x").alias("slope"),
                   F.regr_intercept("y", "x").alias("intercept"),
                   F.count(F.lit(1)).alias("points"))


def listeners_playcount_trend(stats: DataFrame) -> DataFrame:
    """Every fitted point with its trend value 10^(slope*log10(listeners)+intercept).

    The fit enters as two scalar subqueries, computed once, so no join is needed.
    """
    fit = listeners_playcount_fit(stats)
    slope, intercept = fit.select("slope").scalar(), fit.select("intercept").scalar()
    return _loglog_points(stats).select(
        "song_id", "listeners", "playcount",
        F.pow(F.lit(10.0), slope * F.col("x") + intercept).alias("trend"))


def _shares(top: DataFrame) -> DataFrame:
    total = F.sum("total_playcount").over(Window.partitionBy())
    share = F.when(total != 0, 100.0 * F.col("total_playcount") / total)
    return (top.withColumn("share", share)
            .select("artist", "total_playcount", "share", percent_label(F.col("share")).alias("label")))


def artist_play_share(playcounts: DataFrame, n: int = 10) -> DataFrame:
    """Shares of plays among the ``n`` largest rows of the play-count report.

    ``playcounts`` holds at most 15 rows, so the total window sees a bounded input.
    """
    top = playcounts.orderBy(F.desc("total_playcount"), F.desc("artist")).limit(n)
    return _shares(top)


def artist_play_share_text_order(playcounts: DataFrame, n: int = 10) -> DataFrame:
    """As :func:`artist_play_share`, choosing the rows by comparing totals as decimal text."""
    top = playcounts.orderBy(F.desc(F.col("total_playcount").cast("string")), F.desc("artist")).limit(n)
    return _shares(top)


def artist_frequency_series(frequency: DataFrame) -> DataFrame:
    """The frequency report (at most 15 rows) ascending, with the axis bound max + 1."""
    order = [F.asc("frequency"), F.desc("artist")]
    return frequency.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "artist", "frequency",
        (F.max("frequency").over(Window.partitionBy()) + 1).alias("bound"))


def chart_datasets(series: DataFrame, shares: DataFrame, fit: DataFrame,
                   explicit: DataFrame, decades: DataFrame) -> DataFrame:
    """The five chart datasets in long form: dataset, label, value."""
    d = lambda name: F.lit(name).alias("dataset")
    v = lambda c: F.col(c).cast("double").alias("value")
    parts = [
        series.select(d("artist_frequency"), F.col("artist").alias("label"), v("frequency")),
        series.groupBy().agg(F.max("bound").alias("bound")).filter(F.col("bound").isNotNull())
        .select(d("frequency_bound"), F.lit("bound").alias("label"), v("bound")),
        shares.select(d("play_share"), F.col("artist").alias("label"), v("share")),
        fit.select(d("fit"), F.inline(F.array(
            F.struct(F.lit("slope").alias("label"), F.col("slope").alias("value")),
            F.struct(F.lit("intercept").alias("label"), F.col("intercept").alias("value"))))),
        explicit.select(d("explicit_popularity"), "label", v("avg_popularity")),
        decades.select(d("songs_per_decade"), F.col("decade").cast("string").alias("label"), v("songs")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXPLICIT_POPULARITY_SQL = """
SELECT spotify_explicit,
       CASE WHEN spotify_explicit IS NULL THEN 'Unknown' WHEN spotify_explicit = 0 THEN 'Non-Explicit'
            ELSE 'Explicit' END AS label,
       AVG(spotify_track_popularity) AS avg_popularity
FROM songs GROUP BY spotify_explicit
"""

SONGS_PER_YEAR_SQL = """
SELECT spotify_release_year AS release_year, COUNT(*) AS songs FROM songs
WHERE spotify_release_year IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SONGS_PER_DECADE_SQL = """
SELECT CAST(FLOOR(spotify_release_year / 10.0) * 10 AS INTEGER) AS decade, COUNT(*) AS songs FROM songs
WHERE spotify_release_year IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LISTENERS_PLAYCOUNT_FIT_SQL = """
SELECT regr_slope(log10(playcount), log10(listeners)) AS slope,
       regr_intercept(log10(playcount), log10(listeners)) AS intercept,
       COUNT(*) AS points
FROM lastfm_track_stats WHERE listeners > 0 AND playcount > 0
"""

LISTENERS_PLAYCOUNT_TREND_SQL = """
WITH fit AS (
  SELECT regr_slope(log10(playcount), log10(listeners)) AS slope,
         regr_intercept(log10(playcount), log10(listeners)) AS intercept
  FROM lastfm_track_stats WHERE listeners > 0 AND playcount > 0)
SELECT song_id, listeners, playcount, pow(10.0, slope * log10(listeners) + intercept) AS trend
FROM lastfm_track_stats, fit WHERE listeners > 0 AND playcount > 0
"""

_PLAYCOUNT_TOP15 = """
WITH pc AS (
  SELECT a.name AS artist, CAST(SUM(l.playcount) AS BIGINT) AS total_playcount
  FROM lastfm_track_stats l JOIN artists a ON a.artist_id = l.artist_id GROUP BY a.name
  ORDER BY total_playcount DESC, artist DESC LIMIT 15)
"""

ARTIST_PLAY_SHARE_SQL = _PLAYCOUNT_TOP15 + """
, top AS (SELECT * FROM pc ORDER BY total_playcount DESC, artist DESC LIMIT 10)
, shared AS (
  SELECT artist, total_playcount,
         CASE WHEN SUM(total_playcount) OVER () <> 0
              THEN 100.0 * total_playcount / SUM(total_playcount) OVER () END AS share
  FROM top)
SELECT artist, total_playcount, share, printf('%.1f%%', round_even(share, 1)) AS label FROM shared
"""

ARTIST_PLAY_SHARE_TEXT_ORDER_SQL = _PLAYCOUNT_TOP15 + """
, top AS (SELECT * FROM pc ORDER BY CAST(total_playcount AS VARCHAR) DESC, artist DESC LIMIT 10)
, shared AS (
  SELECT artist, total_playcount,
         CASE WHEN SUM(total_playcount) OVER () <> 0
              THEN 100.0 * total_playcount / SUM(total_playcount) OVER () END AS share
  FROM top)
SELECT artist, total_playcount, share, printf('%.1f%%', round_even(share, 1)) AS label FROM shared
"""

ARTIST_FREQUENCY_SERIES_SQL = """
WITH f AS (
  SELECT a.name AS artist, COUNT(*) AS frequency
  FROM songs s JOIN artists a ON a.artist_id = s.artist_id
  WHERE s.rank <= 100 GROUP BY a.name ORDER BY frequency DESC, artist DESC LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY frequency ASC, artist DESC) AS INTEGER) AS position,
       artist, frequency, MAX(frequency) OVER () + 1 AS bound
FROM f
"""
