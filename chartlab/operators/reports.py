"""The report queries: three global averages and four top-15 lists.

Facts are added up per id before they meet a name, so an artist with a large share of all songs
is one row in the join. Ties in every list are broken by name descending in binary (code point) order, so the
lists are deterministic. Each ``*_SQL`` constant states the same result in DuckDB SQL over
the stored tables, as a cross-check for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.operators.topk import top_k

TOP_K = 15
MAX_RANK = 100

SUMMARY_METRICS = ("average_track_duration_ms", "average_playcount", "average listeners")


def summary_stats(songs: DataFrame, stats: DataFrame) -> DataFrame:
    """Mean track duration over songs, and mean play count and listeners over statistics.

    Columns: position, metric, value. The two statistics means share one scan.
    """
    duration = songs.agg(F.avg("spotify_duration_ms").alias("value")).select(
        F.lit(1).alias("position"), F.lit(SUMMARY_METRICS[0]).alias("metric"), "value")
    counts = stats.agg(F.avg("playcount").alias("p"), F.avg("listeners").alias("l")).select(
        F.inline(F.array(
            F.struct(F.lit(2).alias("position"), F.lit(SUMMARY_METRICS[1]).alias("metric"),
                     F.col("p").alias("value")),
            F.struct(F.lit(3).alias("position"), F.lit(SUMMARY_METRICS[2]).alias("metric"),
                     F.col("l").alias("value")))))
    return duration.unionByName(counts).select(
        F.col("position").cast("int"), "metric", F.col("value").cast("double"))


def plays_by_artist(stats: DataFrame) -> DataFrame:
    return stats.groupBy("artist_id").agg(F.sum("playcount").alias("total"))


def top_plays(artists: DataFrame, by_id: DataFrame, k: int = TOP_K) -> DataFrame:
    """The play-count report from (artist_id, total)."""
    totals = (by_id.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
              .groupBy("artist").agg(F.sum("total").alias("total_playcount")))
    return top_k(totals, [F.desc("total_playcount"), F.desc("artist")], k)


def artist_playcounts(artists: DataFrame, stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top artists by total play count; statistics join artists by their own artist_id."""
    return top_plays(artists, plays_by_artist(stats), k)


def ranks_by_artist(songs: DataFrame) -> DataFrame:
    return songs.groupBy("artist_id").agg(F.sum("rank").alias("total"), F.count("rank").alias("n"))


def top_mean_ranks(by_id: DataFrame, artists: DataFrame, k: int = TOP_K) -> DataFrame:
    """The mean-rank report from (artist_id, total, n)."""
    means = (by_id.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
             .groupBy("artist").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("avg_rank")))
    return top_k(means, [F.asc("avg_rank"), F.desc("artist")], k)


def avg_artist_ranks(songs: DataFrame, artists: DataFrame, k: int = TOP_K) -> DataFrame:
    """Artists with the lowest mean rank over all their songs, ascending."""
    return top_mean_ranks(ranks_by_artist(songs), artists, k)


def songs_by(songs: DataFrame, key: str, max_rank: int = MAX_RANK) -> DataFrame:
    """(key, n): songs ranked ``max_rank`` or better per artist_id or album_id."""
    return songs.filter(F.col("rank") <= max_rank).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def top_artist_songs(by_id: DataFrame, artists: DataFrame, k: int = TOP_K) -> DataFrame:
    """The artist-frequency report from (artist_id, n)."""
    counts = (by_id.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
              .groupBy("artist").agg(F.sum("n").alias("frequency")))
    return top_k(counts, [F.desc("frequency"), F.desc("artist")], k)


def artist_frequency(songs: DataFrame, artists: DataFrame, k: int = TOP_K,
                     max_rank: int = MAX_RANK) -> DataFrame:
    """Artists with the most songs ranked ``max_rank`` or better, descending."""
    return top_artist_songs(songs_by(songs, "artist_id", max_rank), artists, k)


def top_album_songs(by_id: DataFrame, albums: DataFrame, k: int = TOP_K) -> DataFrame:
    """The album-frequency report from (album_id, n)."""
    counts = (by_id.join(albums.select("album_id", F.col("album_name").alias("album")), "album_id")
              .groupBy("album").agg(F.sum("n").alias("frequency")))
    return top_k(counts, [F.desc("frequency"), F.desc_nulls_last("album")], k)


def album_frequency(songs: DataFrame, albums: DataFrame, k: int = TOP_K,
                    max_rank: int = MAX_RANK) -> DataFrame:
    """Album names with the most songs ranked ``max_rank`` or better; equal names count together."""
    return top_album_songs(songs_by(songs, "album_id", max_rank), albums, k)


SUMMARY_STATS_SQL = """
SELECT 1 AS position, 'average_track_duration_ms' AS metric,
       CAST(AVG(spotify_duration_ms) AS DOUBLE) AS value FROM songs
UNION ALL SELECT 2, 'average_playcount', CAST(AVG(playcount) AS DOUBLE) FROM lastfm_track_stats
UNION ALL SELECT 3, 'average listeners', CAST(AVG(listeners) AS DOUBLE) FROM lastfm_track_stats
"""

ARTIST_PLAYCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_playcount DESC, artist DESC) AS INTEGER) AS position,
       artist, total_playcount
FROM (SELECT a.name AS artist, CAST(SUM(l.playcount) AS BIGINT) AS total_playcount
      FROM lastfm_track_stats l JOIN artists a ON a.artist_id = l.artist_id GROUP BY a.name)
ORDER BY position LIMIT 15
"""

AVG_ARTIST_RANKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rank ASC, artist DESC) AS INTEGER) AS position,
       artist, avg_rank
FROM (SELECT a.name AS artist, AVG(s.rank) AS avg_rank
      FROM songs s JOIN artists a ON a.artist_id = s.artist_id GROUP BY a.name)
ORDER BY position LIMIT 15
"""

ARTIST_FREQUENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, artist DESC) AS INTEGER) AS position,
       artist, frequency
FROM (SELECT a.name AS artist, COUNT(*) AS frequency
      FROM songs s JOIN artists a ON a.artist_id = s.artist_id
      WHERE s.rank <= 100 GROUP BY a.name)
ORDER BY position LIMIT 15
"""

ALBUM_FREQUENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, album DESC NULLS LAST) AS INTEGER) AS position,
       album, frequency
FROM (SELECT al.album_name AS album, COUNT(*) AS frequency
      FROM songs s JOIN albums al ON al.album_id = s.album_id
      WHERE s.rank <= 100 GROUP BY al.album_name)
ORDER BY position LIMIT 15
"""
