"""Checks over the stored tables and the response feeds, which nothing else enforces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.functions.names import fold_key
from chartlab.sources.responses import (TRACK_RESPONSE_DECODE_SQL, TRACK_RESPONSE_LATEST_SQL,
                                        distinct_responses, latest_responses, with_outcome,
                                        with_stats_decoded, with_track_decoded)


def referential_check(songs: DataFrame, artists: DataFrame, albums: DataFrame,
                      stats: DataFrame) -> DataFrame:
    """Six rows (check_name, offending_rows): dangling ids, mismatched copied artist ids and
    repeated natural keys. Each check is an anti-join or a grouped count; no pairs are built."""
    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("offending_rows")).select(
            F.lit(name).alias("check_name"), "offending_rows")

    artist_ids = artists.select("artist_id").distinct()
    album_ids = albums.select("album_id").distinct()
    song_ids = songs.select("song_id", F.col("artist_id").alias("song_artist_id"))

    def repeated(df: DataFrame, key: str) -> DataFrame:
        k = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        return k.filter(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("offending_rows"))

    parts = [
        n(songs.join(artist_ids, "artist_id", "left_anti"), "song_artist_missing"),
        n(songs.filter(F.col("album_id").isNotNull()).join(album_ids, "album_id", "left_anti"),
          "song_album_missing"),
        n(stats.join(songs.select("song_id"), "song_id", "left_anti"), "stats_song_missing"),
        n(stats.join(song_ids, "song_id").filter(~F.col("artist_id").eqNullSafe(F.col("song_artist_id"))),
          "stats_artist_mismatch"),
        repeated(artists, "name").select(F.lit("artist_name_repeated").alias("check_name"),
                                         F.col("offending_rows").cast("bigint")),
        repeated(albums, "spotify_album_id").select(F.lit("album_external_repeated").alias("check_name"),
                                                    F.col("offending_rows").cast("bigint")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def artist_name_collisions(artists: DataFrame) -> DataFrame:
    """Folded names (case, spacing, no-break spaces ignored) held by two or more artist rows,
    with the sorted distinct original names."""
    return (artists.select("name", fold_key(F.col("name")).alias("folded"))
            .groupBy("folded")
            .agg(F.count(F.lit(1)).alias("artists"), F.array_sort(F.collect_set("name")).alias("names"))
            .filter(F.col("artists") >= 2))


def song_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(song_id, title, artist): each song with the stored name of its artist."""
    return songs.select("song_id", "title", "artist_id").join(
        artists.select("artist_id", F.col("name").alias("artist")), "artist_id").drop("artist_id")


def orphan_response_keys(track_responses: DataFrame, stats_responses: DataFrame,
                         songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Response keys that match no song key exactly, with the lowest song_id they would
    match once both sides are folded."""
    keys = song_keys(songs, artists)
    near = (keys.select(fold_key(F.col("title")).alias("ft"), fold_key(F.col("artist")).alias("fa"),
                        "song_id")
            .groupBy("ft", "fa").agg(F.min("song_id").alias("near_song_id")))
    exact = keys.select("title", "artist").distinct()
    out = None
    for source, resp in (("track", track_responses), ("stats", stats_responses)):
        per_key = (distinct_responses(resp).groupBy("title", "artist")
                   .agg(F.count(F.lit(1)).alias("responses")))
        orphans = (per_key.join(exact, ["title", "artist"], "left_anti")
                   .withColumn("ft", fold_key(F.col("title"))).withColumn("fa", fold_key(F.col("artist")))
                   .join(near, ["ft", "fa"], "left")
                   .select(F.lit(source).alias("source"), "title", "artist", "responses", "near_song_id"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


def response_outcomes(track_responses: DataFrame, stats_responses: DataFrame) -> DataFrame:
    """Responses per (source, outcome): empty, invalid, error, hit or miss, the first that
    applies; with distinct keys and the number of re-delivered copies."""
    out = None
    for source, resp, decoder in (("track", track_responses, with_track_decoded),
                                  ("stats", stats_responses, with_stats_decoded)):
        per_id = resp.groupBy("response_id").agg(
            F.count(F.lit(1)).alias("rows"), F.first("title").alias("title"),
            F.first("artist").alias("artist"), F.first("body").alias("body"))
        counted = (with_outcome(per_id, decoder).groupBy("outcome")
                   .agg(F.count(F.lit(1)).alias("responses"),
                        F.count_distinct("title", "artist").alias("keys"),
                        F.sum(F.col("rows") - 1).alias("copies"))
                   .select(F.lit(source).alias("source"), "outcome", "responses", "keys",
                           F.col("copies").cast("bigint")))
        out = counted if out is None else out.unionByName(counted)
    return out


def album_name_drift(albums: DataFrame, track_responses: DataFrame) -> DataFrame:
    """Stored albums whose name in the latest track responses differs from the stored name."""
    hits = (with_track_decoded(latest_responses(track_responses).select("body"))
            .filter(F.col("t").isNotNull())
            .select(F.col("t.spotify_album_id").alias("spotify_album_id"),
                    F.col("t.album_name").alias("seen_name")))
    stored = albums.filter(F.col("spotify_album_id").isNotNull()).select(
        "album_id", "spotify_album_id", F.col("album_name").alias("stored_name"))
    return (stored.join(hits, "spotify_album_id")
            .filter(~F.col("seen_name").eqNullSafe(F.col("stored_name")))
            .groupBy("album_id", "stored_name")
            .agg(F.array_sort(F.collect_set("seen_name")).alias("seen_names"),
                 F.count(F.lit(1)).alias("hits"))
            .select("album_id", "stored_name", "seen_names", "hits"))


def track_refresh_candidates(songs: DataFrame, artists: DataFrame, track_responses: DataFrame) -> DataFrame:
    """Enriched songs whose latest response is a hit that differs in track id, popularity or
    duration (NULL against a value counts as different)."""
    enriched = songs.filter(F.col("spotify_track_id").isNotNull()).select(
        "song_id", "title", "artist_id", F.col("spotify_track_id").alias("old_track_id"),
        F.col("spotify_track_popularity").alias("old_popularity"),
        F.col("spotify_duration_ms").alias("old_duration_ms"))
    keyed = enriched.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
    latest = with_track_decoded(latest_responses(track_responses).select("title", "artist", "body")) \
        .select("title", "artist", "t")
    both = keyed.join(latest, ["title", "artist"]).filter(F.col("t").isNotNull()).select(
        "song_id", "old_track_id", F.col("t.spotify_track_id").alias("new_track_id"),
        "old_popularity", F.col("t.spotify_track_popularity").alias("new_popularity"),
        "old_duration_ms", F.col("t.spotify_duration_ms").alias("new_duration_ms"))
    differs = (~F.col("old_track_id").eqNullSafe(F.col("new_track_id"))
               | ~F.col("old_popularity").eqNullSafe(F.col("new_popularity"))
               | ~F.col("old_duration_ms").eqNullSafe(F.col("new_duration_ms")))
    return both.filter(differs)


# Latest track response per key, decoded, in SQL; the base of the two checks below.
_LATEST_TRACK_HITS_SQL = f"""
SELECT l.title, l.artist, dec.*
FROM ({TRACK_RESPONSE_LATEST_SQL}) l JOIN ({TRACK_RESPONSE_DECODE_SQL}) dec ON dec.response_id = l.response_id
WHERE dec.hit
"""

# track_refresh_candidates in SQL over the stored tables, used to cross-check the job.
TRACK_REFRESH_CANDIDATES_SQL = f"""
SELECT s.song_id, s.spotify_track_id AS old_track_id, h.spotify_track_id AS new_track_id,
       s.spotify_track_popularity AS old_popularity, h.spotify_track_popularity AS new_popularity,
       s.spotify_duration_ms AS old_duration_ms, h.spotify_duration_ms AS new_duration_ms
FROM songs s JOIN artists a ON a.artist_id = s.artist_id
JOIN ({_LATEST_TRACK_HITS_SQL}) h ON h.title = s.title AND h.artist = a.name
WHERE s.spotify_track_id IS NOT NULL
  AND (s.spotify_track_id IS DISTINCT FROM h.spotify_track_id
       OR s.spotify_track_popularity IS DISTINCT FROM h.spotify_track_popularity
       OR s.spotify_duration_ms IS DISTINCT FROM h.spotify_duration_ms)
"""

# album_name_drift in SQL over the stored tables, used to cross-check the job.
ALBUM_NAME_DRIFT_SQL = f"""
SELECT al.album_id, al.album_name AS stored_name,
       list_sort(list_distinct(list(h.album_name))) AS seen_names, count(*) AS hits
FROM albums al JOIN ({_LATEST_TRACK_HITS_SQL}) h ON h.spotify_album_id = al.spotify_album_id
WHERE h.album_name IS DISTINCT FROM al.album_name
GROUP BY al.album_id, al.album_name
"""


REFERENTIAL_CHECK_SQL = """
SELECT 'song_artist_missing' AS check_name,
       (SELECT COUNT(*) FROM songs s WHERE s.artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
          OR s.artist_id IS NULL) AS offending_rows
UNION ALL SELECT 'song_album_missing',
       (SELECT COUNT(*) FROM songs s WHERE s.album_id IS NOT NULL
          AND s.album_id NOT IN (SELECT album_id FROM albums))
UNION ALL SELECT 'stats_song_missing',
       (SELECT COUNT(*) FROM lastfm_track_stats l WHERE l.song_id NOT IN (SELECT song_id FROM songs))
UNION ALL SELECT 'stats_artist_mismatch',
       (SELECT COUNT(*) FROM lastfm_track_stats l JOIN songs s ON s.song_id = l.song_id
        WHERE l.artist_id IS DISTINCT FROM s.artist_id)
UNION ALL SELECT 'artist_name_repeated',
       (SELECT CAST(COALESCE(SUM(c), 0) AS BIGINT) FROM (SELECT COUNT(*) AS c FROM artists WHERE name IS NOT NULL
        GROUP BY name HAVING COUNT(*) > 1))
UNION ALL SELECT 'album_external_repeated',
       (SELECT CAST(COALESCE(SUM(c), 0) AS BIGINT) FROM (SELECT COUNT(*) AS c FROM albums WHERE spotify_album_id IS NOT NULL
        GROUP BY spotify_album_id HAVING COUNT(*) > 1))
"""
