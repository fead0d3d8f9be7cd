"""Table schemas of the stored state and of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

ARTISTS = T.StructType([
    T.StructField("artist_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

SONG_BASE_COLUMNS = [
    ("song_id", T.LongType()),
    ("rank", T.IntegerType()),
    ("title", T.StringType()),
    ("artist_id", T.LongType()),
]

# The six columns that track enrichment adds to songs, in their stored order.
TRACK_COLUMNS = [
    ("spotify_track_id", T.StringType()),
    ("spotify_track_popularity", T.IntegerType()),
    ("spotify_duration_ms", T.LongType()),
    ("album_id", T.LongType()),
    ("spotify_explicit", T.IntegerType()),
    ("spotify_release_year", T.IntegerType()),
]

SONGS_BASE = T.StructType([T.StructField(n, t) for n, t in SONG_BASE_COLUMNS])
SONGS = T.StructType([T.StructField(n, t) for n, t in SONG_BASE_COLUMNS + TRACK_COLUMNS])

ALBUMS = T.StructType([
    T.StructField("album_id", T.LongType()),
    T.StructField("spotify_album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
])

LASTFM_TRACK_STATS = T.StructType([
    T.StructField("song_id", T.LongType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("listeners", T.LongType()),
    T.StructField("playcount", T.LongType()),
])

CHART_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The four stored tables with the schema each is created with when absent. songs starts
# with its four ingest columns; enrichment adds the track columns later.
STORED_TABLES = {
    "artists": ARTISTS,
    "songs": SONGS_BASE,
    "albums": ALBUMS,
    "lastfm_track_stats": LASTFM_TRACK_STATS,
}
