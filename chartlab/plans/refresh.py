"""Track refresh: bring stored track data up to date from the latest responses.

Songs live in partitions by a hash of song_id here. A run writes only the partitions of songs whose
values really change, so a capped run of 25 songs rewrites 25 partitions at most, however many songs
are stored, and a rerun writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.operators import load
from chartlab.plans.ingest import seeded_store
from chartlab.schemas import ALBUMS, ARTISTS, SONGS, TRACK_COLUMNS
from chartlab.sources.partitions import PartitionedTable, hashed_table, upsert
from chartlab.sources.responses import TRACK_RESPONSE_DECODE_SQL
from chartlab.sources.store import TableStore
from chartlab.sources.tables import Tables

# run_track_refresh in SQL over the stored tables, used to cross-check the job.
TRACK_REFRESH_SQL = f"""
WITH latest AS (SELECT title, artist, max(response_id) AS response_id FROM track_responses GROUP BY title, artist),
decoded AS ({TRACK_RESPONSE_DECODE_SQL}),
tried AS (SELECT s.song_id, d.* FROM songs s JOIN artists a ON a.artist_id = s.artist_id
          JOIN latest l ON l.title = s.title AND l.artist = a.name JOIN decoded d ON d.response_id = l.response_id),
stored AS (SELECT spotify_album_id, min(album_id) AS album_id FROM albums GROUP BY spotify_album_id),
brought AS (SELECT spotify_album_id, min(song_id) AS first_song FROM tried
            WHERE spotify_album_id IS NOT NULL GROUP BY spotify_album_id),
fresh AS (SELECT b.spotify_album_id, (SELECT coalesce(max(album_id), 0) FROM albums)
                 + row_number() OVER (ORDER BY first_song, spotify_album_id) AS album_id
          FROM brought b WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.spotify_album_id = b.spotify_album_id)),
ids AS (SELECT * FROM stored UNION ALL SELECT * FROM fresh)
SELECT s.song_id, s.rank, s.title, s.artist_id,
       CASE WHEN t.song_id IS NULL THEN s.spotify_track_id ELSE t.spotify_track_id END AS spotify_track_id,
       CASE WHEN t.song_id IS NULL THEN s.spotify_track_popularity ELSE t.spotify_track_popularity END
           AS spotify_track_popularity,
       CASE WHEN t.song_id IS NULL THEN s.spotify_duration_ms ELSE t.spotify_duration_ms END AS spotify_duration_ms,
       CASE WHEN t.song_id IS NULL THEN s.album_id ELSE i.album_id END AS album_id,
       CASE WHEN t.song_id IS NULL THEN s.spotify_explicit ELSE CASE WHEN t.hit THEN t.spotify_explicit END END
           AS spotify_explicit,
       CASE WHEN t.song_id IS NULL THEN s.spotify_release_year ELSE t.spotify_release_year END AS spotify_release_year
FROM songs s LEFT JOIN tried t ON t.song_id = s.song_id LEFT JOIN ids i ON i.spotify_album_id = t.spotify_album_id
"""


def songs_by_id(store: TableStore, buckets: int = 64) -> PartitionedTable:
    """The store's songs in partitions by song_id, filled from its songs table on first use."""
    table = hashed_table(store.spark, store.root, "songs_by_id", SONGS, ["song_id"], buckets)
    if not table.folders():
        table.write(load.with_track_columns(store.read("songs", SONGS)))
    return table


def refresh_tracks(store: TableStore, songs: PartitionedTable, responses: DataFrame, batch_size: int | None = None,
                   after_song_id: int | None = None) -> int:
    """One refresh run over all songs that have a response, or over the ``batch_size`` lowest
    song_ids above ``after_song_id``. Returns the number of partitions written.

    A hit gives all six track columns, a miss clears them. New albums are committed before songs.
    """
    artists = store.read("artists", ARTISTS).select("artist_id", F.col("name").alias("artist"))
    keyed = songs.read().join(artists, "artist_id")
    if after_song_id is not None:
        keyed = keyed.filter(F.col("song_id") > after_song_id)
    if batch_size is not None:
        keyed = keyed.orderBy("song_id").limit(batch_size)
        responses = responses.join(F.broadcast(keyed.select("title", "artist").distinct()), ["title", "artist"], "left_semi")
    tried = store.materialize(keyed.join(load.chosen_track_responses(responses), ["title", "artist"]), "tried_tracks")
    hits = tried.filter(F.col("t").isNotNull()).select("song_id", "t.*")
    ids = store.materialize(load.album_get_or_create(hits, store.read("albums", ALBUMS)), "album_ids")
    new_albums = ids.filter("is_new").select("album_id", "spotify_album_id", "album_name")
    if new_albums.count():
        store.write("albums", new_albums)
    found = tried.withColumn("spotify_album_id", F.col("t.spotify_album_id")).join(
        ids.select("spotify_album_id", F.col("album_id").alias("new_album_id")), "spotify_album_id", "left")
    new = {name: F.col("new_album_id") if name == "album_id" else F.col(f"t.{name}") for name, _ in TRACK_COLUMNS}
    differs = ~F.struct(*[F.col(name) for name in new]).eqNullSafe(F.struct(*[c.alias(n) for n, c in new.items()]))
    changed = found.filter(differs).select("song_id", "rank", "title", "artist_id", *[c.alias(n) for n, c in new.items()])
    return upsert(songs, store.materialize(changed, "changed_songs"), ["song_id"])


def run_track_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored songs with the track data of their latest responses."""
    store = seeded_store(spark, data_dir, "track_refresh")
    songs = songs_by_id(store)
    refresh_tracks(store, songs, Tables(spark, data_dir).track_responses)
    return songs.read()
