"""Load operators: which chart entries are new, get-or-create of artists and albums, and
the rows that track and statistics enrichment write. Each returns rows; the jobs in
``chartlab.plans`` commit them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.operators.keys import assign_ids, next_id_base
from chartlab.schemas import TRACK_COLUMNS
from chartlab.sources.responses import with_stats_decoded, with_track_decoded

TRACK_COLUMN_NAMES = [n for n, _ in TRACK_COLUMNS]


def stored_song_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct (title, artist) of stored songs, artist being the stored name."""
    return (songs.select("title", "artist_id")
            .join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("title", "artist").distinct())


def new_entries(entries: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Cleaned entries whose (title, artist) matches no stored song, exactly."""
    return entries.join(stored_song_keys(songs, artists), ["title", "artist"], "left_anti")


def first_arrivals(entries: DataFrame) -> DataFrame:
    """One row per (title, artist): rank, page_id and row_pos of the first entry by
    (page_id, row_pos), and the number of entries. ``min_by`` is a partial aggregate."""
    arrival = F.struct("page_id", "row_pos")
    return (entries.groupBy("title", "artist")
            .agg(F.min_by(F.struct("rank", "page_id", "row_pos"), arrival).alias("f"),
                 F.count(F.lit(1)).alias("entries"))
            .select("title", "artist", "f.rank", "f.page_id", "f.row_pos", "entries"))


def new_song_candidates(entries: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs to add: the first arrival of each new (title, artist), with its entry count."""
    return first_arrivals(new_entries(entries, songs, artists))


def name_to_id(artists: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """(artist, artist_id) with one id per name (the lowest), so lookups cannot fan out.
    With ``names`` (a column ``artist``), only those names are looked up."""
    if names is not None:
        artists = artists.join(names.select(F.col("artist").alias("name")).distinct(), "name", "left_semi")
    return artists.groupBy(F.col("name").alias("artist")).agg(F.min("artist_id").alias("artist_id"))


def artist_get_or_create(candidates: DataFrame, artists: DataFrame) -> DataFrame:
    """(artist, artist_id, is_new) for each artist of ``candidates``. Stored names keep their
    id; other names get new ids after the current maximum, in order of first arrival."""
    first = candidates.groupBy("artist").agg(F.min(F.struct("page_id", "row_pos")).alias("a"))
    joined = first.join(name_to_id(artists, first), "artist", "left")
    known = joined.filter(F.col("artist_id").isNotNull()).select(
        "artist", "artist_id", F.lit(False).alias("is_new"))
    fresh = (joined.filter(F.col("artist_id").isNull())
             .select("artist", F.col("a.page_id").alias("page_id"), F.col("a.row_pos").alias("row_pos")))
    fresh = assign_ids(fresh, ["page_id", "row_pos"], next_id_base(artists, "artist_id"), "artist_id")
    return known.unionByName(fresh.select("artist", "artist_id", F.lit(True).alias("is_new")))


def songs_to_add(candidates: DataFrame, artist_ids: DataFrame, songs: DataFrame) -> DataFrame:
    """(song_id, rank, title, artist_id, artist) for each candidate, with new song ids after
    the current maximum in order of first arrival."""
    keyed = candidates.join(artist_ids.select("artist", "artist_id"), "artist")
    added = assign_ids(keyed, ["page_id", "row_pos"], next_id_base(songs, "song_id"), "song_id")
    return added.select("song_id", F.col("rank").cast("int"), "title", "artist_id", "artist")


def with_track_columns(songs: DataFrame) -> DataFrame:
    """songs with all ten columns in stored order; missing track columns are added as NULL."""
    present = set(songs.columns)
    cols = [F.col(n) if n in present else F.lit(None).cast(t).alias(n)
            for n, t in [("song_id", "bigint"), ("rank", "int"), ("title", "string"),
                         ("artist_id", "bigint")] + [(n, t.simpleString()) for n, t in TRACK_COLUMNS]]
    return songs.select(*cols)


def pending_track_lookups(songs: DataFrame, artists: DataFrame, batch_size: int | None = None,
                          after_song_id: int | None = None) -> DataFrame:
    """Songs without track data whose artist is stored, with the search query text."""
    pending = (with_track_columns(songs).filter(F.col("spotify_track_id").isNull())
               .select("song_id", "title", "artist_id")
               .join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
               .select("song_id", "title", "artist",
                       F.concat(F.lit("track:"), "title", F.lit(" artist:"), "artist").alias("query")))
    return _batch(pending, batch_size, after_song_id)


def pending_stats_lookups(songs: DataFrame, artists: DataFrame, stats: DataFrame,
                          batch_size: int | None = None, after_song_id: int | None = None) -> DataFrame:
    """Songs without a statistics row whose artist is stored, with the artist's name."""
    pending = (songs.select("song_id", "artist_id", "title")
               .join(stats.select("song_id"), "song_id", "left_anti")
               .join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
               .select("song_id", "artist_id", "title", "artist"))
    return _batch(pending, batch_size, after_song_id)


# The uncapped pending lists in SQL over the stored tables, used to cross-check the jobs.
PENDING_TRACK_LOOKUPS_SQL = """
SELECT s.song_id, s.title, a.name AS artist, 'track:' || s.title || ' artist:' || a.name AS query
FROM songs s JOIN artists a ON a.artist_id = s.artist_id
WHERE s.spotify_track_id IS NULL
"""

PENDING_STATS_LOOKUPS_SQL = """
SELECT s.song_id, s.artist_id, s.title, a.name AS artist
FROM songs s JOIN artists a ON a.artist_id = s.artist_id
WHERE NOT EXISTS (SELECT 1 FROM lastfm_track_stats l WHERE l.song_id = s.song_id)
"""


def _batch(df: DataFrame, batch_size: int | None, after_song_id: int | None) -> DataFrame:
    if after_song_id is not None:
        df = df.filter(F.col("song_id") > after_song_id)
    if batch_size is not None:
        df = df.orderBy("song_id").limit(batch_size)
    return df


def _chosen(decoded: DataFrame, value: str, latest: bool) -> DataFrame:
    """One decoded response per request key. Bodies are decoded where they are read, so only
    the few decoded fields are shuffled; re-delivered copies can't change which id is highest."""
    if latest:
        return decoded.groupBy("title", "artist").agg(F.max_by(value, "response_id").alias(value))
    return (decoded.filter(F.col(value).isNotNull())
            .groupBy("title", "artist").agg(F.min_by(value, "response_id").alias(value)))


def asked_for(responses: DataFrame, pending: DataFrame, most_keys: int = 1_000_000) -> DataFrame:
    """The responses to the request keys (title, artist) of ``pending`` songs, to be decoded.

    Hashes of the keys, 8 bytes each, go to where the responses are read, so bodies are not
    shuffled. Two keys that share a hash let a response too many through, which the later join on the
    keys themselves drops. With more than ``most_keys`` songs pending, all responses are decoded.
    """
    key = F.xxhash64("title", "artist")
    if pending.limit(most_keys + 1).count() > most_keys:
        return responses
    return responses.join(F.broadcast(pending.select(key.alias("_key"))), key == F.col("_key"), "left_semi")


def chosen_track_responses(responses: DataFrame, latest: bool = True) -> DataFrame:
    """(title, artist, t) per exact request key: the decoded latest response (NULL t for a
    miss), or with ``latest=False`` the earliest response that is a hit."""
    decoded = with_track_decoded(responses.select("title", "artist", "response_id", "body")) \
        .select("title", "artist", "response_id", "t")
    return _chosen(decoded, "t", latest)


def track_hits(pending: DataFrame, chosen: DataFrame) -> DataFrame:
    """Hits for pending songs (song_id, title, artist) from ``chosen_track_responses``."""
    return (pending.select("song_id", "title", "artist").join(chosen, ["title", "artist"])
            .filter(F.col("t").isNotNull()).select("song_id", "t.*"))


def album_get_or_create(hits: DataFrame, albums: DataFrame) -> DataFrame:
    """(album_id, spotify_album_id, album_name, is_new) per external album id of ``hits``.
    Stored ids keep their album_id and name; others get new ids, named after the hit of the
    lowest song_id."""
    brought = (hits.filter(F.col("spotify_album_id").isNotNull()).groupBy("spotify_album_id")
               .agg(F.min_by("album_name", "song_id").alias("album_name"), F.min("song_id").alias("first_song")))
    stored = (albums.join(brought.select("spotify_album_id"), "spotify_album_id", "left_semi")
              .groupBy("spotify_album_id")
              .agg(F.min_by(F.struct("album_id", "album_name"), "album_id").alias("s")))
    joined = brought.join(stored, "spotify_album_id", "left")
    known = joined.filter(F.col("s").isNotNull()).select(
        F.col("s.album_id").alias("album_id"), "spotify_album_id", F.col("s.album_name").alias("album_name"),
        F.lit(False).alias("is_new"))
    fresh = joined.filter(F.col("s").isNull()).select("spotify_album_id", "album_name", "first_song")
    fresh = assign_ids(fresh, ["first_song", "spotify_album_id"], next_id_base(albums, "album_id"), "album_id")
    return known.unionByName(fresh.select("album_id", "spotify_album_id", "album_name",
                                          F.lit(True).alias("is_new")))


def apply_track_hits(songs: DataFrame, hits: DataFrame, album_ids: DataFrame,
                     tried: DataFrame | None = None) -> DataFrame:
    """songs with the six track columns of each hit song replaced. Songs of ``tried`` (a column
    song_id) without a hit end with all six NULL; other songs are unchanged."""
    updates = (hits.join(album_ids.select("spotify_album_id", "album_id"), "spotify_album_id", "left")
               .select("song_id", *[F.col(c).alias(f"_new_{c}") for c in TRACK_COLUMN_NAMES],
                       F.lit(True).alias("_hit")))
    if tried is not None:
        updates = tried.select("song_id").join(updates, "song_id", "left").withColumn("_hit", F.lit(True))
    merged = with_track_columns(songs).join(updates, "song_id", "left")
    hit = F.col("_hit").isNotNull()
    return merged.select("song_id", "rank", "title", "artist_id",
                         *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           for c in TRACK_COLUMN_NAMES])


def chosen_stats_responses(responses: DataFrame, latest: bool = True) -> DataFrame:
    """(title, artist, s) per exact request key: the decoded latest response (NULL s for a
    miss), or with ``latest=False`` the earliest response that is a hit."""
    decoded = with_stats_decoded(responses.select("title", "artist", "response_id", "body")) \
        .select("title", "artist", "response_id", "s")
    return _chosen(decoded, "s", latest)


def stats_hits(pending: DataFrame, chosen: DataFrame) -> DataFrame:
    """(song_id, artist_id, listeners, playcount) for pending songs with a hit."""
    return (pending.select("song_id", "artist_id", "title", "artist").join(chosen, ["title", "artist"])
            .filter(F.col("s").isNotNull())
            .select("song_id", "artist_id", F.col("s.listeners").alias("listeners"),
                    F.col("s.playcount").alias("playcount")))
