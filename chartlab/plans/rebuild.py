"""Recovery of a lost store: the whole song catalogue anew from the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.operators import load
from chartlab.plans.enrich import enrich_stats, enrich_tracks
from chartlab.plans.ingest import chart_entries, ingest_entries
from chartlab.schemas import ALBUMS, ARTISTS, LASTFM_TRACK_STATS, SONGS
from chartlab.session import new_run_dir
from chartlab.sources.store import TableStore
from chartlab.sources.tables import Tables


def rebuild_store(store: TableStore, pages: DataFrame, track_responses: DataFrame, stats_responses: DataFrame) -> DataFrame:
    """Fill an empty store by ingestion and both enrichments; returns one wide row per song."""
    ingest_entries(store, chart_entries(pages))
    enrich_tracks(store, load.chosen_track_responses(track_responses))
    enrich_stats(store, load.chosen_stats_responses(stats_responses))
    artists = store.read("artists", ARTISTS).select("artist_id", F.col("name").alias("artist"))
    stats = store.read("lastfm_track_stats", LASTFM_TRACK_STATS).select("song_id", "listeners", "playcount")
    return (store.read("songs", SONGS).join(artists, "artist_id")
            .join(store.read("albums", ALBUMS), "album_id", "left").join(stats, "song_id", "left")
            .select("title", "artist", "rank", "spotify_track_id", "spotify_track_popularity", "spotify_duration_ms",
                    "spotify_explicit", "spotify_release_year", "spotify_album_id", "album_name", "listeners", "playcount"))


def run_rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """New artists, songs, albums and statistics tables in a run folder, from raw rows alone."""
    t = Tables(spark, data_dir)
    return rebuild_store(TableStore(spark, new_run_dir(spark, "rebuild_from_raw")),
                         t.chart_pages, t.track_responses, t.stats_responses)
