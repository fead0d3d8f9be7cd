"""Streaming jobs over the raw tables of a folder, each in a fresh run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.plans.ingest import seeded_store
from chartlab.schemas import ARTISTS, LASTFM_TRACK_STATS, SONGS, SONGS_BASE
from chartlab.sources.tables import Tables, table_path
from chartlab.streaming import any_order, jobs


def run_response_landing_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "response_landing_dedupe")
    sources = {"track": table_path(data_dir, "track_responses"),
               "stats": table_path(data_dir, "stats_responses")}
    return jobs.land_responses(spark, sources, f"{store.root}/landed", f"{store.root}/_checkpoint")


def run_chart_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs added over the whole stream, with their artist names."""
    store = seeded_store(spark, data_dir, "chart_stream_ingest")
    jobs.stream_chart_ingest(store, table_path(data_dir, "chart_pages"), f"{store.root}/_checkpoint")
    return added_songs(store, Tables(spark, data_dir).songs)


def run_chart_stream_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs added over a stream of pages in any order, ranked by their first entry."""
    store = seeded_store(spark, data_dir, "chart_stream_any_order")
    songs = any_order.stream_chart_ingest_any_order(store, table_path(data_dir, "chart_pages"), f"{store.root}/_checkpoint")
    return songs.read().filter("streamed").select("song_id", "rank", "title", "artist_id", "artist")


def added_songs(store, seed_songs: DataFrame) -> DataFrame:
    return (store.read("songs", SONGS_BASE).join(seed_songs.select("song_id"), "song_id", "left_anti")
            .join(store.read("artists", ARTISTS).select("artist_id", F.col("name").alias("artist")), "artist_id", "left")
            .select("song_id", "rank", "title", "artist_id", "artist"))


def run_track_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "track_enrich_stream")
    jobs.stream_track_enrich(store, table_path(data_dir, "track_responses"), f"{store.root}/_checkpoint")
    return store.read("songs", SONGS)


def run_stats_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows added over the whole stream."""
    store = seeded_store(spark, data_dir, "stats_enrich_stream")
    jobs.stream_stats_enrich(store, table_path(data_dir, "stats_responses"), f"{store.root}/_checkpoint")
    return (store.read("lastfm_track_stats", LASTFM_TRACK_STATS)
            .join(Tables(spark, data_dir).lastfm_track_stats.select("song_id"), "song_id", "left_anti"))
