"""Response decoding and data-health jobs (read only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlab.operators import growth, quality
from chartlab.sources import responses
from chartlab.sources.tables import Tables


def run_track_response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.track_response_decode(Tables(spark, data_dir).track_responses)


def run_stats_response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.stats_response_decode(Tables(spark, data_dir).stats_responses)


def run_track_response_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.latest_responses(Tables(spark, data_dir).track_responses)


def run_stats_response_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.latest_responses(Tables(spark, data_dir).stats_responses)


def run_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.response_outcomes(t.track_responses, t.stats_responses)


def run_orphan_response_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orphan_response_keys(t.track_responses, t.stats_responses, t.songs, t.artists)


def run_album_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.album_name_drift(t.albums, t.track_responses)


def run_track_refresh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.track_refresh_candidates(t.songs, t.artists, t.track_responses)


def run_referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.referential_check(t.songs, t.artists, t.albums, t.lastfm_track_stats)


def run_artist_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_name_collisions(Tables(spark, data_dir).artists)


def run_monthly_play_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored song's play counts per month, with their growth."""
    t = Tables(spark, data_dir)
    return growth.monthly_play_growth(t.songs, t.artists, t.stats_responses)
