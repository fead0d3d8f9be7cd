"""Report, chart-dataset and profile jobs over the stored tables, which they never change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlab.operators import profiles, reports, robust_fit, series
from chartlab.session import new_run_dir
from chartlab.sources.tables import Tables


def run_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.summary_stats(t.songs, t.lastfm_track_stats)


def run_artist_playcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.artist_playcounts(t.artists, t.lastfm_track_stats)


def run_avg_artist_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.avg_artist_ranks(t.songs, t.artists)


def run_artist_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.artist_frequency(t.songs, t.artists)


def run_album_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.album_frequency(t.songs, t.albums)


def run_explicit_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.explicit_popularity(Tables(spark, data_dir).songs)


def run_songs_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.songs_per_year(Tables(spark, data_dir).songs)


def run_songs_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.songs_per_decade(Tables(spark, data_dir).songs)


def run_listeners_playcount_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.listeners_playcount_fit(Tables(spark, data_dir).lastfm_track_stats)


def run_playcount_fit_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend line with the smallest sum of absolute errors. The distinct points are written
    once, since every round of the search reads them."""
    path = f"{new_run_dir(spark, 'playcount_fit_robust')}/points"
    robust_fit.loglog_counts(Tables(spark, data_dir).lastfm_track_stats).write.parquet(path)
    return robust_fit.least_absolute_line(spark.read.parquet(path))


def run_listeners_playcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.listeners_playcount_trend(Tables(spark, data_dir).lastfm_track_stats)


def run_artist_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.artist_play_share(run_artist_playcounts(spark, data_dir))


def run_artist_play_share_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.artist_play_share_text_order(run_artist_playcounts(spark, data_dir))


def run_artist_frequency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.artist_frequency_series(run_artist_frequency(spark, data_dir))


def run_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return series.chart_datasets(
        series.artist_frequency_series(reports.artist_frequency(t.songs, t.artists)),
        series.artist_play_share(reports.artist_playcounts(t.artists, t.lastfm_track_stats)),
        series.listeners_playcount_fit(t.lastfm_track_stats),
        series.explicit_popularity(t.songs),
        series.songs_per_decade(t.songs))


def run_artist_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.artist_catalog_summary(t.artists, t.songs, t.lastfm_track_stats)


def run_album_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.album_catalog_summary(t.albums, t.songs)


def run_enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.enrichment_coverage(t.songs, t.lastfm_track_stats)


def run_popularity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.popularity_by_year(Tables(spark, data_dir).songs)


def run_explicit_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.explicit_share_by_decade(Tables(spark, data_dir).songs)


def run_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duration_histogram(Tables(spark, data_dir).songs)


def run_rank_band_playcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.rank_band_playcounts(t.songs, t.lastfm_track_stats)


def run_top_songs_by_playcount(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.top_songs_by_playcount(t.songs, t.artists, t.lastfm_track_stats, k)


def run_artist_loglog_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.artist_loglog_fits(t.lastfm_track_stats, t.artists)


def run_playcount_fit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    fit = series.listeners_playcount_fit(t.lastfm_track_stats)
    return profiles.playcount_fit_residuals(t.lastfm_track_stats, t.songs, t.artists, fit)


def run_stats_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from chartlab.operators.sketches import stats_quantiles
    return stats_quantiles(Tables(spark, data_dir).lastfm_track_stats)
