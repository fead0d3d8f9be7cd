"""Chart-page jobs: extraction, quarantine, validation, credit cleaning and weekly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.operators import asof, extract, history, sketch_history
from chartlab.session import new_run_dir
from chartlab.sources.chart_html import chart_rows
from chartlab.sources.mended_html import mended
from chartlab.sources.tables import Tables


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_chart_entry_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.chart_entry_extract(Tables(spark, data_dir).chart_pages)


def run_malformed_page_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the pages set aside as damaged, by the recovery rules of ``mended_html``."""
    rows = _write_and_read(chart_rows(Tables(spark, data_dir).damaged_pages, mended),
                           f"{new_run_dir(spark, 'damaged_pages')}/chart_rows")
    return extract.recovered_entries(rows)


def run_artist_credit_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.artist_credit_clean(run_chart_entry_extract(spark, data_dir))


def run_chart_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rejected rows to a quarantine table and returns it."""
    rows = chart_rows(Tables(spark, data_dir).chart_pages)
    return _write_and_read(extract.chart_row_quarantine(rows),
                           f"{new_run_dir(spark, 'chart_row_quarantine')}/quarantine")


def run_chart_page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the page statuses and the list of pages to refetch (any status but 'ok');
    returns the statuses."""
    pages = Tables(spark, data_dir).chart_pages
    run = new_run_dir(spark, "chart_page_validation")
    statuses = _write_and_read(extract.chart_page_validation(pages, chart_rows(pages)), f"{run}/page_status")
    statuses.filter(F.col("status") != "ok").select("page_id", "url", "status") \
        .write.mode("errorifexists").parquet(f"{run}/refetch")
    return statuses


def run_chart_page_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.chart_page_latest(Tables(spark, data_dir).chart_pages)


def parsed_pages(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """(page_id and url of every page, chart rows of every page). Pages are parsed where they
    are read, once, and only the parsed rows are written and used from then on."""
    pages = Tables(spark, data_dir).chart_pages
    return pages.select("page_id", "url"), _write_and_read(chart_rows(pages), f"{run_dir}/chart_rows")


def history_of(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """The weekly chart history: entries of the latest fetch of each url."""
    return history.chart_positions(*parsed_pages(spark, data_dir, new_run_dir(spark, label)))


def history_table(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """The chart history written once to a run folder and read back, for jobs that use it
    several times."""
    run_dir = new_run_dir(spark, label)
    return _write_and_read(history.chart_positions(*parsed_pages(spark, data_dir, run_dir)), f"{run_dir}/chart_positions")


def run_chart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the chart history table and returns it."""
    return history_table(spark, data_dir, "chart_positions")


def run_song_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.song_chart_runs(history_of(spark, data_dir, "song_chart_runs"))


def run_weekly_chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weekly_chart_movement(history_table(spark, data_dir, "weekly_chart_movement"))


def run_artist_weekly_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.artist_weekly_presence(history_of(spark, data_dir, "artist_weekly_presence"))


def run_credit_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.credit_variants(extract.chart_entry_extract(t.chart_pages), t.artists)


def run_chart_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.chart_distinct_counts(history_table(spark, data_dir, "chart_distinct_counts"))


def run_chart_heavy_artists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.chart_heavy_artists(history_of(spark, data_dir, "chart_heavy_artists"))


def run_year_end_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs of each chart ranked by the points they collected over a calendar year."""
    return history.year_end_chart(history_of(spark, data_dir, "year_end_chart"))


def run_artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which artists share credits, over the latest fetch of every chart week."""
    return history.artist_collaborations(history.latest_entries(
        *parsed_pages(spark, data_dir, new_run_dir(spark, "artist_collaborations"))))


def run_chart_rolling_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct artists and songs in the 52 weeks up to each chart week. Writes one
    sketch row per chart week, from which any range of weeks can be answered."""
    run = new_run_dir(spark, "chart_rolling_distincts")
    positions = history.chart_positions(*parsed_pages(spark, data_dir, run))
    return sketch_history.rolling_distincts(
        _write_and_read(sketch_history.weekly_sketches(positions), f"{run}/weekly_sketches"))


def run_chart_plays_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chart entry with the play statistics known when its week began."""
    return asof.plays_asof(history_table(spark, data_dir, "chart_plays_asof"), Tables(spark, data_dir).stats_responses)
