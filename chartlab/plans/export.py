"""Publishing jobs: the five report files, the wide song catalog, table bootstrap and the
songs schema upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.operators import load, profiles, reports
from chartlab.plans.ingest import seeded_store
from chartlab.schemas import SONG_BASE_COLUMNS, STORED_TABLES, TRACK_COLUMNS
from chartlab.session import new_run_dir
from chartlab.sources.csv_reports import read_report_csv, write_report_csv
from chartlab.sources.store import TableStore
from chartlab.sources.tables import Tables

# Report files in file order: (report, header of the name column, header of the value
# column, type of the value column).
REPORT_FILES = (
    ("summary_stats", "metric", "value", "double"),
    ("artist_playcounts", "artist", "total_playcount", "bigint"),
    ("avg_artist_ranks", "artist", "avg_rank", "double"),
    ("artist_frequency", "artist", "frequency", "bigint"),
    ("album_frequency", "album", "frequency", "bigint"),
)


def compute_reports(songs: DataFrame, artists: DataFrame, albums: DataFrame,
                    stats: DataFrame) -> dict[str, DataFrame]:
    """The five reports, each with position and its two file columns."""
    return {
        "summary_stats": reports.summary_stats(songs, stats),
        "artist_playcounts": reports.artist_playcounts(artists, stats),
        "avg_artist_ranks": reports.avg_artist_ranks(songs, artists),
        "artist_frequency": reports.artist_frequency(songs, artists),
        "album_frequency": reports.album_frequency(songs, albums),
    }


def long_form(name: str, report: DataFrame, name_col: str, value_col: str) -> DataFrame:
    return report.select(F.lit(name).alias("report"), F.col("position").cast("int"),
                         F.col(name_col).cast("string").alias("name"),
                         F.col(value_col).cast("double").alias("value"))


def export_reports(computed: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report as ``<out_dir>/<report>.csv``; returns the file paths."""
    paths = {}
    for name, name_col, value_col, _ in REPORT_FILES:
        rows = computed[name].orderBy("position").select(name_col, value_col)
        paths[name] = write_report_csv(rows, out_dir, name)
    return paths


def read_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The report files read back with their schemas, in long form."""
    out = None
    for name, name_col, value_col, value_type in REPORT_FILES:
        back = read_report_csv(spark, paths[name], f"`{name_col}` string, `{value_col}` {value_type}")
        part = long_form(name, back, name_col, value_col)
        out = part if out is None else out.unionByName(part)
    return out


def run_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five files and returns the reports in long form."""
    t = Tables(spark, data_dir)
    computed = compute_reports(t.songs, t.artists, t.albums, t.lastfm_track_stats)
    out_dir = new_run_dir(spark, "report_export")
    export_reports(computed, out_dir)
    out = None
    for name, name_col, value_col, _ in REPORT_FILES:
        part = long_form(name, computed[name], name_col, value_col)
        out = part if out is None else out.unionByName(part)
    return out


def run_report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five files and returns what reading them back gives."""
    t = Tables(spark, data_dir)
    computed = compute_reports(t.songs, t.artists, t.albums, t.lastfm_track_stats)
    paths = export_reports(computed, new_run_dir(spark, "report_csv_roundtrip"))
    return read_reports(spark, paths)


def run_song_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the catalog table and returns it."""
    t = Tables(spark, data_dir)
    path = f"{new_run_dir(spark, 'song_catalog_export')}/song_catalog"
    profiles.song_catalog(load.with_track_columns(t.songs), t.artists, t.albums,
                          t.lastfm_track_stats).write.parquet(path)
    return spark.read.parquet(path)


def table_columns(store: TableStore) -> DataFrame:
    """(table_name, position, column_name, data_type) for the four stored tables."""
    rows = []
    for name in STORED_TABLES:
        df = store.read(name)
        for i, f in enumerate(df.schema.fields, 1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return store.spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def bootstrap_tables(store: TableStore) -> list[str]:
    """Create each stored table that is absent, empty with its schema; existing tables and
    their rows are left untouched. Returns the names created."""
    return [name for name, schema in STORED_TABLES.items() if store.create_if_absent(name, schema)]


def run_table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "table_bootstrap")
    bootstrap_tables(store)
    bootstrap_tables(store)
    return table_columns(store)


def evolve_songs(store: TableStore) -> DataFrame:
    """Bring the stored songs table to all ten columns, adding missing ones as NULL with
    their types. A table that already has them is left as it is."""
    songs = store.read("songs")
    wanted = [n for n, _ in SONG_BASE_COLUMNS + TRACK_COLUMNS]
    if all(c in songs.columns for c in wanted):
        return songs.select(*wanted)
    store.write("songs", load.with_track_columns(songs), mode="replace")
    return store.read("songs")
