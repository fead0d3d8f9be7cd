"""Reading the stored tables and raw inputs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "artists", "songs", "albums", "lastfm_track_stats",
    "chart_pages", "track_responses", "stats_responses", "damaged_pages", "track_searches",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (a Parquet file or folder named <name>.parquet)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).songs`` scans songs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def paths(self, names=TABLE_NAMES) -> dict[str, str]:
        return {n: table_path(self.data_dir, n) for n in names}
