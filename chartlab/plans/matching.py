"""Jobs that match names: which track of a search is the charted song, and which artists may be the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlab.operators import matching, near_names
from chartlab.session import new_run_dir
from chartlab.sources.tables import Tables


def run_track_match_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best track of every stored search with several results, or none.

    The tracks are written once, since their words are first counted and then compared."""
    searches = Tables(spark, data_dir).track_searches
    path = f"{new_run_dir(spark, 'track_match_selection')}/search_items"
    matching.search_items(searches).write.parquet(path)
    items = spark.read.parquet(path)
    return matching.select_tracks(searches, items, matching.common_words(items))


def run_artist_near_names(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of stored artist names within ``max_edits`` edits, as possible misspellings."""
    return near_names.near_names(Tables(spark, data_dir).artists.select("name"), max_edits)
