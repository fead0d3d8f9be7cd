"""Chart ingestion from pages that land in any order, such as old weeks fetched later.

A song's rank is that of its first entry by (page_id, row_pos), whenever that entry lands. A streaming
aggregate keeps each song's first entry so far as state and passes on the songs for which it has
changed. Those are then added to the stored songs, or have their rank corrected there.

Songs lie in partitions by a hash of title and artist, so a micro-batch reads and rewrites only the
partitions of the songs that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlab.operators import load
from chartlab.plans.ingest import chart_entries
from chartlab.schemas import ARTISTS, CHART_PAGES, SONGS_BASE
from chartlab.sources.partitions import PartitionedTable, hashed_table, upsert
from chartlab.sources.store import TableStore
from chartlab.streaming.jobs import read_stream, run_stream

# ``streamed`` tells songs that the stream added from those stored before it began.
SONGS_BY_NAME = T.StructType([*SONGS_BASE, T.StructField("artist", T.StringType()), T.StructField("streamed", T.BooleanType())])
_KEY = ["title", "artist"]


def songs_by_name(store: TableStore, buckets: int = 64) -> PartitionedTable:
    """The store's songs with their artist names, filled from its songs table on first use."""
    table = hashed_table(store.spark, store.root, "songs_by_name", SONGS_BY_NAME, _KEY, buckets)
    if not table.folders():
        names = store.read("artists", ARTISTS).select("artist_id", F.col("name").alias("artist"))
        table.write(store.read("songs", SONGS_BASE).join(names, "artist_id").withColumn("streamed", F.lit(False)))
    return table


def apply_first_entries(store: TableStore, songs: PartitionedTable, first: DataFrame) -> int:
    """Add the songs of ``first`` (title, artist, rank, page_id, row_pos) that aren't stored, and
    correct the rank of streamed ones. Songs from before the stream stay as they are. Returns the
    number of partitions written: none if nothing is new, as for a repeated batch."""
    stored = songs.read(songs.parts_of(first)).select(*_KEY, "song_id", "artist_id", "streamed", F.col("rank").alias("old_rank"))
    found = store.materialize(first.join(stored, _KEY, "left"), "first_entries")
    corrected = found.filter(F.col("streamed") & (F.col("rank") != F.col("old_rank"))).select(*SONGS_BY_NAME.names)
    fresh = found.filter(F.col("song_id").isNull()).select(*_KEY, "rank", "page_id", "row_pos")
    ids = store.materialize(load.artist_get_or_create(fresh, store.read("artists", ARTISTS)), "artist_ids")
    new_artists = ids.filter("is_new").select("artist_id", F.col("artist").alias("name"))
    if new_artists.count():
        store.write("artists", new_artists)
    added = load.songs_to_add(fresh, ids, songs.read()).withColumn("streamed", F.lit(True))
    return upsert(songs, store.materialize(corrected.unionByName(added), "changed_songs"), _KEY)


def stream_chart_ingest_any_order(store: TableStore, pages_path: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> PartitionedTable:
    """Ingest all pages that have landed and return the songs. The checkpoint holds both progress
    and state, so a later call goes on where this one ends."""
    songs = songs_by_name(store)
    entries = chart_entries(read_stream(store.spark, pages_path, CHART_PAGES, max_files_per_trigger))
    first = entries.groupBy(*_KEY).agg(F.min_by(F.struct("rank", "page_id", "row_pos"), F.struct("page_id", "row_pos")).alias("f"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_first_entries(store, songs, store.materialize(batch.select(*_KEY, "f.*"), f"changed_entries_{batch_id}"))

    run_stream(first.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return songs
