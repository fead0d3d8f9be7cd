"""Streaming versions of landing, ingestion and enrichment.

Raw tables are read as file streams. Each job keeps its progress in a checkpoint folder, so
a restarted query resumes after the last committed micro-batch. Landing de-duplicates by
response_id in the state store. The other jobs apply the batch jobs to each micro-batch
through ``foreachBatch``; those derive their pending work from the committed tables, so
replaying a batch adds nothing and the result does not depend on where batches split.
No watermark is used: a late row (an old fetched_at) is processed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.plans.enrich import enrich_stats, enrich_tracks, stats_responses_for, track_responses_for
from chartlab.plans.ingest import chart_entries, ingest_entries
from chartlab.schemas import CHART_PAGES, RESPONSES
from chartlab.sources.store import TableStore


def stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch a folder. A table stored as one file is watched through a glob
    that matches exactly that file name (its last character as a one-letter class)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    path = stream_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_stream(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def land_responses(spark: SparkSession, sources: dict[str, str], out_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Land raw response streams (source name -> path) into one table at ``out_path``, with
    one row per (source, response_id). Copies are dropped by the state store, also when they
    arrive in a later batch; the file sink's log makes each batch land exactly once."""
    streams = None
    for source, path in sources.items():
        s = read_stream(spark, path, RESPONSES, max_files_per_trigger).select(
            F.lit(source).alias("source"), "response_id", "title", "artist", "fetched_at", "body")
        streams = s if streams is None else streams.unionByName(s)
    landed = streams.dropDuplicates(["source", "response_id"])
    run_stream(landed.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint)
    return spark.read.parquet(out_path)


def stream_chart_ingest(store: TableStore, pages_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Ingest chart pages as they land: each micro-batch is one chart ingestion."""
    spark = store.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_entries(store, store.materialize(chart_entries(batch), f"stream_entries_{batch_id}"))

    run_stream(read_stream(spark, pages_path, CHART_PAGES, max_files_per_trigger).writeStream.foreachBatch(apply),
         checkpoint)


def stream_track_enrich(store: TableStore, responses_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Apply track responses as they land. Within a batch a pending song takes its earliest
    hit; songs filled by earlier batches are no longer pending, so they never change."""
    spark = store.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        enrich_tracks(store, store.materialize(track_responses_for(store, batch, latest=False),
                                              f"stream_tracks_{batch_id}"), clear_misses=False)

    run_stream(read_stream(spark, responses_path, RESPONSES, max_files_per_trigger).writeStream.foreachBatch(apply),
         checkpoint)


def stream_stats_enrich(store: TableStore, responses_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Append play statistics as responses land; each waiting song takes its earliest hit."""
    spark = store.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        enrich_stats(store, store.materialize(stats_responses_for(store, batch, latest=False),
                                             f"stream_stats_{batch_id}"))

    run_stream(read_stream(spark, responses_path, RESPONSES, max_files_per_trigger).writeStream.foreachBatch(apply),
         checkpoint)
