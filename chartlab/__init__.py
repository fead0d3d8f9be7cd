"""chartlab: music-chart ingestion, enrichment and reporting as Spark DataFrame jobs.

Raw inputs are tables of already-fetched chart pages and lookup responses. Stored state is
the artist, song, album and play-statistics tables. Every operator is a function from
DataFrames to DataFrames; only the jobs in ``chartlab.plans`` and ``chartlab.streaming``
read or write storage.
"""

__all__ = ["schemas", "session"]
