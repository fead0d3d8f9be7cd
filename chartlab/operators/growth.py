"""Play counts over time, from all statistics responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlab.sources.responses import STATS_RESPONSE_DECODE_SQL, with_stats_decoded

# monthly_play_growth in SQL over songs, artists and stats_responses, used to cross-check the job.
MONTHLY_PLAY_GROWTH_SQL = f"""
WITH decoded AS ({STATS_RESPONSE_DECODE_SQL}),
fetched AS (SELECT DISTINCT response_id, fetched_at FROM stats_responses),
hits AS (SELECT s.song_id, CAST(date_trunc('month', f.fetched_at) AS DATE) AS month, d.listeners, d.playcount,
                row_number() OVER (PARTITION BY s.song_id, date_trunc('month', f.fetched_at)
                                   ORDER BY f.fetched_at DESC, d.response_id DESC) AS age
         FROM decoded d JOIN fetched f USING (response_id)
         JOIN artists a ON a.name = d.artist JOIN songs s ON s.artist_id = a.artist_id AND s.title = d.title
         WHERE d.hit AND f.fetched_at IS NOT NULL)
SELECT song_id, month, listeners, playcount,
       playcount - lag(playcount) OVER (PARTITION BY song_id ORDER BY month) AS growth
FROM hits WHERE age = 1
"""


def monthly_play_growth(songs: DataFrame, artists: DataFrame, responses: DataFrame) -> DataFrame:
    """Per stored song and month with a usable response: the counts of the month's last one,
    and how many plays were added since the song's previous month here (NULL for its first).

    Bodies are decoded where they are read and reduced to one row per request key and month
    before songs are joined. Responses without a fetch time belong to no month.
    """
    decoded = with_stats_decoded(responses.select("title", "artist", "response_id", "fetched_at", "body"))
    monthly = (decoded.filter(F.col("s").isNotNull() & F.col("fetched_at").isNotNull())
               .groupBy("title", "artist", F.trunc("fetched_at", "month").alias("month"))
               .agg(F.max_by("s", F.struct("fetched_at", "response_id")).alias("s")))
    keys = (songs.select("song_id", "title", "artist_id")
            .join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("song_id", "title", "artist"))
    counts = monthly.join(keys, ["title", "artist"]).select("song_id", "month", "s.listeners", "s.playcount")
    before = F.lag("playcount").over(Window.partitionBy("song_id").orderBy("month"))
    return counts.withColumn("growth", F.col("playcount") - before)
