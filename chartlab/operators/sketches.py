"""Approximate summaries with bounded error, computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def stats_quantiles(stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(metric, q, value) for the quantiles of playcount and listeners.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task and merges them; its
    rank error is at most n / accuracy, and every value it returns is one of the column's.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = stats.agg(F.percentile_approx("playcount", qs, accuracy).alias("playcount"),
                    F.percentile_approx("listeners", qs, accuracy).alias("listeners"))
    rows = [F.struct(F.lit(m).alias("metric"), F.lit(q).alias("q"),
                     F.col(m).getItem(i).cast("bigint").alias("value"))
            for m in ("playcount", "listeners") for i, q in enumerate(QUANTILES)]
    return agg.select(F.inline(F.array(*rows)))
