"""Top-k with 1-based positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its own k best
    rows and only those meet in one task, so the numbering window sees at most k rows.
    ``order`` must be total, or positions among ties are arbitrary.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), "*")
