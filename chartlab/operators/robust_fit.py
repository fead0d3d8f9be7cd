"""The trend of plays on listeners as a line that a few extreme tracks can't bend.

The line has the smallest sum of absolute errors. It is found by least squares with weights: each
round gives a point the inverse of its last error as weight, so far-off points lose their pull. A
round is one aggregate over the distinct points. Each round also proves a lower bound for the sum of
any line, and the search ends once the best line so far is within ``tolerance`` of it.

The bound: let u be the points' weighted errors after a round, scaled to lie within -1 and 1. Least
squares makes the u sum up to zero, also when multiplied by x. So for any line, the sum of
u * (y - line) is the sum of u * y, and it can't exceed the line's sum of absolute errors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT = "slope double, intercept double, abs_error double, points bigint"


def loglog_counts(stats: DataFrame) -> DataFrame:
    """Distinct points (x, y, n): log10 of listeners and of plays, both positive, and how often."""
    return (stats.filter((F.col("listeners") > 0) & (F.col("playcount") > 0)).groupBy("listeners", "playcount")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.log10("listeners").alias("x"), F.log10("playcount").alias("y"), "n"))


def least_absolute_line(points: DataFrame, tolerance: float = 0.001, max_rounds: int = 200) -> DataFrame:
    """One row: slope, intercept, abs_error (the sum of absolute errors) and points.

    ``points`` has x, y and n and is read once per round, so it should be a stored table. The line
    is NULL with fewer than two points or if all x are equal. If ``max_rounds`` end first, the best
    line so far is returned.
    """
    x, y, n = F.col("x"), F.col("y"), F.col("n")
    count, mean_x, mean_y, low, high = points.agg(
        F.sum("n"), F.sum(x * n) / F.sum("n"), F.sum(y * n) / F.sum("n"), F.min("x"), F.max("x")).first()
    spark = points.sparkSession
    if not count or count < 2 or low == high:
        return spark.createDataFrame([(None, None, None, count or 0)], FIT)
    x, y = x - mean_x, y - mean_y

    def sums(weight: Column) -> list[Column]:
        return [F.sum(weight * c) for c in (F.lit(1.0), x, y, x * x, x * y)]

    def solve(w: float, wx: float, wy: float, wxx: float, wxy: float) -> tuple[float, float]:
        slope = (w * wxy - wx * wy) / (w * wxx - wx * wx)
        return slope, (wy - slope * wx) / w

    weight, line = F.lit(1.0), solve(*points.agg(*sums(n)).first())
    best, bound, floor = (math.inf, line), 0.0, 1e-3
    for _ in range(max_rounds):
        error = y - (F.lit(line[0]) * x + F.lit(line[1]))
        next_weight = 1 / F.greatest(F.abs(error), F.lit(floor))
        total, largest, dual, *weighted = points.agg(
            F.sum(F.abs(error) * n), F.max(F.abs(weight * error)), F.sum(weight * error * y * n), *sums(next_weight * n)).first()
        best = min(best, (total, line))
        bound = max(bound, dual / largest if largest else 0.0)
        if best[0] <= bound * (1 + tolerance) or best[0] <= 1e-7 * count:
            break
        # Errors below the floor weigh alike, which costs half the tolerance at most.
        weight, line, floor = next_weight, solve(*weighted), max(total / count * tolerance, 1e-12)
    total, (slope, intercept) = best
    return spark.createDataFrame([(slope, intercept + mean_y - slope * mean_x, total, count)], FIT)
