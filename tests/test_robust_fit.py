"""The least-absolute-error line against trying the lines through all pairs of points."""

import itertools
import random

from chartlab.operators.robust_fit import least_absolute_line


def _total(points, slope, intercept):
    return sum(n * abs(y - slope * x - intercept) for x, y, n in points)


def _smallest(points):
    lines = [((b[1] - a[1]) / (b[0] - a[0]), a) for a, b in itertools.combinations(points, 2) if a[0] != b[0]]
    return min(_total(points, slope, a[1] - slope * a[0]) for slope, a in lines)


def _fit(spark, points):
    return least_absolute_line(spark.createDataFrame(points, "x double, y double, n long").coalesce(1).cache()).first()


def test_close_to_the_smallest_sum_despite_outliers(spark):
    rng = random.Random(1)
    line = [(x / 7, 1.2 * x / 7 + rng.gauss(0, 0.1), rng.randint(1, 3)) for x in range(40)]
    wild = line + [(x / 3, 50.0 + x, 1) for x in range(8)]
    for points in (line, wild, [(0.0, 0.0, 1), (1.0, 2.0, 1)], [(0.0, 1.0, 5), (1.0, 1.0, 1), (2.0, 9.0, 2)]):
        fit, best = _fit(spark, points), _smallest(points)
        assert fit.abs_error <= max(1.001 * best, best + 1e-6 * fit.points) + 1e-12
        assert abs(fit.abs_error - _total(points, fit.slope, fit.intercept)) < 1e-6 and fit.points == sum(p[2] for p in points)
    assert abs(_fit(spark, wild).slope - 1.2) < 0.1


def test_no_line(spark):
    for points, count in (([(1.0, 2.0, 1)], 1), ([(1.0, 2.0, 3), (1.0, 5.0, 1)], 4)):
        assert tuple(_fit(spark, points)) == (None, None, None, count)
    empty = spark.createDataFrame([], "x double, y double, n long")
    assert tuple(least_absolute_line(empty).first()) == (None, None, None, 0)
