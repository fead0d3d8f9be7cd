"""Pairs of near names against comparing all pairs. Names are made up."""

import random

import pytest

from chartlab.operators.near_names import near_names


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rng, name):
    name = list(name)
    for _ in range(rng.randint(1, 3)):
        at = rng.randrange(len(name) + 1)
        name[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "日", " "])
    return "".join(name)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_all_pairs_are_found(spark, max_edits):
    rng = random.Random(6)
    lengths = [1, 2, 3, 5, 8, 12] if max_edits == 3 else [1, 2, 3, 5, 8, 20, 38, 39, 40, 41, 42, 43, 44, 60, 200]
    names = ["".join(rng.choices("abé ", k=k)) for k in lengths for _ in range(4)]
    names += [_edited(rng, n) for n in names for _ in range(3)] + ["", "a", "Ann", "ann"]
    df = spark.createDataFrame([(n,) for n in [*names, *names[:5], None]], "name string")
    distinct = sorted(set(names), key=lambda n: n.encode())
    want = {(a, b, _distance(a, b)) for i, a in enumerate(distinct) for b in distinct[i + 1:] if abs(len(a) - len(b)) <= max_edits}
    got = [tuple(r) for r in near_names(df, max_edits).collect()]
    assert sorted(got) == sorted(w for w in want if w[2] <= max_edits)
