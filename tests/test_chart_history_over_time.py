"""Rolling distinct counts and plays as of a chart week, against plain Python. Names are made up."""

import datetime
import json
import random

from chartlab.operators import asof, sketch_history
from chartlab.schemas import RESPONSES

POSITIONS = "market string, chart string, chart_date date, row_pos int, rank int, title string, artist string"
START = datetime.date(2024, 1, 6)


def _positions(weeks=70, per_week=60):
    rng = random.Random(8)
    rows = []
    for week in range(0, weeks, 1):
        for market, chart in (("us", "hot"), ("us", "new"), ("uk", "hot")):
            if rng.random() < 0.9:
                day = START + datetime.timedelta(7 * week)
                rows += [(market, chart, day, i, i, f"t{rng.randrange(3000)}", f"a{int(rng.expovariate(0.01))}")
                         for i in range(1, per_week + 1)]
    return rows + [(None, None, None, i, i, "t1", "a1") for i in range(3)]


def test_rolling_distincts_are_close(spark):
    rows = _positions()
    sketches = sketch_history.weekly_sketches(spark.createDataFrame(rows, POSITIONS))
    got = {(r.market, r.chart, r.chart_date): (r.artists_est, r.songs_est) for r in sketch_history.rolling_distincts(sketches).collect()}
    dated = [r for r in rows if r[2]]
    keys = {r[:3] for r in dated} | {(None, None, r[2]) for r in dated}
    assert got.keys() == keys
    for market, chart, day in keys:
        seen = [r for r in dated if day - datetime.timedelta(364) < r[2] <= day and (market is None or r[:2] == (market, chart))]
        for estimate, exact in zip(got[market, chart, day], (len({r[6] for r in seen}), len({r[5:] for r in seen}))):
            assert abs(estimate - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def test_plays_asof_takes_last_usable_response_before_the_week(spark):
    rng = random.Random(3)
    rows = [(m, c, d, i, r, f"t{int(t[1:]) % 6}", f"a{int(a[1:]) % 2}") for m, c, d, i, r, t, a in _positions(12, 5)]
    responses = []
    for i in range(400):
        at = datetime.datetime.combine(START, datetime.time()) + datetime.timedelta(hours=rng.choice([12, 24]) * rng.randrange(-20, 180))
        body = rng.choice([None, "{", json.dumps({"track": {"listeners": str(i), "playcount": i}}),
                           json.dumps({"track": {"listeners": str(i), "playcount": 2 * i}})])
        responses.append((i, f"t{rng.randrange(7)}", f"a{rng.randrange(2)}", at, body))
    got = asof.plays_asof(spark.createDataFrame(rows, POSITIONS), spark.createDataFrame(responses + responses[:9], RESPONSES)).collect()

    def known(row):
        usable = [(at, i, json.loads(b)["track"]) for i, t, a, at, b in responses if b and b != "{" and (t, a) == row[5:]
                  and row[2] and at < datetime.datetime.combine(row[2], datetime.time())]
        if not usable:
            return None, None, None
        at, _, track = max(usable, key=lambda u: u[:2])
        return at, int(track["listeners"]), track["playcount"]

    assert sorted(map(str, (tuple(r) for r in got))) == sorted(str((*r, *known(r))) for r in rows)
