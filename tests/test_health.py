"""Data-health checks and the quantile sketch, on small hand-built tables with odd rows.

Names, titles and response bodies below are made up for the tests.
"""

import json
import random

from chartlab.operators import quality, sketches
from chartlab.schemas import ALBUMS, ARTISTS, LASTFM_TRACK_STATS, RESPONSES, SONGS


def _body(track_id, album_id, album_name, popularity=50, duration=180000):
    item = {"id": track_id, "name": "x", "popularity": popularity, "duration_ms": duration,
            "explicit": False, "album": {"id": album_id, "name": album_name, "release_date": "2001"}}
    return json.dumps({"tracks": {"items": [item]}})


MISS = json.dumps({"tracks": {"items": []}})


def _responses(spark, rows):
    return spark.createDataFrame([(rid, t, a, None, b) for rid, t, a, b in rows], RESPONSES)


def test_artist_name_collisions(spark):
    artists = spark.createDataFrame([
        (1, "Big Star"), (2, "big  star"), (3, "Big Star "), (4, "Big Star"),
        (5, "Beyoncé"), (6, "BEYONCÉ"), (7, "Beyonce"), (8, "Solo"), (9, "\tsolo\n"),
    ], ARTISTS)
    got = {r.folded: (r.artists, r.names) for r in quality.artist_name_collisions(artists).collect()}
    assert got == {
        "big star": (4, ["Big Star", "Big Star ", "big  star"]),
        "beyoncé": (2, ["BEYONCÉ", "Beyoncé"]),
        "solo": (2, ["\tsolo\n", "Solo"]),
    }


def _songs(spark, rows):
    """rows of (song_id, title, artist_id, track_id, popularity, duration_ms, album_id)."""
    return spark.createDataFrame([(sid, 1, t, aid, tid, pop, dur, alb, 0, 2001)
                                  for sid, t, aid, tid, pop, dur, alb in rows], SONGS)


def test_orphan_response_keys(spark):
    artists = spark.createDataFrame([(1, "Nova"), (2, "Echo")], ARTISTS)
    songs = _songs(spark, [(10, "Rain", 1, None, None, None, None), (11, "rain", 1, None, None, None, None),
                           (12, "Sun", 2, None, None, None, None)])
    track = _responses(spark, [
        (1, "Rain", "Nova", MISS),            # exact key: not an orphan
        (2, "RAIN ", "nova", MISS),           # folds onto songs 10 and 11: lowest is 10
        (3, "RAIN ", "nova", MISS),
        (3, "RAIN ", "nova", MISS),           # a re-delivered copy counts once
        (4, "Moon", "Nova", MISS),            # matches nothing
        (5, "Sun", "Echo ", MISS),
    ])
    stats = _responses(spark, [(6, "sun", "echo", None), (7, "Sun", "Echo", None)])
    got = sorted(tuple(r) for r in quality.orphan_response_keys(track, stats, songs, artists).collect())
    assert got == [("stats", "sun", "echo", 1, 12),
                   ("track", "Moon", "Nova", 1, None),
                   ("track", "RAIN ", "nova", 2, 10),
                   ("track", "Sun", "Echo ", 1, 12)]


def test_album_name_drift(spark):
    albums = spark.createDataFrame([(1, "A1", "Hits"), (2, "A2", "Live"), (3, "A3", None), (4, None, "Lost")],
                                   ALBUMS)
    track = _responses(spark, [
        (1, "t1", "a", _body("x1", "A1", "Hits")),          # same name: no drift
        (2, "t2", "a", _body("x2", "A1", "Hits (Deluxe)")),
        (3, "t3", "a", _body("x3", "A1", "Hits (Deluxe)")),
        (4, "t4", "a", _body("x4", "A1", "HITS")),
        (5, "t5", "a", _body("x5", "A2", "Old name")),      # superseded by response 6 for the same key
        (6, "t5", "a", _body("x5", "A2", "Live")),
        (7, "t6", "a", _body("x6", "A3", "Named now")),     # a stored NULL name differs from text
        (8, "t7", "a", MISS),
    ])
    got = sorted(tuple(r) for r in quality.album_name_drift(albums, track).collect())
    assert got == [(1, "Hits", ["HITS", "Hits (Deluxe)"], 3), (3, None, ["Named now"], 1)]


def test_track_refresh_candidates(spark):
    artists = spark.createDataFrame([(1, "Nova")], ARTISTS)
    songs = _songs(spark, [
        (10, "Same", 1, "x1", 50, 180000, 1),
        (11, "NewId", 1, "x2", 50, 180000, 1),
        (12, "NewPop", 1, "x3", 50, 180000, 1),
        (13, "NullDur", 1, "x4", 50, None, 1),
        (14, "Missed", 1, "x5", 50, 180000, 1),
        (15, "Pending", 1, None, None, None, None),     # not enriched: never a candidate
        (16, "NoResponse", 1, "x7", 50, 180000, 1),
    ])
    track = _responses(spark, [
        (1, "Same", "Nova", _body("x1", "A", "n")),
        (2, "NewId", "Nova", _body("x1", "A", "n")),     # older response, superseded below
        (3, "NewId", "Nova", _body("y2", "A", "n")),
        (4, "NewPop", "Nova", _body("x3", "A", "n", popularity=70)),
        (5, "NullDur", "Nova", _body("x4", "A", "n")),
        (6, "Missed", "Nova", MISS),
        (7, "Pending", "Nova", _body("x6", "A", "n")),
    ])
    got = sorted(tuple(r) for r in quality.track_refresh_candidates(songs, artists, track).collect())
    assert got == [(11, "x2", "y2", 50, 50, 180000, 180000),
                   (12, "x3", "x3", 50, 70, 180000, 180000),
                   (13, "x4", "x4", 50, 50, None, 180000)]


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    # some placement among ties gives a rank r with below < r <= upto
    lo, hi = below + 1, upto
    target = q * n
    return v in values and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_stats_quantiles(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(5000):
        plays = 0 if i % 7 == 0 else int(rnd.paretovariate(1.2) * 1000)   # zeros and a heavy tail
        listeners = rnd.choice([5, 5, 5, 17, 40]) if i % 3 else rnd.randint(0, 10**9)
        rows.append((i, 1, listeners, plays))
    stats = spark.createDataFrame(rows, LASTFM_TRACK_STATS)
    got = sketches.stats_quantiles(stats).collect()
    assert sorted((r.metric, r.q) for r in got) == sorted(
        (m, q) for m in ("playcount", "listeners") for q in (0.5, 0.9, 0.99))
    column = {"listeners": [r[2] for r in rows], "playcount": [r[3] for r in rows]}
    for r in got:
        assert _rank_ok(column[r.metric], r.q, r.value), r


def test_stats_quantiles_empty(spark):
    got = sketches.stats_quantiles(spark.createDataFrame([], LASTFM_TRACK_STATS)).collect()
    assert len(got) == 6 and all(r.value is None for r in got)
