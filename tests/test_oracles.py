"""Each query with a DuckDB statement of its result, compared on the stored tables."""

import json
import math

import duckdb
import pandas as pd
import pytest
from chartlab.schemas import RESPONSES
from chartlab.sources import responses

TABLES = ("artists", "songs", "albums", "lastfm_track_stats", "chart_pages", "track_responses", "stats_responses")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def assert_same(spark_rows, duck_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert u == pytest.approx(w, rel=1e-6, abs=1e-6)
            else:
                assert u == w


# Made-up response bodies covering the decoding edge cases.
EDGE_STATS_BODIES = [
    '{"track":{"listeners":"5","playcount":"70"}}', '{"track":{"listeners":0,"playcount":0}}',
    '{"track":{"listeners":"5"}}', '{"track":{"listeners":"5","playcount":"n/a"}}', '{"error":6}',
    "oops", None, "", '{"track":{"listeners":"1,234","playcount":"5"}}',
    '{"track":{"listeners":null,"playcount":"5"}}', '{"track":{"listeners":-1,"playcount":5}}',
    '{"track":{"listeners":"+1","playcount":"5"}}', '{"track":{"listeners":" 1","playcount":"5"}}',
    '{"track":{"listeners":5.0,"playcount":5}}',
    '{"track":{"listeners":"3000000000","playcount":9223372036854775807}}',
    '{"track":{"listeners":"5","playcount":"9223372036854775808"}}',
    '{"track":{"listeners":"5","playcount":18446744073709551615}}',
    '{"track":{"listeners":"5","playcount":"7"}} x', "<html>oops</html>", "[1]", '{"track":"x"}',
    '{"track":{"listeners":"\\u0035","playcount":"007"}}', '{"track":{"listeners":"٣","playcount":"5"}}',
    '{"track":{"listeners":1e2,"playcount":5}}',
]


def test_stats_decode_sql_on_edge_bodies(spark):
    rows = [(i, "t", "a", None, b) for i, b in enumerate(EDGE_STATS_BODIES)]
    got = [tuple(r) for r in responses.stats_response_decode(spark.createDataFrame(rows, RESPONSES)).collect()]
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=["response_id", "title", "artist", "fetched_at", "body"])
    con.register("stats_responses", frame)
    assert_same(got, con.execute(responses.STATS_RESPONSE_DECODE_SQL).fetchall())


def _track_body(**changes):
    item = {"id": "t1", "name": "One", "popularity": 90, "duration_ms": 200000, "explicit": True,
            "album": {"id": "a1", "name": "Hits", "release_date": "1994-10-28"}}
    for key, value in changes.items():
        target, field = (item["album"], key[len("album_"):]) if key.startswith("album_") else (item, key)
        if value is ...:
            target.pop(field)
        else:
            target[field] = value
    return json.dumps({"tracks": {"items": [item, {"id": "second"}]}})


# Made-up track-search bodies covering the decoding edge cases.
EDGE_TRACK_BODIES = [
    _track_body(), _track_body(id=7), _track_body(id=None), _track_body(popularity=...),
    _track_body(popularity=50.0), _track_body(popularity=2**40), _track_body(duration_ms="200000"),
    _track_body(explicit=None), _track_body(explicit="true"), _track_body(explicit=False),
    _track_body(album_release_date="1994"), _track_body(album_release_date="1994-10"),
    _track_body(album_release_date=""), _track_body(album_release_date=...),
    _track_body(album_release_date="0000"), _track_body(album_release_date="n/a"),
    _track_body(album_release_date="٣٣٣٣"), _track_body(album_id=5), _track_body(album_name=None),
    json.dumps({"tracks": {"items": []}}), json.dumps({"tracks": {"items": {"id": "x"}}}),
    json.dumps({"error": {"status": 429}}), '{"tracks":{"items":[{"id":"t1"', "[1]", None, "",
]


def test_track_decode_sql_on_edge_bodies(spark):
    rows = [(i, "t", "a", None, b) for i, b in enumerate(EDGE_TRACK_BODIES)]
    got = [tuple(r) for r in responses.track_response_decode(spark.createDataFrame(rows, RESPONSES)).collect()]
    con = duckdb.connect()
    con.register("track_responses", pd.DataFrame(rows, columns=["response_id", "title", "artist", "fetched_at", "body"]))
    assert_same(got, con.execute(responses.TRACK_RESPONSE_DECODE_SQL).fetchall())
