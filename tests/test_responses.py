"""Decoding of stored responses: hand-traced bodies and type edge cases."""

import json

from pyspark.sql import functions as F

from chartlab.sources import responses as R

BASE = {"tracks": {"items": [{"id": "t1", "name": "One", "popularity": 90, "duration_ms": 200000,
                              "explicit": True, "album": {"id": "a1", "name": "Hits",
                                                          "release_date": "1994-10-28"}}]}}


def _track(**item_changes):
    body = json.loads(json.dumps(BASE))
    item = body["tracks"]["items"][0]
    for k, v in item_changes.items():
        if k.startswith("album_"):
            key = k[len("album_"):]
            if v is ...:
                item["album"].pop(key)
            else:
                item["album"][key] = v
        elif v is ...:
            item.pop(k)
        else:
            item[k] = v
    return json.dumps(body)


def _decode_stats(spark, bodies):
    df = spark.createDataFrame([(i, "t", "a", None, b) for i, b in enumerate(bodies)], R.RESPONSES_SCHEMA)
    return [(r.hit, r.listeners, r.playcount) for r in R.stats_response_decode(df).orderBy("response_id").collect()]


def _decode_tracks(spark, bodies):
    df = spark.createDataFrame([(i, "t", "a", None, b) for i, b in enumerate(bodies)], R.RESPONSES_SCHEMA)
    return R.track_response_decode(df).orderBy("response_id").collect()


def test_stats_bodies(spark):
    bodies = ['{"track":{"listeners":"5","playcount":"70"}}', '{"track":{"listeners":0,"playcount":0}}',
              '{"track":{"listeners":"5"}}', '{"track":{"listeners":"5","playcount":"n/a"}}',
              '{"error":6}', "oops", None, "", '{"track":{"listeners":"1,234","playcount":"5"}}',
              '{"track":{"listeners":null,"playcount":"5"}}', '{"track":{"listeners":-1,"playcount":5}}',
              '{"track":{"listeners":"+1","playcount":"5"}}', '{"track":{"listeners":" 1","playcount":"5"}}',
              '{"track":{"listeners":5.0,"playcount":5}}', '{"track":{"listeners":"3000000000","playcount":9223372036854775807}}',
              '{"track":{"listeners":"5","playcount":"9223372036854775808"}}', '{"track":{"listeners":"5","playcount":"7"}} x',
              '<html>oops</html>', '[1]', '{"track":"x"}', '{"track":{"listeners":"٣","playcount":"5"}}']
    assert _decode_stats(spark, bodies) == [
        (True, 5, 70), (True, 0, 0), (False, None, None), (False, None, None), (False, None, None),
        (False, None, None), (False, None, None), (False, None, None), (False, None, None),
        (False, None, None), (False, None, None), (False, None, None), (False, None, None),
        (False, None, None), (True, 3000000000, 9223372036854775807), (False, None, None),
        (False, None, None), (False, None, None), (False, None, None), (False, None, None),
        (False, None, None)]


def test_track_bodies(spark):
    second = json.loads(_track())
    second["tracks"]["items"].append({"id": "t2", "popularity": 1})
    bodies = [_track(), json.dumps(second), _track(album_release_date="1994"), _track(album_release_date="1994-10"),
              _track(album_release_date=""), _track(album_release_date=...), _track(explicit=None),
              _track(explicit=...), '{"tracks":{"items":[]}}', _track(album_release_date="n/a"),
              _track(album_release_date="0000"), _track(popularity=...), _track(popularity="90"),
              _track(id=5), '{"error":{"status":503}}', '{"tracks":{"items":[{"id":"t9"', None,
              _track(album_id=None), _track(duration_ms=2.5)]
    rows = _decode_tracks(spark, bodies)
    first = rows[0]
    assert (first.hit, first.spotify_track_id, first.spotify_track_popularity, first.spotify_duration_ms,
            first.spotify_album_id, first.album_name, first.spotify_explicit, first.spotify_release_year) == \
        (True, "t1", 90, 200000, "a1", "Hits", 1, 1994)
    assert rows[1].spotify_track_id == "t1"
    assert [r.spotify_release_year for r in rows[2:6]] == [1994, 1994, None, None]
    assert [r.spotify_explicit for r in rows[6:8]] == [0, 0]
    assert rows[8].hit is False and rows[8].spotify_track_id is None
    assert rows[9].hit and rows[9].spotify_release_year is None
    assert rows[10].spotify_release_year == 0
    assert rows[11].spotify_track_popularity is None and rows[12].spotify_track_popularity is None
    assert [r.hit for r in rows[13:17]] == [False, False, False, False]
    assert rows[17].hit and rows[17].spotify_album_id is None
    assert rows[18].hit and rows[18].spotify_duration_ms is None


def test_latest_and_copies(spark):
    rows = [(1, "A", "x", "2024-01-02 00:00:00", "b1"), (2, "A", "x", "2024-01-01 00:00:00", "b2"),
            (2, "A", "x", "2024-01-01 00:00:00", "b2"), (3, "A ", "x", "2024-01-01 00:00:00", None),
            (4, "a", "x", "2024-01-01 00:00:00", "b4")]
    df = spark.createDataFrame(rows, "response_id bigint, title string, artist string, fetched_at string, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = {(r.title, r.artist): (r.response_id, r.body, r.responses)
           for r in R.latest_responses(df).collect()}
    assert got == {("A", "x"): (2, "b2", 2), ("A ", "x"): (3, None, 1), ("a", "x"): (4, "b4", 1)}


def test_outcomes(spark):
    from chartlab.operators.quality import response_outcomes
    track = spark.createDataFrame([(1, "t", "a", None, _track()), (1, "t", "a", None, _track()),
                                   (2, "t", "a", None, "  "), (3, "u", "a", None, "{bad"),
                                   (4, "t", "a", None, '{"error": null}'), (5, "t", "a", None, '{"tracks":{"items":[]}}')],
                                  R.RESPONSES_SCHEMA)
    stats = spark.createDataFrame([(9, "t", "a", None, None)], R.RESPONSES_SCHEMA)
    got = {(r.source, r.outcome): (r.responses, r.keys, r.copies)
           for r in response_outcomes(track, stats).collect()}
    assert got == {("track", "hit"): (1, 1, 1), ("track", "empty"): (1, 1, 0), ("track", "invalid"): (1, 1, 0),
                   ("track", "error"): (1, 1, 0), ("track", "miss"): (1, 1, 0), ("stats", "empty"): (1, 1, 0)}


def test_only_one_complete_json_value_counts(spark):
    whole = json.dumps({"track": {"listeners": "5", "playcount": "7"}})
    # Damaged on purpose: text after the value, a brace too many, a repeated key.
    bodies = [whole, f" {whole}\n", whole + ' {"x":1}', whole + "}", whole + "] [1", whole + ', "x":1', "1 oops",
              '"a" b', whole[:-1] + ',"track":1}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r.ok for r in R.with_parsed_body(df).orderBy("i").select(F.col("_v").isNotNull().alias("ok")).collect()]
    assert got == [True, True] + [False] * 7
