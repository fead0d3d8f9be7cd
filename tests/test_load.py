"""Ingestion and enrichment invariants on small hand-built inputs: first arrival wins,
reruns add nothing, capped runs and restarts converge, and streams equal batch loads."""

import html
import time
import uuid

import pytest
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.operators import load
from chartlab.session import checkpoint_root
from chartlab.sources.store import TableStore
from chartlab.streaming import jobs


def render(rows):
    body = "".join(
        f'<div class="o-chart-results-list-row-container"><span class="c-label">{r}</span>'
        f"<h3>{html.escape(t)}</h3><span class=\"c-label\">{html.escape(c)}</span></div>" for r, t, c in rows)
    return f"<html><body>{body}</body></html>"


PAGES = [
    (1, [(1, "Old", "Ann"), (2, "New1", "Bob Featuring Cy"), (3, "New2", "Dee"), (4, "New1", "Bob")]),
    (2, [(1, "New3", "Eve & Ann"), (2, "New2", "Dee"), (3, "Solo", "Ann")]),
    (3, None),
    (4, [(9, "Solo", "Ann"), (5, "Late", "Dee")]),
]
EXPECTED = {("New1", "Bob", 2), ("New2", "Dee", 3), ("New3", "Eve", 1), ("Solo", "Ann", 3), ("Late", "Dee", 5)}


def pages_df(spark, pages=PAGES):
    return spark.createDataFrame(
        [(pid, f"https://charts.example.net/m/hot/2024-01-{pid:02d}/", None, None if rows is None else render(rows))
         for pid, rows in pages], schemas.CHART_PAGES)


def new_store(spark, seed_tables):
    root = f"{checkpoint_root(spark)}/test-load-{uuid.uuid4().hex[:8]}"
    seeds = {}
    for name, (rows, schema) in seed_tables.items():
        path = f"{root}/seed/{name}"
        spark.createDataFrame(rows, schema).write.parquet(path)
        seeds[name] = path
    return TableStore(spark, f"{root}/store", seeds)


def chart_state(spark):
    return new_store(spark, {"artists": ([(1, "Ann"), (2, "Bob")], schemas.ARTISTS),
                             "songs": ([(10, 5, "Old", 1)], schemas.SONGS_BASE)})


def jobs_of(spark, work):
    """How many Spark jobs ``work`` starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_album_ids_follow_the_first_song(spark):
    albums = spark.createDataFrame([(5, "x", "kept"), (4, "x", "older"), (1, None, "no id")], schemas.ALBUMS)
    hits = spark.createDataFrame([(9, "x", "renamed"), (3, "a", "A"), (7, "a", "A later"), (2, "b", "B"), (1, None, "none")],
                                 "song_id long, spotify_album_id string, album_name string")
    got = {tuple(r) for r in load.album_get_or_create(hits, albums).collect()}
    assert got == {(4, "x", "older", False), (6, "b", "B", True), (7, "a", "A", True)}


def _track_body(track_id, album_id, album_name, year="2001-01-01"):
    if track_id is None:
        return '{"tracks":{"items":[]}}'
    return ('{"tracks":{"items":[{"id":"%s","popularity":50,"duration_ms":1000,"explicit":false,'
            '"album":{"id":"%s","name":"%s","release_date":"%s"}}]}}' % (track_id, album_id, album_name, year))


TRACK_RESPONSES = [
    (1, "One", "Ann", _track_body("t1", "a1", "Renamed")),
    (1, "One", "Ann", _track_body("t1", "a1", "Renamed")),
    (2, "Two", "Ann", _track_body("t2", "a9", "New Album")),
    (3, "Two", "Ann", _track_body(None, None, None)),
    (4, "Four", "Bob", _track_body("t4", "a9", "Other Name")),
    (5, "Three", "Bob", _track_body("t5", "a5", "X")),
    (6, "Nope", "Ann", _track_body("t6", "a6", "Y")),
]


def enrich_state(spark):
    songs = [(1, 1, "One", 1, None, None, None, None, None, None),
             (2, 2, "Two", 1, None, None, None, None, None, None),
             (3, 3, "Three", 2, "t3", 10, 5, 1, 1, 1999),
             (4, 4, "Four", 2, None, None, None, None, None, None)]
    return new_store(spark, {"artists": ([(1, "Ann"), (2, "Bob")], schemas.ARTISTS),
                             "songs": (songs, schemas.SONGS),
                             "albums": ([(1, "a1", "Hits")], schemas.ALBUMS)})


def responses_df(spark, rows):
    return spark.createDataFrame([(i, t, a, None, b) for i, t, a, b in rows], schemas.RESPONSES)


def songs_by_id(store):
    return {r.song_id: (r.spotify_track_id, r.album_id) for r in store.read("songs").collect()}


def test_track_stream_takes_earliest_hit(spark):
    store = enrich_state(spark)
    landing = f"{store.root}/landing"
    for row in TRACK_RESPONSES:
        responses_df(spark, [row]).write.mode("append").parquet(landing)
        time.sleep(0.05)
    jobs.stream_track_enrich(store, landing, f"{store.root}/_ck", max_files_per_trigger=2)
    got = songs_by_id(store)
    albums = {r.spotify_album_id: (r.album_id, r.album_name) for r in store.read("albums").collect()}
    assert got[2] == ("t2", albums["a9"][0]) and got[4] == ("t4", albums["a9"][0])
    assert albums["a9"][1] == "New Album"


STATS_RESPONSES = [
    (1, "One", "Ann", '{"track":{"listeners":"5","playcount":"7"}}'),
    (2, "One", "Ann", '{"track":{"listeners":"6","playcount":"n/a"}}'),
    (3, "Two", "Ann", '{"error":6}'),
    (4, "Two", "Ann", '{"track":{"listeners":0,"playcount":0}}'),
    (5, "Four", "Bob", '{"track":{"listeners":"1","playcount":"2"}}'),
]


def stats_state(spark):
    songs = [(1, 1, "One", 1), (2, 2, "Two", 1), (3, 3, "Three", 2), (4, 4, "Four", 2)]
    return new_store(spark, {"artists": ([(1, "Ann"), (2, "Bob")], schemas.ARTISTS),
                             "songs": (songs, schemas.SONGS_BASE),
                             "lastfm_track_stats": ([(3, 2, 9, 9)], schemas.LASTFM_TRACK_STATS)})


def stats_rows(store):
    return sorted(tuple(r) for r in store.read("lastfm_track_stats").collect())


def test_landing_dedupes_across_batches(spark):
    store = stats_state(spark)
    rows = STATS_RESPONSES + [STATS_RESPONSES[0], STATS_RESPONSES[3]]
    t_landing, s_landing = f"{store.root}/t", f"{store.root}/s"
    for row in rows:
        responses_df(spark, [row]).write.mode("append").parquet(s_landing)
        time.sleep(0.05)
    responses_df(spark, TRACK_RESPONSES).write.parquet(t_landing)
    ck = f"{store.root}/_ck"
    out = jobs.land_responses(spark, {"track": t_landing, "stats": s_landing}, f"{store.root}/landed", ck, 1)
    got = sorted((r.source, r.response_id) for r in out.collect())
    assert got == sorted([("stats", i) for i in range(1, 6)] + [("track", i) for i in range(1, 7)])
    again = jobs.land_responses(spark, {"track": t_landing, "stats": s_landing}, f"{store.root}/landed", ck, 1)
    assert again.count() == 11


def test_a_tried_song_without_a_hit_loses_leftover_track_values(spark):
    from chartlab.schemas import SONGS

    columns = "song_id bigint"
    # Made-up songs: neither has a track id, both have leftovers, and only song 1 was tried.
    songs = spark.createDataFrame([(1, 5, "A", 1, None, 50, 1000, None, 1, 1999), (2, 6, "B", 1, None, 60, 2000, None, 0, 2001)], SONGS)
    hits = spark.createDataFrame([], "song_id bigint, spotify_track_id string, spotify_track_popularity int, "
                                 "spotify_duration_ms bigint, spotify_album_id string, album_name string, "
                                 "spotify_explicit int, spotify_release_year int")
    albums = spark.createDataFrame([], "spotify_album_id string, album_id bigint")
    out = load.apply_track_hits(songs, hits, albums, spark.createDataFrame([(1,)], columns)).orderBy("song_id").collect()
    assert tuple(out[0])[4:] == (None,) * 6
    assert out[1]["spotify_track_popularity"] == 60
