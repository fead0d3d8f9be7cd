"""Reports and chart datasets on the five-song data set, with hand-traced answers."""

import pytest

from chartlab.operators import reports, series
from five_songs import tables


@pytest.fixture(scope="module")
def five(spark):
    return tables(spark)


def test_summary(five):
    artists, albums, songs, stats = five
    got = [(r.position, r.metric, r.value) for r in reports.summary_stats(songs, stats).orderBy("position").collect()]
    assert got == [(1, "average_track_duration_ms", 190000.0), (2, "average_playcount", 505050.0),
                   (3, "average listeners", 277.5)]


def test_summary_empty(spark, five):
    artists, albums, songs, stats = five
    got = reports.summary_stats(songs.limit(0), stats.limit(0)).orderBy("position").collect()
    assert [(r.position, r.value) for r in got] == [(1, None), (2, None), (3, None)]


def test_top_lists(five):
    artists, albums, songs, stats = five
    assert [(r.artist, r.total_playcount) for r in reports.artist_playcounts(artists, stats).orderBy("position").collect()] \
        == [("Bob", 2000000), ("Ann", 20200)]
    assert [(r.artist, r.avg_rank) for r in reports.avg_artist_ranks(songs, artists).orderBy("position").collect()] \
        == [("Ann", 2.5), ("Cy", 3.0), ("Bob", 51.5)]
    assert [(r.position, r.artist, r.frequency) for r in reports.artist_frequency(songs, artists).orderBy("position").collect()] \
        == [(1, "Ann", 2), (2, "Cy", 1), (3, "Bob", 1)]
    assert [(r.album, r.frequency) for r in reports.album_frequency(songs, albums).collect()] == [("Hits", 3)]


def test_series(five):
    artists, albums, songs, stats = five
    exp = {r.label: r.avg_popularity for r in series.explicit_popularity(songs).collect()}
    assert exp == {"Non-Explicit": 85.0, "Explicit": 60.0, "Unknown": None}
    assert [(r.release_year, r.songs) for r in series.songs_per_year(songs).collect()] == \
        [(1994, 1), (1999, 1), (2020, 1), (2025, 1)]
    assert [(r.decade, r.songs) for r in series.songs_per_decade(songs).collect()] == [(1990, 2), (2020, 2)]
    fit = series.listeners_playcount_fit(stats).first()
    assert fit.slope == pytest.approx(2.0) and fit.intercept == pytest.approx(0.30103, abs=1e-5) and fit.points == 3
    shares = {r.artist: (r.share, r.label) for r in series.artist_play_share(reports.artist_playcounts(artists, stats)).collect()}
    assert shares["Bob"][1] == "99.0%" and shares["Ann"][1] == "1.0%"
    assert shares["Bob"][0] == pytest.approx(100 * 2000000 / 2020200)
    ser = series.artist_frequency_series(reports.artist_frequency(songs, artists)).orderBy("position").collect()
    assert [(r.artist, r.frequency, r.bound) for r in ser] == [("Cy", 1, 3), ("Bob", 1, 3), ("Ann", 2, 3)]


def test_percent_label_rounds_half_to_even(spark):
    from pyspark.sql import functions as F
    from chartlab.functions.text import percent_label
    df = spark.createDataFrame([(6.25,), (99.0,), (6.35,), (0.04,)], "s double")
    assert [r.l for r in df.select(percent_label(F.col("s")).alias("l")).collect()] == ["6.2%", "99.0%", "6.4%", "0.0%"]


def test_text_order_shares(spark):
    totals = [52086835, 36986121, 34297349, 24234258, 9803730, 18000000, 17000000, 16000000, 15000000,
              14000000, 13000000, 12000000, 11000000, 10000000, 9900000]
    pc = spark.createDataFrame([(f"A{i:02d}", t) for i, t in enumerate(totals)], "artist string, total_playcount bigint")
    text = {r.artist for r in series.artist_play_share_text_order(pc).collect()}
    numeric = {r.artist for r in series.artist_play_share(pc).collect()}
    assert "A04" in text and "A04" not in numeric
    assert sorted(str(t) for t in totals)[::-1][:10] == sorted(
        str(totals[int(a[1:])]) for a in text)[::-1]


def test_chart_datasets_empty_statistics(spark, five):
    artists, albums, songs, stats = five
    empty = stats.limit(0)
    ds = series.chart_datasets(series.artist_frequency_series(reports.artist_frequency(songs, artists)),
                               series.artist_play_share(reports.artist_playcounts(artists, empty)),
                               series.listeners_playcount_fit(empty), series.explicit_popularity(songs),
                               series.songs_per_decade(songs))
    rows = {(r.dataset, r.label): r.value for r in ds.collect()}
    assert rows[("fit", "slope")] is None and rows[("fit", "intercept")] is None
    assert rows[("frequency_bound", "bound")] == 3.0
    assert not [k for k in rows if k[0] == "play_share"]
