"""Reports from merged sums equal reports from all rows, after every append."""

from pyspark.sql import functions as F

from chartlab.plans.export import REPORT_FILES, compute_reports, long_form
from chartlab.plans.running_reports import refresh_reports
from chartlab.session import new_run_dir
from chartlab.sources.store import TableStore
from chartlab.sources.tables import Tables


def _rows(df):
    return sorted(str((r.report, r.position, r.name, None if r.value is None else round(r.value, 6))) for r in df.collect())


def test_each_append_gives_the_full_reports(spark, sf001):
    t = Tables(spark, sf001)
    store = TableStore(spark, new_run_dir(spark, "test_running_reports"))
    for version, (low, high) in enumerate([(0, 0), (0, 700), (700, 700), (700, 10 ** 9)], 1):
        new, so_far = F.col("song_id").between(low + 1, high), F.col("song_id") <= high
        for _ in range(2):
            got = refresh_reports(store, version, t.songs.filter(new), t.lastfm_track_stats.filter(new), t.artists, t.albums)
            full = compute_reports(t.songs.filter(so_far), t.artists, t.albums, t.lastfm_track_stats.filter(so_far))
            want = [row for name, a, b, _ in REPORT_FILES for row in _rows(long_form(name, full[name], a, b))]
            assert _rows(got) == sorted(want)
