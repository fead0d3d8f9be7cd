"""Chart-row extraction: the hand-traced page, and every stored page against a brute-force
element tree built with the standard library's parser."""

import datetime as dt
import re

import duckdb
import pytest

from chartlab.operators import extract
from chartlab.sources.chart_html import chart_rows, parse_chart_rows
from html_oracle import extract as oracle_extract
from test_names import python_clean

PAGE = """<div class="o-chart-results-list-row-container wide">
  <span class="c-label">1</span><span class="c-label">Decoy</span>
  <div><h3> One </h3><span class="c-label"><a>Ann</a> Featuring <a>Bob</a></span></div>
</div>
<div class="o-chart-results-list-row-container">
  <span class="c-label">2</span><span class="c-label">New</span><span class="c-label">-</span>
  <div><h3>Salt &amp; Sea</h3><br></div><span class="c-label">Cy</span>
</div>
<div class="o-chart-results-list-row-container">
  <span>#3</span><div><h3>Bad Rank</h3><span class="c-label">Dee</span></div>
</div>
<div class="o-chart-results-list-row-container">
  <span>0</span><div><h3>Zero Rank</h3><span class="c-label">Dee</span></div>
</div>
<div class="o-chart-results-list-row-container">
  <span>5</span><div><h3>Digit Name</h3><span class="c-label">311</span></div>
</div>
<div class="o-chart-results-list-row-container">
  <span>6</span><span class="c-label">No Title</span>
</div>"""

ODD_ROWS = """<html><body><!-- <div class="o-chart-results-list-row-container"> -->
<div class='o-chart-results-list-row-container'><span>7</span><script>var x="<h3>no</h3>";</script>
<h3>Te<b>st</b> &eacute;</h3><span class="x c-label y">RE-
ENTRY</span><span class="c-label">Real Name</span></span></div>
<div class="o-chart-results-list-row-container"><span>٣</span><h3>Arabic Digit</h3><span class="c-label">Ann</span></div>
<div class="o-chart-results-list-row-container"><span>99999999999</span><h3>Big</h3><span class="c-label">Ann</span></div>
</body></html>"""


def _pages(spark, html_by_id):
    return spark.createDataFrame([(i, f"https://charts.example.net/m/c/2024-01-0{i}/", h)
                                  for i, h in html_by_id.items()], "page_id bigint, url string, html string")


def test_fixture_page_entries(spark):
    got = extract.chart_entry_extract(_pages(spark, {1: PAGE})).orderBy("row_pos").collect()
    assert [(r.row_pos, r.rank, r.title, r.raw_artist) for r in got] == [
        (1, 1, "One", "AnnFeaturingBob"), (2, 2, "Salt & Sea", "Cy")]


def test_fixture_page_quarantine(spark):
    pages = _pages(spark, {1: PAGE, 2: None, 3: "<html><body>nothing</body></html>"})
    got = {(r.page_id, r.row_pos): (r.reason, r.rank_text, r.title, r.raw_artist)
           for r in extract.chart_row_quarantine(chart_rows(pages)).collect()}
    assert got == {
        (1, 3): ("bad_rank", "#3", "Bad Rank", "Dee"),
        (1, 4): ("zero_rank", "0", "Zero Rank", "Dee"),
        (1, 5): ("no_artist", "5", "Digit Name", None),
        (1, 6): ("no_title", "6", None, "No Title"),
        (2, 0): ("no_html", None, None, None),
        (3, 0): ("no_rows", None, None, None),
    }


def test_page_validation(spark):
    pages = _pages(spark, {1: PAGE, 2: None, 3: "<html><body>nothing</body></html>",
                           4: "<html><body>" + PAGE + "</body></html>\n  "})
    got = {r.page_id: (r.status, r.rows_found, r.rows_kept, r.rows_rejected)
           for r in extract.chart_page_validation(pages, chart_rows(pages)).collect()}
    assert got == {1: ("unclosed", 6, 2, 4), 2: ("no_html", 0, 0, 0), 3: ("no_rows", 0, 0, 0),
                   4: ("ok", 6, 2, 4)}


def test_odd_markup_matches_tree_oracle():
    assert parse_chart_rows(ODD_ROWS) == oracle_extract(ODD_ROWS)
    rows = parse_chart_rows(ODD_ROWS)
    assert rows[0][2] == "Testé" and rows[0][3] == ["RE-\nENTRY", "Real Name"]


def test_odd_ranks(spark):
    got = {r.title: (r.rank, r.raw_artist) for r in
           extract.with_entry_fields(chart_rows(_pages(spark, {1: ODD_ROWS}))).filter("row_pos > 0").collect()}
    assert got["Testé"] == (7, "Real Name")
    assert got["Arabic Digit"][0] is None
    assert got["Big"][0] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages_match_tree_oracle(test_data_dir, folder):
    pages = duckdb.sql(f"SELECT html FROM '{test_data_dir}/{folder}/chart_pages.parquet' "
                       "WHERE html IS NOT NULL").fetchall()
    assert pages
    for (html,) in pages:
        assert parse_chart_rows(html) == oracle_extract(html)


def python_entries(html):
    """(row_pos, rank, title, raw_artist) of the kept rows of one page, in plain Python."""
    tokens = set(extract.STATUS_TOKENS)

    def usable(t):
        return not (t.isascii() and t.isdigit()) and len(t) >= 2 and t.upper() not in tokens

    out = []
    for pos, rank_text, title, near, row in oracle_extract(html):
        artist = next((t for t in (near or []) if usable(t)), None) or \
            next((t for t in row if usable(t)), None)
        rank = int(rank_text) if rank_text and rank_text.isascii() and rank_text.isdigit() \
            and int(rank_text) < 2**31 else None
        if rank and title and artist:
            out.append((pos, rank, title, artist))
    return out


def test_entries_equal_python_extraction(spark, sf001):
    """The Spark job over all pages equals parsing each page in plain Python."""
    from chartlab.sources.tables import read_table
    pages = read_table(spark, sf001, "chart_pages")
    got = sorted(tuple(r) for r in extract.chart_entry_extract(pages).collect())
    want = []
    for page_id, html in duckdb.sql(f"SELECT page_id, html FROM '{sf001}/chart_pages.parquet' "
                                    "WHERE html IS NOT NULL").fetchall():
        want.extend((page_id,) + e for e in python_entries(html))
    assert got == sorted(want)


CHART_URL = re.compile(r"\Ahttps://[^/]+/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/\Z")


def _url_parts(url):
    m = CHART_URL.match(url)
    if not m:
        return None, None, None
    try:
        day = dt.date.fromisoformat(m.group(3))
    except ValueError:
        day = None
    return m.group(1), m.group(2), day


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chart_positions_equal_python(spark, test_data_dir, folder):
    """The weekly history equals: per url the highest page_id with html, its rows parsed in
    plain Python, the credit cleaned by the plain-Python statement of the rule."""
    from chartlab.plans.charts import run_chart_positions
    path = f"{test_data_dir}/{folder}"
    got = [tuple(r) for r in run_chart_positions(spark, path).collect()]
    chosen = duckdb.sql(f"SELECT url, max(page_id) FROM '{path}/chart_pages.parquet' "
                        "WHERE html IS NOT NULL GROUP BY url").fetchall()
    html = dict(duckdb.sql(f"SELECT page_id, html FROM '{path}/chart_pages.parquet' "
                           "WHERE html IS NOT NULL").fetchall())
    want = []
    for url, page_id in chosen:
        for pos, rank, title, raw in python_entries(html[page_id]):
            want.append(_url_parts(url) + (pos, rank, title, python_clean(raw)))
    def key(row):
        return tuple((x is None, x) for x in row)

    assert want
    assert sorted(got, key=key) == sorted(want, key=key)


def test_a_stray_quote_in_a_tag_does_not_swallow_text():
    from chartlab.sources.chart_html import parse_chart_rows

    html = ('<div class="o-chart-results-list-row-container"><span class="c-label" data-a=5">3</span>'
            '<div><h3 title="a > b">Song</h3><span class="c-label">Ann</span></div></div>')
    assert [r[1:4] for r in parse_chart_rows(html)] == [("3", "Song", ["Ann"])]


def test_pages_reach_python_in_small_batches_whatever_the_arrow_setting(spark):
    rows = chart_rows(_pages(spark, {1: ODD_ROWS, 2: None}))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "InPandas" not in plan and "ArrowEval" not in plan
    assert sorted(r.page_id for r in rows.filter("row_pos = 0").collect()) == [1, 2]
