"""Damaged chart pages against an element tree built from the events of Python's HTML parser."""

import random

from chartlab.plans.charts import run_malformed_page_parity
from chartlab.sources.chart_html import parse_chart_rows
from chartlab.sources.mended_html import mended
from html_oracle import extract
from test_load import render

# Deliberately broken markup, made up for the test.
FAULTS = ["<", ">", "</", "<!", "<!--", "-->", "<?", '"', "'", "=", "/", "&", "&#", "&lt", "</span>", "</div>", "<span>",
          "<script>", "</script>", "<style", "<br>", "</br>", "<![CDATA[x]]>", "<![odd", "</>", "</ div>", "<div", 'class="',
          "</h3 x>", '<script src="x"/>', "<a href=x/>", "<SPAN CLASS=c-label>", "<!DOCTYPE"]


def test_any_fault_is_recovered_like_the_tree(spark):
    page = render([(1, "One & Two", "Ann Featuring Bo"), (2, "Three", "NEW"), (3, "Four", "Cy")])
    rng = random.Random(9)
    for _ in range(4000):
        broken = page
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(broken) + 1)
            broken = rng.choice([broken[:at], broken[:at] + rng.choice(FAULTS) + broken[at:],
                                 broken[:at] + rng.choice(FAULTS) + broken[at:], broken[:at] + broken[at + rng.randint(1, 12):]])
        try:
            expected = extract(broken)
        except AssertionError:
            assert mended(broken) == broken
            continue
        assert [tuple(r) for r in parse_chart_rows(mended(broken))] == [tuple(r) for r in expected], broken


def test_stored_damaged_pages(spark, sf001):
    got = {(r.page_id, r.row_pos): r for r in run_malformed_page_parity(spark, sf001).collect()}
    pages = spark.read.parquet(f"{sf001}/damaged_pages.parquet").collect()
    found = {(p.page_id, pos): (rank, title) for p in pages if p.html
             for pos, rank, title, *_ in extract(p.html) if rank and rank.isdigit() and title}
    assert got and all(found[key] == (str(r["rank"]), r.title) for key, r in got.items())
    assert any(r.may_be_cut for r in got.values()) and not all(r.may_be_cut for r in got.values())
