"""Url verdicts against plain Python versions of the rule list and of the mined rules.
All urls are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import pytest

from chartlab.llm import url_rules

SCHEMA = "page_id long, url string, host string, words string"


def _parts(url):
    m = re.search(r"(?s)://(.*)", url or "")
    host, path = re.match(r"([^/?#]*)([^?#]*)", m[1] if m else "").groups()
    return re.sub("[A-Z]", lambda c: c[0].lower(), host), path


def _listed(host, path):
    fits = [(len(h + p), h + p, v) for h, p, v in url_rules.HOST_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def _urls():
    rng = random.Random(2)
    urls = [f"https://{rng.choice(['www.', 'm.', ''])}{rng.choice(['alpha', 'beta-shop', 'gamma'])}.example."
            f"{rng.choice(['com', 'net', 'org'])}/{rng.choice(['en', 'en', 'de', 'fr'])}/{i}{rng.choice(['', '?ref=x', '#top'])}"
            for i in range(600)]
    return urls + [None, "", "no scheme.net/en/", "://", "x://net", "x://NET/", "http://EXAMPLE.Net/en/a", "http://example.net/EN/",
                   "http://notexample.com/de/", "a://b.org/fr/x://c.net/", "http://h.org?x=/fr/", "http://é.ORG/fr/\nline",
                   "http://long.org/" + "/".join(f"seg{c}" for c in "abcdefghijklmnopqrstuvwxyz" * 40)] + ["http://hot.org/es/x"] * 300


def _mined(words, verdicts, min_support, min_confidence):
    total, having, together = len(words), Counter(), Counter()
    for have, verdict in zip(words, verdicts):
        for size in range(1, len(have) + 1):
            for combo in itertools.combinations(sorted(have), size):
                having[combo] += 1
                if verdict:
                    together[combo, verdict] += 1
    return {(frozenset(c), v): n / having[c] for (c, v), n in together.items()
            if n >= min_support * total and n / having[c] >= min_confidence}


def test_rule_list(spark):
    urls = _urls()
    rows = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], SCHEMA)
    got = {r.page_id: r for r in url_rules.judge_urls(rows).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = _parts(url)
        rule, verdict = _listed(host, path)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


@pytest.mark.parametrize("min_confidence", [0.5, 0.9])
def test_mined_rules_match_brute_force(spark, min_confidence):
    urls = [u for u in _urls() if u and "long.org" not in u]
    rows = spark.createDataFrame([(i, u, "", "") for i, u in enumerate(urls)], SCHEMA)
    tokens = [r.w for r in rows.orderBy("page_id").select(url_rules.url_words(rows.url).alias("w")).collect()]
    verdicts = [_listed(*_parts(u))[1] for u in urls]
    all_rules = _mined(tokens, verdicts, 0.02, min_confidence)
    labelled = spark.createDataFrame(list(zip(tokens, verdicts)), "words array<string>, verdict string")
    rules = url_rules.mine_rules(labelled, 0.02, min_confidence)
    want = {key: c for key, c in all_rules.items() if not any(
        v == key[1] and w < key[0] and other >= c for (w, v), other in all_rules.items())}
    assert {(r.words, r.verdict): round(r.confidence, 9) for r in rules} == {k: round(c, 9) for k, c in want.items()}
    index = url_rules.index_rules(rules)
    for have in map(frozenset, tokens):
        assert sorted(url_rules.matching(index, have)) == [i for i, r in enumerate(rules) if r.words <= have]


def test_site_that_is_mostly_blocked_is_blocked_whole(spark):
    urls = [f"http://spam{s}.example.com/{'de' if i % 10 else 'es'}/{i}" for s in "xy" for i in range(50)]
    urls += [f"http://fine.example.com/{'es' if i % 10 else 'de'}/{i}" for i in range(400)]
    rows = spark.createDataFrame([(i, u, "", "") for i, u in enumerate(urls)], SCHEMA)
    opened = [r for r in url_rules.judge_urls(rows).collect() if r.rule is None]
    assert {r.verdict for r in opened if r.host.startswith("spam")} == {"block"}
    assert {r.verdict for r in opened if r.host.startswith("fine")} == {"allow"}
    assert url_rules.judge_urls(rows.limit(0)).count() == 0
