"""Filter interactions against a version that applies every order to every document.
All texts are made up for the tests."""

import itertools
import random
import re
from collections import Counter, defaultdict

from chartlab.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failed(rows):
    """(part, failed filters) of each row; of equal texts, only the first in id order passes E."""
    lowest = {}
    for i, text, _ in rows:
        lowest[text or ""] = min(lowest.get(text or "", i), i)
    for i, text, part in rows:
        text = text or ""
        words = WORD.findall(text)
        yield i, part or "", "".join(name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i > lowest[text]}.items() if fails)


def _brute_force(rows, good, toxic):
    failed = list(_failed(rows))
    out = {}
    removed_by = Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        left, gone = failed, defaultdict(list)
        for step, name in enumerate(order, 1):
            here = [d for d in left if name in d[2]]
            left = [d for d in left if name not in d[2]]
            for part in {p for _, p, _ in failed}:
                lost = [i for i, p, _ in here if p == part]
                removed_by[part, name] += len(lost)
                out[part, order, step] = [
                    sum(p == part for _, p, _ in left), len(lost), sum(name in f for f in gone[part]),
                    sum(p == part and f == name for _, p, f in failed),
                    sum(i in good for i in lost), sum(i in toxic for i in lost)]
            for _, part, f in here:
                gone[part].append(f)
    return {key: (*value, removed_by[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def _rows():
    rng = random.Random(11)
    texts = [None, "", "  \n", "short Text", "w " * 300, "W# " * 250]
    for _ in range(120):
        vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.choice([20, 300]))]
        text = " ".join(rng.choices(vocabulary, k=rng.choice([150, 199, 200, 260])))
        texts.append(text.title() if rng.random() < 0.3 else text + rng.choice(["", "", " & more"]))
    texts += rng.choices(texts, k=60) + texts[:1] * 40
    rng.shuffle(texts)
    return [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)]


def test_every_order_matches_brute_force(spark):
    rows = _rows()
    labels = [(i, random.Random(i).choice([0, 1, None]), random.Random(-i).choice([0, 1])) for i in range(0, 400, 2)]
    docs = spark.createDataFrame([(*r, "x", 1, 1) for r in rows],
                                 "doc_id long, text string, lang string, part string, n int, mask int")
    marks = spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, marks).collect()
    assert len(got) == 3 * 600
    want = _brute_force(rows, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, None, None)],
                                 "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(docs, marks).collect()}
    assert (got["en", "EABCD", 1].removed, got["en", "EABCD", 1].kept, got["en", "EABCD", 2].removed) == (2, 1, 1)
    assert got["", "EABCD", 1].removed == 0 and got["", "ABCDE", 1].removed == 1
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
