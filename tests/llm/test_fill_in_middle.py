"""Fill-in-the-middle rearrangement against a plain Python version, and the exact way back.
All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from chartlab.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(doc_id, text, seed=42):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(7)
    pieces = ["a", "wörd", "日本語", "x" * 30, " ", "\n", "\t ", " ", " ", "<", ">", "<P", "P>", "😀", "é"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]
    return texts + [None, "", " ", "\n\n", "word", " lead", "trail ", "has <M> inside", "<S", ">", "<"] * 8 + ["ab cd " * 50_000]


@pytest.mark.parametrize("slice_bytes", [4_000_000, 100])
def test_rearranged_texts_match_and_restore(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(fim, "SLICE_BYTES", slice_bytes)
    rows = list(enumerate(_texts())) + [(3, "same id, other text"), (None, "no id here"), (None, None)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id bigint, text string, form string, id int")
    got = fim.restore_texts(fim.fill_in_middle(docs)).collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(_expected(*r) for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert Counter((r.doc_id, r.restored) for r in got) == Counter((i, t or "") for i, t in rows)


def test_share_of_forms_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "some words to cut here") for i in range(3000)], "doc_id bigint, text string")
    forms = {r.form: r["count"] for r in fim.fill_in_middle(docs, rate=90, suffix_first=50).groupBy("form").count().collect()}
    assert 220 < forms["plain"] < 380 and 1200 < forms["psm"] < 1500 and 1200 < forms["spm"] < 1500
    empty = fim.restore_texts(fim.fill_in_middle(docs.limit(0)))
    assert empty.count() == 0 and empty.columns[-1] == "restored"
