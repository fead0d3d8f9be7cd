"""Corpus operators against brute-force versions, on small tables that the tests build.

All texts, credentials included, are made up for the tests. The documents hold NULLs, empty and
long texts, repeated rows and columns whose names clash with those that operators use.
"""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from chartlab.llm import (decontaminate, language_id, language_model, license_scan, mixing, quality_classifier,
                          quality_rules, secrets, simhash, substring_dedup)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, key string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


def _table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), 1, "k", 2) for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = [_prose(rng, rng.choice([3, 60, 120, 300])) for _ in range(60)]
    texts = base + base[:5] + [" ".join([*t.split()[:-1], "changed"]) for t in base[5:10]]
    texts += [None, "", " \n\t ", _prose(rng, 5000), base[20] + "\n" + base[21], "w " * 200]
    out = [(i, t, "aa", ["s1", "s2", None][i % 3]) for i, t in enumerate(texts)]
    return out + out[:2] + [(None, base[0], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return _table(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _print(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    if not words:
        return 0
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(rows, docs, empty):
    prints = [(i, _print(t)) for i, t, _, _ in rows if i is not None]
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and root[j] < root[i]:
                    root[i], changed = root[j], True
    got = Counter(tuple(r) for r in simhash.simhash_groups(docs).filter("doc_id is not null").collect())
    assert got == Counter((i, f"{p:016x}", root[i]) for i, p in prints)
    assert simhash.simhash_groups(docs).count() == len(rows)
    assert simhash.simhash_groups(empty).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == sorted(set(root.values()))


def test_unrelated_texts_under_one_id_both_stay(spark):
    rng = random.Random(21)
    first, second, other = (_prose(rng, 90) for _ in range(3))
    table = _table(spark, [(5, first, "", ""), (5, second, "", ""), (5, first, "", ""), (7, second, "", ""), (9, other, "", ""), (3, None, "", "")])
    kept = Counter((r.doc_id, r.text) for r in simhash.drop_near_duplicates(table).collect())
    assert kept == Counter([(5, first), (5, second), (9, other), (3, None)])


@pytest.mark.parametrize("frequent", [1 / 4000, 0.0])
def test_repeated_passages(rows, docs, empty, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT_SHARE", frequent)
    split = [WORD.findall(t or "") for _, t, _, _ in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = Counter()
    for (i, *_), w in zip(rows, split):
        gone = {p for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for p in range(s, s + 35)}
        want[i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)] += 1
    assert Counter(tuple(r) for r in substring_dedup.remove_repeated_passages(docs).collect()) == want
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_copies_of_a_frequent_passage_give_one_row_per_document():
    rng = random.Random(8)
    passage = _prose(rng, 120)
    table = pa.table({"text": pa.array([passage.encode()] * 300, pa.binary()), "key": range(300)})
    frequent = substring_dedup.super_strings(passage.encode().split(), 35)[0]
    packed = [b.to_pandas() for half in (table[:150], table[150:])
              for b in substring_dedup._pack(35, frequent, 1)(half.to_batches())]
    found = pd.concat(substring_dedup._count(35)(packed))
    assert len(found) == 300 and set(found.key) == set(range(300))
    assert set(zip(found.start, found.n)) == {(0, len(passage.split()) - 34)}


def test_quality_rules_keep_prose_and_reject_noise(spark, docs, empty):
    rng = random.Random(5)
    good = [(i, _prose(rng, 80), "aa", "s") for i in range(80)]
    noisy = [(100 + i, " ".join(w + "###" for w in _prose(rng, 80).split()), "aa", "s") for i in range(10)]
    judged = {r.doc_id: r.kept for r in quality_rules.judge_quality(_table(spark, good + noisy)).collect()}
    assert sorted(i for i, kept in judged.items() if kept) == [i for i, *_ in good]
    line = "a b c\na b c\n\n \nx # y"
    row = quality_rules.judge_quality(_table(spark, [(1, line, "", "")])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (9, 9, 1, 1, 6)
    assert quality_rules.judge_quality(docs).count() == docs.count()
    assert quality_rules.keep_good(empty).columns == empty.columns


def test_text_statistics_equal_a_count_in_python(spark, rows):
    # Made-up texts: odd spaces, lines without words, words without letters, many ways to end a line.
    odd = ["One two.\nThree | four \"five.\" \r\n\n12 -- x1 (six.)\n| |\n", "a.b ... \u00e9\u00c9 5.\t", "\u00a0 . \x0b!", "Ends here?",
           "A B c\nA B c\n \nno end\nA B c d."]
    texts = [t for _, t, *_ in rows] + odd
    table = _table(spark, [(i, t, "", "") for i, t in enumerate(texts)])
    got = table.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    for row in got:
        text = texts[row.doc_id] or ""
        tokens = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(tokens, tokens[1:], tokens[2:]))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        ended = [line for line in text.split("\n") if re.search("[.!?\u2026\u3002][\"'\u201d\u2019)\\]]*$", line.rstrip(" \t\r\x0b\x0c"))]
        assert tuple(row)[1:] == (
            len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(lines), sum(c.isupper() for c in text), sum(not any(c.isalpha() for c in t) for t in tokens), len(ended)), text[:80]


def test_fitted_votes_beat_every_single_rule():
    rng = random.Random(1)
    # Five rules that are each wrong now and then, and two that never object.
    good = [i % 5 > 0 for i in range(4000)]
    votes = [tuple(-1 if rng.random() < (0.04 if g else 0.6) else 1 for _ in range(5)) + (1, 1) for g in good]
    prior, weights = quality_rules.fit_votes(sorted(Counter(votes).items()))
    fitted = [prior + sum(w[v] for w, v in zip(weights, vote)) >= 0 for vote in votes]
    right = sum(f == g for f, g in zip(fitted, good))
    others = [[-1 not in vote for vote in votes]] + [[vote[k] > 0 for vote in votes] for k in range(5)]
    assert right > 3800 > 3600 > max(sum(o == g for o, g in zip(other, good)) for other in others)


def test_language_model_probabilities(spark, rows, docs, empty):
    train = F.pmod("doc_id", F.lit(3)) != 0
    split = [[*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()), b" "] for _, t, _, _ in rows]
    count = Counter(w for (i, *_), s in zip(rows, split) if i is not None and i % 3 for w in s)
    total, distinct = sum(count.values()), len(count)
    want = sorted((len(s), sum(count[w] > 0 for w in s), total, round(sum(
        math.log10((count[w] + 1) / (total + distinct + 1)) for w in s), 5)) for s in split)
    got = language_model.score_documents(docs, train).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert language_model.score_documents(empty, train).count() == 0


def test_pair_probabilities_sum_to_one():
    rng = np.random.default_rng(4)
    single = language_model.single_probabilities(rng.poisson(0.3, 1 << language_model.SYMBOL_BITS))
    keys = np.unique(rng.integers(0, 3 << language_model.SYMBOL_BITS, 500, dtype=np.uint64))
    counts = rng.poisson(2, len(keys))
    every = np.arange(3 << language_model.SYMBOL_BITS, dtype=np.uint64)
    seen = np.zeros(len(every), np.int64)
    seen[keys.astype(np.int64)] = counts
    factor = language_model.discounts(np.bincount(counts, minlength=20)[1:language_model.TOP + 2])
    chance = language_model.pair_probabilities(every, seen, single, factor)
    assert np.allclose(chance.reshape(3, -1).sum(axis=1), 1)
    some = language_model.pair_probabilities(keys, counts, single, factor)
    assert np.allclose(some, chance[keys.astype(np.int64)])


def test_mixture_meets_its_targets(spark, docs, empty):
    rng = random.Random(8)
    table = _table(spark, [(i, _prose(rng, rng.randint(5, 60)), "aa", "a" if i < 300 else "b" if i < 330 else None) for i in range(450)])
    out = mixing.systematic_copies(table).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in out:
        sizes[r.source_size] += r.size
        taken[r.source_size] += r.copies * r.size
        target[r.source_size] = r.target
        assert 0 <= r.copies <= 3
    assert all(size == total for size, total in sizes.items())
    assert math.isclose(sum(target.values()), sum(sizes.values()), rel_tol=1e-9)
    assert all(t <= 3 * size + 1e-6 and abs(taken[size] - t) <= 180 for size, t in target.items())
    again = Counter((r.row.doc_id, r.copies) for r in mixing.systematic_copies(table).collect())
    assert again == Counter((r.row.doc_id, r.copies) for r in out)
    assert mixing.mix_sources(table).count() == sum(r.copies for r in out)
    assert mixing.systematic_copies(docs).count() == docs.count()
    assert mixing.mix_sources(empty).columns == empty.columns


def test_classifier_and_language_on_held_out_texts(spark, docs, empty):
    rng = random.Random(9)
    table = _table(spark, [(i, _prose(rng, 60, "abcdefgh" if i % 2 else "ijklmnop"), "one" if i % 2 else "two", "s") for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    scores = quality_classifier.quality_scores(table, labels).filter("doc_id >= 200").collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in scores) >= 95
    found = language_id.detect_languages(table, table.filter("doc_id < 200")).filter("doc_id >= 200").collect()
    assert sum(r.lang_pred == ("one" if r.doc_id % 2 else "two") for r in found) >= 95
    odd = {r.doc_id: r.lang_pred for r in language_id.detect_languages(_table(spark, [(1, None, "", ""), (2, "12 !", "", "")]), table).collect()}
    assert odd == {1: "und", 2: "und"}
    assert {r.score for r in quality_classifier.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert language_id.detect_languages(empty, empty).count() == 0


def test_classifier_learns_alike_from_repeated_ids(spark):
    rng = random.Random(12)
    texts = [(i % 20, _prose(rng, 40, ["abcdefgh", "ijklmnop"][i % 2]), "", "") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] * 2, "doc_id bigint, quality int")
    first = quality_classifier.quality_scores(_table(spark, texts), labels, sample_docs=10).collect()
    rows = _table(spark, texts[::-1]).repartition(5)
    again = quality_classifier.quality_scores(rows, labels, sample_docs=10).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len(first) == len(texts)


def test_languages_of_copies_and_long_texts_have_samples(spark):
    rng = random.Random(10)
    letters = ["abcdefgh", "ijklmnop", "qrstuvwx"]
    # Few distinct texts with many copies each, one language with a single text.
    texts = [(_prose(rng, 60, letters[0]), "one") for _ in range(3)] * 400 + [(_prose(rng, 60, letters[1]), "two")] * 500
    # A text that is longer than the whole sample and first by alphabet, among others of its language.
    texts += [("a " * 40_000, "three")] + [(_prose(rng, 60, letters[2]), "three") for _ in range(20)]
    labelled = _table(spark, [(i, t, lang, "s") for i, (t, lang) in enumerate(texts)])
    asked = _table(spark, [(i, _prose(rng, 60, letters[i % 3]), "", "") for i in range(30)])
    found = language_id.detect_languages(asked, labelled).collect()
    assert all(r.lang_pred == ["one", "two", "three"][r.doc_id % 3] for r in found)


def test_phrases_are_longest_matches_and_tables_stay_small():
    rng = random.Random(6)
    # Made-up samples: two small alphabets, one of thousands of characters.
    signs = [chr(0x4e00 + i) for i in range(4000)]
    samples = {"one": _prose(rng, 400), "two": _prose(rng, 400, "efghijkl"), "many": "".join(rng.choices([*signs, " "], k=20_000))}
    texts = [_prose(rng, 50)[:language_id.PIECE], samples["many"][50:90] + "abc", "zz", "a", samples["two"][:200]]
    parser = language_id.Parser(samples)

    def phrases(text, sample):
        count, start = 0, 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in sample:
                count, start = count + 1, end - (text[end - 1] in sample)
        return count

    want = [[(phrases(t, samples[lang]) + 1) * math.log(len(samples[lang]) + 2) for lang in parser.languages] for t in texts]
    assert np.allclose(parser.phrases(texts), want)
    assert sum(a.table.nbytes for a in parser.automata) < 100_000_000


def test_license_scan(spark, docs, empty):
    texts = ["x. Released under the MIT License! Released under the mit license", "a\nLicensed under the GNU General Public License, version 3.",
             "under the", None, "CC BY-NC", "Redistribution and use in source and binary forms, with or without changes"]
    got = [tuple(r)[1:] for r in license_scan.scan_licenses(_table(spark, [(i, t, "", "") for i, t in enumerate(texts)])).orderBy("doc_id").collect()]
    assert [g[:6] for g in got] == [(11, 2, 2, 7, "mit", "mit"), (10, 0, None, None, "", "gpl-3"), (2, 0, None, None, "", ""),
                                    (0, 0, None, None, "", ""), (3, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (12, 0, None, None, "", "")]
    assert license_scan.scan_licenses(docs).count() == docs.count()
    assert license_scan.scan_licenses(empty).count() == 0


def test_wrapped_license_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files, to deal")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    texts = [mit, bsd, "word " * 37 + "\n" + mit.replace(" ", "\n"), mit.split("\n")[0], "\n".join(reversed(bsd.split("\n")))[:90]]
    found = license_scan.scan_licenses(_table(spark, [(i, t, "", "") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "bsd", "mit", "", ""]


def test_secret_spans_and_redaction(spark, docs, empty):
    key, digits = "AKIA" + "Q7" * 8, "0f" * 20
    texts = [f"\U0001F600 API_KEY = '{digits}' {key}", "password: short token=token:abcdefghij", None, "passwd=" + "x" * 9, digits, "\x01 AKIA12"]
    table = _table(spark, [(i, t, "", "") for i, t in enumerate(texts)])
    base = [(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
            (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32)]
    want = [sorted((m.start(), k, m.end()) for k, (p, g, n) in enumerate(base) for m in re.finditer(p, t or "") if len(m[g]) >= n) for t in texts]
    got = [[tuple(s) for s in r.spans] for r in secrets.secret_spans(table).orderBy("row.doc_id").collect()]
    assert got == want
    clean = [r.text for r in secrets.redact_secrets(table).orderBy("doc_id").collect()]
    assert clean == ["\U0001F600 [SECRET]' [SECRET]", texts[1], None, "[SECRET]", "[SECRET]", texts[5]]
    assert secrets.secret_spans(docs).count() == docs.count()
    assert secrets.redact_secrets(empty).columns == empty.columns
    assert secrets.trigram_condition(r"[0-9a-f]{32,}") == []


@pytest.mark.parametrize("block_seeds", [200_000, 20])
def test_contaminated_documents(spark, docs, empty, block_seeds):
    rng = random.Random(12)
    items = [_prose(rng, 30) for _ in range(4)] + ["too short", None]
    changed = items[1].split()
    changed[7] = changed[19] = "other"
    half = " ".join(items[2].split()[:15])
    table = _table(spark, [(1, "Start, " + items[0].upper() + " end", "", ""), (2, " ".join(changed), "", ""), (3, half, "", ""),
                           (4, _prose(rng, 200), "", ""), (None, items[3], "", ""), (5, None, "", "")])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = decontaminate.contaminated(table, benchmark, block_seeds=block_seeds).collect()
    assert Counter((r.doc_id, r.item_id, r.n_matched) for r in got) == Counter([(1, 0, 30), (2, 1, 28), (3, 2, 15), (None, 3, 30)])
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(table, benchmark).collect()) == [4, 5]
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.drop_contaminated(empty, benchmark).columns == empty.columns


def test_short_passages_only_make_whole_documents_go(spark):
    texts = ["yes I agree with that", "he said yes", "Yes.", "no", "one two three four five six seven eight and more", None]
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "one two three four five six seven eight")], "item_id bigint, text string")
    kept = decontaminate.drop_contaminated(_table(spark, [(i, t, "", "") for i, t in enumerate(texts)]), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5]


def test_quoted_parts_and_shifted_copies_are_contaminated(spark):
    words = [f"w{i}" for i in range(59)]
    short = [f"s{i}" for i in range(16)]
    texts = [words[5:50], words[:30] + ["new"] + words[30:], words[:30] + words[31:], short[:8] + ["new"] + short[8:],
             short[:7] + short[8:], words[:11], ["x", *words[20:40:2]]]
    table = _table(spark, [(i, " ".join(["before", *t, "after"]), "", "") for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(short))], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(table, benchmark).collect()}
    assert got == {(0, 0), (1, 0), (2, 0), (3, 1), (4, 1)}


def test_masks_hit_all_tolerated_changes(spark):
    for n in range(1, 22):
        masks = decontaminate.MASKS[max(least for least in decontaminate.MASKS if least <= n)]
        places = [sum(1 << at + k for k, on in enumerate(m) if on == "1") for m in masks for at in range(n - len(m) + 1)]
        for changed in itertools.combinations(range(n), n // 5):
            bits = sum(1 << i for i in changed)
            assert any(not place & bits for place in places), (n, changed)
    items = {n: [f"n{n}w{i}" for i in range(n)] for n in (1, 3, 7, 10, 15)}
    copies = {n: ["new" if i % 4 == 3 and i // 4 < n // 5 else w for i, w in enumerate(item)] for n, item in items.items()}
    table = _table(spark, [(n, " ".join(["before", *copy]), "", "") for n, copy in copies.items()])
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.n_matched) for r in decontaminate.contaminated(table, benchmark).collect()}
    assert got == {(n, n, n - n // 5) for n in items}


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(14)
    texts = [_prose(rng, 90) for _ in range(40)]
    passage = _prose(rng, 20)
    texts += [texts[0], texts[1] + " " + passage, "api_key=" + "z" * 12 + " " + _prose(rng, 90)]
    _table(spark, [(i, t, "aa", "s") for i, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in out.collect()}
    assert out.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert ids >= set(range(2, 40)) | {0, 42} and not ids & {40, 41}
    assert "[SECRET]" in out.filter("doc_id = 42").first().text
