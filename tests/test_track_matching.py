"""Track selection against a plain Python version of its rule. All names are made up."""

import json
import math
import random
import re
from collections import Counter

import pytest

from chartlab.operators import matching

GUESTS = re.compile(r"\s*[(\[](?:feat\.?|ft\.?|featuring|with)\s[^)\]]*[)\]]", re.I)
NOTE = re.compile(r"\s+-\s[^-]*\Z|\s*\([^()]*\)\s*\Z")


def _words(name):
    return {w for w in re.split(r"[\W_]+", name.lower()) if w}


def _track(i, name, *artists, popularity=50):
    return {"id": i, "name": name, "popularity": popularity, "duration_ms": 1000, "artists": [{"name": a} for a in artists]}


def _searches():
    rng = random.Random(4)
    titles = ["Red Sky", "Blue Moon Rising", "The Night", "Stay", "Rain (Part 2)"]
    artists = ["Ann Lee", "The Foxes", "Bo", "The Band"]
    notes = ["", "", " (Live)", " - Radio Edit", " (feat. Cy)", " City", " the"]
    out = []
    for n in range(150):
        title, artist = rng.choice(titles), rng.choice(artists)
        items = [_track(f"t{n}-{i}", rng.choice([title, title.upper(), rng.choice(titles)]) + rng.choice(notes),
                        *rng.sample([artist, *artists], k=rng.choice([1, 1, 2])), popularity=rng.choice([10, 20]))
                 for i in range(rng.randint(0, 6))]
        out.append((n, title, artist, json.dumps({"tracks": {"items": items + rng.choice([[], [None], [{"id": None, "name": title}]])}})))
    return out + [(900, "Stay", "Bo", None), (901, "Stay", "Bo", "{"), (902, "Stay", "Bo", '{"error": {}}'),
                  (903, "!!!", "Bo", json.dumps({"tracks": {"items": [_track("x", "!!!", "Bo")]}})),
                  (904, "Stay", "Bo", json.dumps({"tracks": {"items": [{"id": "y", "name": "Stay", "artists": []}]}}))]


def _expected(searches, max_difference):
    tracks = []
    for sid, title, artist, body in searches:
        try:
            items = json.loads(body)["tracks"]["items"]
        except (TypeError, ValueError, KeyError):
            continue
        tracks += [(sid, title, artist, place, t) for place, t in enumerate(items) if t and t["id"]]
    titles = Counter(w for *_, t in tracks for w in _words(GUESTS.sub("", t["name"])))
    names = [_words(a["name"]) for *_, t in tracks for a in t["artists"]]
    artists = Counter(w for n in names for w in n)

    def rarity(words, counts, total):
        return sum(-math.log(max(counts[w] / total, matching.COMMON_SHARE)) for w in words)

    best = {}
    for sid, title, artist, place, t in tracks:
        want, by = _words(GUESTS.sub("", title)), _words(artist)
        alike = [(len(_words(a["name"]) ^ by), i) for i, a in enumerate(t["artists"]) if _words(a["name"]) & by]
        name, same = GUESTS.sub("", t["name"]), t["name"].lower() == title.lower()
        if not alike or not (same or _words(name) & want):
            continue
        _, i = min(alike)
        apart = rarity(_words(t["artists"][i]["name"]) ^ by, artists, len(names))
        whole = apart + rarity(_words(name) ^ want, titles, len(tracks))
        plain = apart + rarity(_words(NOTE.sub("", name)) ^ want, titles, len(tracks))
        for version, difference in ((False, whole), (True, plain)):
            if difference <= max_difference:
                order = (version, round(difference, 9), not same, i, -t["popularity"], place)
                best[sid] = min(best.get(sid, (order, t["id"])), (order, t["id"]))
                break
    return {sid: (("version" if best[sid][0][0] else "song"), best[sid][1]) if sid in best else (None, None)
            for sid, *_ in searches}


@pytest.mark.parametrize("max_difference", [0.0, 2.0])
def test_selection_matches_plain_rule(spark, max_difference):
    searches = _searches()
    df = spark.createDataFrame(searches, "search_id long, title string, artist string, body string")
    items = matching.search_items(df).cache()
    rows = matching.select_tracks(df, items, matching.common_words(items), max_difference).collect()
    assert len(rows) == len(searches)
    assert {r.search_id: (r.matched, r.spotify_track_id) for r in rows} == _expected(searches, max_difference)
    assert {r.matched for r in rows} == {"song", "version", None}


def test_song_is_chosen_whenever_it_is_in_the_result(spark, sf001):
    from chartlab.plans.matching import run_track_match_selection

    picked = {r.search_id: r for r in run_track_match_selection(spark, sf001).collect()}
    fold = lambda s: " ".join(s.split()).lower()
    there = right = 0
    for r in spark.read.parquet(f"{sf001}/track_searches.parquet").collect():
        try:
            items = [t for t in json.loads(r.body)["tracks"]["items"] if t and t["id"] and t["name"]]
        except (TypeError, ValueError, KeyError):
            assert picked[r.search_id].matched is None
            continue
        ids = {t["id"] for t in items if fold(t["name"]) == fold(r.title)
               and any(fold(a["name"]) == fold(r.artist) for a in t["artists"] or [])}
        there += bool(ids)
        right += picked[r.search_id].spotify_track_id in ids
    assert there > 100 and right >= 0.99 * there
