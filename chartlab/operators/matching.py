"""Choosing the charted song among the tracks that a search returns.

Titles and artists are compared as sets of words. What counts is how rare the words are in which
two names differ: ``City`` tells songs apart, while a word that stands in every fifth name says
little. A word's rarity is the negative logarithm of its share of all names.

The rule: a track is the song if the rarities of all differing words, in its title and in its best
matching artist, sum up to ``max_difference`` at most. If only its title without the version note
(``- Radio Edit``, ``(Live)``) fits, it is a version of the song, which counts only when the song
itself is absent. Guest credits (``(feat. ...)``) don't count. The smallest difference wins; among
equals, a title that is the same text, then the artist named earlier, the higher popularity, and the
earlier place in the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.functions.names import clean_artist, fold_key
from chartlab.sources.responses import with_parsed_body

# Words in fewer names than this share all count as equally rare, so the table of word rarities
# holds at most 1 / COMMON_SHARE words for each word in a name, however many names there are.
COMMON_SHARE = 0.001
_GUESTS = r"(?i)\s*[(\[](?:feat\.?|ft\.?|featuring|with)\s[^)\]]*[)\]]"
_VERSION_NOTE = r"\s+-\s[^-]*\z|\s*\([^()]*\)\s*\z"


def name_words(name: Column) -> Column:
    """The distinct words of a name: runs of letters and digits, in lower case."""
    return F.array_distinct(F.array_remove(F.split(F.lower(name), r"[^\p{L}\p{N}]+"), ""))


def search_items(searches: DataFrame) -> DataFrame:
    """One row per usable track of each search (``search_id``, ``title``, ``artist``, ``body``),
    with its place in the result and the words of all names. Tracks without an id or name, and
    bodies that hold no result list, give none."""
    items = F.try_variant_get("_v", "$.tracks.items", "array<variant>")
    found = with_parsed_body(searches.select("search_id", "title", "artist", "body")).select(
        "search_id", "title", "artist", F.posexplode(items).alias("place", "item"))
    fields = found.select(
        "search_id", "title", "artist", "place", F.try_variant_get("item", "$.id", "string").alias("spotify_track_id"),
        F.try_variant_get("item", "$.name", "string").alias("track_name"),
        F.try_variant_get("item", "$.artists", "array<struct<name:string>>")["name"].alias("track_artists"),
        F.try_variant_get("item", "$.popularity", "int").alias("spotify_track_popularity"),
        F.try_variant_get("item", "$.duration_ms", "bigint").alias("spotify_duration_ms"))
    name = F.regexp_replace("track_name", _GUESTS, "")
    return fields.filter(F.col("spotify_track_id").isNotNull() & F.col("track_name").isNotNull()).withColumns({
        "same_text": fold_key(F.col("track_name")) == fold_key(F.col("title")),
        "title_words": name_words(F.regexp_replace("title", _GUESTS, "")), "artist_words": name_words(F.col("artist")),
        "name_words": name_words(name), "plain_words": name_words(F.regexp_replace(name, _VERSION_NOTE, "")),
        "track_artist_words": F.transform("track_artists", lambda a: name_words(clean_artist(a)))})


def common_words(items: DataFrame) -> DataFrame:
    """(field, word, rarity) of the words in at least ``COMMON_SHARE`` of all track titles or artists."""
    names = items.select(F.lit("title").alias("field"), F.col("name_words").alias("words")).unionByName(
        items.select(F.lit("artist").alias("field"), F.explode("track_artist_words").alias("words")))
    total = names.groupBy("field").agg(F.count(F.lit(1)).alias("total"))
    counts = names.select("field", F.explode("words").alias("word")).groupBy("field", "word").count()
    return (counts.join(F.broadcast(total), "field").filter(F.col("count") >= COMMON_SHARE * F.col("total"))
            .select("field", "word", (-F.log(F.col("count") / F.col("total"))).alias("rarity")))


def _differing(a: Column, b: Column) -> Column:
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def select_tracks(searches: DataFrame, items: DataFrame, rarities: DataFrame, max_difference: float = 2.0) -> DataFrame:
    """One row per search: the best track and whether it is the ``song`` or a ``version`` of it, or
    NULLs if no track is either. ``items`` come from ``search_items``, ``rarities`` from
    ``common_words``."""
    artists = F.filter(F.transform("track_artist_words", lambda words, i: F.struct(
        F.size(_differing(words, F.col("artist_words"))).alias("differ"), i.alias("place"),
        _differing(words, F.col("artist_words")).alias("words"))),
        lambda a: F.arrays_overlap(F.col("track_artist_words")[a["place"]], "artist_words"))
    compared = items.filter(F.col("same_text") | F.arrays_overlap("name_words", "title_words")).withColumn(
        "by", F.array_min(artists)).filter(F.col("by").isNotNull())

    def tagged(words: Column, field: str, part: str) -> Column:
        return F.transform(words, lambda w: F.struct(F.lit(field).alias("field"), w.alias("word"), F.lit(part).alias("part")))

    words = compared.select(
        "search_id", "place", F.struct(
            "spotify_track_id", "track_name", F.col("track_artists")[F.col("by.place")].alias("track_artist"),
            "spotify_track_popularity", "spotify_duration_ms").alias("track"),
        F.struct((~F.col("same_text")).alias("other_text"), F.col("by.place").alias("artist_place"),
                 (-F.coalesce("spotify_track_popularity", F.lit(-1))).alias("unpopular"), "place").alias("ties"),
        F.explode_outer(F.concat(
            tagged(_differing(F.col("name_words"), F.col("title_words")), "title", "whole"),
            tagged(_differing(F.col("plain_words"), F.col("title_words")), "title", "plain"),
            tagged(F.col("by.words"), "artist", "artist"))).alias("d")).select("search_id", "place", "track", "ties", "d.*")
    weight = F.coalesce("rarity", F.lit(-math.log(COMMON_SHARE)))

    def total(part: str) -> Column:
        return F.round(F.coalesce(F.sum(F.when(F.col("part").isin(part, "artist"), weight)), F.lit(0.0)), 9)

    scored = words.join(F.broadcast(rarities), ["field", "word"], "left").groupBy("search_id", "place").agg(
        F.first("track").alias("track"), F.first("ties").alias("ties"),
        total("whole").alias("whole"), total("plain").alias("plain"))
    is_song = F.col("whole") <= max_difference
    fitting = scored.filter(is_song | (F.col("plain") <= max_difference)).select("search_id", "track", F.struct(
        (~is_song).alias("version"), F.when(is_song, F.col("whole")).otherwise(F.col("plain")).alias("difference"),
        "ties").alias("order"))
    best = fitting.groupBy("search_id").agg(F.min_by(F.struct("track", "order"), "order").alias("best"))
    return searches.select("search_id", "title", "artist").join(best, "search_id", "left").select(
        "search_id", "title", "artist",
        F.when(F.col("best.order.version"), "version").when(F.col("best").isNotNull(), "song").alias("matched"),
        "best.track.*", F.col("best.order.difference").alias("difference"))
