"""Decoding stored lookup responses with Spark's VARIANT functions.

Bodies are parsed once per row with ``try_parse_json`` (NULL for invalid JSON, never an
error) and fields are read with ``variant_get``. ``schema_of_variant`` tells a JSON integer
(BIGINT) from a string, a decimal or a boolean, so the type rules hold without Python.
Decoding runs in stages of separate projections (parse, pick the item, pick its fields,
type them): Catalyst keeps a projection separate rather than repeat a costly expression,
so each stage is evaluated once per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.functions.text import ASCII_DIGITS

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_JSON_WS = "' \\t\\n\\r'"

# Raw response rows, as stored.
RESPONSES_SCHEMA = "response_id bigint, title string, artist string, fetched_at timestamp_ntz, body string"

TRACK_FIELDS = ("spotify_track_id", "spotify_track_popularity", "spotify_duration_ms",
                "spotify_album_id", "album_name", "spotify_explicit", "spotify_release_year")


def with_parsed_body(df: DataFrame, body: str = "body", out: str = "_v") -> DataFrame:
    """Adds ``out``: the body as a VARIANT, or NULL unless it is one complete JSON value.

    The JSON parser stops after the first value and ignores what follows. So the body is parsed as
    the first element of an array whose second is a random mark. Only if the mark comes second is
    the body complete and alone, since no body can hold a mark drawn later. An object that repeats a
    key has no clear meaning and counts as invalid.
    """
    mark = uuid.uuid4().hex
    staged = df.withColumns({
        "_marked": F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{mark}"]'))),
        "_first": F.substring(F.expr(f"trim(LEADING {_JSON_WS} FROM `{body}`)"), 1, 1),
    })
    alone = F.try_variant_get("_marked", "$[1]", "string") == mark
    return staged.withColumn(out, F.when(alone, F.variant_get("_marked", "$[0]", "variant"))).withColumn(
        "_is_object", F.col(out).isNotNull() & (F.col("_first") == "{")).drop("_marked", "_first")


def _get(v: str | Column, path: str) -> Column:
    return F.variant_get(F.col(v) if isinstance(v, str) else v, path, "variant")


def _string(v: str) -> Column:
    c = F.col(v)
    return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))


def _integer(v: str, type_name: str) -> Column:
    c = F.col(v)
    return F.when(F.schema_of_variant(c).isin(*_INTEGRAL), F.try_variant_get(c, "$", type_name))


def with_track_decoded(df: DataFrame, body: str = "body", out: str = "t") -> DataFrame:
    """Adds struct ``out`` with the first search item's attributes, NULL when not a hit.

    A hit is valid JSON whose first ``tracks.items`` element has a string ``id``. Within a
    hit, a field of the wrong type is NULL: popularity and duration must be JSON integers,
    album id and name strings; explicit is 1 only for JSON true; the release year is the
    first four characters of ``album.release_date`` when they are ASCII digits.
    """
    d = with_parsed_body(df, body, "_v").withColumn("_item", _get("_v", "$.tracks.items[0]"))
    d = d.withColumns({
        "_id": _get("_item", "$.id"), "_pop": _get("_item", "$.popularity"),
        "_dur": _get("_item", "$.duration_ms"), "_aid": _get("_item", "$.album.id"),
        "_aname": _get("_item", "$.album.name"), "_rel": _get("_item", "$.album.release_date"),
        "_exp": _get("_item", "$.explicit"),
    })
    d = d.withColumns({
        "_tid": _string("_id"), "_release": F.substring(_string("_rel"), 1, 4),
    })
    fields = F.struct(
        F.col("_tid").alias("spotify_track_id"),
        _integer("_pop", "int").alias("spotify_track_popularity"),
        _integer("_dur", "bigint").alias("spotify_duration_ms"),
        _string("_aid").alias("spotify_album_id"),
        _string("_aname").alias("album_name"),
        F.when((F.schema_of_variant("_exp") == "BOOLEAN") & F.try_variant_get("_exp", "$", "boolean"), 1)
        .otherwise(0).cast("int").alias("spotify_explicit"),
        F.when(F.col("_release").rlike(r"\A[0-9]{4}\z"), F.col("_release").cast("int"))
        .alias("spotify_release_year"),
    )
    return d.withColumn(out, F.when(F.col("_tid").isNotNull(), fields)).drop(
        "_v", "_is_object", "_item", "_id", "_pop", "_dur", "_aid", "_aname", "_rel", "_exp", "_tid", "_release")


def _count(v: str) -> Column:
    c = F.col(v)
    text = F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))
    from_text = F.when(text.rlike(ASCII_DIGITS), text.try_cast("bigint"))
    from_int = F.when(F.schema_of_variant(c).isin(*_INTEGRAL), F.try_variant_get(c, "$", "bigint"))
    return F.coalesce(from_text, F.when(from_int >= 0, from_int))


def with_stats_decoded(df: DataFrame, body: str = "body", out: str = "s") -> DataFrame:
    """Adds struct ``out`` (listeners, playcount) when both counts are valid, else NULL.

    A count is a string of ASCII digits or a non-negative JSON integer that fits 64 bits;
    the body must be a JSON object whose ``track`` is an object.
    """
    d = with_parsed_body(df, body, "_v").withColumn("_track", _get("_v", "$.track"))
    d = d.withColumns({"_l": _get("_track", "$.listeners"), "_p": _get("_track", "$.playcount"),
                       "_track_ok": F.schema_of_variant("_track").startswith("OBJECT")})
    d = d.withColumns({"_lc": _count("_l"), "_pc": _count("_p")})
    ok = F.col("_is_object") & F.coalesce(F.col("_track_ok"), F.lit(False)) \
        & F.col("_lc").isNotNull() & F.col("_pc").isNotNull()
    return d.withColumn(out, F.when(ok, F.struct(F.col("_lc").alias("listeners"),
                                                 F.col("_pc").alias("playcount")))).drop(
        "_v", "_is_object", "_track", "_l", "_p", "_track_ok", "_lc", "_pc")


def with_outcome(df: DataFrame, decoder, body: str = "body", out: str = "outcome") -> DataFrame:
    """Adds ``out``: 'empty', 'invalid', 'error', 'hit' or 'miss', the first that applies."""
    d = decoder(with_parsed_body(df, body, "_oc_v").withColumnRenamed("_is_object", "_oc_obj"), body, "_oc_hit")
    b = F.col(body)
    outcome = (F.when(b.isNull() | b.rlike(r"(?U)\A\s*\z"), "empty")
               .when(F.col("_oc_v").isNull(), "invalid")
               .when(F.col("_oc_obj") & _get("_oc_v", "$.error").isNotNull(), "error")
               .when(F.col("_oc_hit").isNotNull(), "hit").otherwise("miss"))
    return d.withColumn(out, outcome).drop("_oc_v", "_oc_obj", "_oc_hit")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id. Rows sharing a response_id are exact copies, so any one
    stands for all; the aggregate is partial, so copies fold before the shuffle."""
    return responses.dropDuplicates(["response_id"])


def track_response_decode(responses: DataFrame) -> DataFrame:
    """Every distinct track-search response as a hit with its attributes, or a miss."""
    d = with_track_decoded(responses.select("response_id", "title", "artist", "body"))
    return distinct_responses(d.select("response_id", "title", "artist", F.col("t").isNotNull().alias("hit"),
                                       *[F.col(f"t.{c}").alias(c) for c in TRACK_FIELDS]))


def stats_response_decode(responses: DataFrame) -> DataFrame:
    """Every distinct statistics response as a hit with listeners and play count, or a miss."""
    d = with_stats_decoded(responses.select("response_id", "title", "artist", "body"))
    return distinct_responses(d.select("response_id", "title", "artist", F.col("s").isNotNull().alias("hit"),
                                       F.col("s.listeners").alias("listeners"), F.col("s.playcount").alias("playcount")))


def latest_responses_sql(table: str) -> str:
    """``latest_responses`` of ``table`` in SQL, used to cross-check the job."""
    return f"""
WITH d AS (SELECT DISTINCT response_id, title, artist, fetched_at, body FROM {table}),
m AS (SELECT title, artist, max(response_id) AS response_id, count(*) AS responses
      FROM d GROUP BY title, artist)
SELECT d.title, d.artist, d.response_id, d.fetched_at, d.body, m.responses
FROM d JOIN m ON d.title = m.title AND d.artist = m.artist AND d.response_id = m.response_id
"""


# track_response_decode in SQL over track_responses, used to cross-check the job.
TRACK_RESPONSE_DECODE_SQL = """
WITH d AS (SELECT DISTINCT response_id, title, artist, body FROM track_responses),
j AS (SELECT response_id, title, artist, CASE WHEN json_valid(body) THEN body END AS jb FROM d),
i AS (SELECT response_id, title, artist, json_extract(jb, '$.tracks.items[0]') AS it FROM j),
f AS (SELECT response_id, title, artist,
        CASE WHEN json_type(it, '$.id') = 'VARCHAR' THEN json_extract_string(it, '$.id') END AS tid,
        CASE WHEN json_type(it, '$.popularity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(it, '$.popularity') AS INTEGER) END AS pop,
        CASE WHEN json_type(it, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(it, '$.duration_ms') AS BIGINT) END AS dur,
        CASE WHEN json_type(it, '$.album.id') = 'VARCHAR' THEN json_extract_string(it, '$.album.id') END AS aid,
        CASE WHEN json_type(it, '$.album.name') = 'VARCHAR' THEN json_extract_string(it, '$.album.name') END AS aname,
        CASE WHEN json_type(it, '$.explicit') = 'BOOLEAN' AND json_extract_string(it, '$.explicit') = 'true'
             THEN 1 ELSE 0 END AS expl,
        CASE WHEN json_type(it, '$.album.release_date') = 'VARCHAR'
             THEN substr(json_extract_string(it, '$.album.release_date'), 1, 4) END AS rel
      FROM i)
SELECT response_id, title, artist, tid IS NOT NULL AS hit,
       tid AS spotify_track_id,
       CASE WHEN tid IS NOT NULL THEN pop END AS spotify_track_popularity,
       CASE WHEN tid IS NOT NULL THEN dur END AS spotify_duration_ms,
       CASE WHEN tid IS NOT NULL THEN aid END AS spotify_album_id,
       CASE WHEN tid IS NOT NULL THEN aname END AS album_name,
       CASE WHEN tid IS NOT NULL THEN expl END AS spotify_explicit,
       CASE WHEN tid IS NOT NULL AND regexp_full_match(rel, '[0-9]{4}') THEN CAST(rel AS INTEGER) END
           AS spotify_release_year
FROM f
"""

# stats_response_decode in SQL over stats_responses, used to cross-check the job.
STATS_RESPONSE_DECODE_SQL = """
WITH d AS (SELECT DISTINCT response_id, title, artist, body FROM stats_responses),
j AS (SELECT response_id, title, artist, CASE WHEN json_valid(body) THEN body END AS jb FROM d),
t AS (SELECT response_id, title, artist,
             CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.track') = 'OBJECT' THEN jb END AS tb
      FROM j),
c AS (SELECT response_id, title, artist,
        CASE WHEN json_type(tb, '$.track.listeners') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(tb, '$.track.listeners'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(tb, '$.track.listeners') AS BIGINT)
             WHEN json_type(tb, '$.track.listeners') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(tb, '$.track.listeners') AS BIGINT) END AS listeners,
        CASE WHEN json_type(tb, '$.track.playcount') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(tb, '$.track.playcount'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(tb, '$.track.playcount') AS BIGINT)
             WHEN json_type(tb, '$.track.playcount') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(tb, '$.track.playcount') AS BIGINT) END AS playcount
      FROM t),
h AS (SELECT *, coalesce(listeners >= 0 AND playcount >= 0, false) AS hit FROM c)
SELECT response_id, title, artist, hit,
       CASE WHEN hit THEN listeners END AS listeners,
       CASE WHEN hit THEN playcount END AS playcount
FROM h
"""

def response_outcomes_sql(source: str, table: str, decode_sql: str) -> str:
    """The outcome counts of one source in SQL, used to cross-check ``response_outcomes``."""
    return f"""
WITH r AS (SELECT response_id, count(*) AS n, any_value(title) AS title, any_value(artist) AS artist,
                  any_value(body) AS body
           FROM {table} GROUP BY response_id),
dec AS ({decode_sql}),
o AS (SELECT r.*, CASE WHEN r.body IS NULL OR regexp_full_match(r.body, '\\s*') THEN 'empty'
                       WHEN NOT json_valid(r.body) THEN 'invalid'
                       WHEN json_type(CASE WHEN json_valid(r.body) THEN r.body END) = 'OBJECT'
                            AND json_exists(CASE WHEN json_valid(r.body) THEN r.body END, '$.error') THEN 'error'
                       WHEN dec.hit THEN 'hit' ELSE 'miss' END AS outcome
      FROM r JOIN dec USING (response_id))
SELECT '{source}' AS source, outcome, count(*) AS responses, count(DISTINCT (title, artist)) AS keys,
       CAST(sum(n - 1) AS BIGINT) AS copies
FROM o GROUP BY outcome
"""


RESPONSE_OUTCOMES_SQL = (
    f"SELECT * FROM ({response_outcomes_sql('track', 'track_responses', TRACK_RESPONSE_DECODE_SQL)})\n"
    f"UNION ALL\n"
    f"SELECT * FROM ({response_outcomes_sql('stats', 'stats_responses', STATS_RESPONSE_DECODE_SQL)})")

TRACK_RESPONSE_LATEST_SQL = latest_responses_sql("track_responses")
STATS_RESPONSE_LATEST_SQL = latest_responses_sql("stats_responses")


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per (title, artist) key, exactly as stored: the highest response_id with its
    fetched_at and body, and the number of distinct response_ids asked for the key."""
    d = distinct_responses(responses)
    return (d.groupBy("title", "artist")
            .agg(F.max_by(F.struct("response_id", "fetched_at", "body"), "response_id").alias("l"),
                 F.count(F.lit(1)).alias("responses"))
            .select("title", "artist", "l.response_id", "l.fetched_at", "l.body", "responses"))
