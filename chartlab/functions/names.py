"""Main-artist normalisation of chart credits, as native Spark regular expressions.

A chart credit such as ``Morgan WallenFeaturingTate McRae`` is reduced to the main artist
``Morgan Wallen``; that cleaned name is the identity under which artists are stored. The
steps run on the JVM inside whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: Unicode white space plus the four separator controls U+001C to U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)\A{WS}+|{WS}+\z"
# The first colon after which no line feed follows, and everything after it.
_COLON_SUFFIX = r":[^\n]*\z"
# Collaboration separators, longest form first; each becomes " & ", even inside a word.
_SEPARATORS = r"[Ff]eaturing|[Ff]eat\.|[Ff]eat|[Ww]ith|[&,/]"
# A lower-case letter followed by a capitalised word: a word glued to the one before it.
_GLUED_WORD = r"([a-z])([A-Z][a-z]+)"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Spark's trim removes only spaces)."""
    return F.regexp_replace(c, _STRIP, "")


def plain_credit(raw: Column) -> Column:
    """A raw chart credit with every separator as `` & `` and glued words and white space tidied."""
    s = strip_ws(raw)
    s = strip_ws(F.regexp_replace(s, _COLON_SUFFIX, ""))
    s = F.regexp_replace(s, _SEPARATORS, " & ")
    # Glued words: mark the start of every non-overlapping match with a comma (step 3 has
    # removed every real comma), unglue the marks that precede 'And', then drop the rest.
    s = F.regexp_replace(s, _GLUED_WORD, "$1,$2")
    s = F.regexp_replace(s, ",And", " And")
    s = F.regexp_replace(s, ",", "")
    return strip_ws(F.regexp_replace(s, rf"(?U){WS}+", " "))


def clean_artist(raw: Column) -> Column:
    """Reduce a raw chart credit to its main-artist name. NULL stays NULL, '' stays ''."""
    return strip_ws(F.substring_index(plain_credit(raw), " & ", 1))


def other_artists(credit: Column) -> Column:
    """The distinct names that follow the main artist in a ``plain_credit``, as an array."""
    rest = F.when(F.contains(credit, F.lit(" & ")), F.regexp_replace(credit, r"(?s)\A.*? & ", "")).otherwise("")
    return F.array_distinct(F.array_remove(F.transform(F.split(rest, "&"), strip_ws), ""))


def fold_key(c: Column) -> Column:
    """Loose matching form: no-break spaces as spaces, white space collapsed, ends stripped,
    lower-cased by Unicode rules. Accents are kept."""
    s = F.regexp_replace(c, r"[\x{a0}\x{2007}\x{202f}]", " ")
    s = F.regexp_replace(s, rf"(?U){WS}+", " ")
    return F.lower(strip_ws(s))
