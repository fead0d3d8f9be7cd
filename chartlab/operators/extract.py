"""Chart entries from chart rows: label choice, rank parsing and the keep rule, as native
expressions over the rows that ``chartlab.sources.chart_html.chart_rows`` emits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.functions.names import clean_artist
from chartlab.functions.text import ASCII_DIGITS, ascii_int
from chartlab.sources.chart_html import chart_rows

# Chart status labels that are never an artist, compared upper-cased.
STATUS_TOKENS = ["NEW", "RE-ENTRY", "REENTRY", "RE ENTRY", "RE-\nENTRY"]


def usable_label(label: Column) -> Column:
    """A label can be a credit: not all digits, two characters or more, not a status."""
    return ((~label.rlike(ASCII_DIGITS)) & (F.length(label) >= 2)
            & (~F.upper(label).isin(*STATUS_TOKENS)))


def first_usable(labels: Column) -> Column:
    return F.try_element_at(F.filter(labels, usable_label), F.lit(1))


def with_entry_fields(rows: DataFrame) -> DataFrame:
    """Adds rank (ASCII digits within int range, else NULL) and raw_artist (the first usable
    label under the title's parent, else the first in the row)."""
    return (rows.withColumn("rank", ascii_int(F.col("rank_text")))
            .withColumn("raw_artist", F.coalesce(first_usable(F.col("near_labels")),
                                                 first_usable(F.col("row_labels")))))


def keep_rule() -> Column:
    return ((F.col("row_pos") > 0) & F.col("rank").isNotNull() & (F.col("rank") != 0)
            & F.col("title").isNotNull() & (F.col("title") != "")
            & F.col("raw_artist").isNotNull())


def entries_from_rows(rows: DataFrame) -> DataFrame:
    """(page_id, row_pos, rank, title, raw_artist) for every kept chart row."""
    return (with_entry_fields(rows).filter(keep_rule())
            .select("page_id", "row_pos", "rank", "title", "raw_artist"))


def chart_entry_extract(pages: DataFrame) -> DataFrame:
    """Every kept chart row of every page, numbered in document order per page."""
    return entries_from_rows(chart_rows(pages))


def recovered_entries(rows: DataFrame) -> DataFrame:
    """Entries of damaged pages, with ``may_be_cut`` on the last row of a page that broke off: its
    title or credit may lack its end."""
    pages = rows.filter((F.col("row_pos") == 0) & F.col("rows_found").isNotNull()).select(
        "page_id", F.col("rows_found").alias("last"), "html_closed")
    return entries_from_rows(rows).join(pages, "page_id").select(
        "page_id", "row_pos", "rank", "title", "raw_artist",
        (~F.col("html_closed") & (F.col("row_pos") == F.col("last"))).alias("may_be_cut"))


def cleaned_entries(entries: DataFrame) -> DataFrame:
    """Entries with ``artist``, the main-artist name of ``raw_artist``."""
    return entries.withColumn("artist", clean_artist(F.col("raw_artist")))


def artist_credit_clean(entries: DataFrame) -> DataFrame:
    """Each distinct raw credit with its main-artist name."""
    return entries.select("raw_artist").distinct().select(
        "raw_artist", clean_artist(F.col("raw_artist")).alias("artist"))


def chart_row_quarantine(rows: DataFrame) -> DataFrame:
    """Every chart row that extraction rejects, with the first reason that applies, plus one
    row_pos 0 row for each page without html ('no_html') or without chart rows ('no_rows')."""
    r = with_entry_fields(rows)
    reason = (F.when(F.col("row_pos") == 0,
                     F.when(F.col("rows_found").isNull(), "no_html").when(F.col("rows_found") == 0, "no_rows"))
              .when(F.col("rank_text").isNull() | ~F.col("rank_text").rlike(ASCII_DIGITS)
                    | F.col("rank").isNull(), "bad_rank")
              .when(F.col("rank") == 0, "zero_rank")
              .when(F.col("title").isNull() | (F.col("title") == ""), "no_title")
              .when(F.col("raw_artist").isNull(), "no_artist"))
    return (r.filter(~keep_rule()).select("page_id", "row_pos", reason.alias("reason"), "rank_text",
                                          "title", "raw_artist")
            .filter(F.col("reason").isNotNull()))


def chart_page_validation(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per page: status ('no_html', 'no_rows', 'unclosed' or 'ok') and the counts of
    chart rows found, kept and rejected. ``rows`` are the chart rows of ``pages``."""
    per_page = (with_entry_fields(rows).groupBy("page_id")
                .agg(F.max("rows_found").alias("found"), F.max("html_closed").alias("closed"),
                     F.count(F.when(F.col("row_pos") == 0, 1)).alias("markers"),
                     F.count(F.when(keep_rule(), 1)).alias("rows_kept")))
    found = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    kept = F.col("rows_kept").cast("bigint")
    status = (F.when(F.col("markers") > 0,
                     F.when(F.col("found").isNull(), "no_html").when(found == 0, "no_rows")
                     .when(~F.col("closed"), "unclosed").otherwise("ok")))
    return (pages.select("page_id", "url").join(per_page, "page_id")
            .select("page_id", "url", status.alias("status"), found.alias("rows_found"),
                    kept.alias("rows_kept"), (found - kept).alias("rows_rejected")))
