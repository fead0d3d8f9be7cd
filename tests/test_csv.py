"""Report files: exact text and a lossless round trip."""

import uuid

from chartlab.session import checkpoint_root
from chartlab.sources.csv_reports import read_report_csv, write_report_csv

# Made-up names chosen to exercise quoting: commas, quotes, non-ASCII, edge spaces, '' and NULL.
NAMES = ["Plain", "Comma, Inc", 'Say "Hi"', "Café Ñ", "  padded  ", "", None, "line\nbreak"]


def test_roundtrip(spark):
    out = f"{checkpoint_root(spark)}/csv-{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(n, i * 1.5) for i, n in enumerate(NAMES)], "artist string, avg_rank double")
    path = write_report_csv(df, out, "avg_artist_ranks")
    back = read_report_csv(spark, path, "artist string, avg_rank double").orderBy("position").collect()
    assert [(r.position, r.artist, r.avg_rank) for r in back] == \
        [(i + 1, n, i * 1.5) for i, n in enumerate(NAMES)]
    text = open(path.replace("file:", ""), encoding="utf-8").read()
    assert text.startswith("artist,avg_rank\nPlain,0.0\n") and '"Comma, Inc"' in text and '"Say ""Hi"""' in text
    assert "\r" not in text


def test_rewrite_replaces_only_own_files(spark):
    out = f"{checkpoint_root(spark)}/csv-{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([("a", 1)], "album string, frequency bigint")
    write_report_csv(df, out, "album_frequency")
    write_report_csv(spark.createDataFrame([("b", 2)], "album string, frequency bigint"), out, "album_frequency")
    back = read_report_csv(spark, f"{out}/album_frequency.csv", "album string, frequency bigint").collect()
    assert [(r.album, r.frequency) for r in back] == [("b", 2)]


def test_missing_final_newline(spark, tmp_path):
    p = tmp_path / "artist_playcounts.csv"
    p.write_text("artist,total_playcount\nA,5\nB,3", encoding="utf-8")
    back = read_report_csv(spark, str(p), "artist string, total_playcount bigint").collect()
    assert [(r.position, r.artist, r.total_playcount) for r in back] == [(1, "A", 5), (2, "B", 3)]


def test_a_later_process_replaces_reports_but_no_other_file(spark):
    import subprocess
    import sys

    out = f"{checkpoint_root(spark)}/csv-{uuid.uuid4().hex[:8]}".replace("file:", "")
    code = f"""
from chartlab.session import build_session
from chartlab.sources.csv_reports import write_report_csv
spark = build_session(master="local[1]")
write_report_csv(spark.createDataFrame([("old", 1)], "album string, frequency bigint"), {out!r}, "album_frequency")
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=str(__import__("pathlib").Path(__file__).parents[1]))
    df = spark.createDataFrame([("new", 2)], "album string, frequency bigint")
    path = write_report_csv(df, out, "album_frequency")
    assert open(path, encoding="utf-8").read() == "album,frequency\nnew,2\n"
    with open(f"{out}/notes.csv", "w", encoding="utf-8") as f:
        f.write("mine")
    try:
        write_report_csv(df, out, "notes")
    except FileExistsError:
        pass
    assert open(f"{out}/notes.csv", encoding="utf-8").read() == "mine"
