"""Report files: one small CSV file per report, and reading them back with a schema.

Files are UTF-8 with LF line ends, a header line and minimal quoting with doubled quotes.
NULL is an empty field and the empty string is ``""``, so the two stay apart. Spaces at
the ends of a field are kept. Reports hold a handful of rows, so each file is written by
one task and moved into place under its report name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "encoding": "UTF-8"}
# An empty field is NULL and a quoted empty field is ''. The reader maps fields equal to its
# nullValue to NULL, so nullValue is a character no report holds, and unquoted empty fields
# come back NULL while "" stays ''.
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0000",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "encoding": "UTF-8", "mode": "FAILFAST"}

# Beside the reports, the list of report files written by this module. Only these may get new
# content from a later run.
_LIST = "_reports"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_text(fs, path, text: str) -> None:
    out = fs.create(path, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(fs, path) -> str:
    stream = fs.open(path)
    text = bytes(stream.readAllBytes()).decode("utf-8")
    stream.close()
    return text


def write_report_csv(df: DataFrame, out_dir: str, name: str) -> str:
    """Write ``df`` (a small report) as the single file ``<out_dir>/<name>.csv``.

    A report of an earlier run gets the new content. Any other existing file of that name is
    left alone and the write fails.
    """
    spark = df.sparkSession
    target = f"{out_dir.rstrip('/')}/{name}.csv"
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.options(**WRITE_OPTIONS).csv(staging)
    tpath, fs = _fs(spark, target)
    spath, _ = _fs(spark, staging)
    part = [s.getPath() for s in fs.listStatus(spath) if s.getPath().getName().startswith("part-")]
    lpath, _ = _fs(spark, f"{out_dir.rstrip('/')}/{_LIST}")
    written = _read_text(fs, lpath).split("\n") if fs.exists(lpath) else []
    if f"{name}.csv" not in written:
        if fs.exists(tpath):
            raise FileExistsError(f"{target} exists and is not a report")
        _write_text(fs, lpath, "\n".join([*written, f"{name}.csv"]))
    if part:
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
            fs, part[0], fs, tpath, False, True, spark.sparkContext._jsc.hadoopConfiguration())
    else:
        _write_text(fs, tpath, ",".join(df.columns) + "\n")
    fs.delete(spath, True)
    return target


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report file with an explicit schema, numbering rows from 1 in file order.

    ``multiLine`` keeps the whole file in one split, so file order is row order.
    """
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    order = F.monotonically_increasing_id()
    return df.withColumn("_i", order).select(
        F.row_number().over(Window.orderBy("_i")).cast("int").alias("position"),
        *[c for c in df.columns])
