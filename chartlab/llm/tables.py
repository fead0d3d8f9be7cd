"""Intermediate tables and small expressions that several corpus operators share."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.session import new_run_dir

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Runs of what separates words, as a Java regular expression.
WHITE = "[\\x20\\x09-\\x0D]+"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach: nothing before them is
    computed twice, and a lost executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def ship(module_name: str) -> None:
    """Send a module's functions along with the tasks, so executors need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def words(text: Column) -> Column:
    """The words of a text as an array; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]
