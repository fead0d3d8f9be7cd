"""Versioned Parquet snapshots: the stored tables that load and enrichment jobs change.

Parquet files cannot be updated in place, and overwriting a folder that the same plan reads
fails midway. So each write goes to a new version folder of its table: ``append`` adds rows,
``replace`` writes a whole new snapshot. A version counts only once Spark's commit protocol
has written its ``_SUCCESS`` marker, which makes every write whole or absent: a job killed
midway leaves an uncommitted folder that readers skip. Reading a table unions the latest
snapshot with the appends committed after it. ``update`` writes only changed rows: they take the
place of the rows with the same id, the table's first column, when the table is read. A table that was never written here falls
back to its seed, a read-only table given at construction (for example the state that
earlier loads left behind). One writer per store is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = "_SUCCESS"
_KINDS = ("append", "replace", "update")


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._last_number: dict[str, int] = {}
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[tuple[int, str, str]]:
        """Committed versions of a table as (number, kind, path), oldest first."""
        base = self._Path(self._table_dir(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            child = status.getPath()
            label = child.getName()
            number, _, kind = label.partition(".")
            if not number.isdigit() or kind not in _KINDS:
                continue
            if self._fs.exists(self._Path(child, _MARKER)):
                found.append((int(number), kind, child.toString()))
        return sorted(found)

    def folders(self, path: str) -> list[str]:
        """The folders directly below ``path``."""
        return [s.getPath().toString() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory()]

    def _next_version(self, name: str) -> int:
        """A free version number after all others. The folder is listed for the first write only, so
        that many small writes in a row stay cheap."""
        number = self._last_number[name] + 1 if name in self._last_number else self._listed_next(name)
        while any(self._fs.exists(self._Path(self._version_path(name, number, kind))) for kind in _KINDS):
            number += 1
        self._last_number[name] = number
        return number

    def _version_path(self, name: str, number: int, kind: str) -> str:
        return f"{self._table_dir(name)}/{number:08d}.{kind}"

    def _listed_next(self, name: str) -> int:
        base = self._Path(self._table_dir(name))
        if not self._fs.exists(base):
            return 1
        numbers = [int(s.getPath().getName().partition(".")[0]) for s in self._fs.listStatus(base)
                   if s.getPath().getName().partition(".")[0].isdigit()]
        return max(numbers, default=0) + 1

    def exists(self, name: str) -> bool:
        return bool(self.versions(name)) or name in self.seeds

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame | None:
        """The current rows of a table: the latest snapshot and the appends after it, as one
        Parquet scan, with the rows updated since then in their newest state. With ``schema`` the files are read with it, with no schema inference,
        and columns a version lacks read as NULL; an absent table is then empty. Without
        ``schema`` the versions' schemas are merged, and an absent table is None.
        """
        versions = self.versions(name)
        last_replace = max((i for i, v in enumerate(versions) if v[1] == "replace"), default=None)
        current = versions[last_replace or 0:]
        paths = [p for _, kind, p in current if kind != "update"]
        if last_replace is None and name in self.seeds:
            paths.insert(0, self.seeds[name])
        updates = [p for _, kind, p in current if kind == "update"]
        if not updates:
            return self._scan(paths, schema)
        changed = self._scan(updates, schema)
        key = changed.columns[0]
        newest = (changed.groupBy(key).agg(F.max_by(F.struct(*changed.columns), F.col("_metadata.file_path")).alias("row"))
                  .select("row.*"))
        if not paths:
            return newest
        return (self._scan(paths, schema).join(changed.select(key), key, "left_anti")
                .unionByName(newest, allowMissingColumns=True))

    def _scan(self, paths: list[str], schema: T.StructType | str | None) -> DataFrame | None:
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*paths)
        if len(paths) == 1:
            return self.spark.read.parquet(paths[0])
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` below this store's folder and read it back: one job, and the result
        no longer depends on the lineage that produced it."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, mode: str = "append", partition_by: str | None = None) -> str:
        """Commit ``df`` as a new version of ``name``; ``mode`` is 'append', 'replace' or
        'update'."""
        if mode not in _KINDS:
            raise ValueError(mode)
        path = self._version_path(name, self._next_version(name), mode)
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        return path

    def stage(self, df: DataFrame, by: str, label: str) -> str:
        """Write ``df`` below this store's folder, one folder per value of the column ``by``, to be
        committed one by one with ``publish``. Returns the prefix of the folders."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.repartition(by).write.partitionBy(by).parquet(path)
        return f"{path}/{by}="

    def publish(self, name: str, folder: str, mode: str = "append") -> bool:
        """Commit a staged folder as a new version of ``name``, without writing its rows again. False
        if nothing was staged there. The marker comes last, so a stop midway commits nothing."""
        staged = self._Path(folder)
        if not self._fs.exists(staged):
            return False
        version = self._Path(self._version_path(name, self._next_version(name), mode))
        self._fs.mkdirs(version.getParent())
        if not self._fs.rename(staged, version):
            raise OSError(f"cannot move {folder} to {version.toString()}")
        self._fs.create(self._Path(version, _MARKER)).close()
        return True

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table when it has neither versions nor a seed; True if created."""
        if self.exists(name):
            return False
        self.write(name, self.spark.createDataFrame([], schema), mode="replace")
        return True
