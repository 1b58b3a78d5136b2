"""Versioned Parquet tables for the click job's running totals and result tables.

A table lives in ``<root>/<name>/v=<version>/``. Micro-batch ``b`` reads the
newest version at most ``b`` and writes version ``b + 1``, so a retried batch
recomputes exactly the same version from the same inputs and overwrites it; a
half-written version is never read, because only versions with Spark's
success marker count and the next batch starts only after this one commits.

Day-partitioned tables write only the days a batch touched: version ``b + 1``
then holds just those ``_day=<date>`` folders, and a read takes every day from
the newest version at most ``b`` that holds it. Superseded day folders written
by this process are removed once no retry can need them, so the number of live
folders stays proportional to the number of days. Listing goes through
Hadoop's file system API, so any shared file system works.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_VERSION = 0
DAY = "_day"


class VersionedTables:
    """Named tables with immutable numbered versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, set[int]] = {}

    # --- file system --------------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _list_dirs(self, path: str, prefix: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)
                if s.isDirectory() and s.getPath().getName().startswith(prefix)]

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def delete(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.delete(p, True)

    # --- versions -----------------------------------------------------------------------

    def path(self, name: str, version: int) -> str:
        return os.path.join(self.root, name, f"v={version}")

    def versions(self, name: str) -> list[int]:
        """Complete versions of ``name``, ascending."""
        found = []
        for d in self._list_dirs(os.path.join(self.root, name), "v="):
            version = int(d[2:])
            if self.exists(os.path.join(self.path(name, version), "_SUCCESS")):
                found.append(version)
        return sorted(found)

    def latest_version(self, name: str, at_most: int | None = None) -> int | None:
        found = [v for v in self.versions(name) if at_most is None or v <= at_most]
        return found[-1] if found else None

    def day_folders(self, name: str, at_most: int | None = None) -> dict[str, int]:
        """Day folder name -> newest complete version at most ``at_most`` holding it."""
        newest: dict[str, int] = {}
        for version in self.versions(name):
            if at_most is not None and version > at_most:
                continue
            for d in self._list_dirs(self.path(name, version), f"{DAY}="):
                newest[d] = max(version, newest.get(d, -1))
        return newest

    # --- reading ---------------------------------------------------------------------------

    def read(self, name: str, schema: T.StructType, at_most: int | None = None,
             days: list | None = None) -> DataFrame:
        """The table as of ``at_most``; for day-partitioned tables optionally only ``days``."""
        spark = self.spark
        if DAY not in schema.fieldNames():
            version = self.latest_version(name, at_most)
            if version is None:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(self.path(name, version))
        folders = self.day_folders(name, at_most)
        if days is not None:
            wanted = {f"{DAY}={d}" for d in days}
            folders = {f: v for f, v in folders.items() if f in wanted}
        if not folders:
            return spark.createDataFrame([], schema)
        data_schema = T.StructType([f for f in schema.fields if f.name != DAY])
        paths = [os.path.join(self.path(name, v), f) for f, v in sorted(folders.items())]
        day_text = F.regexp_extract(F.input_file_name(), f"{DAY}=([^/]*)", 1)
        day = F.when(day_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), day_text).cast("date")
        return spark.read.schema(data_schema).parquet(*paths).withColumn(DAY, day).select(
            *schema.fieldNames())

    # --- writing ---------------------------------------------------------------------------

    def write(self, name: str, df: DataFrame, version: int) -> None:
        """Write ``version`` of ``name``; a day-partitioned frame writes only its days."""
        path = self.path(name, version)
        written = self._written.setdefault(name, set())
        written.add(version)
        # Rebalancing lets adaptive execution size the write tasks: a small
        # batch writes a few files, a very large day is split over many tasks.
        if DAY in df.columns:
            df.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(path)
        else:
            df.hint("rebalance").write.mode("overwrite").parquet(path)
        self._prune(name, version, by_day=DAY in df.columns)

    def _prune(self, name: str, version: int, by_day: bool) -> None:
        """Remove what this process wrote that no read at ``version - 1`` or later needs.

        A retry of the batch that wrote ``version`` reads as of ``version - 1``
        and the next batch reads as of ``version``; everything else that this
        process wrote in older versions is superseded.
        """
        old = sorted(v for v in self._written.get(name, set()) if v < version - 1)
        if not old:
            return
        if not by_day:
            keep = self.latest_version(name, version - 1)
            for v in old:
                if v != keep:
                    self.delete(self.path(name, v))
                    self._written[name].discard(v)
            return
        needed = set()
        for at_most in (version - 1, version):
            needed.update((v, f) for f, v in self.day_folders(name, at_most).items())
        for v in old:
            remaining = 0
            for folder in self._list_dirs(self.path(name, v), f"{DAY}="):
                if (v, folder) in needed:
                    remaining += 1
                else:
                    self.delete(os.path.join(self.path(name, v), folder))
            if remaining == 0:
                self.delete(self.path(name, v))
                self._written[name].discard(v)


class BatchLog:
    """An append-only table that grows batch by batch, in folders that merge.

    Batch ``b`` writes its rows to ``<root>/<name>/b=<b>-<b>``. The batch that fills a
    group of ``GROUP`` batches writes the rows of the whole group as one folder instead,
    and so on with groups of groups up to ``LARGEST`` batches, so a long-running job keeps
    few folders. A retried batch writes the same folder again from the same rows.
    """

    GROUP, LARGEST = 32, 1024

    def __init__(self, tables: VersionedTables, name: str, schema: T.StructType):
        self.tables = tables
        self.name = name
        self.schema = schema
        self._own: set[str] = set()
        self._merged: list[tuple[int, str]] = []

    def _path(self, first: int, size: int) -> str:
        return os.path.join(self.tables.root, self.name, f"b={first}-{first + size - 1}")

    def _parts(self, first: int, size: int) -> list[str]:
        """Complete folders that hold the batches from ``first`` on; batches without rows have none."""
        path = self._path(first, size)
        if self.tables.exists(os.path.join(path, "_SUCCESS")):
            return [path]
        if size == 1:
            return []
        step = size // self.GROUP
        return [p for k in range(self.GROUP) for p in self._parts(first + k * step, step)]

    def _folders(self, first: int, end: int) -> list[str]:
        found, size = [], self.LARGEST
        while first < end:
            while first % size or first + size > end:
                size //= self.GROUP
            found += self._parts(first, size)
            first, size = first + size, self.LARGEST
        return found

    def read(self, before: int, first: int = 0) -> DataFrame:
        """Rows of the batches from ``first`` up to, but without, ``before``."""
        spark, folders = self.tables.spark, self._folders(first, before)
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, batch: int, sort: str | None = None) -> None:
        """Write the rows of ``batch``; sorted files let later reads skip what a filter on ``sort`` excludes."""
        size = 1
        while size < self.LARGEST and (batch + 1) % (size * self.GROUP) == 0:
            size *= self.GROUP
        first = batch + 1 - size
        merged = self._folders(first, batch)
        rows = rows.select(self.schema.fieldNames())
        if merged:
            rows = rows.unionByName(self.read(batch, first))
        rows = rows.hint("rebalance")
        if sort:
            rows = rows.sortWithinPartitions(sort)
        path = self._path(first, size)
        rows.write.mode("overwrite").parquet(path)
        self._own.add(path)
        # A retry of this batch needs the folders that it merged; the next batch does not.
        for written, part in self._merged:
            if written < batch and part in self._own:
                self.tables.delete(part)
                self._own.discard(part)
        self._merged = [m for m in self._merged if m[0] >= batch] + [(batch, part) for part in merged]
