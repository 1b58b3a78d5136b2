"""Tables that are replaced together: readers see all old versions or all new ones.

Every version of a table is a folder of its own below ``<root>/<table>/``. A small record
below ``<root>/_records/`` names the current folder of each table. It is written last, so
a job that fails before that leaves every old table as it was. Versions that the record no
longer names stay for readers that still use them, until the same object replaces the
table once more; those of other runs are left to the owner of the folder.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableSet:
    """Named Parquet tables below ``root``, for one writer at a time and any readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._replaced: dict[str, str] = {}
        self._own: set[str] = set()

    def _fs(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _latest(self) -> int:
        """Number of the newest record, 0 without one."""
        place, fs = self._fs(os.path.join(self.root, "_records"))
        names = [s.getPath().getName() for s in fs.listStatus(place)] if fs.exists(place) else []
        return max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)

    def folders(self) -> dict[str, str]:
        """Current folder of every table."""
        latest = self._latest()
        if not latest:
            return {}
        record = self.spark.read.text(os.path.join(self.root, "_records", f"{latest}.json"), wholetext=True)
        return json.loads(record.first()[0])

    def path(self, name: str) -> str:
        return os.path.join(self.root, self.folders()[name])

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace(self, **tables: DataFrame) -> None:
        """Write new versions of ``tables``, which may read the old ones, and switch to all of them at once."""
        fresh = {name: f"{name}/{uuid.uuid4().hex}" for name in tables}
        for name, df in tables.items():
            df.write.parquet(os.path.join(self.root, fresh[name]))
            self._own.add(fresh[name])
        old = self.folders()
        self._publish(old | fresh)
        for name in fresh:
            earlier = self._replaced.pop(name, None)
            if earlier in self._own:
                place, fs = self._fs(os.path.join(self.root, earlier))
                fs.delete(place, True)
            if name in old:
                self._replaced[name] = old[name]

    def _publish(self, folders: dict[str, str]) -> None:
        """Write the next record under a hidden name and give it its own by a rename, which is all or nothing."""
        number = self._latest() + 1
        hidden, fs = self._fs(os.path.join(self.root, "_records", f"_{uuid.uuid4().hex}"))
        out = fs.create(hidden)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        if not fs.rename(hidden, self._fs(os.path.join(self.root, "_records", f"{number}.json"))[0]):
            raise RuntimeError(f"another job has replaced tables in {self.root} at the same time")
