"""Session settings and shared work folders.

All jobs compute calendar values (days, minutes, text dates) in UTC, so every
job entry point pins the session time zone to UTC before building a plan.
Intermediate tables that must outlive one job (stores, staged copies, streaming
checkpoints) go below the folder named by ``spark.checkpoint.dir``; on a
cluster that is a shared file system. Only a local session without that
setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Folders of the intermediate tables that this process wrote.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(app_name: str = "adpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time, so the static partition count is only an upper bound.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; dates and minute buckets are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the cluster's setting). A local session
    without it gets a fresh private folder, registered as the checkpoint folder
    so later calls in the same session agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running jobs")
        root = tempfile.mkdtemp(prefix="adpulse-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root; ``fresh`` appends a unique run id.

    A fresh folder belongs to this run alone, so it is deleted when the session's
    JVM ends.
    """
    path = os.path.join(checkpoint_root(spark), "adpulse", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def staged(df: DataFrame, name: str, done: Iterable[DataFrame] = ()) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Cuts the lineage: what follows neither recomputes ``df`` nor depends on the
    executors that computed it. Shuffle files of earlier steps go once the JVM
    collects their handles, which is asked for here so that they don't pile up.

    ``done`` names tables returned by earlier calls that nothing reads after this one.
    Their files are deleted once the new table is written.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    jvm.System.gc()
    path = work_dir(spark, name)
    df.write.parquet(path)
    for table in done:
        old = jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    result = spark.read.schema(df.schema).parquet(path)
    _STAGED[result] = path
    return result
