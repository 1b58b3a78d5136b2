"""Writing results: Parquet, CSV, delimited text and JDBC, plus keyed merges.

Keyed merges are expressed as DataFrame plans (anti join + union, or a group
replacement) so they run distributed; the caller decides where the merged
result goes. Parquet cannot be overwritten while the same job reads it, so
``replace_parquet`` stages the new version next to the target first.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# --- plain writers -----------------------------------------------------------

def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


# Keep text exactly: no trimming; empty text is written quoted and null as the
# conventional \N marker, so the two stay apart when read back.
_CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "emptyValue": '""', "nullValue": "\\N"}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header row, replacing the folder."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    opts = {**_CSV_OPTIONS, "emptyValue": ""}
    return spark.read.options(**opts).schema(schema).csv(path)


def delimited_line(cols: list[str], sep: str = "|"):
    """Join columns into one text line; a null prints as ``null``, empty stays empty."""
    return F.array_join(F.array(*[F.col(c).cast("string") for c in cols]), sep, "null")


def write_delimited_text(df: DataFrame, cols: list[str], path: str, sep: str = "|") -> None:
    """Write rows as separator-joined text lines, replacing the folder."""
    df.select(delimited_line(cols, sep).alias("value")).write.mode("overwrite").text(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, batch_size: int = 1000) -> None:
    """Write a report table over JDBC (``overwrite`` replaces, ``append`` adds rows)."""
    opts = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=opts)


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def replace_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df``, which may read ``path``.

    The new version is written to a staging folder beside the target, then
    copied over the target by a second job that reads only the staging copy.
    Returns a DataFrame over the replaced table.
    """
    staging = os.path.join(os.path.dirname(path.rstrip("/")),
                           f"_staging-{os.path.basename(path.rstrip('/'))}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    remove_own_folder(spark, staging)
    return spark.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


# --- keyed merges --------------------------------------------------------------

def upsert(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace every stored row with the same key; new keys are added.

    Stored rows whose key has no update are kept as they are, repeats included.
    Applying the same updates twice gives the same table.
    """
    kept = stored.join(updates.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def insert_absent(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows (one per key) plus new rows whose key is not stored yet."""
    base = stored.dropDuplicates(keys)
    fresh = new.select(*base.columns).dropDuplicates(keys).join(
        base.select(*keys), on=keys, how="left_anti")
    return base.unionByName(fresh)


def replace_groups(stored: DataFrame, fresh: DataFrame, group_keys: list[str]) -> DataFrame:
    """Every group present in ``fresh`` is replaced whole; other stored groups stay as stored."""
    kept = stored.join(fresh.select(*group_keys).distinct(), on=group_keys, how="left_anti")
    return kept.unionByName(fresh.select(*stored.columns))
