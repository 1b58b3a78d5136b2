"""Reading the stored input tables.

Each input is one Parquet dataset named ``<root>/<name>.parquet``. Readers stay
lazy so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table below ``root``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))
