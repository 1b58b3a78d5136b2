"""Which records of a topic were read already, as runs of consecutive offsets.

One row (kafka_partition, first, last) stands for all offsets from ``first`` to ``last``.
Runs end at multiples of ``BLOCK``, so records and runs meet in groups of bounded size
and a busy partition spreads over many tasks. The table grows with the number of gaps
between offsets, not with the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUNS_SCHEMA = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("first", T.LongType()),
                            T.StructField("last", T.LongType())])
BLOCK = 1 << 16


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK)


def unseen_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each (kafka_partition, kafka_offset) of ``records`` that no run covers.

    Copies of a record are equal rows, so any of them will do.
    """
    both = records.withColumns({"_last": F.col("kafka_offset"), "_new": F.lit(True)}).unionByName(
        runs.select("kafka_partition", F.col("first").alias("kafka_offset"), F.col("last").alias("_last"),
                    F.lit(False).alias("_new")), allowMissingColumns=True)
    before = Window.partitionBy("kafka_partition", _block("kafka_offset")).orderBy("kafka_offset", "_new") \
        .rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("_last").over(before) >= F.col("kafka_offset"), F.lit(False))
    return both.withColumn("_covered", covered).where("_new and not _covered").select(records.columns)


def with_records(runs: DataFrame, records: DataFrame) -> DataFrame:
    """``runs`` with the offsets of ``records`` added, joined where they touch."""
    single = records.select("kafka_partition", F.col("kafka_offset").alias("first"), F.col("kafka_offset").alias("last"))
    group = Window.partitionBy("kafka_partition", _block("first")).orderBy("first", "last")
    before = group.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True)).cast("int")
    return runs.unionByName(single).withColumn("_opens", opens) \
        .withColumn("_run", F.sum("_opens").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy("kafka_partition", _block("first"), "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .select("kafka_partition", "first", "last")
