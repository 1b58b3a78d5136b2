"""Per-group top-N.

``row_number() <= n`` over a window is planned with a WindowGroupLimit before
the shuffle, so each task forwards at most ``n`` rows per group; a hot group
therefore never ships all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import checkpoint_root


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols``, numbered 1..n."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def group_top_values(df: DataFrame, key: str, value: str, n: int = 3) -> DataFrame:
    """The ``n`` largest values of each key, descending, repeats kept, as (key, rank, value)."""
    ranked = top_n_per_group(df, [key], [F.col(value).desc()], n)
    return ranked.select(key, "rank", value)


def distributed_row_number(df: DataFrame, group_cols: list[str], order_cols: list[str],
                           out: str = "row_number", num_partitions: int | None = None
                           ) -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order_cols``, without a one-task group.

    A plain window puts a whole group into one task. Here the rows are range
    partitioned on (group, order) into slices, so a hot group is spread over
    many tasks. Each slice numbers its part of a group locally; a group only
    continues from an earlier slice when it is the first group of its slice,
    so offsets are needed just for the first and last group of each slice.
    That offset table has at most a few rows per slice whatever the data, and
    is broadcast. ``order_cols`` must order each group totally (end with a
    unique column).

    The slice assignment is checkpointed (to the shared checkpoint folder)
    before it is used twice: range bounds come from sampling, so two separate
    evaluations could slice differently.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + order_cols
    parted = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    parted = parted.checkpoint(eager=True)
    local_w = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    local = parted.withColumn("_local", F.row_number().over(local_w))

    # First and last group of every slice: at most 2 rows per slice.
    key = F.struct(*[F.col(g) for g in group_cols])
    ends = parted.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    boundary = ends.select(F.explode(F.array("_first", "_last")).alias("_g")).distinct() \
        .select(*[F.col(f"_g.{g}").alias(g) for g in group_cols])
    on = None
    for g in group_cols:
        part = parted[g].eqNullSafe(F.broadcast(boundary)[g])
        on = part if on is None else on & part
    spanning = parted.join(F.broadcast(boundary), on, "left_semi")
    counts = spanning.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # A boundary group spans consecutive slices, so this table has at most
    # (slices + boundary groups) rows.
    offsets = F.broadcast(offsets)
    cond = local["_pid"] == offsets["_opid"]
    for g in group_cols:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = local.join(offsets, cond, "left")
    return joined.withColumn(
        out, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("bigint")).drop(
        "_pid", "_local", "_opid", "_off", *[f"_o_{g}" for g in group_cols])
