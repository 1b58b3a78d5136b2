"""Values carried along ordered rows, without sending a whole group to one task.

Each group is cut into slices of time. A window orders the rows of a slice; a small
second step hands the last value of earlier slices to the next ones. A very busy session
or user therefore spreads over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carried(df: DataFrame, group: str, micros: Column, order: list[Column], value: Column, out: str,
            slice_seconds: int = 600, inclusive: bool = True) -> DataFrame:
    """``df`` with ``out``: the last non-null ``value`` up to each row of its group.

    Rows are ordered by ``micros`` (microseconds), then by ``order``, which must settle
    ties. With ``inclusive`` a row's own value counts, otherwise only those before it.
    """
    rows = df.withColumns({"_slice": F.floor(micros / (slice_seconds * 1_000_000)), "_micros": micros, "_value": value})
    inside = Window.partitionBy(group, "_slice").orderBy("_micros", *order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    to_end = Window.partitionBy(group, "_slice").orderBy("_micros", *order)
    local = rows.withColumns({
        "_seen": F.last("_value", ignorenulls=True).over(inside),
        "_ends": F.lead(F.lit(False), 1, True).over(to_end)})
    final = F.coalesce("_value", "_seen")
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = local.where("_ends").select(group, "_slice", final.alias("_final")) \
        .withColumn("_handed", F.last("_final", ignorenulls=True).over(earlier)).drop("_final").where("_handed is not null")
    return local.join(handed, [group, "_slice"], "left").withColumn(out, F.coalesce("_seen", "_handed")) \
        .drop("_slice", "_micros", "_value", "_seen", "_ends", "_handed")
