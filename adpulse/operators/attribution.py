"""Site payments credited to ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.sequences import carried

DAY_SECONDS = 86_400


def attributed_payments(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Clicks, payments and paying users of each ad, crediting a payment to the ad clicked last before it.

    Of clicks at the same millisecond the smallest ad id counts. Payments of users
    without an earlier click stand in a row with a null ad, which is always there.
    """
    paid = actions.dropDuplicates(["action_id"]).where(F.col("pay_product_ids").rlike(r"[^,\s]")).select(
        "user_id", F.unix_micros("action_time").alias("at"), F.lit(None).cast("bigint").alias("ad_id"), F.lit(1).alias("paid"))
    events = clicks.select("user_id", (F.col("epoch_ms") * 1000).alias("at"), "ad_id", F.lit(0).alias("paid")).unionByName(paid)
    credited = carried(events, "user_id", F.col("at"), [F.col("paid"), F.col("ad_id").desc()], F.col("ad_id"), "credited",
                       slice_seconds=DAY_SECONDS)
    nobody = clicks.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("credited"), F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("int").alias("paid"))
    # Users are counted once per ad by grouping on them first, which also shrinks what is shuffled.
    per_user = credited.select("credited", "user_id", "paid").unionByName(nobody).groupBy("credited", "user_id").agg(
        F.count_if(F.col("paid") == 0).alias("clicks"), F.count_if(F.col("paid") == 1).alias("payments"))
    return per_user.groupBy(F.col("credited").alias("ad_id")).agg(
        F.sum("clicks").alias("clicks"), F.sum("payments").alias("payments"),
        F.count_if(F.col("payments") > 0).alias("payers"))
