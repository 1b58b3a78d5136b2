"""Session analytics over the site action log.

A session is the set of actions sharing a ``session_id``. Per-session values
are plain aggregates (min, max, count, a keyword set), so they aggregate
partially inside each task; only the proportional sample needs a row order
within a group, which ``distributed_row_number`` provides without putting a
whole hour into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import safe_ratio
from adpulse.operators.ranking import distributed_row_number
from adpulse.sources.clicks import hour_start

ACTION_COLUMNS = [
    "action_id", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids",
]

# Inclusive (low, high) whole-second bounds of the duration buckets; None is open.
DURATION_BUCKETS = {
    "d_1_3": (1, 3), "d_4_6": (4, 6), "d_7_9": (7, 9), "d_10_30": (10, 30),
    "d_31_60": (31, 60), "d_61_180": (61, 180), "d_181_600": (181, 600),
    "d_601_1800": (601, 1800), "d_over_1800": (1801, None),
}
# Inclusive (low, high) step-count bounds of the step buckets; None is open.
STEP_BUCKETS = {
    "s_1_3": (1, 3), "s_4_6": (4, 6), "s_7_9": (7, 9), "s_10_30": (10, 30),
    "s_31_60": (31, 60), "s_over_60": (61, None),
}


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per action id (repeated rows of the log are copies)."""
    return actions.dropDuplicates(["action_id"])


def session_summary(actions: DataFrame) -> DataFrame:
    """Per session: smallest user id, start, end, whole-second duration, steps, keywords."""
    agg = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("steps"),
        F.array_sort(F.collect_set("search_keyword")).alias("keywords"),
    )
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    duration = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return agg.select("session_id", "user_id", "start_time", "end_time",
                      duration.alias("duration_s"), "steps", "keywords")


def _in_bucket(col: str, low: int, high: int | None):
    c = F.col(col)
    return (c >= low) if high is None else c.between(low, high)


def session_distribution(sessions: DataFrame) -> DataFrame:
    """One row: session count and the share of sessions in each bucket."""
    counts = [F.count(F.lit(1)).alias("session_count")]
    counts += [F.count_if(_in_bucket("duration_s", lo, hi)).alias(name)
               for name, (lo, hi) in DURATION_BUCKETS.items()]
    counts += [F.count_if(_in_bucket("steps", lo, hi)).alias(name)
               for name, (lo, hi) in STEP_BUCKETS.items()]
    agg = sessions.agg(*counts)
    names = list(DURATION_BUCKETS) + list(STEP_BUCKETS)
    return agg.select("session_count",
                      *[safe_ratio(F.col(n), F.col("session_count")).alias(n) for n in names])


def session_sample(sessions: DataFrame, fraction: float, seed: int) -> DataFrame:
    """ceil(fraction * n) sessions of each UTC start hour with n sessions.

    Sessions are taken in order of the hex md5 of ``seed`` (as decimal text)
    followed by the session id, so the draw is reproducible and independent of
    partitioning.
    """
    keyed = sessions.withColumns({
        "_hour": hour_start(F.col("start_time")),
        "_h": F.md5(F.concat(F.lit(str(seed)), F.col("session_id"))),
    })
    quota = keyed.groupBy("_hour").agg(
        F.ceil(F.lit(fraction).cast("decimal(20,10)") * F.count(F.lit(1))).alias("_take"))
    ranked = distributed_row_number(keyed, ["_hour"], ["_h", "session_id"], "_rank")
    chosen = ranked.join(quota, "_hour").where(F.col("_rank") <= F.col("_take"))
    return chosen.select("session_id", "start_time", "end_time",
                         F.array_join("keywords", ",").alias("search_keywords"))


def session_details(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """All actions of the sessions listed in ``sessions`` (a ``session_id`` table)."""
    chosen = sessions.select("session_id").distinct()
    return actions.join(chosen, "session_id", "left_semi").select(*ACTION_COLUMNS)
