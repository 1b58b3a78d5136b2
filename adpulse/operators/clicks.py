"""Click analytics over parsed clicks (see ``adpulse.sources.clicks``).

Every count here is a hash aggregate with a map-side partial step, so a hot
user or ad is pre-counted inside each task and contributes one row per task to
the shuffle. Blacklists are applied as anti joins; adaptive execution broadcasts
their side when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.dates import utc_literal
from adpulse.functions.text import trim_ws
from adpulse.operators.joins import anti_join_users
from adpulse.operators.ranking import top_n_per_group
from adpulse.sources.clicks import MS_PER_DAY, utc_minute

FRAUD_THRESHOLD = 100

# Calendar grain -> text pattern of the bucket (all in UTC, zero-padded).
TIME_BUCKET_PATTERNS = {
    "day": "yyyy-MM-dd",
    "daykey": "yyyyMMdd",
    "hour": "yyyy-MM-dd_HH",
    "minute": "yyyyMMddHHmm",
    "second": "yyyy-MM-dd HH:mm:ss",
}


def user_ad_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day, user, ad)."""
    return clicks.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def fraud_users(daily: DataFrame, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad on one day."""
    return daily.where(F.col("click_count") > threshold).select("user_id").distinct()


def exclude_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """All clicks except those of users on ``blacklist`` (a ``user_id`` table)."""
    return anti_join_users(clicks, blacklist)


def geo_ad_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, province, city, ad)."""
    return clicks.groupBy("day", "province", "city", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"))


def province_ad_daily_clicks(geo: DataFrame) -> DataFrame:
    """Geo counts summed over cities: clicks per (day, province, ad)."""
    return geo.groupBy("day", "province", "ad_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count"))


def province_top_ads(province_counts: DataFrame, n: int = 3,
                     group_cols: tuple[str, ...] = ("day", "province")) -> DataFrame:
    """The ``n`` most-clicked ads per group, ties broken by the smaller ad id."""
    return top_n_per_group(province_counts, list(group_cols),
                           [F.col("click_count").desc(), F.col("ad_id").asc()], n)


def minute_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC minute of click time, ad)."""
    return clicks.groupBy(utc_minute(F.col("epoch_ms")).alias("minute_start"), "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"))


def trend_store_rows(minute_counts: DataFrame) -> DataFrame:
    """Minute counts in the trend table's layout: hour key, minute of hour, ad, count.

    ``date`` is the UTC hour as ``yyyyMMddHH`` text and ``minute`` the minute
    within it as ``mm`` text.
    """
    return minute_counts.select(
        F.date_format("minute_start", "yyyyMMddHH").alias("date"), "ad_id",
        F.date_format("minute_start", "mm").alias("minute"), "click_count")


def geo_store_rows(geo: DataFrame) -> DataFrame:
    """Daily geo counts in the geo table's layout, with the day as ``yyyyMMdd`` text."""
    return geo.select(F.date_format("day", "yyyyMMdd").alias("date"), "province", "city",
                      "ad_id", "click_count")


def ad_click_trend(clicks: DataFrame, as_of: dt.datetime, span: str = "60 minutes") -> DataFrame:
    """Per-minute ad clicks with ``as_of - span <= click_ts < as_of`` (naive ``as_of`` is UTC)."""
    end = utc_literal(as_of)
    start = end - F.expr(f"INTERVAL {span}")
    window = clicks.where((F.col("click_ts") >= start) & (F.col("click_ts") < end))
    return minute_click_counts(window)


def time_bucket_counts(clicks: DataFrame, grain: str = "day", ts: str = "click_ts") -> DataFrame:
    """Clicks per calendar bucket rendered as text at ``grain`` (session zone: UTC)."""
    pattern = TIME_BUCKET_PATTERNS[grain]
    return clicks.groupBy(F.date_format(ts, pattern).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))


def filter_time_range(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows strictly after ``start`` and strictly before ``end`` (naive times are UTC)."""
    return df.where((F.col(ts) > utc_literal(start)) & (F.col(ts) < utc_literal(end)))


def filter_relative_day(df: DataFrame, day_col: str, days_ago: int,
                        as_of: dt.date | None = None) -> DataFrame:
    """Rows of the day ``days_ago`` days before ``as_of`` (default: today)."""
    ref = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return df.where(F.col(day_col) == F.date_sub(ref, days_ago))


def late_click_report(clicks: DataFrame) -> DataFrame:
    """Per click day: clicks, clicks that arrived after the day ended, largest delay."""
    arrival_ms = F.unix_millis("arrival_ts")
    day_end_ms = (F.unix_date("day").cast("bigint") + 1) * F.lit(MS_PER_DAY)
    return clicks.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(arrival_ms >= day_end_ms).alias("late_clicks"),
        F.max(arrival_ms - F.col("epoch_ms")).alias("max_delay_ms"),
    )


def flagged_click_share(clicks: DataFrame, blacklist: DataFrame,
                        threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Per day: clicks, clicks by blacklisted or fraud users, and their share."""
    # The flagged side is derived from the clicks themselves; adaptive execution
    # broadcasts it once its measured size is known to be small.
    flagged = blacklist.select("user_id").unionByName(
        fraud_users(user_ad_daily_clicks(clicks), threshold)).distinct()
    marked = clicks.join(flagged.withColumn("_flag", F.lit(1)), on="user_id", how="left")
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count("_flag").alias("flagged_clicks"),
    ).withColumn("share", F.col("flagged_clicks") / F.col("clicks"))


def approx_unique_clickers(clicks: DataFrame, log_registers: int = 12) -> DataFrame:
    """Approximate distinct users per (day, ad) from one pass.

    The sketch keeps small groups' users as they are, so groups of up to a few hundred
    are exact; larger ones are off by about 1.6 percent at 2**12 registers. Only
    sketches are shuffled.
    """
    return clicks.groupBy("day", "ad_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)).alias("unique_users"))


def approx_delay_quantiles(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 arrival delay (ms) per click day.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    shuffle carries sketches, not delays; each answer is an observed delay with
    rank error at most ``1 / accuracy`` of the day's count.
    """
    delay = F.unix_millis("arrival_ts") - F.col("epoch_ms")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return clicks.groupBy("day").agg(q.alias("_q")).select(
        "day",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def audience(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks and distinct users per ad and value of each user field (age, sex, professional, city).

    Values are trimmed; users without one, or missing from ``users``, count under null.
    Clicks are first counted per ad and user, so the join and the split see one row for each.
    """
    per_user = clicks.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    fields = ["age", "sex", "professional", "city"]
    known = users.select("user_id", *[F.nullif(trim_ws(F.col(f).cast("string")), F.lit("")).alias(f) for f in fields])
    values = F.array(*[F.struct(F.lit(f).alias("attribute"), F.col(f).alias("value")) for f in fields])
    return per_user.join(known, "user_id", "left").select("ad_id", "n", F.inline(values)) \
        .groupBy("ad_id", "attribute", "value").agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("users"))
