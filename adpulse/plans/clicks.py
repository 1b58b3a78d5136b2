"""Batch click analytics over the click-topic table.

Each ``*_report`` function takes a session and the folder holding the input
tables and returns a lazy DataFrame. Records are parsed once per plan and
deduplicated by (partition, offset); store-maintaining jobs (``run_*``) take
the store's path and replace it with the merged result.

The ``*_SQL`` constants state the same results in DuckDB SQL; the test suite
compares both.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import clicks as ck
from adpulse.operators.attribution import attributed_payments
from adpulse.session import ensure_utc, staged, work_dir
from adpulse.sources import sinks
from adpulse.sources.clicks import CLICK_COLUMNS, parse_click_records, utc_minute
from adpulse.sources.table_set import TableSet
from adpulse.sources.tables import read_table

OUT_COLUMNS = [c for c in CLICK_COLUMNS if c != "arrival_ts"]


def click_messages(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "click_messages")


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed clicks (with ``day`` and ``epoch_ms`` helper columns)."""
    return parse_click_records(click_messages(spark, root)).clicks


def blocked_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blocked_users").select("user_id")


def kept_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Parsed clicks without those of stored blacklisted users."""
    return ck.exclude_blacklisted(clicks(spark, root), blocked_users(spark, root))


# --- parsing -------------------------------------------------------------------------

def parse_click_messages_report(spark: SparkSession, root: str) -> DataFrame:
    """Typed clicks; unparseable records are written to a rejects folder."""
    parsed = parse_click_records(click_messages(spark, root))
    rejects_dir = os.path.join(work_dir(spark, "click_rejects"), "rejects")
    sinks.overwrite_parquet(parsed.rejects, rejects_dir)
    return parsed.clicks.select(*CLICK_COLUMNS)


def click_message_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    return parse_click_records(click_messages(spark, root)).rejects


# --- counts ----------------------------------------------------------------------------

def user_ad_daily_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    return ck.user_ad_daily_clicks(clicks(spark, root))


def click_fraud_users_report(spark: SparkSession, root: str,
                             threshold: int = ck.FRAUD_THRESHOLD) -> DataFrame:
    return ck.fraud_users(ck.user_ad_daily_clicks(clicks(spark, root)), threshold)


def clicks_without_blacklisted_report(spark: SparkSession, root: str) -> DataFrame:
    return kept_clicks(spark, root).select(*OUT_COLUMNS)


def geo_ad_daily_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    return ck.geo_ad_daily_clicks(kept_clicks(spark, root))


def province_ad_daily_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    return ck.province_ad_daily_clicks(ck.geo_ad_daily_clicks(kept_clicks(spark, root)))


def province_top3_ads_report(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    counts = ck.province_ad_daily_clicks(ck.geo_ad_daily_clicks(kept_clicks(spark, root)))
    return ck.province_top_ads(counts, n).select(
        "day", "province", "ad_id", "click_count", F.col("rank").cast("int"))


def minute_click_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return ck.minute_click_counts(kept_clicks(spark, root))


def ad_click_trend_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-ad minute counts of kept clicks as the trend table stores them."""
    return ck.trend_store_rows(ck.minute_click_counts(kept_clicks(spark, root)))


def ad_stat_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily geo counts of kept clicks as the geo table stores them."""
    return ck.geo_store_rows(ck.geo_ad_daily_clicks(kept_clicks(spark, root)))


def latest_click_minute_end(clicks_df: DataFrame) -> dt.datetime:
    """End of the minute holding the latest click: the table's "now"."""
    last_ms = clicks_df.agg(F.max("epoch_ms")).first()[0]
    end_ms = (last_ms // 60_000 + 1) * 60_000
    return dt.datetime.fromtimestamp(end_ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


def ad_click_trend_report(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                          span: str = "60 minutes") -> DataFrame:
    """Per-minute ad clicks in the ``span`` before ``as_of`` (default: after the last click)."""
    kept = kept_clicks(spark, root)
    if as_of is None:
        as_of = latest_click_minute_end(clicks(spark, root))
    return ck.ad_click_trend(kept, as_of, span)


def click_time_bucket_counts_report(spark: SparkSession, root: str,
                                    grain: str = "hour") -> DataFrame:
    return ck.time_bucket_counts(clicks(spark, root), grain)


def _first_day(clicks_df: DataFrame) -> dt.date:
    return clicks_df.agg(F.min("day")).first()[0]


def clicks_in_time_range_report(spark: SparkSession, root: str,
                                start: dt.datetime | None = None,
                                end: dt.datetime | None = None) -> DataFrame:
    """Clicks strictly inside (start, end); default: the second week of the table."""
    parsed = clicks(spark, root)
    if start is None or end is None:
        first = _first_day(parsed)
        start = dt.datetime.combine(first + dt.timedelta(days=7), dt.time())
        end = start + dt.timedelta(days=7)
    return ck.filter_time_range(parsed, "click_ts", start, end).select(*OUT_COLUMNS)


def clicks_relative_day_report(spark: SparkSession, root: str, as_of: dt.date | None = None,
                               days_ago: int = 1) -> DataFrame:
    """Clicks of the day ``days_ago`` before ``as_of`` (default: a week after the first day)."""
    parsed = clicks(spark, root)
    if as_of is None:
        as_of = _first_day(parsed) + dt.timedelta(days=7)
    return ck.filter_relative_day(parsed, "day", days_ago, as_of).select(*OUT_COLUMNS)


def late_click_report(spark: SparkSession, root: str) -> DataFrame:
    return ck.late_click_report(clicks(spark, root))


def blacklisted_click_share_report(spark: SparkSession, root: str) -> DataFrame:
    return ck.flagged_click_share(clicks(spark, root), blocked_users(spark, root))


def approx_daily_unique_clickers_report(spark: SparkSession, root: str) -> DataFrame:
    return ck.approx_unique_clickers(clicks(spark, root))


def approx_click_delay_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return ck.approx_delay_quantiles(clicks(spark, root))


# --- stores ----------------------------------------------------------------------------

def read_blacklist_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored blacklist as a set of users."""
    return blocked_users(spark, root).distinct()


def run_merge_blacklist(clicks_df: DataFrame, stores: TableSet, threshold: int = ck.FRAUD_THRESHOLD) -> DataFrame:
    """Add new click-fraud users to the store ``blacklist``, one row per user."""
    offenders = ck.fraud_users(ck.user_ad_daily_clicks(clicks_df), threshold)
    stores.replace(blacklist=sinks.insert_absent(stores.read("blacklist"), offenders, ["user_id"]))
    return stores.read("blacklist")


def _seeded(spark: SparkSession, **tables: DataFrame) -> TableSet:
    """A fresh writable copy of stored tables."""
    stores = TableSet(spark, work_dir(spark, "stores"))
    stores.replace(**tables)
    return stores


def merge_blacklist_report(spark: SparkSession, root: str) -> DataFrame:
    return run_merge_blacklist(clicks(spark, root), _seeded(spark, blacklist=blocked_users(spark, root)))


def daily_user_totals(clicks_df: DataFrame) -> DataFrame:
    """Clicks per (day as yyyy-MM-dd, user, ad), shaped like the user click store."""
    return ck.user_ad_daily_clicks(clicks_df).select(
        F.date_format("day", "yyyy-MM-dd").alias("date"), "user_id", "ad_id", "click_count")


def run_upsert_user_click_totals(totals: DataFrame, stores: TableSet) -> DataFrame:
    """Merge totals into the store ``user_click_store``: new counts replace stored ones per key."""
    stored = stores.read("user_click_store").withColumn("click_count", F.col("click_count").cast("bigint"))
    stores.replace(user_click_store=sinks.upsert(stored, totals, ["date", "user_id", "ad_id"]))
    return stores.read("user_click_store")


def upsert_user_click_totals_report(spark: SparkSession, root: str) -> DataFrame:
    stores = _seeded(spark, user_click_store=read_table(spark, root, "user_click_store"))
    return run_upsert_user_click_totals(daily_user_totals(clicks(spark, root)), stores)


def province_top3_rows(geo: DataFrame, n: int = 3) -> DataFrame:
    """Top ads per (day as yyyyMMdd, province) of daily geo counts, shaped like the top-3 store."""
    return ck.province_top_ads(ck.province_ad_daily_clicks(geo), n).select(
        F.date_format("day", "yyyyMMdd").alias("date"), "province", "ad_id", "click_count")


def run_refresh_top3_store(fresh: DataFrame, stores: TableSet) -> DataFrame:
    """Replace each (date, province) group of the store ``top3_store`` that has a new ranking."""
    stored = stores.read("top3_store").withColumn("click_count", F.col("click_count").cast("bigint"))
    stores.replace(top3_store=sinks.replace_groups(stored, fresh, ["date", "province"]))
    return stores.read("top3_store")


def refresh_province_top3_store_report(spark: SparkSession, root: str) -> DataFrame:
    stores = _seeded(spark, top3_store=read_table(spark, root, "top3_store"))
    return run_refresh_top3_store(province_top3_rows(ck.geo_ad_daily_clicks(kept_clicks(spark, root))), stores)


def run_restate_click_reports(clicks_df: DataFrame, stores: TableSet, threshold: int = ck.FRAUD_THRESHOLD) -> DataFrame:
    """Rebuild the click reports without any click of a fraud user, and return the geo totals.

    Fraud users are those in the store ``blacklist`` and those over the threshold anywhere
    in the log; all their clicks go, also those made before. The new blacklist, geo totals
    (with the clicks removed), top ads and minute trend replace the old ones at once. The
    log is read twice: to find the users, and for minute counts that all reports follow from.
    """
    offenders = ck.fraud_users(ck.user_ad_daily_clicks(clicks_df), threshold)
    blacklist = staged(sinks.insert_absent(stores.read("blacklist"), offenders, ["user_id"]), "restated")
    marked = clicks_df.join(blacklist.select("user_id", F.lit(1).alias("_fraud")), "user_id", "left")
    counts = staged(marked.groupBy(utc_minute(F.col("epoch_ms")).alias("minute_start"), "day", "province", "city", "ad_id").agg(
        F.count_if(F.col("_fraud").isNull()).alias("click_count"), F.count("_fraud").alias("removed_clicks")), "restated")
    geo = counts.groupBy("day", "province", "city", "ad_id").agg(
        F.sum("click_count").alias("click_count"), F.sum("removed_clicks").alias("removed_clicks"))
    left = counts.where("click_count > 0")
    stores.replace(
        blacklist=blacklist, geo_totals=geo, top3_store=province_top3_rows(left),
        ad_trend=left.groupBy("minute_start", "ad_id").agg(F.sum("click_count").alias("click_count")))
    return stores.read("geo_totals")


def restate_click_reports_report(spark: SparkSession, root: str) -> DataFrame:
    return run_restate_click_reports(clicks(spark, root), _seeded(spark, blacklist=blocked_users(spark, root)))


def audited_user_click_store(clicks_df: DataFrame, store: DataFrame) -> DataFrame:
    """Keys of the user click store that are missing, surplus, repeated or hold a wrong count.

    Log and store meet in one aggregate. Stored rows of days without any click in the log
    are not judged.
    """
    key = ["date", "user_id", "ad_id"]
    logged = clicks_df.select(F.date_format("day", "yyyy-MM-dd").alias("date"), "user_id", "ad_id",
                              F.lit(0).alias("stored"), F.lit(0).cast("bigint").alias("click_count"), F.lit(1).alias("logged"))
    both = logged.unionByName(store.select(*key, F.lit(1).alias("stored"), F.col("click_count").cast("bigint").alias("click_count"),
                                           F.lit(0).alias("logged")))
    totals = both.groupBy(*key).agg(F.sum("stored").alias("stored_rows"), F.sum("click_count").alias("stored_count"),
                                    F.sum("logged").alias("log_count"))
    wrong = totals.where("not (stored_rows = 1 and stored_count = log_count)")
    return wrong.join(totals.where("log_count > 0").select("date").distinct(), "date", "left_semi")


def audit_user_click_store_report(spark: SparkSession, root: str) -> DataFrame:
    return audited_user_click_store(clicks(spark, root), read_table(spark, root, "user_click_store"))


def ad_payment_attribution_report(spark: SparkSession, root: str) -> DataFrame:
    """Payments credited to the ad that their user clicked last before; those without any stand under a null ad."""
    return attributed_payments(kept_clicks(spark, root), read_table(spark, root, "user_actions"))


def ad_audience_report(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and users of each ad by age, sex, profession and city of the users."""
    return ck.audience(kept_clicks(spark, root), read_table(spark, root, "site_users"))


# --- DuckDB statements ------------------------------------------------------------------

# Distinct parsed clicks (copies share partition and offset and are identical).
CLICKS_SQL_CTE = r"""
WITH dedup AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM click_messages
), tok AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed FROM dedup
), split AS (
  SELECT *, CASE WHEN value IS NULL OR trimmed = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(trimmed, '\s+') END AS t FROM tok
), parsed AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, value, len(t) AS n_tokens,
         TRY_CAST(t[1] AS BIGINT) AS epoch_ms, t[2] AS province, t[3] AS city,
         TRY_CAST(t[4] AS BIGINT) AS user_id, TRY_CAST(t[5] AS BIGINT) AS ad_id
  FROM split
), clicks AS (
  SELECT kafka_partition, kafka_offset, epoch_ms(epoch_ms) AS click_ts, province, city,
         user_id, ad_id, arrival_ts, epoch_ms, CAST(epoch_ms(epoch_ms) AS DATE) AS day
  FROM parsed
  WHERE n_tokens = 5 AND epoch_ms IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL
), kept AS (
  SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blocked_users)
)
"""

PARSE_CLICK_MESSAGES_SQL = CLICKS_SQL_CTE + """
SELECT kafka_partition, kafka_offset, click_ts, province, city, user_id, ad_id, arrival_ts
FROM clicks
"""

CLICK_MESSAGE_REJECTS_SQL = CLICKS_SQL_CTE + """
SELECT kafka_partition, kafka_offset, value,
       CASE WHEN n_tokens <> 5 THEN 'tokens' ELSE 'integer' END AS reason
FROM parsed
WHERE n_tokens <> 5 OR epoch_ms IS NULL OR user_id IS NULL OR ad_id IS NULL
"""

USER_AD_DAILY_CLICKS_SQL = CLICKS_SQL_CTE + """
SELECT day, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
"""

CLICK_FRAUD_USERS_SQL = CLICKS_SQL_CTE + """
SELECT DISTINCT user_id FROM (
  SELECT day, user_id, ad_id, count(*) AS n FROM clicks GROUP BY ALL) WHERE n > 100
"""

CLICKS_WITHOUT_BLACKLISTED_SQL = CLICKS_SQL_CTE + """
SELECT kafka_partition, kafka_offset, click_ts, province, city, user_id, ad_id FROM kept
"""

GEO_AD_DAILY_CLICKS_SQL = CLICKS_SQL_CTE + """
SELECT day, province, city, ad_id, count(*) AS click_count FROM kept GROUP BY ALL
"""

PROVINCE_AD_DAILY_CLICKS_SQL = CLICKS_SQL_CTE + """
SELECT day, province, ad_id, count(*) AS click_count FROM kept GROUP BY ALL
"""

PROVINCE_TOP3_ADS_SQL = CLICKS_SQL_CTE + """
SELECT day, province, ad_id, click_count, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day, province
                               ORDER BY click_count DESC, ad_id) AS rank
  FROM (SELECT day, province, ad_id, count(*) AS click_count FROM kept GROUP BY ALL))
WHERE rank <= 3
"""

MINUTE_CLICK_COUNTS_SQL = CLICKS_SQL_CTE + """
SELECT date_trunc('minute', click_ts) AS minute_start, ad_id, count(*) AS click_count
FROM kept GROUP BY ALL
"""

AD_CLICK_TREND_SQL = CLICKS_SQL_CTE + """
, bounds AS (
  SELECT date_trunc('minute', max(click_ts)) + INTERVAL 1 MINUTE AS as_of FROM clicks
)
SELECT date_trunc('minute', click_ts) AS minute_start, ad_id, count(*) AS click_count
FROM kept, bounds
WHERE click_ts >= as_of - INTERVAL 60 MINUTE AND click_ts < as_of
GROUP BY ALL
"""

CLICK_TIME_BUCKET_COUNTS_SQL = CLICKS_SQL_CTE + """
SELECT strftime(click_ts, '%Y-%m-%d_%H') AS bucket, count(*) AS n FROM clicks GROUP BY ALL
"""

CLICKS_IN_TIME_RANGE_SQL = CLICKS_SQL_CTE + """
, bounds AS (SELECT CAST(min(day) + 7 AS TIMESTAMP) AS s FROM clicks)
SELECT kafka_partition, kafka_offset, click_ts, province, city, user_id, ad_id
FROM clicks, bounds
WHERE click_ts > s AND click_ts < s + INTERVAL 7 DAY
"""

CLICKS_RELATIVE_DAY_SQL = CLICKS_SQL_CTE + """
, bounds AS (SELECT min(day) + 7 AS as_of FROM clicks)
SELECT kafka_partition, kafka_offset, click_ts, province, city, user_id, ad_id
FROM clicks, bounds WHERE day = as_of - 1
"""

LATE_CLICK_REPORT_SQL = CLICKS_SQL_CTE + """
SELECT day, count(*) AS clicks,
       count(*) FILTER (WHERE arrival_ts >= CAST(day + 1 AS TIMESTAMP)) AS late_clicks,
       max(epoch_ms(arrival_ts) - epoch_ms) AS max_delay_ms
FROM clicks GROUP BY day
"""

BLACKLISTED_CLICK_SHARE_SQL = CLICKS_SQL_CTE + """
, flagged AS (
  SELECT user_id FROM blocked_users
  UNION
  SELECT user_id FROM (SELECT day, user_id, ad_id, count(*) AS n FROM clicks GROUP BY ALL)
  WHERE n > 100
)
SELECT day, count(*) AS clicks,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM flagged)) AS flagged_clicks,
       (count(*) FILTER (WHERE user_id IN (SELECT user_id FROM flagged)))::DOUBLE
         / count(*) AS share
FROM clicks GROUP BY day
"""

READ_BLACKLIST_SNAPSHOT_SQL = "SELECT DISTINCT user_id FROM blocked_users"

MERGE_BLACKLIST_SQL = CLICKS_SQL_CTE + """
SELECT user_id FROM blocked_users
UNION
SELECT user_id FROM (SELECT day, user_id, ad_id, count(*) AS n FROM clicks GROUP BY ALL)
WHERE n > 100
"""

UPSERT_USER_CLICK_TOTALS_SQL = CLICKS_SQL_CTE + """
, totals AS (
  SELECT strftime(day, '%Y-%m-%d') AS date, user_id, ad_id, count(*) AS click_count
  FROM clicks GROUP BY ALL
)
SELECT s.date, s.user_id, s.ad_id, s.click_count::BIGINT AS click_count
FROM user_click_store s ANTI JOIN totals t USING (date, user_id, ad_id)
UNION ALL
SELECT date, user_id, ad_id, click_count FROM totals
"""

REFRESH_PROVINCE_TOP3_STORE_SQL = CLICKS_SQL_CTE + """
, fresh AS (
  SELECT strftime(day, '%Y%m%d') AS date, province, ad_id, click_count FROM (
    SELECT *, row_number() OVER (PARTITION BY day, province
                                 ORDER BY click_count DESC, ad_id) AS rank
    FROM (SELECT day, province, ad_id, count(*) AS click_count FROM kept GROUP BY ALL))
  WHERE rank <= 3
)
SELECT s.date, s.province, s.ad_id, s.click_count::BIGINT AS click_count
FROM top3_store s ANTI JOIN (SELECT DISTINCT date, province FROM fresh) f
  USING (date, province)
UNION ALL
SELECT date, province, ad_id, click_count FROM fresh
"""

AD_CLICK_TREND_ROWS_SQL = CLICKS_SQL_CTE + """
SELECT strftime(click_ts, '%Y%m%d%H') AS date, ad_id, strftime(click_ts, '%M') AS minute,
       count(*) AS click_count
FROM kept GROUP BY ALL
"""

AD_STAT_ROWS_SQL = CLICKS_SQL_CTE + """
SELECT strftime(day, '%Y%m%d') AS date, province, city, ad_id, count(*) AS click_count
FROM kept GROUP BY ALL
"""

RESTATE_CLICK_REPORTS_SQL = CLICKS_SQL_CTE + """
, fraud AS (
  SELECT user_id FROM blocked_users
  UNION SELECT user_id FROM clicks GROUP BY day, user_id, ad_id HAVING count(*) > 100
)
SELECT day, province, city, ad_id, count(*) FILTER (WHERE f.user_id IS NULL) AS click_count,
       count(f.user_id) AS removed_clicks
FROM clicks LEFT JOIN fraud f USING (user_id) GROUP BY day, province, city, ad_id
"""

AUDIT_USER_CLICK_STORE_SQL = CLICKS_SQL_CTE + """
, logged AS (
  SELECT strftime(day, '%Y-%m-%d') AS date, user_id, ad_id, count(*) AS log_count FROM clicks GROUP BY ALL
), stored AS (
  SELECT date, user_id, ad_id, count(*) AS stored_rows, sum(click_count)::BIGINT AS stored_count
  FROM user_click_store WHERE date IN (SELECT date FROM logged) GROUP BY ALL
)
SELECT date, user_id, ad_id, coalesce(stored_rows, 0) AS stored_rows, coalesce(stored_count, 0) AS stored_count,
       coalesce(log_count, 0) AS log_count
FROM logged FULL JOIN stored USING (date, user_id, ad_id)
WHERE stored_rows IS DISTINCT FROM 1 OR stored_count IS DISTINCT FROM log_count
"""

AD_PAYMENT_ATTRIBUTION_SQL = CLICKS_SQL_CTE + r"""
, payments AS (
  SELECT DISTINCT action_id, user_id, action_time FROM user_actions
  WHERE regexp_matches(pay_product_ids, '[^,\s]')
), choices AS (
  SELECT user_id, click_ts, min(ad_id) AS ad_id FROM kept GROUP BY ALL
), credited AS (
  SELECT p.user_id, c.ad_id FROM payments p ASOF LEFT JOIN choices c
  ON p.user_id = c.user_id AND p.action_time >= c.click_ts
), clicked AS (SELECT ad_id, count(*) AS clicks FROM kept GROUP BY ad_id UNION ALL SELECT NULL, 0)
SELECT k.ad_id, k.clicks, count(c.user_id) AS payments, count(DISTINCT c.user_id) AS payers
FROM clicked k LEFT JOIN credited c ON k.ad_id IS NOT DISTINCT FROM c.ad_id GROUP BY k.ad_id, k.clicks
"""

AD_AUDIENCE_SQL = CLICKS_SQL_CTE + r"""
, told AS (
  SELECT k.ad_id, k.user_id, u.age::VARCHAR AS age, u.sex, u.professional, u.city AS home
  FROM kept k LEFT JOIN site_users u USING (user_id)
), split4 AS (
  SELECT ad_id, user_id, 'age' AS attribute, age AS value FROM told
  UNION ALL SELECT ad_id, user_id, 'sex', sex FROM told
  UNION ALL SELECT ad_id, user_id, 'professional', professional FROM told
  UNION ALL SELECT ad_id, user_id, 'city', home FROM told
)
SELECT ad_id, attribute, nullif(regexp_replace(value, '^\s+|\s+$', '', 'g'), '') AS value, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM split4 GROUP BY ALL
"""
