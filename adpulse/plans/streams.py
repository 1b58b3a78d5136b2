"""The click job run over a stored click-topic table, one function per result table.

Each function streams ``click_messages`` (as a file source restricted to that
table) through :class:`adpulse.streaming.click_job.ClickJob`, seeded from the
stored blacklist, user click store and top-3 store, into a fresh job folder,
and returns one of the job's final tables.

The ``*_SQL`` constants state the job's results in DuckDB SQL: a click's batch
is its UTC arrival hour; a user is banned from the hour after the one in which
their running count on some (day, ad) first exceeds 100, or from the start
when stored in ``blocked_users``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.clicks import CLICKS_SQL_CTE
from adpulse.session import ensure_utc, work_dir
from adpulse.sources import sinks
from adpulse.sources.clicks import parse_columns
from adpulse.sources.tables import read_table
from adpulse.streaming.user_totals import WatermarkedUserTotals
from adpulse.streaming.click_job import RESULTS, ClickJob, ClickJobConfig, file_click_source

KEPT_COLUMNS = ["kafka_partition", "kafka_offset", "click_ts", "province", "city", "user_id",
                "ad_id"]


def run_click_job(spark: SparkSession, root: str, source_dir: str | None = None,
                  glob: str | None = "click_messages.parquet", results: tuple[str, ...] = RESULTS,
                  job_dir: str | None = None, max_files_per_trigger: int | None = None
                  ) -> ClickJob:
    """Run the click job over the files in ``source_dir`` (default: the table folder).

    Only the tables named in ``results`` are kept up to date besides the blacklist.
    """
    ensure_utc(spark)
    job_dir = job_dir or work_dir(spark, "click_job")
    job = ClickJob(spark, ClickJobConfig(store_root=os.path.join(job_dir, "tables"),
                                         results=results))
    job.seed(read_table(spark, root, "blocked_users"), read_table(spark, root, "user_click_store"),
             read_table(spark, root, "top3_store"))
    source = file_click_source(spark, source_dir or root, glob=glob,
                               max_files_per_trigger=max_files_per_trigger)
    job.run_available(source, os.path.join(job_dir, "checkpoint"))
    return job


def click_stream_job_report(spark: SparkSession, root: str) -> DataFrame:
    """Final blacklist of the click job, with the arrival hour of each ban."""
    return run_click_job(spark, root).table("blacklist").select("user_id", "since_hour")


def stream_user_ad_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    return run_click_job(spark, root, results=("user_click_store",)).table("user_click_store").select(
        "date", "user_id", "ad_id", "click_count")


def stream_blacklist_report(spark: SparkSession, root: str) -> DataFrame:
    return run_click_job(spark, root, results=()).table("blacklist").select("user_id")


def stream_exclude_blacklisted_report(spark: SparkSession, root: str) -> DataFrame:
    return run_click_job(spark, root, results=()).kept_clicks().select(*KEPT_COLUMNS)


def stream_geo_ad_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    return run_click_job(spark, root, results=("geo_totals",)).table("geo_totals").select(
        "day", "province", "city", "ad_id", "click_count")


def stream_province_top_ads_report(spark: SparkSession, root: str) -> DataFrame:
    return run_click_job(spark, root, results=("top3_store",)).table("top3_store").select(
        "date", "province", "ad_id", "click_count")


def stream_click_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return run_click_job(spark, root, results=("minute_totals",)).table("minute_totals").select(
        "minute_start", "ad_id", "click_count")


def stream_sliding_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    return run_click_job(spark, root, results=("sliding_totals",)).table("sliding_totals").select(
        "window_start", "minute_start", "ad_id", "click_count")


def watermarked_daily_clicks(source: DataFrame, out_dir: str, checkpoint: str,
                             lateness: str = "1 day"):
    """Daily per-ad click totals whose state is bounded by a click-time watermark.

    Clicks later than ``lateness`` behind the newest click time are dropped, and
    so are copies of a record (same partition and offset) within that time; day
    windows older than the watermark leave the state store. Each batch's
    changed windows (update mode) are upserted into the Parquet table at
    ``out_dir``. Returns the started query.
    """
    clicks = source.select("kafka_partition", "kafka_offset", *parse_columns(F.col("value"))) \
        .where(F.col("_reason").isNull()) \
        .select("kafka_partition", "kafka_offset",
                F.timestamp_millis("epoch_ms").alias("click_ts"), "ad_id") \
        .withWatermark("click_ts", lateness) \
        .dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"])
    daily = clicks.groupBy(F.window("click_ts", "1 day").alias("w"), "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(F.col("w.start").cast("date").alias("day"), "ad_id",
                               "click_count")
        try:
            stored = spark.read.parquet(out_dir)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = spark.createDataFrame([], "day date, ad_id bigint, click_count bigint")
        sinks.replace_parquet(spark, sinks.upsert(stored, changed, ["day", "ad_id"]), out_dir)

    return daily.writeStream.outputMode("update").foreachBatch(upsert_batch).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_clicks_watermarked_report(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    job_dir = work_dir(spark, "watermarked")
    out = os.path.join(job_dir, "daily_ad_clicks")
    source = file_click_source(spark, root, glob="click_messages.parquet")
    query = watermarked_daily_clicks(source, out, os.path.join(job_dir, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_user_ad_clicks_watermarked_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily user totals of the streamed click table under a watermark of one day."""
    ensure_utc(spark)
    job_dir = work_dir(spark, "user_totals")
    job = WatermarkedUserTotals(spark, os.path.join(job_dir, "tables"))
    job.start(file_click_source(spark, root, glob="click_messages.parquet"),
              os.path.join(job_dir, "checkpoint")).awaitTermination()
    return job.totals()


def resume_click_stream_report(spark: SparkSession, root: str, phases: int = 4) -> DataFrame:
    """Geo totals of a click job that is stopped and restarted from its checkpoint between phases.

    The click table is released into the topic folder in ``phases`` spans of arrival time;
    after each, the job runs to the end of what is there. The last batch is retried once.
    """
    ensure_utc(spark)
    base = work_dir(spark, "resume_click_stream")
    topic = os.path.join(base, "topic")
    messages = read_table(spark, root, "click_messages")
    arrival = F.unix_micros("arrival_ts")
    first, last = messages.agg(F.min(arrival), F.max(arrival)).first()
    if first is None:
        return run_click_job(spark, root, results=("geo_totals",)).table("geo_totals")
    span = (last - first) // phases + 1
    for phase in range(phases):
        part = messages.where(F.floor((arrival - first) / span) == phase)
        part.write.mode("append").parquet(topic)
        job = run_click_job(spark, root, source_dir=topic, glob=None, job_dir=base, results=("geo_totals",))
    # Batch b writes version b + 1.
    job.process_batch(part, job.tables.latest_version("geo_totals") - 1)
    return job.table("geo_totals")


# --- DuckDB statements --------------------------------------------------------------------

BAN_SQL_CTE = CLICKS_SQL_CTE + """
, hourly AS (
  SELECT day, user_id, ad_id, date_trunc('hour', arrival_ts) AS hour, count(*) AS n
  FROM clicks GROUP BY ALL
), running AS (
  SELECT *, sum(n) OVER (PARTITION BY day, user_id, ad_id ORDER BY hour
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM hourly
), crossed AS (
  SELECT user_id, min(hour) AS since_hour FROM running WHERE total > 100 GROUP BY user_id
), bans AS (
  SELECT user_id, since_hour, b.user_id IS NOT NULL AS stored
  FROM (SELECT DISTINCT user_id FROM blocked_users) b FULL JOIN crossed USING (user_id)
), kept_stream AS (
  SELECT c.* FROM clicks c LEFT JOIN bans b USING (user_id)
  WHERE b.user_id IS NULL
     OR (NOT b.stored AND date_trunc('hour', c.arrival_ts) <= b.since_hour)
)
"""

CLICK_STREAM_JOB_SQL = BAN_SQL_CTE + "SELECT user_id, since_hour FROM bans"

STREAM_BLACKLIST_SQL = BAN_SQL_CTE + "SELECT user_id FROM bans"

STREAM_EXCLUDE_BLACKLISTED_SQL = BAN_SQL_CTE + """
SELECT kafka_partition, kafka_offset, click_ts, province, city, user_id, ad_id FROM kept_stream
"""

STREAM_GEO_AD_CLICKS_SQL = BAN_SQL_CTE + """
SELECT day, province, city, ad_id, count(*) AS click_count FROM kept_stream GROUP BY ALL
"""

STREAM_CLICK_TREND_SQL = BAN_SQL_CTE + """
SELECT date_trunc('minute', click_ts) AS minute_start, ad_id, count(*) AS click_count
FROM kept_stream GROUP BY ALL
"""

STREAM_PROVINCE_TOP_ADS_SQL = BAN_SQL_CTE + """
, fresh AS (
  SELECT strftime(day, '%Y%m%d') AS date, province, ad_id, click_count FROM (
    SELECT *, row_number() OVER (PARTITION BY day, province
                                 ORDER BY click_count DESC, ad_id) AS rank
    FROM (SELECT day, province, ad_id, count(*) AS click_count FROM kept_stream GROUP BY ALL))
  WHERE rank <= 3
)
SELECT s.date, s.province, s.ad_id, s.click_count::BIGINT AS click_count
FROM top3_store s ANTI JOIN (SELECT DISTINCT date, province FROM fresh) f USING (date, province)
UNION ALL
SELECT date, province, ad_id, click_count FROM fresh
"""

STREAM_USER_AD_CLICKS_SQL = CLICKS_SQL_CTE + """
, totals AS (
  SELECT strftime(day, '%Y-%m-%d') AS date, user_id, ad_id, count(*) AS click_count
  FROM clicks GROUP BY ALL
)
SELECT s.date, s.user_id, s.ad_id, s.click_count::BIGINT AS click_count
FROM user_click_store s ANTI JOIN totals t USING (date, user_id, ad_id)
UNION ALL
SELECT date, user_id, ad_id, click_count FROM totals
"""

STREAM_SLIDING_CLICKS_SQL = BAN_SQL_CTE + """
, expanded AS (
  SELECT make_timestamp((epoch_ms // 2000 - k) * 2000 * 1000) AS window_start,
         date_trunc('minute', click_ts) AS minute_start, ad_id
  FROM kept_stream, range(0, 15) AS r(k)
)
SELECT window_start, minute_start, ad_id, count(*) AS click_count FROM expanded GROUP BY ALL
"""

STREAM_USER_AD_CLICKS_WATERMARKED_SQL = CLICKS_SQL_CTE + """
, hours AS (
  SELECT date_trunc('hour', arrival_ts) AS hour, max(epoch_ms) AS latest FROM clicks GROUP BY hour
), marks AS (
  SELECT hour, max(latest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 86400000 AS mark
  FROM hours
)
SELECT day, user_id, ad_id, count(*) AS click_count,
       epoch_ms(day + INTERVAL 1 DAY) <= (SELECT max(latest) - 86400000 FROM hours) AS closed
FROM clicks JOIN marks ON hour = date_trunc('hour', arrival_ts)
WHERE mark IS NULL OR epoch_ms(day + INTERVAL 1 DAY) > mark
GROUP BY day, user_id, ad_id
"""
