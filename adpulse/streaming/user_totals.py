"""Daily user totals of the click stream under a click-time watermark.

Records of one arrival hour form a batch, however the source cuts them. The watermark of
an hour is the latest click time of all earlier hours minus a delay. When it passes the
end of a day, that day is closed: later clicks on it are dropped, so its totals stay in the
table as they are and are never read by the stream again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.clicks import user_ad_daily_clicks
from adpulse.session import ensure_utc
from adpulse.sources.clicks import MS_PER_DAY, hour_start, parse_click_records
from adpulse.streaming.record_runs import RUNS_SCHEMA, unseen_records, with_records
from adpulse.streaming.stores import DAY, VersionedTables

HOURS_SCHEMA = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("latest_ms", T.LongType())])
TOTALS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()), T.StructField(DAY, T.DateType())])


def _day_end(day: str):
    return (F.unix_date(day).cast("bigint") + 1) * MS_PER_DAY


class WatermarkedUserTotals:
    """Per-batch logic and tables; a retried batch writes the same versions again.

    An arrival hour that comes after later ones is judged by the hours before it that are
    known by then, and does not change what was decided for later hours.
    """

    def __init__(self, spark: SparkSession, store_root: str, delay_ms: int = MS_PER_DAY):
        self.tables = VersionedTables(spark, store_root)
        self.delay_ms = delay_ms

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        ensure_utc(batch.sparkSession)
        if batch.isEmpty():
            return
        prev, new, tables = batch_id, batch_id + 1, self.tables
        runs = tables.read("record_runs", RUNS_SCHEMA, prev)
        clicks = parse_click_records(unseen_records(batch, runs), dedupe=False).clicks \
            .withColumn("hour", hour_start(F.col("arrival_ts"))).persist()
        try:
            tables.write("record_runs", with_records(runs, batch), new)
            latest = clicks.groupBy("hour").agg(F.max("epoch_ms").alias("latest_ms"))
            tables.write("hours", tables.read("hours", HOURS_SCHEMA, prev).unionByName(latest).groupBy("hour").agg(
                F.max("latest_ms").alias("latest_ms")), new)
            # One row per arrival hour that the job has ever seen: a few thousand a year.
            earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
            marks = tables.read("hours", HOURS_SCHEMA, new).select(
                "hour", (F.max("latest_ms").over(earlier) - self.delay_ms).alias("_mark"))
            open_clicks = clicks.join(F.broadcast(marks), "hour").where(
                F.col("_mark").isNull() | (_day_end("day") > F.col("_mark")))
            counts = user_ad_daily_clicks(open_clicks).withColumn(DAY, F.col("day"))
            days = [r[0] for r in open_clicks.select("day").distinct().collect()]
            totals = tables.read("user_totals", TOTALS_SCHEMA, prev, days).unionByName(counts).groupBy(
                "day", "user_id", "ad_id", DAY).agg(F.sum("click_count").alias("click_count"))
            tables.write("user_totals", totals, new)
        finally:
            clicks.unpersist()

    def start(self, source: DataFrame, checkpoint: str):
        """Start the streaming query over what the source holds now."""
        return source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint) \
            .trigger(availableNow=True).start()

    def totals(self) -> DataFrame:
        """Clicks per (day, user, ad), and whether the next hour could still add to the day."""
        last = self.tables.read("hours", HOURS_SCHEMA).agg((F.max("latest_ms") - self.delay_ms).alias("_mark"))
        return self.tables.read("user_totals", TOTALS_SCHEMA).join(F.broadcast(last)).select(
            "day", "user_id", "ad_id", "click_count", (_day_end("day") <= F.col("_mark")).alias("closed"))
