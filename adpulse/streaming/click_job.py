"""The real-time click job.

One Structured Streaming query reads the click topic and hands every
micro-batch to :meth:`ClickJob.process_batch`, which

1. leaves out records that were read before, parses the others (unparseable ones
   go to the rejects log) and adds the clicks to the click log,
2. adds them to the totals per (day, user, ad) and arrival hour; a user whose
   running total on some (day, ad) exceeds the threshold in an hour is banned from
   the next arrival hour on, and stored blacklist entries ban from the start,
3. counts the clicks of users not banned at their arrival hour and, where an older
   hour that came in late has moved a ban forward, takes back the clicks that were
   counted before,
4. adds both to the daily geo totals, per-minute trend totals and sliding-window
   totals, upserts the user click store and ranks the top ads of the touched days.

Results depend on the records alone, not on how the source cuts micro-batches or in
which order arrival hours come. More clicks can only move a ban to an earlier hour, so
clicks are taken back but never have to be added later. Tables are versioned by batch id
and partitioned by day (:mod:`adpulse.streaming.stores`): a batch reads and rewrites only
the days it touches, a retried batch rewrites the same version, and a restart from the
checkpoint neither loses nor double-counts clicks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators import clicks as ck
from adpulse.session import ensure_utc
from adpulse.sources import sinks
from adpulse.sources.clicks import hour_start, parse_click_records, utc_minute
from adpulse.streaming.record_runs import RUNS_SCHEMA, unseen_records, with_records
from adpulse.streaming.stores import DAY, SEED_VERSION, BatchLog, VersionedTables

CLICK_TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

USER_KEY = ["day", "user_id", "ad_id"]
GEO_KEY = ["day", "province", "city", "ad_id"]
MINUTE_KEY = ["minute_start", "ad_id"]
SLIDING_KEY = ["window_start", "minute_start", "ad_id"]

# Stored layout of each table; ``_day`` (a UTC date) partitions the table so a
# batch reads and rewrites only the days it touches.
TABLE_SCHEMAS = {
    "blacklist": T.StructType([T.StructField("user_id", T.LongType()),
                               T.StructField("since_hour", T.TimestampType()),
                               T.StructField("stored", T.BooleanType())]),
    "record_runs": RUNS_SCHEMA,
    "hourly_totals": T.StructType([T.StructField("day", T.DateType()),
                                   T.StructField("user_id", T.LongType()),
                                   T.StructField("ad_id", T.LongType()),
                                   T.StructField("hour", T.TimestampType()),
                                   T.StructField("click_count", T.LongType()),
                                   T.StructField(DAY, T.DateType())]),
    "geo_totals": T.StructType([T.StructField("day", T.DateType()),
                                T.StructField("province", T.StringType()),
                                T.StructField("city", T.StringType()),
                                T.StructField("ad_id", T.LongType()),
                                T.StructField("click_count", T.LongType()),
                                T.StructField(DAY, T.DateType())]),
    "minute_totals": T.StructType([T.StructField("minute_start", T.TimestampType()),
                                   T.StructField("ad_id", T.LongType()),
                                   T.StructField("click_count", T.LongType()),
                                   T.StructField(DAY, T.DateType())]),
    "sliding_totals": T.StructType([T.StructField("window_start", T.TimestampType()),
                                    T.StructField("minute_start", T.TimestampType()),
                                    T.StructField("ad_id", T.LongType()),
                                    T.StructField("click_count", T.LongType()),
                                    T.StructField(DAY, T.DateType())]),
    "user_click_store": T.StructType([T.StructField("date", T.StringType()),
                                      T.StructField("user_id", T.LongType()),
                                      T.StructField("ad_id", T.LongType()),
                                      T.StructField("click_count", T.LongType()),
                                      T.StructField(DAY, T.DateType())]),
    "top3_store": T.StructType([T.StructField("date", T.StringType()),
                                T.StructField("province", T.StringType()),
                                T.StructField("ad_id", T.LongType()),
                                T.StructField("click_count", T.LongType()),
                                T.StructField(DAY, T.DateType())]),
}

# The ranked ads before the job; groups without kept clicks stay as they are there.
TABLE_SCHEMAS["top3_seed"] = TABLE_SCHEMAS["top3_store"]

#: Tables that follow from the clicks and bans; a job may keep only some of them.
RESULTS = ("geo_totals", "minute_totals", "sliding_totals", "top3_store", "user_click_store")

CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("click_ts", T.TimestampType()), T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("epoch_ms", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("hour", T.TimestampType())])
REJECTS_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


def _text_day(text_col: str, pattern: str):
    return F.try_to_timestamp(F.col(text_col), F.lit(pattern)).cast("date")


def file_click_source(spark: SparkSession, path: str, fmt: str = "parquet",
                      glob: str | None = None, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Click records from files arriving in ``path`` (a replayed or mirrored topic).

    ``glob`` picks files by name. If it is the name of a table stored as a folder, the
    files in that folder are read.
    """
    if glob:
        jvm = spark.sparkContext._jvm
        table = jvm.org.apache.hadoop.fs.Path(f"{path}/{glob}")
        fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not any(c in glob for c in "*?[{") and fs.exists(table) and fs.getFileStatus(table).isDirectory():
            path, glob = f"{path}/{glob}", None
    reader = spark.readStream.format(fmt).schema(CLICK_TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def kafka_click_source(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """Click records from a Kafka topic (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("arrival_ts"),
                      F.col("value").cast("string").alias("value"))


def _at_once(*steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other as parallel jobs; their results in order."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


@dataclass
class ClickJobConfig:
    store_root: str
    threshold: int = ck.FRAUD_THRESHOLD
    top_n: int = 3
    sliding_span: str = "30 seconds"
    sliding_slide: str = "2 seconds"
    results: tuple[str, ...] = RESULTS


class ClickJob:
    """State and per-batch logic of the click job."""

    def __init__(self, spark: SparkSession, config: ClickJobConfig):
        self.spark = spark
        self.config = config
        self.tables = VersionedTables(spark, config.store_root)
        self.click_log = BatchLog(self.tables, "clicks", CLICK_LOG_SCHEMA)
        self.rejects_log = BatchLog(self.tables, "rejects", REJECTS_SCHEMA)

    # --- set-up -------------------------------------------------------------------------

    def seed(self, blocked_users: DataFrame | None = None, user_click_store: DataFrame | None = None,
             top3_store: DataFrame | None = None) -> None:
        """Write the stored starting tables (version 0) unless an earlier run already did."""
        spark = self.spark

        def seed_one(name, df):
            if self.tables.latest_version(name) is None:
                self.tables.write(name, df.select(*TABLE_SCHEMAS[name].fieldNames()),
                                  SEED_VERSION)

        def empty(name):
            return spark.createDataFrame([], TABLE_SCHEMAS[name])

        seed_one("blacklist", empty("blacklist") if blocked_users is None else
                 blocked_users.select("user_id").distinct().select(
                     "user_id", F.lit(None).cast("timestamp").alias("since_hour"),
                     F.lit(True).alias("stored")))
        seed_one("user_click_store", empty("user_click_store") if user_click_store is None else
                 user_click_store.withColumns({
                     "click_count": F.col("click_count").cast("bigint"),
                     DAY: _text_day("date", "yyyy-MM-dd")}))
        ranked = empty("top3_store") if top3_store is None else top3_store.withColumns({
            "click_count": F.col("click_count").cast("bigint"), DAY: _text_day("date", "yyyyMMdd")})
        seed_one("top3_seed", ranked)
        seed_one("top3_store", ranked)
        # The running totals start empty; a table without versions reads as empty.

    def _read(self, name: str, at_most: int | None = None, days: list | None = None
              ) -> DataFrame:
        return self.tables.read(name, TABLE_SCHEMAS[name], at_most, days)

    # --- the per-batch step ---------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        ensure_utc(self.spark)
        if batch.isEmpty():
            return
        prev, new = batch_id, batch_id + 1
        runs = self._read("record_runs", prev)
        parsed = parse_click_records(unseen_records(batch, runs), dedupe=False)
        clicks = parsed.clicks.withColumn("hour", hour_start(F.col("arrival_ts"))).persist()
        changes = None
        try:
            # The click days of one batch: a handful of dates (late clicks included).
            days = [r[0] for r in clicks.select("day").distinct().collect()]
            counts = clicks.groupBy(*USER_KEY, "hour").agg(F.count(F.lit(1)).alias("click_count"))
            hourly, *_ = _at_once(
                lambda: self._add("hourly_totals", counts, [*USER_KEY, "hour"], days, prev, new),
                lambda: self.rejects_log.append(parsed.rejects, batch_id),
                lambda: self.click_log.append(clicks, batch_id, sort="hour"),
                lambda: self.tables.write("record_runs", with_records(runs, batch), new))
            touched = hourly.join(clicks.select(*USER_KEY).distinct(), USER_KEY, "left_semi")
            bans, moved = self._update_blacklist(touched, prev, new)
            changes = self._kept(clicks, bans).withColumn("n", F.lit(1))
            if moved and batch_id:
                changes = changes.unionByName(self._taken_back(moved, prev, new)).persist()
            self._update_results(touched, changes, days, moved and batch_id, prev, new)
        finally:
            clicks.unpersist()
            if changes is not None:
                changes.unpersist()

    def _update_blacklist(self, touched: DataFrame, prev: int, new: int) -> tuple[DataFrame, dt.datetime | None]:
        """Blacklist after this batch, and the earliest hour of the bans that it set or moved, if any.

        ``touched`` has the totals per arrival hour of all keys with clicks in this batch.
        """
        total = F.sum("click_count").over(Window.partitionBy(*USER_KEY).orderBy("hour").rowsBetween(
            Window.unboundedPreceding, Window.currentRow))
        crossed = touched.withColumn("_total", total).where(F.col("_total") > self.config.threshold) \
            .groupBy("user_id").agg(F.min("hour").alias("since_hour"))
        stored = self._read("blacklist", prev)
        self.tables.write("blacklist", stored.unionByName(crossed.withColumn("stored", F.lit(False)))
                          .groupBy("user_id").agg(F.min("since_hour").alias("since_hour"), F.max("stored").alias("stored")),
                          new)
        return self._read("blacklist", new), self._moved_bans(prev, new).agg(F.min("since_hour")).first()[0]

    def _moved_bans(self, prev: int, new: int) -> DataFrame:
        """Bans of users not stored before the job that this batch set or moved to an earlier hour."""
        before = self._read("blacklist", prev).select("user_id", F.col("since_hour").alias("until_hour"))
        return self._read("blacklist", new).where("not stored").join(before, "user_id", "left").where(
            "until_hour is null or since_hour < until_hour").drop("stored")

    def _taken_back(self, since: dt.datetime, prev: int, new: int) -> DataFrame:
        """Clicks that earlier batches counted and that bans moved by this batch exclude, as -1 each."""
        counted = self.click_log.read(prev).where(F.col("hour") > F.lit(since))
        return counted.join(self._moved_bans(prev, new), "user_id").where(
            "hour > since_hour and (until_hour is null or hour <= until_hour)") \
            .drop("since_hour", "until_hour").withColumn("n", F.lit(-1))

    @staticmethod
    def _kept(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
        """Clicks of users not banned at their arrival hour."""
        bans = blacklist.select("user_id", F.col("since_hour").alias("_since"), F.col("stored").alias("_stored"))
        banned = F.coalesce("_stored", F.lit(False)) | F.coalesce(F.col("_since") < F.col("hour"), F.lit(False))
        return clicks.join(bans, "user_id", "left").where(~banned).drop("_since", "_stored")

    def _add(self, name: str, delta: DataFrame, key: list[str], days: list, prev: int, new: int) -> DataFrame:
        """Add ``delta`` (all within ``days``) to a table of totals.

        Rows that reach 0 stay with a null count, so that a day never loses its folder. Only the partitions of ``days`` are read and rewritten; returns their new totals.
        """
        columns = TABLE_SCHEMAS[name].fieldNames()
        if DAY not in delta.columns:
            delta = delta.withColumn(DAY, F.col("day"))
        total = self._read(name, prev, days).unionByName(delta.select(*columns)).groupBy(*key, DAY).agg(
            F.nullif(F.sum("click_count").cast("bigint"), F.lit(0)).alias("click_count"))
        self.tables.write(name, total.select(*columns), new)
        return self._read(name, new, days)

    def _upsert_user_store(self, touched: DataFrame, days: list, prev: int, new: int) -> None:
        """Stream totals of the keys this batch touched replace the stored counts."""
        totals = touched.groupBy(*USER_KEY).agg(F.sum("click_count").alias("click_count")).select(
            F.date_format("day", "yyyy-MM-dd").alias("date"), "user_id", "ad_id", "click_count", F.col("day").alias(DAY))
        merged = sinks.upsert(self._read("user_click_store", prev, days), totals, ["date", "user_id", "ad_id"])
        self.tables.write("user_click_store", merged, new)

    def _update_results(self, touched: DataFrame, changes: DataFrame, click_days: list, more_days: bool, prev: int,
                        new: int) -> None:
        """Bring the wanted result tables up to date.

        ``changes`` holds clicks that count ``n`` (1 or -1), also of other days than
        ``click_days`` if ``more_days`` says so.
        """
        days = [r[0] for r in changes.select("day").distinct().collect()] if more_days else click_days
        count = F.sum("n").alias("click_count")
        minute = utc_minute(F.col("epoch_ms")).alias("minute_start")

        def rank_geo():
            geo = self._add("geo_totals", changes.groupBy(*GEO_KEY).agg(count), GEO_KEY, days, prev, new)
            if "top3_store" in self.config.results:
                left = F.col("click_count").isNotNull()
                columns = [F.date_format("day", "yyyyMMdd").alias("date"), "province", "ad_id", "click_count",
                           F.col("day").alias(DAY)]
                top = ck.province_top_ads(ck.province_ad_daily_clicks(geo.where(left)), self.config.top_n).select(columns)
                ranked = sinks.replace_groups(self._read("top3_seed", SEED_VERSION, days), top, ["date", "province"])
                self.tables.write("top3_store", ranked.unionByName(geo.where(~left).select(columns)), new)

        def count_minutes():
            self._add("minute_totals", changes.groupBy(minute, "ad_id").agg(count).withColumn(
                DAY, F.to_date("minute_start")), MINUTE_KEY, days, prev, new)

        def count_windows():
            window = F.window("click_ts", self.config.sliding_span, self.config.sliding_slide)
            counts = changes.groupBy(window.alias("w"), minute, "ad_id").agg(count).select(
                F.col("w.start").alias("window_start"), "minute_start", "ad_id", "click_count",
                F.to_date(F.col("w.start")).alias(DAY))
            # A sliding window may start on the day before its click.
            self._add("sliding_totals", counts, SLIDING_KEY,
                      sorted(set(days) | {d - dt.timedelta(days=1) for d in days}), prev, new)

        steps = {"geo_totals": rank_geo, "top3_store": rank_geo, "minute_totals": count_minutes,
                 "sliding_totals": count_windows,
                 "user_click_store": lambda: self._upsert_user_store(touched, click_days, prev, new)}
        _at_once(*{steps[name]: None for name in self.config.results})

    # --- running ----------------------------------------------------------------------------

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        """Start the streaming query. Records count whenever they arrive, and once."""
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything the source holds now, then stop."""
        query = self.start(source, checkpoint, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # --- results ------------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """The newest version of a table (without its partition column)."""
        df = self._read(name)
        return df.where("click_count is not null").drop(DAY) if DAY in df.columns else df

    def user_totals(self) -> DataFrame:
        """Clicks per (day, user, ad), those of banned users included."""
        return self.table("hourly_totals").groupBy(*USER_KEY).agg(F.sum("click_count").alias("click_count"))

    def _batches(self) -> int:
        return self.tables.latest_version("record_runs") or 0

    def kept_clicks(self) -> DataFrame:
        """All clicks of users not banned at their arrival hour."""
        return self._kept(self.click_log.read(self._batches()), self.table("blacklist")).drop("hour")

    def rejects(self) -> DataFrame:
        """Records that could not be parsed, with the reason."""
        return self.rejects_log.read(self._batches())
