"""The click job: hand-computed multi-batch cases, restart and retry, and DuckDB statements."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adpulse.plans import streams as st
from adpulse.streaming.click_job import RESULTS, ClickJob, ClickJobConfig, file_click_source
from adpulse.streaming.record_runs import BLOCK, RUNS_SCHEMA, unseen_records, with_records
from adpulse.streaming.stores import BatchLog, VersionedTables
from adpulse.streaming.user_totals import WatermarkedUserTotals
from oracle import assert_matches_sql

DAY_MS = 1772496000000  # 2026-03-03T00:00:00Z


def _write_hour_file(folder, hour, records, first_offset, mtime):
    """One topic file whose records all arrive in the given hour (made-up clicks)."""
    arrival = dt.datetime(2026, 3, 3, hour, 30, tzinfo=dt.timezone.utc)
    table = pa.table({
        "kafka_partition": pa.array([0] * len(records), pa.int32()),
        "kafka_offset": pa.array(range(first_offset, first_offset + len(records)), pa.int64()),
        "arrival_ts": pa.array([arrival] * len(records), pa.timestamp("us", tz="UTC")),
        "value": pa.array(records, pa.string()),
    })
    path = os.path.join(folder, f"hour-{hour:02d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))
    return first_offset + len(records)


def _clicks(user, ad, n, minute=0):
    return [f"{DAY_MS + minute * 60_000 + i} P C {user} {ad}" for i in range(n)]


BATCHES = [
    _clicks(1, 1, 100) + _clicks(2, 1, 60) + _clicks(2, 2, 60),
    _clicks(1, 1, 1, minute=5),
    _clicks(1, 2, 5, minute=9) + _clicks(2, 1, 1, minute=9),
]


def _job(spark, base):
    job = ClickJob(spark, ClickJobConfig(store_root=os.path.join(base, "tables")))
    job.seed()
    return job


def _geo(job):
    return {r.ad_id: r.click_count for r in job.table("geo_totals").collect()}


def test_blacklist_loop_by_hand(spark):
    base = tempfile.mkdtemp(prefix="clickjob-")
    src = os.path.join(base, "topic")
    os.makedirs(src)
    offset = 0
    for b, records in enumerate(BATCHES):
        offset = _write_hour_file(src, b, records, offset, 1_000_000 + b)
    job = _job(spark, base)
    job.run_available(file_click_source(spark, src, max_files_per_trigger=1),
                      os.path.join(base, "checkpoint"))
    assert [r.user_id for r in job.table("blacklist").collect()] == [1]
    assert _geo(job) == {1: 162, 2: 60}
    totals = {(r.user_id, r.ad_id): r.click_count for r in job.user_totals().collect()}
    assert totals == {(1, 1): 101, (1, 2): 5, (2, 1): 61, (2, 2): 60}


def test_restart_and_retry_give_same_totals(spark):
    base = tempfile.mkdtemp(prefix="clickjob-")
    src = os.path.join(base, "topic")
    os.makedirs(src)
    offset = _write_hour_file(src, 0, BATCHES[0], 0, 1_000_000)
    job = _job(spark, base)
    checkpoint = os.path.join(base, "checkpoint")
    job.run_available(file_click_source(spark, src, max_files_per_trigger=1), checkpoint)
    assert _geo(job) == {1: 160, 2: 60}
    # Retrying the batch that already ran changes nothing.
    batch = spark.read.parquet(os.path.join(src, "hour-00.parquet"))
    job.process_batch(batch, 0)
    assert _geo(job) == {1: 160, 2: 60}
    # New files after a stop are picked up by a restarted job from the checkpoint.
    for b in (1, 2):
        offset = _write_hour_file(src, b, BATCHES[b], offset, 1_000_000 + b)
    restarted = _job(spark, base)
    restarted.run_available(file_click_source(spark, src, max_files_per_trigger=1), checkpoint)
    assert _geo(restarted) == {1: 162, 2: 60}


def test_one_batch_equals_hourly_batches(spark):
    base = tempfile.mkdtemp(prefix="clickjob-")
    src = os.path.join(base, "topic")
    os.makedirs(src)
    offset = 0
    for b, records in enumerate(BATCHES):
        offset = _write_hour_file(src, b, records, offset, 1_000_000 + b)
    job = _job(spark, base)
    job.run_available(file_click_source(spark, src), os.path.join(base, "checkpoint"))
    assert _geo(job) == {1: 162, 2: 60}
    kept_users = {r.user_id for r in job.kept_clicks().where(F.col("ad_id") == 2).collect()}
    assert kept_users == {2}


CASES = [
    (st.click_stream_job_report, st.CLICK_STREAM_JOB_SQL),
    (st.stream_blacklist_report, st.STREAM_BLACKLIST_SQL),
    (st.stream_exclude_blacklisted_report, st.STREAM_EXCLUDE_BLACKLISTED_SQL),
    (st.stream_geo_ad_clicks_report, st.STREAM_GEO_AD_CLICKS_SQL),
    (st.stream_click_trend_report, st.STREAM_CLICK_TREND_SQL),
    (st.stream_province_top_ads_report, st.STREAM_PROVINCE_TOP_ADS_SQL),
    (st.stream_user_ad_clicks_report, st.STREAM_USER_AD_CLICKS_SQL),
    (st.stream_sliding_clicks_report, st.STREAM_SLIDING_CLICKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_results_match_sql(spark, data_root, query, sql):
    root = f"{data_root}/odd"
    assert_matches_sql(query(spark, root), root, sql)


WATERMARKED_SQL = st.CLICKS_SQL_CTE + """
SELECT day, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
"""


def test_watermarked_totals_in_one_batch(spark, sf):
    # A single batch has no watermark yet, so every parsed click counts.
    assert_matches_sql(st.stream_clicks_watermarked_report(spark, sf), sf, WATERMARKED_SQL)


def test_late_click_and_ad_leaving_top3(spark):
    base = tempfile.mkdtemp(prefix="clickjob-")
    src = os.path.join(base, "topic")
    os.makedirs(src)
    previous_day = DAY_MS - 86_400_000
    first = _clicks(5, 1, 3) + _clicks(6, 2, 2) + _clicks(7, 3, 1) + _clicks(8, 4, 1)
    # Hour 1: ad 4 overtakes ad 3; one click of the previous day arrives late.
    second = _clicks(9, 4, 2, minute=30) + [f"{previous_day + 5} P C 10 9"]
    offset = _write_hour_file(src, 0, first, 0, 1_000_000)
    _write_hour_file(src, 1, second, offset, 1_000_001)
    job = _job(spark, base)
    job.run_available(file_click_source(spark, src, max_files_per_trigger=1),
                      os.path.join(base, "checkpoint"))
    top = {(r.date, r.ad_id): r.click_count for r in job.table("top3_store").collect()}
    assert top == {("20260303", 1): 3, ("20260303", 4): 3, ("20260303", 2): 2,
                   ("20260302", 9): 1}
    geo = {(r.day.isoformat(), r.ad_id): r.click_count for r in job.table("geo_totals").collect()}
    assert geo[("2026-03-02", 9)] == 1 and geo[("2026-03-03", 4)] == 3


def test_table_stored_as_a_folder_streams_like_one_file(spark, data_root):
    root = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="clickjob-")
    for name in ("blocked_users", "user_click_store", "top3_store"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{root}/click_messages.parquet").repartition(3).write.parquet(
        f"{folder}/click_messages.parquet")
    expected, got = (sorted(st.stream_geo_ad_clicks_report(spark, r).collect()) for r in (root, folder))
    assert got == expected and got


def test_lagging_records_and_later_copies_count_once(spark):
    base = tempfile.mkdtemp(prefix="clickjob-")
    src = os.path.join(base, "topic")
    os.makedirs(src)
    # Hour 9 comes first, hour 2 only later, then a copy of hour 2 (same offsets).
    end = _write_hour_file(src, 9, _clicks(1, 1, 4), 0, 1_000_000)
    _write_hour_file(src, 2, _clicks(2, 1, 5), end, 1_000_001)
    _write_hour_file(os.path.join(base), 2, _clicks(2, 1, 5), end, 1_000_002)
    os.rename(os.path.join(base, "hour-02.parquet"), os.path.join(src, "again.parquet"))
    job = _job(spark, base)
    job.run_available(file_click_source(spark, src, max_files_per_trigger=1), os.path.join(base, "checkpoint"))
    assert _geo(job) == {1: 9}


def test_ban_hours_of_stored_and_new_offenders(spark):
    base = tempfile.mkdtemp(prefix="clickjob-")
    job = ClickJob(spark, ClickJobConfig(store_root=os.path.join(base, "tables"), threshold=2))
    job.seed(blocked_users=spark.createDataFrame([(1,), (3,)], "user_id long"))
    _write_hour_file(base, 4, _clicks(2, 1, 3) + _clicks(3, 1, 3), 0, 1_000_000)
    job.process_batch(spark.read.parquet(os.path.join(base, "hour-04.parquet")), 0)
    hours = {r.user_id: r.since_hour and r.since_hour.astimezone(dt.timezone.utc).hour
             for r in job.table("blacklist").collect()}
    assert hours == {1: None, 2: 4, 3: 4}
    assert _geo(job) == {1: 3}


def test_clicks_with_impossible_times_are_set_aside(spark):
    base = tempfile.mkdtemp(prefix="clickjob-")
    # Made-up times in microseconds, nanoseconds and at the end of 64 bits.
    bad = [f"{t} P C 7 1" for t in (DAY_MS * 1000, DAY_MS * 1_000_000, 2**63 - 1)]
    _write_hour_file(base, 1, _clicks(7, 1, 2) + bad, 0, 1_000_000)
    job = _job(spark, base)
    job.process_batch(spark.read.parquet(os.path.join(base, "hour-01.parquet")), 0)
    assert _geo(job) == {1: 2}
    rejects = job.rejects().collect()
    assert [r.reason for r in rejects] == ["time"] * 3


def _result_tables(job):
    """All tables of a job, as sets of rows."""
    tables = {name: job.table(name) for name in ("blacklist", *RESULTS)}
    return {name: sorted(map(str, df.collect())) for name, df in (tables | {
        "user_totals": job.user_totals(), "kept": job.kept_clicks()}).items()}


def _run_hours(spark, hours, order, together=False):
    """Run the job over made-up clicks of some arrival hours, a batch each or all in one."""
    base = tempfile.mkdtemp(prefix="clickjob-")
    job = ClickJob(spark, ClickJobConfig(store_root=os.path.join(base, "tables")))
    job.seed(spark.createDataFrame([(99,)], "user_id long"), None, spark.createDataFrame(
        [("20260303", "P", 77, 9), ("20260303", "Q", 78, 9)], "date string, province string, ad_id long, click_count int"))
    offset, paths = 0, {}
    for hour in sorted(hours):
        offset = _write_hour_file(base, hour, hours[hour], offset, 1_000_000)
        paths[hour] = os.path.join(base, f"hour-{hour:02d}.parquet")
    for b, part in enumerate([order] if together else [[h] for h in order]):
        batch = spark.read.parquet(*[paths[h] for h in part])
        job.process_batch(batch, b)
        if b == 1:
            job.process_batch(batch, b)
    return job


def test_a_ban_counts_older_hours_that_come_later(spark):
    job = _run_hours(spark, {9: _clicks(1, 1, 100), 2: _clicks(1, 1, 5, minute=1), 5: _clicks(1, 1, 3, minute=2)}, [9, 2, 5])
    bans = {r.user_id: r.since_hour and r.since_hour.astimezone(dt.timezone.utc).hour for r in job.table("blacklist").collect()}
    assert bans == {1: 9, 99: None}
    assert _geo(job) == {1: 108}


HOURS = {
    2: _clicks(1, 1, 101) + _clicks(3, 5, 60),
    5: _clicks(1, 2, 4, minute=3) + _clicks(2, 1, 2, minute=3) + _clicks(3, 5, 41, minute=4),
    9: _clicks(1, 1, 7, minute=9) + _clicks(3, 6, 3, minute=9) + _clicks(99, 1, 5),
    11: _clicks(1, 3, 2, minute=20) + _clicks(3, 6, 2, minute=20),
}


def test_arrival_hours_may_come_in_any_order(spark):
    # User 1 is banned from hour 2 and user 3 from hour 5: clicks counted before are taken back.
    expected = _result_tables(_run_hours(spark, HOURS, sorted(HOURS), together=True))
    assert _result_tables(_run_hours(spark, HOURS, [11, 9, 5, 2])) == expected
    assert len(expected["kept"]) == 101 + 60 + 2 + 41


def test_a_day_whose_clicks_are_all_taken_back_is_empty_again(spark):
    hours = {2: _clicks(1, 1, 101), 7: [f"{DAY_MS + 86_400_000 + i} P C 1 4" for i in range(3)]}
    job = _run_hours(spark, hours, [7, 2])
    assert _geo(job) == {1: 101}
    assert {(r.date, r.province, r.ad_id) for r in job.table("top3_store").collect()} == {
        ("20260303", "P", 1), ("20260303", "Q", 78)}


def test_memory_of_records_follows_the_gaps(spark):
    def records(*offsets):
        return spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "kafka_partition int, kafka_offset long")

    runs = spark.createDataFrame([], RUNS_SCHEMA)
    for offsets in (range(0, 50), [70, 70, 71], range(40, 60), [BLOCK - 1, BLOCK, BLOCK + 1]):
        runs = with_records(runs, records(*offsets))
    assert sorted(tuple(r) for r in runs.where("kafka_partition = 1").collect()) == [
        (1, 0, 59), (1, 70, 71), (1, BLOCK - 1, BLOCK - 1), (1, BLOCK, BLOCK + 1)]
    fresh = unseen_records(records(59, 60, 60, 69, 70, 72, BLOCK, BLOCK + 2), runs).where("kafka_partition = 0")
    assert sorted(r.kafka_offset for r in fresh.collect()) == [60, 69, 72, BLOCK + 2]


def test_batch_log_merges_folders_and_repeats_nothing(spark, monkeypatch):
    monkeypatch.setattr(BatchLog, "GROUP", 2)
    monkeypatch.setattr(BatchLog, "LARGEST", 4)
    tables = VersionedTables(spark, tempfile.mkdtemp(prefix="log-"))
    log = BatchLog(tables, "numbers", spark.range(1).schema)
    for batch in (0, 1, 2, 3, 3, 4, 5, 7, 8):  # batch 3 is retried, batch 6 had no rows
        log.append(spark.range(batch, batch + 1), batch)
        assert sorted(r.id for r in log.read(batch + 1).collect()) == [b for b in range(batch + 1) if b != 6]
    assert sorted(os.listdir(os.path.join(tables.root, "numbers"))) == ["b=0-3", "b=4-7", "b=8-8"]


def test_watermark_counts_late_clicks_until_their_day_is_closed(spark):
    base = tempfile.mkdtemp(prefix="totals-")
    day = 86_400_000
    # Made-up clicks on 1, 3 and 4 March; the last hour's watermark is the end of 2 March plus 5 ms.
    hours = [(1, [f"{DAY_MS - 2 * day} P C 1 1", f"{DAY_MS} P C 1 1"]),
             (2, [f"{DAY_MS - 5} P C 2 1", f"{DAY_MS + day + 5} P C 1 1"]),
             (3, [f"{DAY_MS - 3} P C 2 1", f"{DAY_MS + 9} P C 2 1"])]
    offset, job = 0, WatermarkedUserTotals(spark, os.path.join(base, "tables"))
    for b, (hour, records) in enumerate(hours):
        offset = _write_hour_file(base, hour, records, offset, 1_000_000)
        job.process_batch(spark.read.parquet(os.path.join(base, f"hour-{hour:02d}.parquet")), b)
    job.process_batch(spark.read.parquet(os.path.join(base, "hour-03.parquet")), 2)
    got = {(r.day.isoformat(), r.user_id): (r.click_count, r.closed) for r in job.totals().collect()}
    # Late click of 2 March in hour 2 counts, the one in hour 3 is dropped.
    assert got == {("2026-03-01", 1): (1, True), ("2026-03-02", 2): (1, True), ("2026-03-03", 1): (1, False),
                   ("2026-03-03", 2): (1, False), ("2026-03-04", 1): (1, False)}
