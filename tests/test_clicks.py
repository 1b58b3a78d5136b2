"""Click analytics against their DuckDB statements, plus hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import clicks as ck
from adpulse.plans import clicks as c
from adpulse.sources import sinks
from adpulse.sources.clicks import parse_click_records
from oracle import assert_matches_sql, duck, rows, spark_rows

CASES = [
    (c.parse_click_messages_report, c.PARSE_CLICK_MESSAGES_SQL),
    (c.click_message_rejects_report, c.CLICK_MESSAGE_REJECTS_SQL),
    (c.user_ad_daily_clicks_report, c.USER_AD_DAILY_CLICKS_SQL),
    (c.click_fraud_users_report, c.CLICK_FRAUD_USERS_SQL),
    (c.clicks_without_blacklisted_report, c.CLICKS_WITHOUT_BLACKLISTED_SQL),
    (c.geo_ad_daily_clicks_report, c.GEO_AD_DAILY_CLICKS_SQL),
    (c.province_ad_daily_clicks_report, c.PROVINCE_AD_DAILY_CLICKS_SQL),
    (c.province_top3_ads_report, c.PROVINCE_TOP3_ADS_SQL),
    (c.minute_click_counts_report, c.MINUTE_CLICK_COUNTS_SQL),
    (c.ad_click_trend_report, c.AD_CLICK_TREND_SQL),
    (c.click_time_bucket_counts_report, c.CLICK_TIME_BUCKET_COUNTS_SQL),
    (c.clicks_in_time_range_report, c.CLICKS_IN_TIME_RANGE_SQL),
    (c.clicks_relative_day_report, c.CLICKS_RELATIVE_DAY_SQL),
    (c.late_click_report, c.LATE_CLICK_REPORT_SQL),
    (c.blacklisted_click_share_report, c.BLACKLISTED_CLICK_SHARE_SQL),
    (c.read_blacklist_snapshot_report, c.READ_BLACKLIST_SNAPSHOT_SQL),
    (c.merge_blacklist_report, c.MERGE_BLACKLIST_SQL),
    (c.upsert_user_click_totals_report, c.UPSERT_USER_CLICK_TOTALS_SQL),
    (c.refresh_province_top3_store_report, c.REFRESH_PROVINCE_TOP3_STORE_SQL),
    (c.ad_click_trend_rows_report, c.AD_CLICK_TREND_ROWS_SQL),
    (c.ad_stat_rows_report, c.AD_STAT_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_click_query_matches_sql(spark, data_root, folder, query, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, root), root, sql)


EXACT_DISTINCT_SQL = c.CLICKS_SQL_CTE + """
SELECT day, ad_id, count(DISTINCT user_id) AS n FROM clicks GROUP BY ALL
"""


def test_approx_unique_clickers_within_bounds(spark, sf):
    got = {(r.day, r.ad_id): r.unique_users
           for r in c.approx_daily_unique_clickers_report(spark, sf).collect()}
    exact = {(d, a): n for d, a, n in duck(sf, EXACT_DISTINCT_SQL).itertuples()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] > 0
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


DELAYS_SQL = c.CLICKS_SQL_CTE + """
SELECT day, list(epoch_ms(arrival_ts) - epoch_ms ORDER BY 1) AS d FROM clicks GROUP BY day
"""


def test_delay_quantiles_rank_error(spark, sf):
    got = {r.day: r for r in c.approx_click_delay_quantiles_report(spark, sf).collect()}
    for day, delays in duck(sf, DELAYS_SQL).itertuples():
        delays = sorted(delays)
        n = len(delays)
        for q, value in ((0.5, got[day].p50_ms), (0.95, got[day].p95_ms),
                         (0.99, got[day].p99_ms)):
            assert value in delays
            target = q * n
            lo = delays.index(value)
            hi = n - 1 - delays[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def _messages(spark, values, arrival=None):
    arrival = arrival or dt.datetime(2026, 3, 2, 12)
    data = [(0, i, arrival, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        data, "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string")


def test_midnight_threshold_and_rejects(spark):
    midnight = 1772496000000  # 2026-03-03T00:00:00Z
    values = [f"{midnight - 1} P C 1 2", f"{midnight} P C 1 2"]
    values += [f"{midnight + 5} P C 7 9"] * 101 + [f"{midnight + 5} P C 8 9"] * 100
    values += ["", "  ", "1 P C 5", "1 P C u-1 3", f"  {midnight}  P  C  9  9  "]
    parsed = parse_click_records(_messages(spark, values))
    daily = ck.user_ad_daily_clicks(parsed.clicks)
    days = {(r.day.isoformat(), r.click_count) for r in daily.where("user_id = 1").collect()}
    assert days == {("2026-03-02", 1), ("2026-03-03", 1)}
    assert [r.user_id for r in ck.fraud_users(daily).collect()] == [7]
    reasons = sorted(r.reason for r in parsed.rejects.collect())
    assert reasons == ["integer", "tokens", "tokens", "tokens"]
    assert parsed.clicks.where("user_id = 9").count() == 1


def test_reread_copies_count_once(spark):
    df = _messages(spark, ["1 P C 1 1", "2 P C 1 1"])
    df = df.unionByName(df.limit(1))
    assert parse_click_records(df).clicks.count() == 2


def test_top3_ties_and_group_replacement(spark):
    counts = spark.createDataFrame(
        [(dt.date(2026, 3, 2), "P", ad, 5) for ad in (4, 3, 2, 1)],
        "day date, province string, ad_id bigint, click_count bigint")
    top = ck.province_top_ads(counts).orderBy("rank")
    assert [r.ad_id for r in top.collect()] == [1, 2, 3]
    stored = spark.createDataFrame(
        [("20260302", "P", 1, 9), ("20260302", "P", 2, 8), ("20260302", "P", 3, 7),
         ("20260302", "Q", 5, 1)], "date string, province string, ad_id bigint, click_count bigint")
    fresh = spark.createDataFrame(
        [("20260302", "P", 1, 10), ("20260302", "P", 2, 9), ("20260302", "P", 4, 8)],
        "date string, province string, ad_id bigint, click_count bigint")
    merged = {(r.province, r.ad_id) for r in sinks.replace_groups(stored, fresh,
                                                                  ["date", "province"]).collect()}
    assert merged == {("P", 1), ("P", 2), ("P", 4), ("Q", 5)}


def test_upsert_twice_is_stable(spark):
    stored = spark.createDataFrame([("d", 1, 1, 5), ("d", 2, 2, 3), ("d", 2, 2, 3)],
                                   "date string, user_id bigint, ad_id bigint, click_count bigint")
    upd = spark.createDataFrame([("d", 1, 1, 7)], "date string, user_id bigint, ad_id bigint, "
                                                  "click_count bigint")
    once = sinks.upsert(stored, upd, ["date", "user_id", "ad_id"])
    twice = sinks.upsert(once, upd, ["date", "user_id", "ad_id"])
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))
    assert sorted(spark_rows(once)) == [("d", 1, 1, 7), ("d", 2, 2, 3), ("d", 2, 2, 3)]


def test_trend_window_bounds(spark):
    base = 1772496000000
    values = [f"{base - 3600_000} P C 1 1", f"{base - 1} P C 1 1", f"{base} P C 1 1",
              f"{base - 3600_001} P C 1 1"]
    parsed = parse_click_records(_messages(spark, values)).clicks
    as_of = dt.datetime(2026, 3, 3)
    trend = ck.ad_click_trend(parsed, as_of, "60 minutes")
    assert trend.agg(F.sum("click_count")).first()[0] == 2
    assert rows(trend.toPandas()) is not None
