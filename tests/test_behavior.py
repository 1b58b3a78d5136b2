"""Behaviour analyses against DuckDB statements, brute-force checks and hand cases."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.functions.dates import parse_time
from adpulse.functions.text import (extract_attributes, first_packed_value, packed_value,
                                    set_packed_value, trim_commas)
from adpulse.operators import behavior as bh
from adpulse.operators.ranking import distributed_row_number
from adpulse.operators.sequences import carried
from adpulse.plans import behavior as b
from oracle import assert_matches_sql, assert_same_rows, duck, spark_rows

CASES = [
    (b.session_summary_report, b.SESSION_SUMMARY_SQL, False),
    (b.session_distribution_report, b.SESSION_DISTRIBUTION_SQL, False),
    (b.session_sample_report, b.SESSION_SAMPLE_SQL, False),
    (b.session_details_report, b.SESSION_DETAILS_SQL, False),
    (b.top_categories_report, b.TOP_CATEGORIES_RESULT_SQL, True),
    (b.top_category_sessions_report, b.TOP_CATEGORY_SESSIONS_SQL, False),
    (b.page_conversion_report, b.PAGE_CONVERSION_SQL, True),
    (b.area_top_products_report, b.AREA_TOP_PRODUCTS_SQL, False),
    (b.cohort_retention_report, b.COHORT_RETENTION_SQL, False),
    (b.daily_new_returning_report, b.DAILY_NEW_RETURNING_SQL, False),
    (b.trim_id_lists_report, b.TRIM_ID_LISTS_SQL, False),
    (b.split_incomplete_users_report, b.SPLIT_INCOMPLETE_USERS_SQL, False),
    (b.grouped_top_scores_report, b.GROUPED_TOP_SCORES_SQL, False),
    (b.filter_users_by_param_report, b.FILTER_USERS_BY_PARAM_SQL, False),
    (b.normalize_task_times_report, b.NORMALIZE_TASK_TIMES_SQL, False),
    (b.product_attributes_report, b.PRODUCT_ATTRIBUTES_SQL, False),
    (b.set_product_attribute_report, b.SET_PRODUCT_ATTRIBUTE_SQL, False),
    (b.task_hot_products_report, b.TASK_HOT_PRODUCTS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[q.__name__ for q, _, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_behavior_matches_sql(spark, data_root, folder, query, sql, ordered):
    root = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, root), root, sql, ordered=ordered)


def test_distributed_row_number_matches_window(spark):
    rnd = random.Random(7)
    # One hot group holding most rows, many small ones, and a null group key.
    data = [("hot", rnd.randint(0, 50), i) for i in range(3000)]
    data += [(f"g{i % 40}", rnd.randint(0, 5), 10_000 + i) for i in range(400)]
    data += [(None, 1, 20_000), (None, 0, 20_001)]
    df = spark.createDataFrame(data, "g string, t int, id int")
    got = distributed_row_number(df, ["g"], ["t", "id"], "rn", num_partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")))
    assert_same_rows(spark_rows(got.select("g", "t", "id", "rn")),
                     spark_rows(want.select("g", "t", "id", "rn")))


def test_page_conversion_by_hand(spark):
    t0 = dt.datetime(2026, 3, 2, 23, 59, 58)
    rows = [  # session s1 crosses midnight; equal times are ordered by action id
        (1, "s1", 1, t0), (2, "s1", 2, t0 + dt.timedelta(seconds=1)),
        (4, "s1", 3, t0 + dt.timedelta(seconds=5)), (3, "s1", 2, t0 + dt.timedelta(seconds=5)),
        (5, "s2", 1, t0), (6, "s2", 3, t0 + dt.timedelta(seconds=1)),
    ]
    acts = spark.createDataFrame(rows, "action_id long, session_id string, page_id int, "
                                       "action_time timestamp")
    out = [(r.from_page, r.to_page, r.rate) for r in bh.page_conversion(acts, [1, 2, 3]).collect()]
    # page 1 visits: 2 (one moves to 2); page 2 visits: 2 (action 3 then 4 on page 3)
    assert out == [(1, 2, 0.5), (2, 3, 0.5)]


def test_packed_attributes(spark):
    df = spark.createDataFrame(
        [(1, "a=;a=1;a=2"), (2, "product_status=|product_status=1|w=a=b"), (3, None),
         (4, "color=Weiß|weight_g=5")], "id int, info string")
    got = {r.id: r.a for r in df.select("id", packed_value(F.col("info"), "a").alias("a")).collect()}
    assert got == {1: "1", 2: None, 3: None, 4: None}
    ext = extract_attributes(df, "info", ["product_status", "color", "w"]).collect()
    assert {r.id: (r.product_status, r.color, r.w) for r in ext}[2] == ("1", None, None)
    assert {r.id: r.color for r in ext}[4] == "Weiß"
    rew = {r.id: r.x for r in df.select(
        "id", set_packed_value(F.col("info"), "product_status", "0").alias("x")).collect()}
    assert rew[2] == "product_status=0|product_status=1|w=a=b"
    assert rew[1] == "a=|a=1|a=2" and rew[3] is None
    assert first_packed_value("k=|k=v|k=w", "k") == "v"


def test_trim_commas_and_times(spark):
    df = spark.createDataFrame([(",12,7,", "2018-12-6 23:00:00"), ("12, ", "2018-13-06 23:00:00"),
                                (None, "2026-04-01 11:00:00 UTC"), (",,", "2026-4-1 7:3:9")],
                               "ids string, t string")
    out = df.select(trim_commas(F.col("ids")).alias("ids"), parse_time(F.col("t")).alias("t"))
    got = [(r.ids, r.t) for r in out.collect()]
    assert got == [("12,7", dt.datetime(2018, 12, 6, 23)), ("12, ", None), (None, None),
                   ("", dt.datetime(2026, 4, 1, 7, 3, 9))]


def test_normalize_task_times(spark, sf):
    got = {r.task_id: r for r in b.normalize_task_times_report(spark, sf).collect()}
    assert got[1].create_time == dt.datetime(2026, 3, 30, 9, 5)
    assert got[4].create_time is None  # month 13
    assert got[6].create_time is None  # trailing text


def test_filter_audience_against_python(spark, sf):
    for task_id in (1, 2, 4, 6):
        params = json.loads(duck(sf, f"SELECT task_param FROM analysis_tasks "
                                     f"WHERE task_id = {task_id}").data[0][0])
        users = {u[0]: u for u in duck(sf, "SELECT user_id, age, sex, professional, city "
                                           "FROM site_users").data}
        acts = duck(sf, "SELECT DISTINCT ON (action_id) action_id, user_id, action_time "
                        "FROM user_actions").data

        def keep(row):
            uid, ts = row[1], row[2].replace(tzinfo=None)
            u = users.get(uid)
            checks = [("ages", 1), ("genders", 2), ("professionals", 3), ("cities", 4)]
            for key, idx in checks:
                if key in params:
                    if u is None or u[idx] is None:
                        return False
                    if key == "ages":
                        if not params["ages"][0] <= u[1] <= params["ages"][1]:
                            return False
                    elif u[idx].strip() not in params[key]:
                        return False
            for key, cmp in (("start_time", lambda a, b: a >= b), ("end_time", lambda a, b: a <= b)):
                if key in params:
                    bound = dt.datetime.strptime(params[key], "%Y-%m-%d %H:%M:%S")
                    if not cmp(ts, bound):
                        return False
            return True

        expected = sorted(r[0] for r in acts if keep(r))
        got = sorted(r.action_id for r in b.filter_audience_report(spark, sf, task_id).collect())
        assert got == expected, task_id


def test_task_runs(spark, sf):
    dist = b.task_session_analysis_report(spark, sf).collect()
    assert len(dist) == 1 and dist[0].task_id == 1
    rates = b.task_page_conversion_report(spark, sf).collect()
    assert [(r.from_page, r.to_page) for r in rates] == [(i, i + 1) for i in range(1, 7)]
    hot = b.task_hot_products_report(spark, sf)
    assert hot.groupBy("area").count().where("count > 3").count() == 0


def test_all_tasks_in_one_run_equal_single_runs(spark, sf, tmp_path):
    rows = {x.task_id: x for x in spark.read.parquet(f"{sf}/analysis_tasks.parquet").collect()}
    got = {x.task_id: x for x in b.run_analysis_tasks(spark, sf, str(tmp_path / "all")).collect()}
    assert set(got) == {i for i, x in rows.items() if x.task_type in b.TASK_TYPES}
    for i, x in got.items():
        params = json.loads(rows[i].task_param)
        kept = b.audience_actions(spark, sf, i) if x.task_type != "hot_goods" else b.actions(spark, sf).where(bh.time_condition(params))
        assert (x.actions, x.sessions, x.users) == (
            kept.count(), kept.select("session_id").distinct().count(), kept.select("user_id").distinct().count())
    first = {t: min(i for i, x in got.items() if x.task_type == t) for t in b.TASK_TYPES}
    b.run_session_task(spark, sf, first["session"], str(tmp_path / "one"))
    alone = {"session_distribution": None, "session_sample": None, "top10_category": None, "top10_session": None, "session_detail": None}
    for name in alone:
        written, single = (spark.read.parquet(str(tmp_path / p / name)) for p in (f"all/task={first['session']}", "one"))
        assert sorted(map(str, written.collect())) == sorted(map(str, single.collect())) != []
    for t, name, report in (("page_flow", "rates", b.task_page_conversion_report), ("hot_goods", "area_top3_product", b.task_hot_products_report)):
        written = spark.read.parquet(str(tmp_path / "all" / f"task={first[t]}" / name))
        single = report(spark, sf)
        assert sorted(map(str, written.select(single.columns[1:]).collect())) == sorted(map(str, single.drop("task_id").collect())) != []


@pytest.mark.parametrize("inclusive", [True, False])
def test_carried_values_match_a_plain_window(spark, inclusive):
    rows = [(g, 997 * i % 40 * 1_000_000, i, None if i % 3 else i) for g in (1, 2) for i in range(90)]
    df = spark.createDataFrame(rows, "g int, t long, id int, v int")
    end = 0 if inclusive else -1
    frame = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, end)
    expected = df.withColumn("out", F.last("v", ignorenulls=True).over(frame))
    got = carried(df, "g", F.col("t"), [F.col("id")], F.col("v"), "out", slice_seconds=7, inclusive=inclusive)
    assert sorted(map(str, got.select(expected.columns).collect())) == sorted(map(str, expected.collect()))
