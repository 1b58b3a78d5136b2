"""User-behaviour analyses and analysis tasks over the site action log.

Tasks are rows of ``analysis_tasks`` whose ``task_param`` JSON narrows the
audience (ages, genders, professions, cities) and the time range, and for page
conversion names the page flow. A task's parameters are read on the driver
(one small row); all data work runs as Spark jobs.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import normalize_timestamps
from adpulse.functions.text import (extract_attributes, fields_filled, filter_required_fields,
                                    first_packed_value, set_packed_value, trim_commas, trim_ws)
from adpulse.operators import behavior as bh
from adpulse.operators import sessions as ss
from adpulse.operators.ranking import group_top_values
from adpulse.session import ensure_utc, staged, work_dir
from adpulse.sources import sinks
from adpulse.sources.table_set import TableSet
from adpulse.sources.tables import read_table

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def actions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct site actions (one row per action id)."""
    ensure_utc(spark)
    return ss.distinct_actions(read_table(spark, root, "user_actions"))


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return ss.session_summary(actions(spark, root))


# --- sessions ----------------------------------------------------------------------------

def session_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions(spark, root)


def session_distribution_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.session_distribution(sessions(spark, root))


def session_sample_report(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    return ss.session_sample(sessions(spark, root), fraction, seed)


def session_details_report(spark: SparkSession, root: str) -> DataFrame:
    """All actions of the sessions drawn by the default sample."""
    chosen = ss.session_sample(sessions(spark, root), SAMPLE_FRACTION, SAMPLE_SEED)
    return ss.session_details(actions(spark, root), chosen)


# --- categories, pages, products -------------------------------------------------------------

def top_categories_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return bh.top_categories(actions(spark, root), n)


def top_category_sessions_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    acts = actions(spark, root)
    return bh.top_category_sessions(acts, bh.top_categories(acts, 10), n)


def page_conversion_report(spark: SparkSession, root: str,
                           flow: list[int] | None = None) -> DataFrame:
    return bh.page_conversion(actions(spark, root), flow)


def area_top_products_report(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return bh.area_top_products(actions(spark, root), read_table(spark, root, "city_info"),
                                read_table(spark, root, "products"), n)


# --- activity ------------------------------------------------------------------------------

def cohort_retention_report(spark: SparkSession, root: str, max_days: int = 3) -> DataFrame:
    return bh.cohort_retention(read_table(spark, root, "user_activity"), max_days)


def daily_new_returning_report(spark: SparkSession, root: str) -> DataFrame:
    return bh.daily_new_returning(read_table(spark, root, "user_activity"))


# --- preparation of stored tables ------------------------------------------------------------------

TASK_TIME_COLUMNS = ["create_time", "start_time", "finish_time"]
ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids",
                   "pay_product_ids"]
REQUIRED_USER_FIELDS = ["age", "professional", "city", "sex"]
PRODUCT_ATTRIBUTE_KEYS = ["product_status", "weight_g", "color"]


def normalize_task_times_report(spark: SparkSession, root: str) -> DataFrame:
    tasks = read_table(spark, root, "analysis_tasks")
    return normalize_timestamps(tasks, TASK_TIME_COLUMNS).select("task_id", *TASK_TIME_COLUMNS)


def trim_id_lists_report(spark: SparkSession, root: str) -> DataFrame:
    acts = actions(spark, root)
    return acts.select("action_id", *[trim_commas(F.col(c)).alias(c) for c in ID_LIST_COLUMNS])


def split_incomplete_users_report(spark: SparkSession, root: str) -> DataFrame:
    """Mark complete profiles; incomplete users are also written to their own folder."""
    users = read_table(spark, root, "site_users")
    _, incomplete = filter_required_fields(users, REQUIRED_USER_FIELDS)
    sinks.overwrite_parquet(incomplete, os.path.join(work_dir(spark, "users"), "incomplete"))
    return users.select("user_id",
                        fields_filled(users, REQUIRED_USER_FIELDS).alias("complete"))


def product_attributes_report(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, "products")
    return extract_attributes(products, "extend_info", PRODUCT_ATTRIBUTE_KEYS).select(
        "product_id", *PRODUCT_ATTRIBUTE_KEYS)


def set_product_attribute_report(spark: SparkSession, root: str, key: str = "product_status",
                                 value: str = "1") -> DataFrame:
    products = read_table(spark, root, "products")
    return products.select("product_id",
                           set_packed_value(F.col("extend_info"), key, value).alias("extend_info"))


def filter_users_by_param(users: DataFrame, params: str, key: str, column: str) -> DataFrame:
    """Users whose trimmed ``column`` equals the value of ``key`` in packed ``params``."""
    value = first_packed_value(params, key)
    if value is None:
        return users.where(F.lit(False))
    return users.where(trim_ws(F.col(column)) == F.lit(value))


def filter_users_by_param_report(spark: SparkSession, root: str,
                                 params: str = "professional=teacher|sex=female",
                                 key: str = "professional",
                                 column: str = "professional") -> DataFrame:
    users = read_table(spark, root, "site_users")
    return filter_users_by_param(users, params, key, column).select("user_id")


def grouped_top_scores(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest scores per class from ``class score`` lines, repeats kept."""
    parts = F.split(F.col("line"), " ", -1)
    scores = lines.select(parts.alias("p")).where(F.size("p") == 2).select(
        F.get("p", 0).alias("class_name"), F.get("p", 1).try_cast("int").alias("score")
    ).where(F.col("score").isNotNull())
    top = group_top_values(scores, "class_name", "score", n)
    return top.select("class_name", F.col("rank").cast("int"), "score")


def grouped_top_scores_report(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return grouped_top_scores(read_table(spark, root, "score_lines"), n)


# --- tasks ------------------------------------------------------------------------------------

def task_params(spark: SparkSession, root: str, task_id: int) -> dict:
    """The parsed ``task_param`` JSON of one task (a single small row)."""
    row = read_table(spark, root, "analysis_tasks").where(F.col("task_id") == task_id).select(
        "task_param").first()
    if row is None:
        raise KeyError(f"no analysis task {task_id}")
    return json.loads(row.task_param or "{}")


def first_task_of_type(spark: SparkSession, root: str, task_type: str) -> int:
    row = read_table(spark, root, "analysis_tasks").where(
        F.col("task_type") == task_type).agg(F.min("task_id")).first()
    return row[0]


def audience_actions(spark: SparkSession, root: str, task_id: int) -> DataFrame:
    params = task_params(spark, root, task_id)
    return bh.filter_audience(actions(spark, root), read_table(spark, root, "site_users"), params)


def filter_audience_report(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    task_id = task_id if task_id is not None else first_task_of_type(spark, root, "session")
    return audience_actions(spark, root, task_id).select(
        "action_id", "user_id", "session_id", "action_time")


def write_session_analysis(kept: DataFrame, task_id: int, out_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Distribution, sample, top categories, their top sessions and details of the actions of one task.

    Each output is written below ``out_dir`` and read back for those that build on it;
    the distribution row is returned.
    """
    def written(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        sinks.overwrite_parquet(df.select(F.lit(task_id).alias("task_id"), "*"), path)
        return kept.sparkSession.read.parquet(path)

    summary = ss.session_summary(kept)
    distribution = written("session_distribution", ss.session_distribution(summary))
    sample = written("session_sample", ss.session_sample(summary, fraction, task_id))
    categories = written("top10_category", bh.top_categories(kept, 10))
    top = written("top10_session", bh.top_category_sessions(kept, categories, 10))
    chosen = sample.select("session_id").unionByName(top.select("session_id"))
    written("session_detail", ss.session_details(kept, chosen))
    return distribution


def write_page_conversion(kept: DataFrame, task_id: int, flow: list[int] | None, out_dir: str) -> DataFrame:
    """Pair rates of a page flow over the actions of one task, also written as text."""
    path = os.path.join(out_dir, "rates")
    sinks.overwrite_parquet(bh.page_pair_rates(kept, flow or bh.DEFAULT_FLOW), path)
    rates = kept.sparkSession.read.parquet(path)
    bh.flow_rates_text(rates).select(F.concat(F.lit(f"{task_id}\t"), F.col("value")).alias("value")) \
        .write.mode("overwrite").text(os.path.join(out_dir, "page_split_convert_rate"))
    return rates.orderBy("pair_order").select(F.lit(task_id).alias("task_id"), "from_page", "to_page", "rate")


def write_hot_products(kept: DataFrame, cities: DataFrame, products: DataFrame, task_id: int, out_dir: str) -> DataFrame:
    """Top three products per area over the actions of one task."""
    path = os.path.join(out_dir, "area_top3_product")
    sinks.overwrite_parquet(bh.area_top_products(kept, cities, products).select(F.lit(task_id).alias("task_id"), "*"), path)
    return kept.sparkSession.read.parquet(path)


def run_session_task(spark: SparkSession, root: str, task_id: int, out_dir: str,
                     fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Session-analysis task; its filtered actions are written once for all outputs."""
    kept_path = os.path.join(out_dir, "_actions")
    sinks.overwrite_parquet(audience_actions(spark, root, task_id), kept_path)
    return write_session_analysis(spark.read.parquet(kept_path), task_id, out_dir, fraction)


def task_session_analysis_report(spark: SparkSession, root: str,
                                 task_id: int | None = None) -> DataFrame:
    task_id = task_id if task_id is not None else first_task_of_type(spark, root, "session")
    return run_session_task(spark, root, task_id, work_dir(spark, "session_task"))


def task_page_conversion_report(spark: SparkSession, root: str,
                                task_id: int | None = None) -> DataFrame:
    """Page-conversion task over its audience."""
    task_id = task_id if task_id is not None else first_task_of_type(spark, root, "page_flow")
    flow = task_params(spark, root, task_id).get("page_flow")
    return write_page_conversion(audience_actions(spark, root, task_id), task_id, flow, work_dir(spark, "page_task"))


def task_hot_products_report(spark: SparkSession, root: str,
                             task_id: int | None = None) -> DataFrame:
    """Hot-products task within its time range; its other parameters don't filter."""
    task_id = task_id if task_id is not None else first_task_of_type(spark, root, "hot_goods")
    kept = actions(spark, root).where(bh.time_condition(task_params(spark, root, task_id)))
    return write_hot_products(kept, read_table(spark, root, "city_info"), read_table(spark, root, "products"), task_id,
                              work_dir(spark, "hot_task"))


TASK_TYPES = ("session", "page_flow", "hot_goods")


def run_analysis_tasks(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run all stored analysis tasks; each writes its results to ``out_dir/task=<id>``.

    The action log is read once: every action is filed under the tasks that it matches,
    and each analysis then reads its own share. The task table is small and read on the
    driver. Returns matching actions, sessions and users of every task.
    """
    rows = read_table(spark, root, "analysis_tasks").where(F.col("task_type").isin(*TASK_TYPES)).select(
        "task_id", "task_type", "task_param").orderBy("task_id").collect()
    params = {r.task_id: json.loads(r.task_param or "{}") for r in rows}
    bounds = {r.task_id: {k: v for k, v in params[r.task_id].items() if r.task_type != "hot_goods" or k.endswith("_time")}
              for r in rows}
    filed = os.path.join(out_dir, "_actions")
    matched = bh.matching_tasks(actions(spark, root), read_table(spark, root, "site_users"), bounds)
    matched.write.partitionBy("task_id").parquet(filed)
    matched = spark.read.schema(matched.schema).parquet(filed)
    cities, products = read_table(spark, root, "city_info"), read_table(spark, root, "products")
    for r in rows:
        kept, folder = matched.where(F.col("task_id") == r.task_id).drop("task_id"), os.path.join(out_dir, f"task={r.task_id}")
        if r.task_type == "session":
            write_session_analysis(kept, r.task_id, folder)
        elif r.task_type == "page_flow":
            write_page_conversion(kept, r.task_id, params[r.task_id].get("page_flow"), folder)
        else:
            write_hot_products(kept, cities, products, r.task_id, folder)
    counts = matched.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("session_id").alias("sessions"), F.countDistinct("user_id").alias("users"))
    tasks = spark.createDataFrame([(r.task_id, r.task_type) for r in rows], "task_id int, task_type string")
    return tasks.join(counts, "task_id", "left").fillna(0, ["actions", "sessions", "users"])


def analysis_task_run_report(spark: SparkSession, root: str) -> DataFrame:
    return run_analysis_tasks(spark, root, work_dir(spark, "analysis_tasks"))


# --- retention, searches and orders ---------------------------------------------------------

def run_retention_reports(acts: DataFrame, tables: TableSet) -> DataFrame:
    """Write first visits and returns as ``user_activity`` and what follows from them as ``retention``."""
    days = staged(bh.active_days(acts), "active_days")
    tables.replace(user_activity=bh.visit_flags(days), retention=bh.retention(days))
    return tables.read("user_activity")


def retention_report_run_report(spark: SparkSession, root: str) -> DataFrame:
    # Copies of an action change no day, so they need not be removed first.
    ensure_utc(spark)
    return run_retention_reports(read_table(spark, root, "user_actions"), TableSet(spark, work_dir(spark, "retention")))


def search_keyword_outcomes_report(spark: SparkSession, root: str) -> DataFrame:
    return bh.search_outcomes(actions(spark, root))


def unpaid_orders_report(spark: SparkSession, root: str) -> DataFrame:
    return bh.unpaid_orders(actions(spark, root), read_table(spark, root, "products"))


# --- DuckDB statements ---------------------------------------------------------------------

ACTIONS_SQL_CTE = """
WITH actions AS (SELECT DISTINCT ON (action_id) * FROM user_actions),
sessions AS (
  SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
         max(action_time) AS end_time,
         floor((epoch_us(max(action_time)) - epoch_us(min(action_time))) / 1000000)::BIGINT
           AS duration_s,
         count(*) AS steps,
         coalesce(list_sort(list_distinct(list(search_keyword)
                  FILTER (WHERE search_keyword IS NOT NULL))), []::VARCHAR[]) AS keywords
  FROM actions GROUP BY session_id
)
"""

SESSION_SUMMARY_SQL = ACTIONS_SQL_CTE + "SELECT * FROM sessions"

SESSION_DISTRIBUTION_SQL = ACTIONS_SQL_CTE + """
SELECT count(*) AS session_count,
  coalesce(count(*) FILTER (WHERE duration_s BETWEEN 1 AND 3)::DOUBLE / nullif(count(*), 0), 0.0) AS d_1_3,
  coalesce(count(*) FILTER (WHERE duration_s BETWEEN 4 AND 6)::DOUBLE / nullif(count(*), 0), 0.0) AS d_4_6,
  coalesce(count(*) FILTER (WHERE duration_s BETWEEN 7 AND 9)::DOUBLE / nullif(count(*), 0), 0.0) AS d_7_9,
  coalesce(count(*) FILTER (WHERE duration_s BETWEEN 10 AND 30)::DOUBLE / nullif(count(*), 0), 0.0) AS d_10_30,
  coalesce(count(*) FILTER (WHERE duration_s BETWEEN 31 AND 60)::DOUBLE / nullif(count(*), 0), 0.0) AS d_31_60,
  coalesce(count(*) FILTER (WHERE duration_s BETWEEN 61 AND 180)::DOUBLE / nullif(count(*), 0), 0.0) AS d_61_180,
  coalesce(count(*) FILTER (WHERE duration_s BETWEEN 181 AND 600)::DOUBLE / nullif(count(*), 0), 0.0) AS d_181_600,
  coalesce(count(*) FILTER (WHERE duration_s BETWEEN 601 AND 1800)::DOUBLE / nullif(count(*), 0), 0.0) AS d_601_1800,
  coalesce(count(*) FILTER (WHERE duration_s > 1800)::DOUBLE / nullif(count(*), 0), 0.0) AS d_over_1800,
  coalesce(count(*) FILTER (WHERE steps BETWEEN 1 AND 3)::DOUBLE / nullif(count(*), 0), 0.0) AS s_1_3,
  coalesce(count(*) FILTER (WHERE steps BETWEEN 4 AND 6)::DOUBLE / nullif(count(*), 0), 0.0) AS s_4_6,
  coalesce(count(*) FILTER (WHERE steps BETWEEN 7 AND 9)::DOUBLE / nullif(count(*), 0), 0.0) AS s_7_9,
  coalesce(count(*) FILTER (WHERE steps BETWEEN 10 AND 30)::DOUBLE / nullif(count(*), 0), 0.0) AS s_10_30,
  coalesce(count(*) FILTER (WHERE steps BETWEEN 31 AND 60)::DOUBLE / nullif(count(*), 0), 0.0) AS s_31_60,
  coalesce(count(*) FILTER (WHERE steps > 60)::DOUBLE / nullif(count(*), 0), 0.0) AS s_over_60
FROM sessions
"""

SESSION_SAMPLE_SQL = ACTIONS_SQL_CTE + """
, keyed AS (
  SELECT *, date_trunc('hour', start_time) AS hour, md5('42' || session_id) AS h FROM sessions
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY h, session_id) AS rn,
         count(*) OVER (PARTITION BY hour) AS n
  FROM keyed
)
SELECT session_id, start_time, end_time, array_to_string(keywords, ',') AS search_keywords
FROM ranked WHERE rn <= ceil(CAST(0.1 AS DECIMAL(20, 10)) * n)
"""

SESSION_DETAILS_SQL = ACTIONS_SQL_CTE + """
, keyed AS (
  SELECT *, date_trunc('hour', start_time) AS hour, md5('42' || session_id) AS h FROM sessions
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY h, session_id) AS rn,
         count(*) OVER (PARTITION BY hour) AS n
  FROM keyed
)
SELECT action_id, user_id, session_id, page_id, action_time, search_keyword,
       click_category_id, click_product_id, order_category_ids, order_product_ids,
       pay_category_ids, pay_product_ids
FROM actions
WHERE session_id IN (SELECT session_id FROM ranked
                     WHERE rn <= ceil(CAST(0.1 AS DECIMAL(20, 10)) * n))
"""

TOP_CATEGORIES_SQL = ACTIONS_SQL_CTE + r"""
, clicks AS (
  SELECT click_category_id::BIGINT AS category_id, 0 AS kind FROM actions
  WHERE click_category_id IS NOT NULL AND click_category_id <> 0
), listed AS (
  SELECT DISTINCT action_id, TRY_CAST(regexp_replace(e, '^\s+|\s+$', '', 'g') AS BIGINT) AS category_id,
         kind
  FROM (SELECT action_id, unnest(string_split(order_category_ids, ',')) AS e, 1 AS kind
        FROM actions
        UNION ALL
        SELECT action_id, unnest(string_split(pay_category_ids, ',')) AS e, 2 AS kind
        FROM actions)
), ids AS (
  SELECT category_id, kind FROM clicks
  UNION ALL
  SELECT category_id, kind FROM listed WHERE category_id IS NOT NULL
), counts AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 0) AS click_count,
         count(*) FILTER (WHERE kind = 1) AS order_count,
         count(*) FILTER (WHERE kind = 2) AS pay_count
  FROM ids GROUP BY category_id
)
"""

TOP_CATEGORIES_RESULT_SQL = TOP_CATEGORIES_SQL + """
SELECT * FROM counts ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
LIMIT 10
"""

TOP_CATEGORY_SESSIONS_SQL = TOP_CATEGORIES_SQL + """
, top AS (
  SELECT category_id FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
), per_session AS (
  SELECT click_category_id::BIGINT AS category_id, session_id, count(*) AS click_count
  FROM actions
  WHERE click_category_id IS NOT NULL AND click_category_id <> 0
    AND click_category_id IN (SELECT category_id FROM top)
  GROUP BY ALL
)
SELECT category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id
                               ORDER BY click_count DESC, session_id) AS rn
  FROM per_session) WHERE rn <= 10
"""

PAGE_CONVERSION_SQL = ACTIONS_SQL_CTE + """
, seq AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id
                                      ORDER BY action_time, action_id) AS next_page
  FROM actions
), pairs AS (
  SELECT i AS pair_order, f[i] AS from_page, f[i + 1] AS to_page
  FROM (SELECT [1, 2, 3, 4, 5, 6, 7] AS f), range(1, 7) AS r(i)
)
SELECT from_page, to_page,
  coalesce((SELECT count(*) FROM seq WHERE page_id = from_page AND next_page = to_page)::DOUBLE
           / nullif((SELECT count(*) FROM seq WHERE page_id = from_page), 0), 0.0) AS rate
FROM pairs ORDER BY pair_order
"""

AREA_TOP_PRODUCTS_SQL = ACTIONS_SQL_CTE + r"""
, clicks AS (
  SELECT c.area, a.click_product_id AS product_id, c.city_name
  FROM actions a JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id IS NOT NULL AND a.click_product_id <> 0
), counts AS (
  SELECT area, product_id, count(*) AS click_count,
         array_to_string(list_sort(list_distinct(list(city_name))), ',') AS city_names
  FROM clicks GROUP BY ALL
), top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area
                                              ORDER BY click_count DESC, product_id) AS rn
                 FROM counts) WHERE rn <= 3
), levels AS (SELECT area, max(area_level) AS area_level FROM city_info GROUP BY area),
status AS (
  SELECT product_id, product_name,
    (SELECT p[2] FROM (SELECT string_split(e, '=') AS p
                       FROM unnest(regexp_split_to_array(extend_info, '[|;]')) AS u(e))
     WHERE len(p) = 2 AND p[2] <> '' AND p[1] = 'product_status' LIMIT 1) AS code
  FROM products
)
SELECT t.area, l.area_level, t.product_id, t.click_count, t.city_names, s.product_name,
       CASE s.code WHEN '0' THEN '自营' WHEN '1' THEN '第三方' END AS product_status
FROM top t LEFT JOIN levels l USING (area) LEFT JOIN status s USING (product_id)
"""

COHORT_RETENTION_SQL = r"""
WITH ud AS (
  SELECT DISTINCT regexp_replace(uid, '^\s+|\s+$', '', 'g') AS uid, day
  FROM user_activity WHERE day IS NOT NULL
), first AS (SELECT uid, min(day) AS cohort_day FROM ud GROUP BY uid),
grid AS (SELECT DISTINCT cohort_day, o AS day_offset FROM first, range(1, 4) AS r(o))
SELECT g.cohort_day, g.day_offset::INTEGER AS day_offset,
  (SELECT count(*) FROM ud JOIN first f USING (uid)
   WHERE f.cohort_day = g.cohort_day AND ud.day = g.cohort_day + g.day_offset::INTEGER) AS active
FROM grid g
"""

DAILY_NEW_RETURNING_SQL = r"""
WITH m AS (
  SELECT DISTINCT day, regexp_replace(uid, '^\s+|\s+$', '', 'g') AS uid, flag
  FROM user_activity WHERE day IS NOT NULL
)
SELECT day, count(*) FILTER (WHERE flag = 0) AS new_users,
       count(*) FILTER (WHERE flag = 1) AS returning_users
FROM m GROUP BY day
"""

TRIM_ID_LISTS_SQL = """
SELECT action_id,
  regexp_replace(order_category_ids, '^,+|,+$', '', 'g') AS order_category_ids,
  regexp_replace(order_product_ids, '^,+|,+$', '', 'g') AS order_product_ids,
  regexp_replace(pay_category_ids, '^,+|,+$', '', 'g') AS pay_category_ids,
  regexp_replace(pay_product_ids, '^,+|,+$', '', 'g') AS pay_product_ids
FROM (SELECT DISTINCT ON (action_id) * FROM user_actions)
"""

SPLIT_INCOMPLETE_USERS_SQL = """
SELECT user_id,
  coalesce(age IS NOT NULL AND professional IS NOT NULL AND professional <> ''
           AND city IS NOT NULL AND city <> '' AND sex IS NOT NULL AND sex <> '', false)
    AS complete
FROM site_users
"""

GROUPED_TOP_SCORES_SQL = """
WITH s AS (
  SELECT string_split(line, ' ') AS p FROM score_lines
), v AS (
  SELECT p[1] AS class_name, TRY_CAST(p[2] AS INTEGER) AS score FROM s WHERE len(p) = 2
)
SELECT class_name, rank::INTEGER AS rank, score FROM (
  SELECT class_name, score, row_number() OVER (PARTITION BY class_name ORDER BY score DESC) AS rank
  FROM v WHERE score IS NOT NULL) WHERE rank <= 3
"""

FILTER_USERS_BY_PARAM_SQL = r"""
SELECT user_id FROM site_users
WHERE regexp_replace(professional, '^\s+|\s+$', '', 'g') = 'teacher'
"""

NORMALIZE_TASK_TIMES_SQL = """
SELECT task_id,
  try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time,
  try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
  try_strptime(finish_time, '%Y-%m-%d %H:%M:%S') AS finish_time
FROM analysis_tasks
"""

PRODUCT_ATTRIBUTES_SQL = """
WITH p AS (
  SELECT product_id,
    list_filter(list_transform(regexp_split_to_array(extend_info, '[|;]'),
                               lambda e: string_split(e, '=')),
                lambda kv: len(kv) = 2 AND kv[2] <> '') AS pairs
  FROM products
)
SELECT product_id,
  list_filter(pairs, lambda kv: kv[1] = 'product_status')[1][2] AS product_status,
  list_filter(pairs, lambda kv: kv[1] = 'weight_g')[1][2] AS weight_g,
  list_filter(pairs, lambda kv: kv[1] = 'color')[1][2] AS color
FROM p
"""

SET_PRODUCT_ATTRIBUTE_SQL = """
WITH p AS (
  SELECT product_id, extend_info, regexp_split_to_array(extend_info, '[|;]') AS parts
  FROM products
), q AS (
  SELECT *, list_position(list_transform(parts, lambda e: split_part(e, '=', 1)),
                          'product_status') AS pos
  FROM p
)
SELECT product_id,
  CASE WHEN extend_info IS NULL THEN NULL
       ELSE array_to_string(list_transform(parts, lambda e, i:
              CASE WHEN i = pos THEN 'product_status=1' ELSE e END), '|') END AS extend_info
FROM q
"""

# The hot-products task: the first task of type hot_goods, its time bounds from
# task_param (an absent bound does not filter), then the area ranking.
TASK_HOT_PRODUCTS_SQL = AREA_TOP_PRODUCTS_SQL.replace(
    "WITH actions AS (SELECT DISTINCT ON (action_id) * FROM user_actions),",
    """WITH task AS (
  SELECT task_id,
    try_strptime(json_extract_string(task_param, '$.start_time'), '%Y-%m-%d %H:%M:%S') AS lo,
    try_strptime(json_extract_string(task_param, '$.end_time'), '%Y-%m-%d %H:%M:%S') AS hi
  FROM analysis_tasks WHERE task_type = 'hot_goods' ORDER BY task_id LIMIT 1
), actions AS (
  SELECT DISTINCT ON (action_id) u.* FROM user_actions u, task
  WHERE (lo IS NULL OR u.action_time >= lo::TIMESTAMPTZ)
    AND (hi IS NULL OR u.action_time <= hi::TIMESTAMPTZ)
),""").replace(
    "SELECT t.area, l.area_level,",
    "SELECT (SELECT task_id FROM task) AS task_id, t.area, l.area_level,")

RETENTION_REPORT_RUN_SQL = """
WITH days AS (SELECT DISTINCT action_time::DATE AS day, user_id FROM user_actions)
SELECT day, user_id::VARCHAR AS uid, (day > min(day) OVER (PARTITION BY user_id))::INT AS flag FROM days
"""

SEARCH_KEYWORD_OUTCOMES_SQL = ACTIONS_SQL_CTE + r"""
, typed AS (
  SELECT *, nullif(lower(regexp_replace(search_keyword, '^\s+|\s+$', '', 'g')), '') AS own FROM actions
), credited AS (
  SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY action_time, action_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS keyword
  FROM typed
)
SELECT keyword, count(own) AS searches,
       count(*) FILTER (WHERE own IS NULL AND click_product_id <> 0) AS clicks,
       count(*) FILTER (WHERE own IS NULL AND regexp_matches(order_product_ids, '[^,\s]')) AS orders,
       count(*) FILTER (WHERE own IS NULL AND regexp_matches(pay_product_ids, '[^,\s]')) AS payments
FROM credited WHERE keyword IS NOT NULL GROUP BY keyword
"""

UNPAID_ORDERS_SQL = ACTIONS_SQL_CTE + """
, listed AS (
  SELECT user_id, action_time, action_id, unnest(string_split(order_product_ids, ',')) AS id, false AS paid FROM actions
  UNION ALL
  SELECT user_id, action_time, action_id, unnest(string_split(pay_product_ids, ',')), true FROM actions
), events AS (
  SELECT DISTINCT user_id, action_time, action_id, TRY_CAST(trim(id) AS BIGINT) AS product_id, paid FROM listed
  WHERE TRY_CAST(trim(id) AS BIGINT) IS NOT NULL
)
SELECT o.user_id, o.product_id, count(*) AS open_orders, max(o.action_time) AS last_order_time, any_value(p.product_name) AS product_name
FROM events o LEFT JOIN products p USING (product_id)
WHERE NOT o.paid AND NOT EXISTS (
  SELECT 1 FROM events e WHERE e.paid AND e.user_id = o.user_id AND e.product_id = o.product_id
  AND (e.action_time, e.action_id) >= (o.action_time, o.action_id))
GROUP BY o.user_id, o.product_id
"""
