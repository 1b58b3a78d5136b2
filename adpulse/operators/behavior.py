"""Shopping-behaviour analytics: categories, page conversion, hot products, retention.

Inputs are the site action log (one row per action, deduplicated by action id),
user profiles, the city dimension and the product dimension.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.dates import parse_time
from adpulse.functions.numbers import safe_ratio
from adpulse.functions.text import packed_value, trim_ws
from adpulse.operators.ranking import top_n_per_group
from adpulse.operators.sequences import carried

DEFAULT_FLOW = [1, 2, 3, 4, 5, 6, 7]
# Seller status code (product_status in the packed product info) -> label:
# self-operated, third party.
PRODUCT_STATUS_LABELS = {"0": "自营", "1": "第三方"}


def is_click(action_col: str = "click_product_id") -> Column:
    """A click carries a non-null, non-zero click id (0 is an old "no click" marker)."""
    return F.col(action_col).isNotNull() & (F.col(action_col) != 0)


def id_list(col: str) -> Column:
    """Distinct ids of a comma list: entries trimmed, empty or non-numeric ones dropped."""
    entries = F.transform(F.split(F.col(col), ",", -1), lambda e: trim_ws(e))
    ids = F.transform(F.filter(entries, lambda e: e != ""), lambda e: e.try_cast("bigint"))
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories by clicks, then orders, then payments, then id."""
    clicks = actions.where(is_click("click_category_id")).select(
        F.col("click_category_id").cast("bigint").alias("category_id"), F.lit(0).alias("kind"))
    orders = actions.select(F.explode(id_list("order_category_ids")).alias("category_id"),
                            F.lit(1).alias("kind"))
    pays = actions.select(F.explode(id_list("pay_category_ids")).alias("category_id"),
                          F.lit(2).alias("kind"))
    counts = clicks.unionByName(orders).unionByName(pays).groupBy("category_id").agg(
        F.count_if(F.col("kind") == 0).alias("click_count"),
        F.count_if(F.col("kind") == 1).alias("order_count"),
        F.count_if(F.col("kind") == 2).alias("pay_count"),
    )
    return counts.orderBy(F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
                          F.asc("category_id")).limit(n)


def top_category_sessions(actions: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    """For each listed category, the ``n`` sessions with most clicks on it."""
    cats = F.broadcast(categories.select("category_id"))  # at most top-n rows
    clicks = actions.where(is_click("click_category_id")).select(
        F.col("click_category_id").cast("bigint").alias("category_id"), "session_id")
    counts = clicks.join(cats, "category_id", "left_semi").groupBy(
        "category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_per_group(counts, ["category_id"],
                             [F.col("click_count").desc(), F.col("session_id").asc()], n)
    return ranked.select("category_id", "session_id", "click_count")


def page_conversion(actions: DataFrame, flow: list[int] | None = None) -> DataFrame:
    """Single-step conversion rate of each adjacent page pair of ``flow``, in flow order."""
    return page_pair_rates(actions, flow).orderBy("pair_order").drop("pair_order")


def page_pair_rates(actions: DataFrame, flow: list[int] | None = None) -> DataFrame:
    """Single-step conversion rate of each adjacent page pair of ``flow``, in flow order.

    Actions of a session are ordered by time, then action id; a move a->b is an
    action on page a directly followed by one on page b. One aggregate counts the pages
    by the page before them: it holds both the moves and the visits.
    """
    flow = list(flow or DEFAULT_FLOW)
    pages = actions.select("session_id", "action_time", "action_id", "page_id")
    steps = carried(pages, "session_id", F.unix_micros("action_time"), [F.col("action_id")], F.col("page_id"), "before",
                    inclusive=False)
    counts = steps.where(F.col("page_id").isin(flow)).groupBy("before", "page_id").agg(F.count(F.lit(1)).alias("n"))
    visits = counts.groupBy(F.col("page_id").alias("from_page")).agg(F.sum("n").alias("visits"))
    moves = counts.select(F.col("before").alias("from_page"), F.col("page_id").alias("to_page"), F.col("n").alias("moves"))
    pairs = actions.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(zip(flow, flow[1:]))], "pair_order int, from_page int, to_page int")
    out = pairs.join(moves, ["from_page", "to_page"], "left").join(visits, "from_page", "left")
    return out.select(
        "pair_order", "from_page", "to_page",
        safe_ratio(F.coalesce(F.col("moves"), F.lit(0)), F.col("visits")).alias("rate"))


def search_outcomes(actions: DataFrame) -> DataFrame:
    """Searches per keyword, and the clicks, orders and payments that follow them in their session.

    Keywords are trimmed and lower-cased. An action that is no search is credited to the
    last search before it in its session.
    """
    keyword = F.nullif(F.lower(trim_ws(F.col("search_keyword"))), F.lit(""))
    has_ids = {c: F.coalesce(F.col(c).rlike(r"[^,\s]"), F.lit(False)).alias(c) for c in ("order_product_ids", "pay_product_ids")}
    rows = actions.select("session_id", "action_time", "action_id", keyword.alias("own"),
                          is_click().alias("clicked"), *has_ids.values())
    credited = carried(rows, "session_id", F.unix_micros("action_time"), [F.col("action_id")], F.col("own"), "keyword")
    search = F.col("own").isNotNull()
    return credited.where("keyword is not null").groupBy("keyword").agg(
        F.count_if(search).alias("searches"), F.count_if(~search & F.col("clicked")).alias("clicks"),
        F.count_if(~search & F.col("order_product_ids")).alias("orders"),
        F.count_if(~search & F.col("pay_product_ids")).alias("payments"))


def active_days(actions: DataFrame) -> DataFrame:
    """Each user's active UTC days as a sorted list, from one aggregate.

    A day's actions of a user are merged before they are sent on, so a very busy user
    contributes at most one entry per task and day.
    """
    return actions.groupBy("user_id").agg(F.array_sort(F.collect_set(F.to_date("action_time"))).alias("days"))


def visit_flags(days: DataFrame) -> DataFrame:
    """One row per user and active day: flag 0 on the first, 1 on later ones."""
    return days.select(F.col("user_id").cast("string").alias("uid"), F.posexplode("days").alias("_nth", "day")).select(
        "day", "uid", F.when(F.col("_nth") == 0, 0).otherwise(1).alias("flag"))


def retention(days: DataFrame, max_offset: int = 3) -> DataFrame:
    """Per first day and offset of 1 to ``max_offset`` days: how many of its new users were active again then."""
    first = F.element_at("days", 1)
    offsets = [F.struct(F.lit(n).alias("offset"), F.array_contains("days", F.date_add(first, n)).alias("again"))
               for n in range(1, max_offset + 1)]
    return days.select(first.alias("first_day"), F.inline(F.array(*offsets))).groupBy("first_day", "offset").agg(
        F.count_if("again").alias("returned"))


def unpaid_orders(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Products that a user has ordered and not paid for since, with the latest open order.

    A payment settles all orders of the product up to and including its own action, so per
    user and product only the latest payment and the orders after it matter.
    """
    place = F.struct("action_time", "action_id")
    ordered, settled = (F.coalesce(id_list(c), F.array().cast("array<bigint>")) for c in ("order_product_ids", "pay_product_ids"))
    events = actions.select("user_id", place.alias("at"), F.inline(F.concat(
        F.transform(ordered, lambda i: F.struct(i.alias("product_id"), F.lit(False).alias("paid"))),
        F.transform(settled, lambda i: F.struct(i.alias("product_id"), F.lit(True).alias("paid"))))))
    key = ["user_id", "product_id"]
    paid = events.where("paid").groupBy(*key).agg(F.max("at").alias("settled"))
    open_orders = events.where("not paid").join(paid, key, "left").where("settled is null or at > settled")
    found = open_orders.groupBy(*key).agg(F.count(F.lit(1)).alias("open_orders"), F.max("at.action_time").alias("last_order_time"))
    return found.join(products.select("product_id", "product_name"), "product_id", "left").select(
        *key, "open_orders", "last_order_time", "product_name")


def area_levels(cities: DataFrame) -> DataFrame:
    """One level per area: the largest non-null level among its cities."""
    return cities.groupBy("area").agg(F.max("area_level").alias("area_level"))


def product_status_label(extend_info: Column) -> Column:
    status = packed_value(extend_info, "product_status")
    expr = None
    for code, text in PRODUCT_STATUS_LABELS.items():
        expr = (F.when(status == code, F.lit(text)) if expr is None
                else expr.when(status == code, F.lit(text)))
    return expr


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame,
                      n: int = 3) -> DataFrame:
    """Top ``n`` clicked products per area with level, clicking cities, name and status."""
    city_dim = cities.select("city_id", "city_name", "area")
    clicks = actions.where(is_click()).select("city_id", "click_product_id").join(
        city_dim, "city_id")
    counts = clicks.groupBy("area", F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("click_count"),
        F.array_join(F.array_sort(F.collect_set("city_name")), ",").alias("city_names"),
    )
    top = top_n_per_group(counts, ["area"], [F.col("click_count").desc(),
                                             F.col("product_id").asc()], n)
    prod = products.select("product_id", "product_name",
                           product_status_label(F.col("extend_info")).alias("product_status"))
    out = top.join(area_levels(cities), "area", "left").join(
        prod, "product_id", "left")
    return out.select("area", "area_level", "product_id", "click_count", "city_names",
                      "product_name", "product_status")


def clean_activity(activity: DataFrame) -> DataFrame:
    """User-day activity with trimmed uids and no null days."""
    return activity.where(F.col("day").isNotNull()).select(
        "day", trim_ws(F.col("uid")).alias("uid"), "flag")


def cohort_retention(activity: DataFrame, max_days: int = 3) -> DataFrame:
    """Per first-active day and offset 1..max_days: distinct users of the cohort active again."""
    user_days = clean_activity(activity).select("uid", "day").distinct()
    first = user_days.groupBy("uid").agg(F.min("day").alias("cohort_day"))
    returns = user_days.join(first, "uid").select(
        "cohort_day", F.datediff("day", "cohort_day").alias("day_offset")).where(
        F.col("day_offset").between(1, max_days)).groupBy("cohort_day", "day_offset").agg(
        F.count(F.lit(1)).alias("active"))
    grid = first.select("cohort_day").distinct().select(
        "cohort_day", F.explode(F.sequence(F.lit(1), F.lit(max_days))).alias("day_offset"))
    return grid.join(returns, ["cohort_day", "day_offset"], "left").select(
        "cohort_day", F.col("day_offset").cast("int"),
        F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active"))


def daily_new_returning(activity: DataFrame) -> DataFrame:
    """Per day: distinct uids flagged as first visits and as returns."""
    marks = clean_activity(activity).distinct()
    return marks.groupBy("day").agg(
        F.count_if(F.col("flag") == 0).alias("new_users"),
        F.count_if(F.col("flag") == 1).alias("returning_users"))


def audience_condition(params: dict) -> Column | None:
    """Condition on a user's profile from a task's parameters; None when they don't filter users.

    ``params`` may hold ``ages`` [min, max], ``genders``, ``professionals`` and
    ``cities``. A null field fails any filter on it.
    """
    conditions = []
    ages = params.get("ages")
    if ages:
        conditions.append(F.col("age").between(int(ages[0]), int(ages[1])))
    for key, column in (("genders", "sex"), ("professionals", "professional"), ("cities", "city")):
        values = params.get(key)
        if values is not None:
            conditions.append(trim_ws(F.col(column)).isin([str(v).strip() for v in values]))
    return reduce(and_, conditions) if conditions else None


def time_condition(params: dict) -> Column:
    """start_time <= action_time <= end_time; an absent bound does not filter."""
    condition = F.lit(True)
    if params.get("start_time"):
        condition &= F.col("action_time") >= parse_time(F.lit(params["start_time"]))
    if params.get("end_time"):
        condition &= F.col("action_time") <= parse_time(F.lit(params["end_time"]))
    return condition


def filter_audience(actions: DataFrame, users: DataFrame, params: dict) -> DataFrame:
    """Actions of users matching a task's audience and time parameters.

    A user without a profile fails any filter on users.
    """
    of_users = audience_condition(params)
    kept = actions if of_users is None else actions.join(users.where(of_users).select("user_id"), "user_id", "left_semi")
    return kept.where(time_condition(params))


def matching_tasks(actions: DataFrame, users: DataFrame, tasks: dict[int, dict]) -> DataFrame:
    """``actions`` once per task (``task_id``) whose parameters they match.

    Each user gets the list of tasks that want them, so one join serves all tasks.
    """
    wanted = {i: audience_condition(params) for i, params in tasks.items()}
    lists = users.select("user_id", F.array_compact(F.array(
        F.lit(None).cast("int"), *[F.when(c, F.lit(i)) for i, c in wanted.items() if c is not None])).alias("_tasks"))
    matches = []
    for i, params in tasks.items():
        of_users = F.lit(True) if wanted[i] is None else F.coalesce(F.array_contains("_tasks", i), F.lit(False))
        matches.append(F.when(of_users & time_condition(params), F.lit(i)))
    found = F.array_compact(F.array(F.lit(None).cast("int"), *matches))
    return actions.join(lists, "user_id", "left").withColumn("task_id", F.explode(found)).drop("_tasks")


def flow_rates_text(rates: DataFrame) -> DataFrame:
    """Pair rates (with ``pair_order``) as one ``a_b=rate|...`` text row.

    The row holds one entry per flow pair, so its size is bounded by the flow.
    """
    entry = F.struct("pair_order", F.concat_ws("=", F.concat_ws("_", "from_page", "to_page"),
                                               F.col("rate").cast("string")).alias("t"))
    return rates.agg(F.array_sort(F.collect_list(entry)).alias("_e")).select(
        F.array_join(F.transform("_e", lambda e: e["t"]), "|").alias("value"))
