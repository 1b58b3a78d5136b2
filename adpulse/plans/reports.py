"""Batch ad-delivery reports over the raw ad log.

Each ``*_report`` function takes a session and the folder holding the input
tables and returns the report as a lazy DataFrame; the ``run_*`` functions are
the jobs that also write their outputs. Every report parses the raw lines in
the scan's own stage (split + typed casts, all JVM-side) and aggregates with
partial (map-side) counting, so one shuffle of at most one row per group and
task produces each report.

The ``*_SQL`` constants state the same reports in DuckDB SQL over the raw
tables; the test suite compares both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.numbers import round_columns
from adpulse.operators import funnel as fn
from adpulse.session import ensure_utc, work_dir
from adpulse.sources import sinks
from adpulse.sources.adlog import AD_LOG_COLUMNS, parse_ad_log, read_log_text
from adpulse.sources.table_set import TableSet
from adpulse.sources.tables import read_table

AD_LOG_TABLE = "ad_log_lines"


def ad_log(spark: SparkSession, root: str, keep_line: bool = False) -> DataFrame:
    """Valid, typed ad-log rows of the raw log table below ``root``."""
    ensure_utc(spark)
    return parse_ad_log(read_table(spark, root, AD_LOG_TABLE), keep_line=keep_line).valid


# --- staging ---------------------------------------------------------------------

def stage_ad_log(lines: DataFrame, tables: TableSet, strict: bool = False) -> None:
    """Write the typed log as table ``ad_log`` and bad lines as ``ad_log_rejects``.

    Both replace their last versions at once, when both are written: a run that fails
    leaves them as they were. With ``strict`` the job fails on the first bad line. The
    rejects pass re-reads the lines rather than caching the parsed log, which keeps
    executor memory flat at any input size.
    """
    parsed = parse_ad_log(lines, strict=strict)
    tables.replace(ad_log=parsed.valid, ad_log_rejects=parsed.rejects)


def stage_text_log(spark: SparkSession, src: str | list[str], dst: str, strict: bool = False) -> TableSet:
    """Stage raw text log files (one record per line) as typed tables below ``dst``."""
    tables = TableSet(spark, dst)
    stage_ad_log(read_log_text(spark, src), tables, strict)
    return tables


def read_staged_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged log; a one-column (``value``) staging is parsed on the fly."""
    df = spark.read.parquet(path)
    if df.columns == ["value"]:
        return parse_ad_log(df).valid
    return df.select(*AD_LOG_COLUMNS)


def ad_log_etl_report(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw log into a fresh work folder and return the staged table."""
    tables = TableSet(spark, work_dir(spark, "ad_log_etl"))
    stage_ad_log(read_table(spark, root, AD_LOG_TABLE), tables)
    return tables.read("ad_log").select(*AD_LOG_COLUMNS)


def staged_all_funnels_report(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw log, then build the funnel suite from the typed staged table.

    This is the read path of the batch job: the staged Parquet is typed, so the
    suite's scan reads only the seven dimension and ten measure columns.
    """
    tables = TableSet(spark, work_dir(spark, "staged_funnels"))
    stage_ad_log(read_table(spark, root, AD_LOG_TABLE), tables)
    return fn.all_funnels(read_staged_log(spark, tables.path("ad_log")))


def ad_log_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that cannot be parsed, with the field count and the reason."""
    ensure_utc(spark)
    return parse_ad_log(read_table(spark, root, AD_LOG_TABLE)).rejects


# --- per-line views ------------------------------------------------------------

def funnel_flags_report(spark: SparkSession, root: str) -> DataFrame:
    """Each valid line with its nine 0/1 funnel indicators."""
    flagged = fn.funnel_flags(ad_log(spark, root, keep_line=True))
    return flagged.select("line", *fn.FUNNEL_MEASURES)


def decode_device_labels_report(spark: SparkSession, root: str) -> DataFrame:
    """Each valid line with its carrier, network, device type and OS labels."""
    labelled = fn.with_device_labels(ad_log(spark, root, keep_line=True))
    return labelled.select("line", "carrier", "network", "device_type", "os")


# --- grouped reports -------------------------------------------------------------

def region_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return fn.region_funnel(ad_log(spark, root))


def carrier_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return fn.carrier_funnel(ad_log(spark, root))


def network_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return fn.network_funnel(ad_log(spark, root))


def device_type_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return fn.device_type_funnel(ad_log(spark, root))


def os_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return fn.os_funnel(ad_log(spark, root))


def media_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return fn.media_funnel(ad_log(spark, root))


def all_funnels_report(spark: SparkSession, root: str) -> DataFrame:
    return fn.all_funnels(ad_log(spark, root))


def rounded_region_funnel_report(spark: SparkSession, root: str, scale: int = 2) -> DataFrame:
    """Regional funnel with both rates rounded half-up to ``scale`` places."""
    return round_columns(fn.region_funnel(ad_log(spark, root)), fn.RATE_COLUMNS, scale)


def ordered_report(report: DataFrame, by: list[str], limit: int | None = None) -> DataFrame:
    """Sort a report ascending by ``by``; ``limit`` keeps a preview of the first rows."""
    ordered = report.orderBy(*by)
    return ordered.limit(limit) if limit is not None else ordered


def ordered_report_preview_report(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Network report sorted by label, first ``limit`` rows (a top-k preview)."""
    return ordered_report(fn.network_funnel(ad_log(spark, root)), ["network"], limit)


def run_city_counts(spark: SparkSession, log: DataFrame, table: str) -> DataFrame:
    """Append this run's per-city counts to the city count table at ``table``."""
    counts = fn.city_counts(log)
    sinks.append_parquet(counts, table)
    return counts


def city_count_history_report(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """The city count table after ``runs`` runs over the whole log, each adding its rows."""
    table = os.path.join(work_dir(spark, "city_counts"), "city_count")
    for _ in range(runs):
        run_city_counts(spark, ad_log(spark, root), table)
    return spark.read.parquet(table).select("province", "city", "ct")


def repeated_line_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines, charged lines and how many of each are verbatim repeats, per province and city."""
    lines = ad_log(spark, root, keep_line=True)
    charged = (F.col("is_effective") == 1) & (F.col("is_billing") == 1) & (F.col("is_win") == 1)
    # Equal lines are counted before they are sent on, so a line that is repeated very often makes no large group.
    different = lines.withColumn("_charged", charged.cast("int")).groupBy("line", "province", "city", "_charged").agg(
        F.count(F.lit(1)).alias("n"))
    return different.groupBy("province", "city").agg(
        F.sum("n").alias("lines"), F.sum(F.col("n") - 1).alias("repeats"), F.sum(F.col("n") * F.col("_charged")).alias("charged"),
        F.sum((F.col("n") - 1) * F.col("_charged")).alias("charged_repeats"))


def city_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """City counts, appended to a fresh city count table and read back."""
    table = os.path.join(work_dir(spark, "city_counts"), "city_count")
    run_city_counts(spark, ad_log(spark, root), table)
    return spark.read.parquet(table).select("province", "city", "ct")


REGION_REPORT_SCHEMA = T.StructType(
    [T.StructField("province", T.StringType()), T.StructField("city", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in fn.FUNNEL_MEASURES]
    + [T.StructField(r, T.DoubleType()) for r in fn.RATE_COLUMNS]
)


def export_region_report_csv(spark: SparkSession, log: DataFrame, path: str) -> None:
    """Write the regional funnel as CSV with a header, replacing ``path``."""
    sinks.write_csv_report(fn.region_funnel(log), path)


def export_region_report_csv_report(spark: SparkSession, root: str) -> DataFrame:
    """Export the regional report as CSV to a fresh folder and read it back."""
    path = os.path.join(work_dir(spark, "region_csv"), "region_funnel")
    export_region_report_csv(spark, ad_log(spark, root), path)
    return sinks.read_csv_report(spark, path, REGION_REPORT_SCHEMA)


USER_EXPORT_COLUMNS = ["user_id", "username", "name", "age", "professional", "city", "sex"]


def export_users_delimited_report(spark: SparkSession, root: str, sep: str = "|") -> DataFrame:
    """User rows as separator-joined lines (nulls print ``null``), also written as text."""
    users = read_table(spark, root, "site_users")
    lines = users.select("user_id", sinks.delimited_line(USER_EXPORT_COLUMNS, sep).alias("line"))
    path = os.path.join(work_dir(spark, "users_text"), "users")
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(path)
    return lines


# --- jobs ----------------------------------------------------------------------------

def run_device_reports(spark: SparkSession, log: DataFrame, out_dir: str | None = None,
                       jdbc_url: str | None = None, jdbc_properties: dict | None = None
                       ) -> DataFrame:
    """The device job: four reports, each replacing its own table.

    All four come from one grouping-sets pass over the log; only that small
    aggregated result (one row per code) is cached while the four tables are
    written. Tables go to ``out_dir/<table>`` as Parquet, or to a database
    when ``jdbc_url`` is given.
    """
    rows = fn.device_report_rows(log).persist()
    try:
        for name, table in fn.DEVICE_REPORT_TABLES.items():
            report = rows.where(F.col("report") == name)
            if jdbc_url:
                sinks.write_jdbc(report, jdbc_url, table, "overwrite", jdbc_properties)
            else:
                sinks.overwrite_parquet(report.coalesce(1), os.path.join(out_dir, table))
    finally:
        rows.unpersist()
    parts = [sinks.read_jdbc(spark, jdbc_url, table, jdbc_properties) if jdbc_url
             else spark.read.parquet(os.path.join(out_dir, table))
             for table in fn.DEVICE_REPORT_TABLES.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def device_report_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the device job into a fresh folder and return the four written tables."""
    return run_device_reports(spark, ad_log(spark, root), work_dir(spark, "device_reports"))


def run_batch_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The scheduled batch: staging, regional, device and media reports, in order.

    Steps run one after another; an exception in one step stops the rest.
    Returns one row per finished step with its output folder and row count.
    """
    tables = TableSet(spark, out_dir)
    stage_ad_log(lines, tables)
    staged = tables.path("ad_log")
    log = read_staged_log(spark, staged)
    done = [("stage", staged)]

    region = os.path.join(out_dir, "region_funnel")
    sinks.overwrite_parquet(fn.region_funnel(log), region)
    run_city_counts(spark, log, os.path.join(out_dir, "city_count"))
    done += [("region", region), ("city_counts", os.path.join(out_dir, "city_count"))]

    device_dir = os.path.join(out_dir, "device")
    run_device_reports(spark, log, device_dir)
    done += [(f"device_{n}", os.path.join(device_dir, t))
             for n, t in fn.DEVICE_REPORT_TABLES.items()]

    media = os.path.join(out_dir, "media_funnel")
    sinks.overwrite_parquet(fn.media_funnel(log), media)
    done.append(("media", media))

    summary = None
    for order, (step, path) in enumerate(done):
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(order).alias("step_order"), F.lit(step).alias("step"),
            F.lit(path).alias("output"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def batch_report_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch into a fresh folder; one summary row per step."""
    ensure_utc(spark)
    return run_batch_reports(spark, read_table(spark, root, AD_LOG_TABLE),
                             work_dir(spark, "batch_reports"))


# --- DuckDB statements of the reports --------------------------------------------------

# Valid typed log rows (1-based list positions) plus the raw line.
AD_LOG_SQL_CTE = """
WITH parts AS (
  SELECT value AS line, string_split(value, ',') AS a FROM ad_log_lines
), typed AS (
  SELECT line, len(a) AS n_fields,
    TRY_CAST(trim(a[3]) AS INTEGER) AS ad_order_id,
    TRY_CAST(trim(a[9]) AS INTEGER) AS request_mode,
    a[15] AS app_name,
    TRY_CAST(trim(a[18]) AS INTEGER) AS os_id,
    a[25] AS province, a[26] AS city, a[27] AS carrier_id,
    TRY_CAST(trim(a[29]) AS INTEGER) AS network_id,
    TRY_CAST(trim(a[31]) AS INTEGER) AS is_effective,
    TRY_CAST(trim(a[32]) AS INTEGER) AS is_billing,
    TRY_CAST(trim(a[35]) AS INTEGER) AS device_type_id,
    TRY_CAST(trim(a[36]) AS INTEGER) AS process_node,
    TRY_CAST(trim(a[40]) AS INTEGER) AS is_bid,
    TRY_CAST(trim(a[43]) AS INTEGER) AS is_win
  FROM parts
), ad_log AS (
  SELECT * FROM typed
  WHERE n_fields >= 43 AND ad_order_id IS NOT NULL AND request_mode IS NOT NULL
    AND os_id IS NOT NULL AND network_id IS NOT NULL AND is_effective IS NOT NULL
    AND is_billing IS NOT NULL AND device_type_id IS NOT NULL
    AND process_node IS NOT NULL AND is_bid IS NOT NULL AND is_win IS NOT NULL
)
"""

FUNNEL_COUNTS_SQL = """
  count(*) FILTER (WHERE request_mode = 1 AND process_node >= 1) AS original_requests,
  count(*) FILTER (WHERE request_mode = 1 AND process_node >= 2) AS valid_requests,
  count(*) FILTER (WHERE request_mode = 1 AND process_node >= 3) AS ad_requests,
  count(*) FILTER (WHERE is_effective = 1 AND is_billing = 1 AND is_bid = 1) AS bids,
  count(*) FILTER (WHERE is_effective = 1 AND is_billing = 1 AND is_win = 1
                   AND ad_order_id <> 0) AS wins,
  count(*) FILTER (WHERE request_mode = 2 AND is_effective = 1) AS impressions,
  count(*) FILTER (WHERE request_mode = 3 AND is_effective = 1) AS clicks,
  count(*) FILTER (WHERE is_effective = 1 AND is_billing = 1 AND is_win = 1) AS ad_cost,
  count(*) FILTER (WHERE is_effective = 1 AND is_billing = 1 AND is_win = 1) AS ad_charge
"""

MEASURES_SQL = ("original_requests, valid_requests, ad_requests, bids, wins, impressions, "
                "clicks, ad_cost, ad_charge")
RATES_SQL = ("coalesce(wins::DOUBLE / nullif(bids, 0), 0.0) AS win_rate, "
             "coalesce(clicks::DOUBLE / nullif(impressions, 0), 0.0) AS click_rate")

REGION_FUNNEL_SQL = AD_LOG_SQL_CTE + f"""
SELECT province, city, {MEASURES_SQL}, {RATES_SQL}
FROM (SELECT province, city, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY province, city)
"""

CARRIER_FUNNEL_SQL = AD_LOG_SQL_CTE + f"""
SELECT carrier_id,
  CASE carrier_id WHEN '1' THEN '移动' WHEN '2' THEN '联通' WHEN '3' THEN '电信'
                  WHEN '4' THEN '未知' END AS carrier,
  {MEASURES_SQL}, {RATES_SQL}
FROM (SELECT carrier_id, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY carrier_id)
"""

NETWORK_LABEL_SQL = ("CASE network_id WHEN 1 THEN '2G' WHEN 2 THEN '3G' WHEN 3 THEN 'wifi' "
                     "WHEN 5 THEN '4G' ELSE '未知' END")

NETWORK_FUNNEL_SQL = AD_LOG_SQL_CTE + f"""
SELECT network, {MEASURES_SQL}, {RATES_SQL}
FROM (SELECT {NETWORK_LABEL_SQL} AS network, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY 1)
"""

DEVICE_TYPE_FUNNEL_SQL = AD_LOG_SQL_CTE + f"""
SELECT device_type_id,
  CASE device_type_id WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '未知' END AS device_type,
  {MEASURES_SQL}, {RATES_SQL}
FROM (SELECT device_type_id, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY device_type_id)
"""

OS_FUNNEL_SQL = AD_LOG_SQL_CTE + f"""
SELECT os_id, CASE os_id WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'wp' END AS os,
  {MEASURES_SQL}, {RATES_SQL}
FROM (SELECT os_id, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY os_id)
"""

MEDIA_FUNNEL_SQL = AD_LOG_SQL_CTE + f"""
SELECT app_name, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY app_name
"""

CITY_COUNTS_SQL = AD_LOG_SQL_CTE + """
SELECT province, city, count(*) AS ct FROM ad_log GROUP BY province, city
"""

ROUNDED_REGION_FUNNEL_SQL = AD_LOG_SQL_CTE + f"""
SELECT province, city, {MEASURES_SQL},
  round(CAST(win_rate AS DECIMAL(38, 18)), 2)::DOUBLE AS win_rate,
  round(CAST(click_rate AS DECIMAL(38, 18)), 2)::DOUBLE AS click_rate
FROM (SELECT province, city, {MEASURES_SQL}, {RATES_SQL}
      FROM (SELECT province, city, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY province, city))
"""

ORDERED_REPORT_PREVIEW_SQL = AD_LOG_SQL_CTE + f"""
SELECT network, {MEASURES_SQL}, {RATES_SQL}
FROM (SELECT {NETWORK_LABEL_SQL} AS network, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY 1)
ORDER BY network COLLATE "binary" LIMIT 20
"""

AD_LOG_ETL_SQL = AD_LOG_SQL_CTE + """
SELECT ad_order_id, request_mode, app_name, os_id, province, city, carrier_id, network_id,
       is_effective, is_billing, device_type_id, process_node, is_bid, is_win
FROM ad_log
"""

AD_LOG_REJECTS_SQL = AD_LOG_SQL_CTE + """
SELECT line, n_fields::INTEGER AS n_fields,
       CASE WHEN n_fields < 43 THEN 'fields' ELSE 'integer' END AS reason
FROM typed
WHERE n_fields < 43 OR ad_order_id IS NULL OR request_mode IS NULL OR os_id IS NULL
   OR network_id IS NULL OR is_effective IS NULL OR is_billing IS NULL
   OR device_type_id IS NULL OR process_node IS NULL OR is_bid IS NULL OR is_win IS NULL
"""

FUNNEL_FLAGS_SQL = AD_LOG_SQL_CTE + """
SELECT line,
  (request_mode = 1 AND process_node >= 1)::INTEGER AS original_requests,
  (request_mode = 1 AND process_node >= 2)::INTEGER AS valid_requests,
  (request_mode = 1 AND process_node >= 3)::INTEGER AS ad_requests,
  (is_effective = 1 AND is_billing = 1 AND is_bid = 1)::INTEGER AS bids,
  (is_effective = 1 AND is_billing = 1 AND is_win = 1 AND ad_order_id <> 0)::INTEGER AS wins,
  (request_mode = 2 AND is_effective = 1)::INTEGER AS impressions,
  (request_mode = 3 AND is_effective = 1)::INTEGER AS clicks,
  (is_effective = 1 AND is_billing = 1 AND is_win = 1)::INTEGER AS ad_cost,
  (is_effective = 1 AND is_billing = 1 AND is_win = 1)::INTEGER AS ad_charge
FROM ad_log
"""

DECODE_DEVICE_LABELS_SQL = AD_LOG_SQL_CTE + f"""
SELECT line,
  CASE carrier_id WHEN '1' THEN '移动' WHEN '2' THEN '联通' WHEN '3' THEN '电信'
                  WHEN '4' THEN '未知' END AS carrier,
  {NETWORK_LABEL_SQL} AS network,
  CASE device_type_id WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '未知' END AS device_type,
  CASE os_id WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'wp' END AS os
FROM ad_log
"""

ALL_FUNNELS_SQL = AD_LOG_SQL_CTE + f"""
SELECT report, dim1, dim2, {MEASURES_SQL}, {RATES_SQL} FROM (
  SELECT 'region' AS report, province AS dim1, city AS dim2, {FUNNEL_COUNTS_SQL}
    FROM ad_log GROUP BY province, city
  UNION ALL
  SELECT 'carrier', carrier_id, NULL, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY carrier_id
  UNION ALL
  SELECT 'network', {NETWORK_LABEL_SQL}, NULL, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY 2
  UNION ALL
  SELECT 'device_type', device_type_id::VARCHAR, NULL, {FUNNEL_COUNTS_SQL}
    FROM ad_log GROUP BY device_type_id
  UNION ALL
  SELECT 'os', os_id::VARCHAR, NULL, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY os_id
  UNION ALL
  SELECT 'app', app_name, NULL, {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY app_name
)
"""

DEVICE_REPORT_RUN_SQL = AD_LOG_SQL_CTE + f"""
SELECT report, code, label, {MEASURES_SQL}, {RATES_SQL} FROM (
  SELECT 'carrier' AS report, carrier_id AS code,
    CASE carrier_id WHEN '1' THEN '移动' WHEN '2' THEN '联通' WHEN '3' THEN '电信'
                    WHEN '4' THEN '未知' END AS label, {FUNNEL_COUNTS_SQL}
    FROM ad_log GROUP BY carrier_id
  UNION ALL
  SELECT 'network', {NETWORK_LABEL_SQL}, {NETWORK_LABEL_SQL}, {FUNNEL_COUNTS_SQL}
    FROM ad_log GROUP BY 2
  UNION ALL
  SELECT 'device_type', device_type_id::VARCHAR,
    CASE device_type_id WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '未知' END,
    {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY device_type_id
  UNION ALL
  SELECT 'os', os_id::VARCHAR,
    CASE os_id WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'wp' END,
    {FUNNEL_COUNTS_SQL} FROM ad_log GROUP BY os_id
)
"""

EXPORT_USERS_DELIMITED_SQL = """
SELECT user_id,
  concat_ws('|', coalesce(user_id::VARCHAR, 'null'), coalesce(username, 'null'),
            coalesce(name, 'null'), coalesce(age::VARCHAR, 'null'),
            coalesce(professional, 'null'), coalesce(city, 'null'),
            coalesce(sex, 'null')) AS line
FROM site_users
"""

CITY_COUNT_HISTORY_SQL = AD_LOG_SQL_CTE + """
, counts AS (SELECT province, city, count(*) AS ct FROM ad_log GROUP BY ALL)
SELECT * FROM counts UNION ALL SELECT * FROM counts
"""

REPEATED_LINE_AUDIT_SQL = AD_LOG_SQL_CTE + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY line) > 1 AS again,
         is_effective = 1 AND is_billing = 1 AND is_win = 1 AS paid
  FROM ad_log
)
SELECT province, city, count(*) AS lines, count(*) FILTER (WHERE again) AS repeats,
       count(*) FILTER (WHERE paid) AS charged, count(*) FILTER (WHERE paid AND again) AS charged_repeats
FROM numbered GROUP BY province, city
"""
