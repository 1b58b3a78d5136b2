"""Ad-log reports against their DuckDB statements, plus hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from adpulse.operators import funnel as fn
from adpulse.plans import reports as r
from adpulse.sources.adlog import parse_ad_log
from oracle import assert_matches_sql, assert_same_rows, spark_rows

CASES = [
    (r.region_funnel_report, r.REGION_FUNNEL_SQL),
    (r.carrier_funnel_report, r.CARRIER_FUNNEL_SQL),
    (r.network_funnel_report, r.NETWORK_FUNNEL_SQL),
    (r.device_type_funnel_report, r.DEVICE_TYPE_FUNNEL_SQL),
    (r.os_funnel_report, r.OS_FUNNEL_SQL),
    (r.media_funnel_report, r.MEDIA_FUNNEL_SQL),
    (r.all_funnels_report, r.ALL_FUNNELS_SQL),
    (r.staged_all_funnels_report, r.ALL_FUNNELS_SQL),
    (r.city_counts_report, r.CITY_COUNTS_SQL),
    (r.rounded_region_funnel_report, r.ROUNDED_REGION_FUNNEL_SQL),
    (r.ad_log_etl_report, r.AD_LOG_ETL_SQL),
    (r.ad_log_rejects_report, r.AD_LOG_REJECTS_SQL),
    (r.funnel_flags_report, r.FUNNEL_FLAGS_SQL),
    (r.decode_device_labels_report, r.DECODE_DEVICE_LABELS_SQL),
    (r.device_report_run_report, r.DEVICE_REPORT_RUN_SQL),
    (r.export_region_report_csv_report, r.REGION_FUNNEL_SQL),
    (r.export_users_delimited_report, r.EXPORT_USERS_DELIMITED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, query, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, root), root, sql)


def test_ordered_preview_keeps_order(spark, sf):
    assert_matches_sql(r.ordered_report_preview_report(spark, sf), sf,
                       r.ORDERED_REPORT_PREVIEW_SQL, ordered=True)


def _line(fields: dict) -> str:
    parts = [""] * 44
    for pos, val in fields.items():
        parts[pos] = str(val)
    return ",".join(parts)


def _log_line(city, mode, node, eff, bill, bid, win, order, carrier="1", network=1,
              device=1, os_id=1):
    return _line({2: order, 8: mode, 14: "app", 17: os_id, 24: "P", 25: city, 26: carrier,
                  28: network, 30: eff, 31: bill, 34: device, 35: node, 39: bid, 42: win})


def test_small_funnel_by_hand(spark):
    rows = [
        ("A", 1, 1, 0, 0, 0, 0, 0), ("A", 1, 2, 1, 1, 1, 0, 0), ("A", 1, 3, 1, 1, 1, 1, 7),
        ("A", 1, 4, 1, 1, 1, 1, 0), ("A", 2, 0, 1, 0, 0, 0, 7), ("A", 2, 0, 1, 0, 0, 0, 7),
        ("A", 3, 0, 1, 0, 0, 0, 7), ("A", 3, 0, 0, 0, 0, 0, 7), ("B", 1, 0, 1, 1, 0, 1, 7),
        ("B", 3, 0, 1, 0, 0, 0, 7),
    ]
    lines = spark.createDataFrame([(_log_line(*x),) for x in rows], "value string")
    report = fn.region_funnel(parse_ad_log(lines).valid).drop("province")
    assert_same_rows(spark_rows(report), [
        ("A", 4, 3, 2, 3, 1, 2, 1, 2, 2, 1 / 3, 0.5),
        ("B", 0, 0, 0, 0, 1, 0, 1, 1, 1, 0.0, 0.0),
    ])


def test_unmapped_codes_and_bad_lines(spark):
    lines = spark.createDataFrame([
        (_log_line("New Town", 1, 1, 1, 1, 1, 1, 1, carrier="0", network=0, os_id=3),),
        (_log_line("New Town", 1, 1, 1, 1, 1, 1, 1, carrier="5", network=6, os_id=4),),
        (_log_line("X", 1, 1, 1, 1, 1, 1, 1, network=4).replace(",1,", ",x,", 1),),
        (",".join(["1"] * 20),),
        ("",),
        (_log_line("Y", 1, " 2", 1, 1, 1, 1, 1) + ",extra",),
    ], "value string")
    parsed = parse_ad_log(lines)
    log = parsed.valid
    carriers = {(r.carrier_id, r.carrier) for r in fn.carrier_funnel(log).collect()}
    assert {("0", None), ("5", None)} <= carriers
    networks = [r.network for r in fn.network_funnel(log).collect()]
    assert networks.count("未知") == 1
    os_rows = [(r.os_id, r.os) for r in fn.os_funnel(log).collect()]
    assert (3, "wp") in os_rows and (4, "wp") in os_rows
    assert ("P", "New Town", 2) in {tuple(r) for r in fn.city_counts(log).collect()}
    reasons = sorted((r.n_fields, r.reason) for r in parsed.rejects.collect())
    assert reasons == [(1, "fields"), (20, "fields"), (44, "integer")]
    assert log.where(F.col("city") == "Y").first().process_node == 2


def test_strict_parse_fails_on_bad_line(spark):
    lines = spark.createDataFrame([(_log_line("A", 1, 1, 1, 1, 1, 1, 1),), ("bad",)],
                                  "value string")
    with pytest.raises(Exception):
        parse_ad_log(lines, strict=True).valid.collect()


def test_all_funnels_agree_with_single_reports(spark, sf):
    suite = r.all_funnels_report(spark, sf)
    totals = suite.groupBy("report").agg(*[F.sum(m).alias(m) for m in fn.FUNNEL_MEASURES])
    distinct_totals = {tuple(row[1:]) for row in totals.collect()}
    assert len(distinct_totals) == 1
    single = r.region_funnel_report(spark, sf)
    region = suite.where("report = 'region'").select(
        F.col("dim1").alias("province"), F.col("dim2").alias("city"),
        *fn.FUNNEL_MEASURES, *fn.RATE_COLUMNS)
    assert_same_rows(spark_rows(region), spark_rows(single))


def test_failed_strict_staging_keeps_the_previous_table(spark, tmp_path):
    from adpulse.plans.reports import stage_ad_log
    from adpulse.sources.table_set import TableSet

    tables = TableSet(spark, str(tmp_path))
    tables.replace(ad_log=spark.range(3))
    # A made-up line with too few fields.
    with pytest.raises(Exception, match="."):
        stage_ad_log(spark.createDataFrame([("a,b",)], "value string"), tables, strict=True)
    assert tables.read("ad_log").count() == 3
