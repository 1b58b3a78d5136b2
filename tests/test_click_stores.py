"""Jobs that correct and audit stored results, the attribution and audience reports, and safe replacement."""

import pytest
from pyspark.sql import functions as F

from adpulse.plans import behavior as b
from adpulse.plans import clicks as c
from adpulse.plans import reports as r
from adpulse.plans import streams as st
from adpulse.sources.table_set import TableSet
from oracle import assert_matches_sql

CASES = [
    (r.city_count_history_report, r.CITY_COUNT_HISTORY_SQL),
    (r.repeated_line_audit_report, r.REPEATED_LINE_AUDIT_SQL),
    (c.restate_click_reports_report, c.RESTATE_CLICK_REPORTS_SQL),
    (c.audit_user_click_store_report, c.AUDIT_USER_CLICK_STORE_SQL),
    (c.ad_payment_attribution_report, c.AD_PAYMENT_ATTRIBUTION_SQL),
    (c.ad_audience_report, c.AD_AUDIENCE_SQL),
    (b.retention_report_run_report, b.RETENTION_REPORT_RUN_SQL),
    (b.search_keyword_outcomes_report, b.SEARCH_KEYWORD_OUTCOMES_SQL),
    (b.unpaid_orders_report, b.UNPAID_ORDERS_SQL),
    (b.page_conversion_report, b.PAGE_CONVERSION_SQL),
    (st.stream_user_ad_clicks_watermarked_report, st.STREAM_USER_AD_CLICKS_WATERMARKED_SQL),
    (st.resume_click_stream_report, st.STREAM_GEO_AD_CLICKS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_results_match_sql(spark, data_root, query, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, root), root, sql)


def test_a_failed_replacement_leaves_all_old_tables(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace(a=spark.range(3), b=spark.range(4))
    broken = spark.range(5).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        tables.replace(a=spark.range(1), b=broken)
    again = TableSet(spark, str(tmp_path))
    assert (again.read("a").count(), again.read("b").count()) == (3, 4)
    # A new version may read the one that it replaces; other tables stay.
    for _ in range(3):
        again.replace(a=again.read("a").unionByName(spark.range(1)))
    assert (again.read("a").count(), tables.read("b").count()) == (6, 4)


def test_audit_by_hand(spark):
    clicks = spark.sql("""SELECT DATE'2026-03-02' AS day, u AS user_id, 1L AS ad_id
                          FROM VALUES (1L), (1L), (2L), (3L), (5L) AS t(u)""")
    store = spark.createDataFrame([("2026-03-02", 1, 1, 2), ("2026-03-02", 2, 1, 7), ("2026-03-02", 3, 1, 1), ("2026-03-02", 3, 1, 1),
                                   ("2026-03-02", 4, 1, 1), ("2026-03-01", 9, 1, 1)],
                                  "date string, user_id long, ad_id long, click_count int")
    got = {tuple(x)[1:] for x in c.audited_user_click_store(clicks, store).collect()}
    # wrong count, repeated, surplus and missing
    assert got == {(2, 1, 1, 7, 1), (3, 1, 2, 2, 1), (4, 1, 1, 1, 0), (5, 1, 0, 0, 1)}
