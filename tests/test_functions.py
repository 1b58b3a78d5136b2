"""Column helpers, staging round trips and sinks, on small hand-built rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adpulse.functions.dates import parse_date_key
from adpulse.functions.numbers import round_half_up, safe_ratio
from adpulse.functions.text import clean_text_columns, pad_code
from adpulse.operators import clicks as ck
from adpulse.plans import reports as r
from adpulse.session import staged
from adpulse.sources import sinks
from adpulse.sources.adlog import AD_LOG_COLUMNS, INT_FIELDS, parse_ad_log
from adpulse.sources.clicks import parse_click_records


def test_pad_and_trim(spark):
    df = spark.createDataFrame([("1", ",3,4,"), ("12", "5"), ("123", None), (None, ",")],
                               "code string, ids string")
    out = clean_text_columns(df, trim=["ids"], pad=["code"]).collect()
    assert [(x.code, x.ids) for x in out] == [("01", "3,4"), ("12", "5"), ("123", None),
                                              (None, "")]
    assert df.select(pad_code(F.lit("7")).alias("p")).first().p == "07"


def test_round_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1 / 3,), (-2.675,), (None,)], "v double")
    got = [x.r for x in df.select(round_half_up(F.col("v"), 2).alias("r")).collect()]
    assert got == [2.68, 0.13, 0.33, -2.68, None]
    ratio = spark.range(1).select(safe_ratio(F.lit(1), F.lit(0)).alias("a"),
                                  safe_ratio(F.lit(1), F.lit(4)).alias("b")).first()
    assert (ratio.a, ratio.b) == (0.0, 0.25)


def test_date_keys(spark):
    df = spark.createDataFrame([("20260302",), ("20261302",), ("2026032",)], "k string")
    got = [x.d for x in df.select(parse_date_key(F.col("k")).alias("d")).collect()]
    assert got == [dt.date(2026, 3, 2), None, None]


def _clicks(spark, values):
    data = [(0, i, dt.datetime(2026, 3, 3, 1), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "kafka_partition int, kafka_offset bigint, "
                                     "arrival_ts timestamp, value string")
    return parse_click_records(df).clicks


def test_time_buckets_at_every_grain(spark):
    # 2026-03-02 09:05:07.123 UTC, made up for the test
    clicks = _clicks(spark, ["1772442307123 P C 1 1"])
    got = {g: ck.time_bucket_counts(clicks, g).first().bucket for g in ck.TIME_BUCKET_PATTERNS}
    assert got == {"day": "2026-03-02", "daykey": "20260302", "hour": "2026-03-02_09",
                   "minute": "202603020905", "second": "2026-03-02 09:05:07"}


def test_relative_day_defaults_to_today(spark):
    today_ms = int(dt.datetime.combine(dt.datetime.now(dt.timezone.utc).date(), dt.time(12),
                                       tzinfo=dt.timezone.utc).timestamp() * 1000)
    clicks = _clicks(spark, [f"{today_ms} P C 1 1", f"{today_ms - 86_400_000} P C 1 1"])
    assert ck.filter_relative_day(clicks, "day", 0).count() == 1
    assert ck.filter_relative_day(clicks, "day", 1).count() == 1


def test_delimited_text_round_trip(spark):
    df = spark.createDataFrame([(1, "a b", None), (2, "", "ü")], "id int, x string, y string")
    path = os.path.join(tempfile.mkdtemp(prefix="delim-"), "out")
    sinks.write_delimited_text(df, ["id", "x", "y"], path)
    assert sorted(x.value for x in spark.read.text(path).collect()) == ["1|a b|null", "2||ü"]


def test_stage_text_log_round_trip(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/ad_log_lines.parquet")
    base = tempfile.mkdtemp(prefix="stage-")
    src = os.path.join(base, "raw")
    lines.write.text(src)
    tables = r.stage_text_log(spark, src, os.path.join(base, "typed"))
    staged = r.read_staged_log(spark, tables.path("ad_log"))
    expected = parse_ad_log(lines)
    assert staged.columns == AD_LOG_COLUMNS
    assert staged.exceptAll(expected.valid).count() == 0
    assert expected.valid.exceptAll(staged).count() == 0
    n_rejects = tables.read("ad_log_rejects").count()
    assert n_rejects == expected.rejects.count() > 0
    assert staged.count() + n_rejects == lines.count()
    # A one-column staging (lines kept as text in Parquet) is parsed on read.
    raw_parquet = os.path.join(base, "untyped")
    lines.write.parquet(raw_parquet)
    assert r.read_staged_log(spark, raw_parquet).count() == staged.count()


def test_naive_times_are_utc_whatever_the_local_zone(spark):
    import time

    from adpulse.functions.dates import utc_literal

    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        col = utc_literal(dt.datetime(2026, 3, 3, 0, 0)).alias("t")
    finally:
        os.environ["TZ"] = before or "UTC"
        time.tzset()
    micros = spark.range(1).select(F.unix_micros(col).alias("m")).first().m
    assert micros == 1772496000 * 1_000_000


def test_integers_hold_no_control_characters(spark):
    fields = [""] * 44
    for position in INT_FIELDS:
        fields[position] = "5"

    def line(position, text):
        return ",".join([*fields[:position], text, *fields[position + 1:]])

    good = [line(p, t) for p in INT_FIELDS for t in (" 5", "-7\t", "+0")]
    bad = [line(p, t) for p in INT_FIELDS for t in ("5\x01", "\x005", "5 5", "", "3000000000", "5.0")]
    parsed = parse_ad_log(spark.createDataFrame([(x,) for x in good + bad], "value string"))
    assert parsed.valid.count() == len(good)
    assert sorted(x.line for x in parsed.rejects.collect()) == sorted(bad)


def test_staged_tables_are_deleted_once_done_with(spark):
    first = staged(spark.range(3), "first")
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    second = staged(first.where("id > 0"), "second", done=[first])
    assert sorted(r.id for r in second.collect()) == [1, 2]
    assert not os.path.exists(folder)
