"""The delivery funnel: request, bid, win, impression and click counts.

The funnel is defined once, as nine row predicates over the typed ad log, and
every report is that funnel grouped by some dimensions. All measures are
conditional counts, so they aggregate partially on the map side and only one
row per group and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels
from adpulse.functions.numbers import safe_ratio

FUNNEL_MEASURES = [
    "original_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "ad_cost", "ad_charge",
]
RATE_COLUMNS = ["win_rate", "click_rate"]


def funnel_conditions() -> dict[str, Column]:
    """The predicate behind each funnel measure, over typed log columns."""
    mode, node = F.col("request_mode"), F.col("process_node")
    eff, bill = F.col("is_effective") == 1, F.col("is_billing") == 1
    bid, win = F.col("is_bid") == 1, F.col("is_win") == 1
    won = eff & bill & win
    return {
        "original_requests": (mode == 1) & (node >= 1),
        "valid_requests": (mode == 1) & (node >= 2),
        "ad_requests": (mode == 1) & (node >= 3),
        "bids": eff & bill & bid,
        "wins": won & (F.col("ad_order_id") != 0),
        "impressions": (mode == 2) & eff,
        "clicks": (mode == 3) & eff,
        # Cost and charge are both counts of won, billed, effective rows.
        "ad_cost": won,
        "ad_charge": won,
    }


def funnel_flags(log: DataFrame) -> DataFrame:
    """Add the nine 0/1 funnel indicators (INT) to each log row."""
    return log.withColumns({
        name: F.when(cond, F.lit(1)).otherwise(F.lit(0))
        for name, cond in funnel_conditions().items()
    })


def funnel_aggregates() -> list[Column]:
    return [F.count_if(cond).alias(name) for name, cond in funnel_conditions().items()]


def with_rates(report: DataFrame) -> DataFrame:
    """Win rate (wins / bids) and click rate (clicks / impressions); 0.0 on a 0 base."""
    return report.withColumns({
        "win_rate": safe_ratio(F.col("wins"), F.col("bids")),
        "click_rate": safe_ratio(F.col("clicks"), F.col("impressions")),
    })


def funnel(log: DataFrame, dims: list[str | Column], rates: bool = True) -> DataFrame:
    """Funnel counts grouped by ``dims``, optionally with the two rates."""
    report = log.groupBy(*dims).agg(*funnel_aggregates())
    return with_rates(report) if rates else report


def with_device_labels(log: DataFrame) -> DataFrame:
    """Add carrier, network, device_type and os labels from their codes."""
    return log.withColumns({
        "carrier": labels.carrier_label(F.col("carrier_id")),
        "network": labels.network_label(F.col("network_id")),
        "device_type": labels.device_type_label(F.col("device_type_id")),
        "os": labels.os_label(F.col("os_id")),
    })


def _report(df: DataFrame, dims: list[str]) -> DataFrame:
    return df.select(*dims, *FUNNEL_MEASURES, *RATE_COLUMNS)


def region_funnel(log: DataFrame) -> DataFrame:
    """Funnel and rates per exact (province, city)."""
    return _report(funnel(log, ["province", "city"]), ["province", "city"])


def carrier_funnel(log: DataFrame) -> DataFrame:
    """Funnel per raw carrier code, labelled after aggregation."""
    report = funnel(log, ["carrier_id"]).withColumn(
        "carrier", labels.carrier_label(F.col("carrier_id")))
    return _report(report, ["carrier_id", "carrier"])


def network_funnel(log: DataFrame) -> DataFrame:
    """Funnel per network label; unmapped codes share the fallback label."""
    labelled = log.withColumn("network", labels.network_label(F.col("network_id")))
    return _report(funnel(labelled, ["network"]), ["network"])


def device_type_funnel(log: DataFrame) -> DataFrame:
    """Funnel per raw device type code, labelled after aggregation."""
    report = funnel(log, ["device_type_id"]).withColumn(
        "device_type", labels.device_type_label(F.col("device_type_id")))
    return _report(report, ["device_type_id", "device_type"])


def os_funnel(log: DataFrame) -> DataFrame:
    """Funnel per raw OS code, labelled after aggregation."""
    report = funnel(log, ["os_id"]).withColumn("os", labels.os_label(F.col("os_id")))
    return _report(report, ["os_id", "os"])


def media_funnel(log: DataFrame) -> DataFrame:
    """Funnel counts per exact app name, without rates."""
    return funnel(log, ["app_name"], rates=False).select("app_name", *FUNNEL_MEASURES)


def city_counts(log: DataFrame) -> DataFrame:
    """Number of log rows per exact (province, city)."""
    return log.groupBy("province", "city").agg(F.count(F.lit(1)).alias("ct"))


# Report name -> the dimension columns it groups by, for the one-pass suite.
SUITE_REPORTS = {
    "region": ["province", "city"],
    "carrier": ["carrier_id"],
    "network": ["network"],
    "device_type": ["device_type_id"],
    "os": ["os_id"],
    "app": ["app_name"],
}


def funnel_suite(log: DataFrame, reports: dict[str, list[str]] | None = None) -> DataFrame:
    """Several funnel reports from a single scan, as grouping sets.

    One Expand feeds one partial aggregate, so the log is read and shuffled
    once for all reports. ``report`` tells the reports apart; ``dim1``/``dim2``
    hold the grouping values as text (``dim2`` only for two-column reports).
    """
    reports = reports or SUITE_REPORTS
    all_dims = []
    for dims in reports.values():
        all_dims += [d for d in dims if d not in all_dims]
    prepared = log.select(
        *[labels.network_label(F.col("network_id")).alias("network") if d == "network"
          else F.col(d) for d in all_dims],
        *[F.when(c, F.lit(1)).otherwise(F.lit(0)).alias(n)
          for n, c in funnel_conditions().items()],
    )
    grouped = prepared.groupingSets(
        [[F.col(d) for d in dims] for dims in reports.values()],
        *[F.col(d) for d in all_dims],
    ).agg(*[F.sum(m).alias(m) for m in FUNNEL_MEASURES],
          *[F.grouping(d).alias(f"_g_{d}") for d in all_dims])

    report = None
    for name, dims in reports.items():
        cond = F.col(f"_g_{dims[0]}") == 0
        report = F.when(cond, F.lit(name)) if report is None else report.when(cond, F.lit(name))
    dim1 = F.coalesce(*[
        F.when(F.col(f"_g_{dims[0]}") == 0, F.col(dims[0]).cast("string"))
        for dims in reports.values()
    ])
    dim2 = None
    for dims in reports.values():
        if len(dims) > 1:
            part = F.when(F.col(f"_g_{dims[0]}") == 0, F.col(dims[1]).cast("string"))
            dim2 = part if dim2 is None else F.coalesce(dim2, part)
    dim2 = dim2 if dim2 is not None else F.lit(None).cast("string")
    out = grouped.select(report.alias("report"), dim1.alias("dim1"), dim2.alias("dim2"),
                         *FUNNEL_MEASURES)
    return with_rates(out)


def all_funnels(log: DataFrame) -> DataFrame:
    """The six funnel reports (region, carrier, network, device type, OS, app) in one pass."""
    return funnel_suite(log, SUITE_REPORTS)


# Device reports of the device job: report name -> the table it replaces.
DEVICE_REPORT_TABLES = {
    "carrier": "operator",
    "network": "networkType",
    "device_type": "deviceType",
    "os": "platformType",
}
DEVICE_SUITE = {name: SUITE_REPORTS[name] for name in DEVICE_REPORT_TABLES}


def device_report_rows(log: DataFrame) -> DataFrame:
    """The four device reports in one pass, as (report, code, label, counts, rates).

    ``code`` is the grouping text (the label for the network report, the raw
    code otherwise); ``label`` its display label.
    """
    suite = funnel_suite(log, DEVICE_SUITE)
    code = F.col("dim1")
    label = (
        F.when(F.col("report") == "carrier", labels.carrier_label(code))
        .when(F.col("report") == "network", code)
        .when(F.col("report") == "device_type", labels.device_type_label(code.cast("int")))
        .otherwise(labels.os_label(code.cast("int")))
    )
    return suite.select("report", code.alias("code"), label.alias("label"),
                        *FUNNEL_MEASURES, *RATE_COLUMNS)
