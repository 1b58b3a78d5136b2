"""Display labels of the device dimensions of the ad log.

Each dictionary maps a code to its label; codes outside a dictionary get the
dimension's fallback. Lookups compile to CASE expressions, which stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Carrier code (text) -> label: China Mobile, China Unicom, China Telecom, unknown.
CARRIER_LABELS = {"1": "移动", "2": "联通", "3": "电信", "4": "未知"}
CARRIER_FALLBACK = None
# Network type code -> label; any other code is "unknown".
NETWORK_LABELS = {1: "2G", 2: "3G", 3: "wifi", 5: "4G"}
NETWORK_FALLBACK = "未知"
# Device type code -> label: phone, tablet; any other code is "unknown".
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板"}
DEVICE_TYPE_FALLBACK = "未知"
# Operating system code -> label; any other code is Windows Phone.
OS_LABELS = {1: "android", 2: "ios"}
OS_FALLBACK = "wp"


def label(code: Column, labels: dict, fallback: str | None) -> Column:
    """CASE expression mapping ``code`` through ``labels`` with a fallback."""
    expr = None
    for key, text in labels.items():
        expr = (F.when(code == F.lit(key), F.lit(text)) if expr is None
                else expr.when(code == F.lit(key), F.lit(text)))
    return expr.otherwise(F.lit(fallback).cast("string"))


def carrier_label(code: Column) -> Column:
    return label(code, CARRIER_LABELS, CARRIER_FALLBACK)


def network_label(code: Column) -> Column:
    return label(code, NETWORK_LABELS, NETWORK_FALLBACK)


def device_type_label(code: Column) -> Column:
    return label(code, DEVICE_TYPE_LABELS, DEVICE_TYPE_FALLBACK)


def os_label(code: Column) -> Column:
    return label(code, OS_LABELS, OS_FALLBACK)
