"""Click-topic records: ``epoch_ms province city user_id ad_id`` as text.

Records arrive from the message bus with their partition, offset and bus time.
A record read twice is an identical row with the same (partition, offset), so
the pair is the record's identity; producer retries carry new offsets and are
separate clicks.

All calendar values derive from ``epoch_ms`` arithmetically, so the UTC day and
minute do not depend on the session zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ["kafka_partition", "kafka_offset"]
CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "click_ts", "province", "city",
                 "user_id", "ad_id", "arrival_ts"]

#: First and last epoch millisecond of the years 1 to 9999, which dates can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000


@dataclass
class ParsedClicks:
    clicks: DataFrame
    rejects: DataFrame


def floor_ms(epoch_ms: Column, unit_ms: int) -> Column:
    return epoch_ms - F.pmod(epoch_ms, F.lit(unit_ms))


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.to_date(F.timestamp_millis(epoch_ms))


def utc_minute(epoch_ms: Column) -> Column:
    """Start of the UTC minute of an epoch-millisecond value, as a timestamp."""
    return F.timestamp_millis(floor_ms(epoch_ms, MS_PER_MINUTE))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_millis(floor_ms(F.unix_millis(ts), MS_PER_HOUR))


def _integer(token: Column) -> Column:
    """The token as a 64-bit integer; null when it has other characters than sign and digits."""
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token).try_cast("bigint")


def parse_columns(value: Column) -> list[Column]:
    """Expressions that split and type one record value."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    tokens = F.split(trimmed, r"\s+", -1)
    n_tokens = F.when(value.isNull() | (trimmed == ""), F.lit(0)).otherwise(F.size(tokens))
    epoch_ms, user_id, ad_id = (_integer(F.get(tokens, k)) for k in (0, 3, 4))
    reason = (
        F.when(n_tokens != 5, F.lit("tokens"))
        .when(epoch_ms.isNull() | user_id.isNull() | ad_id.isNull(), F.lit("integer"))
        .when(~epoch_ms.between(FIRST_MS, LAST_MS), F.lit("time"))
    )
    return [
        epoch_ms.alias("epoch_ms"),
        F.get(tokens, 1).alias("province"),
        F.get(tokens, 2).alias("city"),
        user_id.alias("user_id"),
        ad_id.alias("ad_id"),
        reason.alias("_reason"),
    ]


def _typed_record(value: Column) -> Column:
    """Struct of one record value: typed tokens and the reject reason."""
    return F.struct(*parse_columns(value))


def parse_click_records(messages: DataFrame, dedupe: bool = True) -> ParsedClicks:
    """Type click records; unparseable ones go to ``rejects`` with a reason.

    Reasons: ``tokens`` (not five), ``integer`` (a time, user or ad that is none) and
    ``time`` (outside the years 1 to 9999, such as microseconds given as milliseconds).
    ``dedupe`` keeps one row per (partition, offset). Copies are identical rows,
    so the key is evenly spread and the partial (map-side) dedupe removes most
    copies before the shuffle. Each value is parsed once in a generated
    projection; rows are then kept by expanding a zero- or one-element array,
    because a row filter would be pushed below the projection with the parse
    copied into its condition.
    """
    base = messages.dropDuplicates(RECORD_KEY) if dedupe else messages
    passthrough = ["kafka_partition", "kafka_offset", "arrival_ts", "value"]
    typed = base.select(*passthrough, _typed_record(F.col("value")).alias("_r"))

    def rows(keep):
        # Columns beside the generator stay prunable when a report does not use them.
        return typed.select(*passthrough, F.inline(F.filter(F.array("_r"), keep)))

    clicks = rows(lambda r: r["_reason"].isNull()).select(
        "kafka_partition", "kafka_offset",
        F.timestamp_millis("epoch_ms").alias("click_ts"),
        "province", "city", "user_id", "ad_id", "arrival_ts", "epoch_ms",
        utc_day(F.col("epoch_ms")).alias("day"),
    )
    rejects = rows(lambda r: r["_reason"].isNotNull()).select(
        "kafka_partition", "kafka_offset", "value", F.col("_reason").alias("reason"))
    return ParsedClicks(clicks=clicks, rejects=rejects)


def parsed_clicks(messages: DataFrame) -> DataFrame:
    """Distinct parsed clicks with ``click_ts``, ``epoch_ms`` and UTC ``day``."""
    return parse_click_records(messages).clicks
