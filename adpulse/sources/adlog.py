"""The raw ad-delivery log: comma-separated lines with positional fields.

A log line carries 44 comma-separated fields, of which 14 are known. The line is
split once, JVM-side in generated code, and the known positions are typed;
everything else is dropped at the first projection so later stages carry only
typed columns.

A line is valid when it has at least 43 fields (the last known position is 42)
and every known integer position holds a 32-bit integer once surrounding white
space is removed. Invalid lines go to a rejects output with a reason instead of
failing the job, unless the caller asks for strict parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Zero-based positions of the known integer fields of a log line.
INT_FIELDS = {
    2: "ad_order_id",
    8: "request_mode",
    17: "os_id",
    28: "network_id",
    30: "is_effective",
    31: "is_billing",
    34: "device_type_id",
    35: "process_node",
    39: "is_bid",
    42: "is_win",
}
# Zero-based positions of the known text fields, kept exactly as written.
TEXT_FIELDS = {
    14: "app_name",
    24: "province",
    25: "city",
    26: "carrier_id",
}
MIN_FIELDS = 43
#: Comma-separated integers with white space around them.
INTEGERS = r"^\s*[+-]?[0-9]+\s*(,\s*[+-]?[0-9]+\s*)*$"

# Column order of the typed log.
AD_LOG_COLUMNS = [
    "ad_order_id", "request_mode", "app_name", "os_id", "province", "city",
    "carrier_id", "network_id", "is_effective", "is_billing", "device_type_id",
    "process_node", "is_bid", "is_win",
]

_POSITION = {name: pos for pos, name in {**INT_FIELDS, **TEXT_FIELDS}.items()}


@dataclass
class ParsedLog:
    """Typed rows and rejected lines of one parse, both lazy."""

    valid: DataFrame
    rejects: DataFrame


def read_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read log files line by line into a single ``value`` column."""
    return spark.read.text(paths)


def _typed_line(value: Column) -> Column:
    """Struct of one raw line: 14 typed fields, field count, reject reason and the line."""
    parts = F.split(value, ",", -1)
    ints = {name: F.trim(F.get(parts, pos)).try_cast("int") for pos, name in INT_FIELDS.items()}
    # Casts accept control characters around a number, so the characters are tested too: once for all fields.
    any_bad_int = ~F.concat_ws(",", *[F.get(parts, pos) for pos in INT_FIELDS]).rlike(INTEGERS)
    for expr in ints.values():
        any_bad_int = any_bad_int | expr.isNull()
    n_fields = F.size(parts)
    reason = (
        F.when(n_fields < MIN_FIELDS, F.lit("fields"))
        .when(any_bad_int, F.lit("integer"))
    )
    fields = [(ints[name] if name in ints else F.get(parts, _POSITION[name])).alias(name)
              for name in AD_LOG_COLUMNS]
    return F.struct(*fields, n_fields.alias("_n_fields"), reason.alias("_reason"),
                    value.alias("line"))


def parsed_rows(lines: DataFrame, keep, value_col: str = "value") -> DataFrame:
    """Typed lines for which ``keep`` (a function of the line struct) holds.

    The struct is built in one projection, where code generation evaluates
    the shared split once per line. Rows are then kept by expanding a zero-
    or one-element array instead of a row filter: a filter would be pushed
    below the projection with the whole parse copied into its condition.
    """
    typed = lines.select(_typed_line(F.col(value_col)).alias("_r"))
    return typed.select(F.inline(F.filter(F.array("_r"), keep)))


def parse_ad_log(lines: DataFrame, value_col: str = "value", strict: bool = False,
                 keep_line: bool = False) -> ParsedLog:
    """Split a table of raw lines into typed log rows and rejects.

    With ``strict`` the valid output fails the job on the first bad line
    instead of skipping it. ``keep_line`` carries the raw text along with the
    typed columns (used by the per-line reports).
    """
    out_cols = AD_LOG_COLUMNS + (["line"] if keep_line else [])
    if strict:
        def keep(r):
            return F.when(r["_reason"].isNull(), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("bad ad-log line ("), r["_reason"],
                                       F.lit("): "), r["line"])).cast("boolean"))
    else:
        def keep(r):
            return r["_reason"].isNull()
    valid = parsed_rows(lines, keep, value_col).select(*out_cols)
    rejects = parsed_rows(lines, lambda r: r["_reason"].isNotNull(), value_col).select(
        F.col("line"), F.col("_n_fields").cast("int").alias("n_fields"),
        F.col("_reason").alias("reason"))
    return ParsedLog(valid=valid, rejects=rejects)
