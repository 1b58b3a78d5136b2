"""Text column helpers: trimming, padding and packed ``key=value`` attributes.

Packed attributes are strings like ``product_status=0|weight_g=162``. A pair
counts when it splits on ``=`` into exactly two parts with a non-empty value
(``k=`` and ``k=a=b`` are skipped); for each key the first counted pair wins.
All of it compiles to array expressions, so it runs JVM-side per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, WHITESPACE, "")


def trim_commas(c: Column) -> Column:
    """Remove all leading and trailing commas; other characters stay."""
    return F.regexp_replace(c, r"^,+|,+$", "")


def pad_code(c: Column, width: int = 2) -> Column:
    """Left-pad short codes with zeros to ``width``; longer values stay as they are."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def clean_text_columns(df: DataFrame, trim: list[str] = (), pad: list[str] = ()) -> DataFrame:
    """Strip outer commas from ``trim`` columns and zero-pad ``pad`` columns."""
    changes = {c: trim_commas(F.col(c)) for c in trim}
    changes.update({c: pad_code(F.col(c)) for c in pad})
    return df.withColumns(changes)


def fields_filled(df: DataFrame, cols: list[str]) -> Column:
    """True when no field of ``cols`` is null or (for text) the empty string."""
    ok = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        field = F.col(c)
        filled = field.isNotNull()
        if types[c] == "string":
            filled = filled & (field != "")
        ok = ok & F.coalesce(filled, F.lit(False))
    return ok


def filter_required_fields(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, incomplete): a null or empty-string field is missing."""
    ok = fields_filled(df, cols)
    return df.where(ok), df.where(~ok)


def packed_pairs(packed: Column, delimiter: str = r"[|;]") -> Column:
    """Array of [key, value] arrays of the counted pairs, in order."""
    parts = F.transform(F.split(packed, delimiter, -1), lambda p: F.split(p, "=", -1))
    return F.filter(parts, lambda kv: (F.size(kv) == 2) & (F.get(kv, 1) != ""))


def packed_value(packed: Column, key: str, delimiter: str = r"[|;]") -> Column:
    """Value of the first counted pair with ``key``; null when absent."""
    matches = F.filter(packed_pairs(packed, delimiter), lambda kv: F.get(kv, 0) == F.lit(key))
    return F.get(F.get(matches, 0), 1)


def extract_attributes(df: DataFrame, col: str, keys: list[str],
                       delimiter: str = r"[|;]") -> DataFrame:
    """Add one text column per key, taken from the packed column ``col``."""
    return df.withColumns({k: packed_value(F.col(col), k, delimiter) for k in keys})


def set_packed_value(packed: Column, key: str, value: str, delimiter: str = r"[|;]") -> Column:
    """Rewrite the first pair whose text before ``=`` is ``key``; rejoin all pairs with ``|``.

    A missing key is never added. Null stays null.
    """
    pairs = F.split(packed, delimiter, -1)
    keys = F.transform(pairs, lambda p: F.substring_index(p, "=", 1))
    pos = F.array_position(keys, F.lit(key))
    new_pair = F.lit(f"{key}={value}")
    rewritten = F.transform(pairs, lambda p, i: F.when(i + 1 == pos, new_pair).otherwise(p))
    return F.when(packed.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(rewritten, "|"))


def first_packed_value(params: str, key: str, delimiter: str = "|") -> str | None:
    """Scalar form of :func:`packed_value` for a job parameter string."""
    for pair in params.split(delimiter):
        kv = pair.split("=")
        if len(kv) == 2 and kv[1] != "" and kv[0] == key:
            return kv[1]
    return None
