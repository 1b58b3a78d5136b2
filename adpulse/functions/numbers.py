"""Numeric helpers for report measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def round_half_up(value: Column, scale: int) -> Column:
    """Round half away from zero on the decimal value (2.675 -> 2.68).

    Going through the shortest decimal text of the double (``cast`` to string)
    rounds what the reader sees, not the nearest binary fraction.
    """
    as_decimal = value.cast("string").cast("decimal(38,18)")
    return F.round(as_decimal, scale).cast("double")


def round_columns(df: DataFrame, cols: list[str], scale: int = 2) -> DataFrame:
    """Round the given measure columns of a report half-up to ``scale`` places."""
    return df.withColumns({c: round_half_up(F.col(c), scale) for c in cols})
