"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import datetime as dt
import math
import os

import duckdb
import pandas as pd


class Result:
    def __init__(self, columns, data):
        self.columns = columns
        self.data = data

    def itertuples(self, index=False):
        return iter(self.data)


def duck(root: str, sql: str) -> Result:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` below ``root`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df) -> list[tuple]:
    if isinstance(df, Result):
        return [tuple(_norm(v) for v in rec) for rec in df.data]
    return [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]


def spark_rows(sdf) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in sdf.collect()]


def _key(t):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in t)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Equal as multisets (or lists when ``ordered``); floats compare to 1e-9."""
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)


def assert_matches_sql(sdf, root: str, sql: str, ordered: bool = False) -> None:
    expected = duck(root, sql)
    assert list(sdf.columns) == list(expected.columns), (sdf.columns, list(expected.columns))
    assert_same_rows(spark_rows(sdf), rows(expected), ordered)
