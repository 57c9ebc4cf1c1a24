"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return str(decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.0001")))
    if isinstance(v, int):
        return str(decimal.Decimal(v).quantize(decimal.Decimal("0.0001")))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(df, con, sql, allow_empty=False):
    got = sorted(rows_of_spark(df), key=_key)
    want = sorted(rows_of_sql(con, sql), key=_key)
    if not allow_empty:
        assert want, "the SQL result is empty; the comparison would prove nothing"
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
