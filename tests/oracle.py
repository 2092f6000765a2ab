"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal(1).scaleb(v.as_tuple().exponent))
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, digits: int = 9, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, ordered: bool = False, digits: int = 9):
    got = normalise([tuple(r) for r in df.collect()], digits, ordered)
    want = normalise(duckdb_rows(data_dir, sql), digits, ordered)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences (spark, sql): {diff}")
