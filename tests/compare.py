"""Compare a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
from pyspark.sql import DataFrame

from schoolpulse.sources.schemas import SCHEMAS


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return json.dumps([norm(v) for v in value], sort_keys=True)
    if isinstance(value, dict):
        return json.dumps({k: norm(v) for k, v in value.items()}, sort_keys=True)
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_as_sql(df: DataFrame, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\nspark : {g}\nduckdb: {w}"
