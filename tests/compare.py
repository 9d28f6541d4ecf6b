"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("shop", "sku", "voucher_order", "voucher_click", "traffic_log", "shop_metric")


def duck(location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6f}") for v in row)


def rows_equal(left, right, rel=1e-9):
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return False, f"row {i} col {j}: {u!r} != {v!r}"
                continue
            if isinstance(u, float) or isinstance(v, float):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False, f"row {i} col {j}: {u!r} != {v!r}"
            elif isinstance(u, Decimal) or isinstance(v, Decimal):
                if Decimal(str(u)) != Decimal(str(v)):
                    return False, f"row {i} col {j}: {u!r} != {v!r}"
            elif u != v:
                return False, f"row {i} col {j}: {u!r} != {v!r}"
    return True, ""


def compare(spark_df, con, sql: str):
    """Compare column names and rows; returns (ok, message)."""
    got = spark_df.collect()
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    if list(spark_df.columns) != names:
        return False, f"columns {spark_df.columns} != {names}"
    return rows_equal([tuple(r) for r in got], want)


_SPARK_TO_DUCK = {"bigint": "BIGINT", "int": "INTEGER", "tinyint": "TINYINT", "smallint": "SMALLINT",
                  "string": "VARCHAR", "double": "DOUBLE", "date": "DATE", "timestamp_ntz": "TIMESTAMP",
                  "timestamp": "TIMESTAMP WITH TIME ZONE", "boolean": "BOOLEAN"}


def types_equal(spark_df, con, sql: str):
    """Compare each column's Spark type with the DuckDB result type of the statement."""
    duck_types = [str(t) for t in con.sql(sql).types]
    for field, want in zip(spark_df.schema.fields, duck_types):
        got = field.dataType.simpleString()
        got = _SPARK_TO_DUCK.get(got, got.upper())
        if got != want:
            return False, f"{field.name}: {got} != {want}"
    return True, ""
