"""Helpers shared by the tests: a DuckDB connection over a data set folder and a
tolerant row comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW_TABLES = ["telemetry", "errors", "maint", "failures", "machines", "sensor_messages",
              "model_nodes"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(x):
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(x, decimal.Decimal):
        return float(x)
    return x


def rows_equal(spark_rows, duck_rows, key_len: int, rel: float = 1e-9):
    """Compare two row lists after sorting on the first ``key_len`` columns."""
    def k(r):
        return tuple((x is None, x) for x in r[:key_len])
    a = sorted([tuple(_norm(x) for x in r) for r in spark_rows], key=k)
    b = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=k)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
