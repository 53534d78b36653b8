"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(directory)):
        t, kind = os.path.splitext(name)
        path = os.path.join(directory, name)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """'' when the two multisets of rows agree, else a short description."""
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return f"rows {len(a)} vs {len(b)}; only spark {list(sa - sb)[:limit]}; only sql {list(sb - sa)[:limit]}"
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"width {len(x)} vs {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if abs(u - v) > 1e-6 * max(1.0, abs(v)):
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
    return "" if not bad else f"{len(bad)} rows differ, e.g. {bad[:limit]}"
