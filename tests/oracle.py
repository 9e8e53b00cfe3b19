"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("book_files", "text_lines", "similarity_requests", "file_events")


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(folder: str, sql: str) -> pd.DataFrame:
    return _connect(folder).execute(sql).df()


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cursor = _connect(folder).execute(sql)
    return [d[0] for d in cursor.description], cursor.fetchall()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item"):
        value = value.item()
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for row in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in row))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(actual) != len(expected):
        return False, f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for x, y in zip(a, e):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""


def assert_matches(spark_df, folder: str, sql: str, rel: float = 1e-9) -> None:
    """The Spark frame and the SQL give the same columns and the same rows."""
    names, expected = duck_rows(folder, sql)
    actual = spark_df.toPandas()
    assert list(actual.columns) == names, (list(actual.columns), names)
    cols = list(actual.columns)
    expected = [tuple(_normal(v) for v in row) for row in expected]
    ok, why = same_rows(_rows(actual, cols), expected, rel)
    assert ok, why
