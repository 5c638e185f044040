"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("incident_reports", "scoring_requests", "prediction_history", "ui_vocabulary")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same(spark_df, source_dir: str, sql: str, ordered: bool = False) -> None:
    """Same column names and the same rows (as a multiset unless ``ordered``)."""
    columns, expected = duckdb_rows(source_dir, sql)
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got_n = [tuple(_norm(v) for v in r) for r in got]
        exp_n = [tuple(_norm(v) for v in r) for r in expected]
    else:
        got_n, exp_n = normalised(got), normalised(expected)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for g, e in zip(got_n, exp_n):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (int, float)):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
