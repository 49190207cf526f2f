"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["vaccination_reports", "case_reports", "indicator_reports", "case_file_lines",
          "feed_documents", "country_codes"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{round(v, 6):.6f}")
                 for v in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    return sorted([tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)], key=_sort_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                     abs_tol: float = 1e-6, rel_tol: float = 1e-9) -> None:
    """Multiset equality with float tolerance; rows are matched by ``key`` or by sorting."""
    actual = spark_df.toPandas()
    columns = list(actual.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if key:
        a = {tuple(_norm(v) for v in r[:len(key)]): r for r in rows_of(actual, key + [c for c in columns if c not in key])}
        e = {tuple(_norm(v) for v in r[:len(key)]): r for r in rows_of(expected, key + [c for c in columns if c not in key])}
        assert set(a) == set(e), sorted(set(a) ^ set(e), key=str)[:10]
        pairs = [(a[k], e[k]) for k in a]
    else:
        pairs = list(zip(rows_of(actual, columns), rows_of(expected, columns)))
    bad = []
    for ra, re_ in pairs:
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad.append((ra, re_))
                break
    assert not bad, bad[:3]
