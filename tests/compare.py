"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

VIEWS = ("crash_rows", "vehicle_rows", "person_rows", "crash_event_rows", "distract_rows", "drug_test_rows", "further_rows",
         "file_listing", "ingest_ledger", "run_marks", "law_pages", "robots_files", "crash_archives")


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        path = os.path.join(base, f"{v}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _is_missing(x) -> bool:
    if x is None:
        return True
    if isinstance(x, (list, tuple)) or (hasattr(x, "ndim") and getattr(x, "ndim", 0) > 0):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _norm(v):
    if _is_missing(v):
        return None
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 9)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=cols)
    return cols, rows_of(pdf, cols)


def assert_same(spark_df, ref: pd.DataFrame) -> None:
    cols, got = spark_rows(spark_df)
    assert list(ref.columns) == cols, (list(ref.columns), cols)
    want = rows_of(ref, cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
