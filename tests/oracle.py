"""Compare a Spark result with a DuckDB statement of the same query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "postal_codes",
    "area_index",
    "area_population",
    "base_population",
    "census_profile",
    "requested_areas",
    "census_variables",
    "health_regions",
    "catchment_zones",
    "control_totals",
    "pop_projection",
    "census_history",
    "postal_updates",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, pd.Timestamp) and value == value.normalize():
        return value.date()
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]

    def sort_key(row):
        return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns in the same order and the same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    columns = list(actual.columns)
    a, e = _rows(actual, columns), _rows(expected, columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, (col, ra, re_)
                if va is not None:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)


def check_query(spark, query, sql: str, tables_dir: str) -> pd.DataFrame:
    actual = query(spark, tables_dir).toPandas()
    expected = duckdb_frame(tables_dir, sql)
    assert_same_rows(actual, expected)
    return actual
