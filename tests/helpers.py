"""Shared test helpers: table loading for DuckDB and result comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

LANDING_TABLES = ("exp_ncm", "imp_ncm", "pais", "uf", "ncm", "ncm_sh", "sh2_labels", "exp_mun", "imp_mun", "mun")


def data_dir(sf: str) -> str:
    """Folder of one scale of the landing tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each landing table of the folder as a view of its name."""
    con = duckdb.connect()
    for t in LANDING_TABLES:
        if os.path.exists(f"{source_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, places: int = 9, rel_tol: float = 1e-9):
    """Compare two row lists as multisets, floats with a tolerance."""
    a = sorted((tuple(_norm(v, places) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel_tol, abs_tol=10.0**-places), (ra, re_)
            elif isinstance(va, (float, int, decimal.Decimal)) and isinstance(ve, (float, int, decimal.Decimal)) and not isinstance(va, bool):
                assert decimal.Decimal(str(va)) == decimal.Decimal(str(ve)) or math.isclose(
                    float(va), float(ve), rel_tol=rel_tol
                ), (ra, re_)
            else:
                assert va == ve, (ra, re_)
