"""Every plan query that states its result in SQL must match that SQL on DuckDB.

A plan module pairs a query function ``name(spark, source_dir)`` with a
constant ``NAME_SQL``; both run over the same landing tables and must return
the same multiset of rows.
"""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import tradelake.plans as plans_pkg
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"tradelake.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if isinstance(sql, str):
                out.append((name, fn, sql))
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, con, name, fn, sql):
    df = fn(spark, data_dir("sf0.01"))
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols))


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql_on_odd_rows(spark, name, fn, sql):
    """The same check on the small copy with nulls, repeats and repeated keys."""
    src = _odd_dir()
    df = fn(spark, src)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(src), sql, cols))


def _odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
