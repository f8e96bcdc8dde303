"""Each job with an SQL statement of its result returns exactly what DuckDB computes from it."""

from __future__ import annotations

import importlib
import os
import pkgutil

import duckdb
import pytest

import eventflow.plans as plans
from frames import assert_same_rows


def _cases():
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"eventflow.plans.{info.name}")
        for attr in dir(module):
            job = getattr(module, attr[:-4].lower(), None) if attr.endswith("_SQL") else None
            if job is not None and job.__module__ == module.__name__:  # not what a module imports from another
                yield pytest.param(module, attr[:-4].lower(), getattr(module, attr), id=attr[:-4].lower())


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


@pytest.mark.parametrize("module,name,sql", list(_cases()))
def test_matches_sql(spark, mid_dir, module, name, sql):
    got = getattr(module, name)(spark, mid_dir).toPandas()
    expected = _duck(mid_dir).execute(sql).df()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("module,name,sql", list(_cases()))
def test_matches_sql_on_odd_rows(spark, module, name, sql):
    odd = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    got = getattr(module, name)(spark, odd).toPandas()
    expected = _duck(odd).execute(sql).df()
    assert_same_rows(got, expected)
