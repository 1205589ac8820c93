"""Every query with reference SQL gives the same rows as DuckDB running that
SQL over the same tables: the sf0.01 tables and, when present, the small
tables with nulls, repeats and odd values."""

import importlib
import os

import pytest

from tests.helpers import assert_same_rows, duck_rows

MODULES = [
    "farelens.plans.trip_queries",
    "farelens.plans.feed_queries",
    "farelens.plans.earnings_queries",
    "farelens.plans.fleet_queries",
    "farelens.plans.reconciliation",
    "farelens.plans.archive",
    "farelens.streaming.feed_jobs",
    "farelens.streaming.dedup",
    "farelens.streaming.ingest",
]


def _pairs():
    out = []
    for modname in MODULES:
        mod = importlib.import_module(modname)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


def test_registered_pairs_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("fn, sql", PAIRS)
def test_sf001(spark, sf001, fn, sql):
    df = fn(spark, sf001)
    cols, expected = duck_rows(sf001, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("fn, sql", PAIRS)
def test_odd_tables(spark, data_root, fn, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    cols, expected = duck_rows(odd, sql)
    assert_same_rows(fn(spark, odd).collect(), expected)
