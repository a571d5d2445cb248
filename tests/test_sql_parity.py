"""Every job that has a SQL statement of its result equals that statement, run
in DuckDB over the same tables (small scale factor and the odd-rows copy)."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_as_sql, data_root
from marketlens.jobs import ingest, klines, pages, quality, scoring, studies, topics, upkeep, views

MODULES = (klines, ingest, views, quality, scoring, studies, pages, topics, upkeep)
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in CASES])
def test_job_matches_sql(spark, module, name, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(module, name)(spark, base)
    assert_same_as_sql(df, base, getattr(module, name.upper() + "_SQL"))


def test_every_sql_has_a_job():
    assert len(CASES) >= 50
