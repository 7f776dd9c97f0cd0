"""Each job that has reference SQL returns the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark
from vacantia.plans import dashboard, enrichment, health, ingest, warehouse
from vacantia.plans.oracles import reference_sql

PLAN_MODULES = [dashboard, enrichment, health, ingest, warehouse]
SQL = reference_sql()


def job(name):
    for m in PLAN_MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    actual = rows_of_spark(job(name)(spark, root))
    expected = rows_of_duck(duck_for(root), SQL[name])
    assert_same_rows(actual, expected)
