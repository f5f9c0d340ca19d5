"""Each job with a DuckDB reference statement returns the same rows as it."""

import os

import pytest

from feeledger.plans import loading, publishing, quality, rates, reference_sql, reference_sql_names, reports
from tests.helpers import assert_same_rows, duckdb_rows

MODULES = [reports, quality, rates, loading, publishing]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    columns, rows = duckdb_rows(sf001, reference_sql(name))
    assert_same_rows(job(name)(spark, sf001), columns, rows)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same over the copy of the tables with NULLs, repeated rows and
    repeated keys."""
    odd = os.path.join(data_root, "odd")
    columns, rows = duckdb_rows(odd, reference_sql(name))
    assert_same_rows(job(name)(spark, odd), columns, rows)
