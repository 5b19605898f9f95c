"""Each job that has reference SQL returns the same rows as DuckDB."""

import os

import pytest

from compare import differences
from roomlens.plans import reference_sql, reference_sql_names
from roomlens.plans.catalog import job


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, sf001, name):
    problems = differences(spark, job(name)(spark, sf001), reference_sql(name), sf001)
    assert not problems, "\n".join(problems)
