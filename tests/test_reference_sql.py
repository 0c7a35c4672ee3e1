"""Each job that has an independent SQL statement of its result agrees with it.

The statements run on DuckDB over the same Parquet tables; the jobs run on
Spark. Rows are compared as multisets, floats within a relative 1e-6.
"""

from __future__ import annotations

import pytest

from cellwatch.plans import jobs
from cellwatch.plans.reference_sql import reference_sql
from tests.reference import compare_rows, duckdb_rows

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_job_matches_sql(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(folder, STATEMENTS[name])
    assert df.columns == list(cols)
    problems = compare_rows(got, want, tol=1e-6)
    assert not problems, "\n".join(problems)
