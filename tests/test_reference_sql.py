"""Each job with reference SQL returns exactly the rows of that SQL, on the
sf0.01 tables and on the small odd tables (NULLs, repeated rows and keys)."""

import os

import pytest

from ledgerlake import jobs
from ledgerlake.oracles import reference_sql_all
from tests.compare import compare

CASES = sorted(reference_sql_all())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, medium, name):
    df = getattr(jobs, name)(spark, medium)
    problems = compare(df, medium, reference_sql_all()[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql_on_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    df = getattr(jobs, name)(spark, odd)
    problems = compare(df, odd, reference_sql_all()[name])
    assert not problems, "\n".join(problems)
