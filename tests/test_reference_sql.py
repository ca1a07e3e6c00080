"""Every named job with a reference statement returns the statement's rows."""

import pytest

from tests.compare import assert_same_rows
from tokenflow.plans import catalog
from tokenflow.plans.reference_sql import names, statement


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_statement(spark, sf_dir, name):
    job = catalog.JOBS[name]
    assert_same_rows(job(spark, sf_dir), sf_dir, statement(name))
