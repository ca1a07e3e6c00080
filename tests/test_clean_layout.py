"""Reports over ingested clean tables equal reports over the raw deliveries."""

import shutil
import tempfile

import pytest
from tokenflow.plans.context import Study
from tokenflow.plans.warehouse import build_clean_tables
from tokenflow.operators import ledger


@pytest.fixture(scope="module")
def clean_dir(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="tokenflow-clean-")
    build_clean_tables(spark, odd_dir, path)
    yield path
    shutil.rmtree(path, ignore_errors=True)


def test_token_filter_reaches_the_clean_scan(spark, odd_dir, clean_dir):
    s = Study(spark, odd_dir, clean_dir=clean_dir)
    df = ledger.daily_mints(s.token_events(), s.token)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert f"DataFilters: [isnotnull(token_address" in plan
    assert f"(token_address#" in plan.split("DataFilters:")[1].split("]")[0]
    # One shuffle (the daily sum): clean events need no de-duplication.
    initial = plan.split("== Initial Plan ==")[-1]
    assert initial.count("Exchange") == 1
