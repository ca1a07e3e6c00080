"""The batch jobs agree with their reference statements on the dirty sample.

The sample holds nulls, repeated rows, redeliveries and repeated keys.
"""

import pytest

from tests.compare import assert_same_rows
from tokenflow.plans import catalog
from tokenflow.plans.reference_sql import names, statement

SLOW_SIDE_EFFECT = ("ingest_", "stream_", "upsert_", "refresh_")
ODD_JOBS = [n for n in names() if not n.startswith(SLOW_SIDE_EFFECT)]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_on_dirty_rows(spark, odd_dir, name):
    assert_same_rows(catalog.JOBS[name](spark, odd_dir), odd_dir, statement(name))
