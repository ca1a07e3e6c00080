"""Reports that follow holders through the calendar, against day-by-day bookkeeping."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.plain_ledger import first_transfers, holder_reports
from tokenflow.plans import jobs
from tokenflow.plans.context import Study


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    s = Study(spark, odd_dir)
    pairs = {r["pair_address"].lower() for r in pq.read_table(f"{odd_dir}/pair_created.parquet").to_pylist()}
    moved = [r for r in first_transfers(odd_dir) if r["token_address"] == s.token]
    return holder_reports(moved, pairs, s.params.holders_start, s.params.as_of, s.params.top_holders)


def found(df, keys: int) -> dict:
    """Rows by their first ``keys`` columns; single values without a tuple."""
    short = lambda t: t[0] if len(t) == 1 else tuple(t)
    return {short(r[:keys]): short(r[keys:]) for r in df.collect()}


@pytest.mark.parametrize("job, report, keys", [
    ("daily_holder_balances", "balances", 2), ("daily_holder_count", "count", 1), ("holder_cohorts", "cohorts", 2),
    ("holder_distribution", "distribution", 2), ("holder_churn", "churn", 1), ("stream_holder_churn", "churn", 1),
    ("top_holders_share", "top", 1), ("stream_top_holders_share", "top", 1)])
def test_report_equals_bookkeeping(spark, odd_dir, expected, job, report, keys):
    got = found(getattr(jobs, job)(spark, odd_dir), keys)
    assert got.keys() == expected[report].keys()
    assert all(got[k] == (v if isinstance(v, int) else pytest.approx(v)) for k, v in expected[report].items())


@pytest.mark.parametrize("job", ["holders_all_tokens", "stream_holder_counts"])
def test_counts_of_every_token(spark, odd_dir, job):
    tokens = defaultdict(list)
    for r in first_transfers(odd_dir):
        tokens[r["token_address"]].append(r)
    counts = {(t, day): n for t, own in tokens.items()
              for day, n in holder_reports(own, set(), dt.date(2021, 1, 1), dt.date(2023, 12, 31), 1)["count"].items()}
    assert found(getattr(jobs, job)(spark, odd_dir).select("token_address", "day", "holders"), 2) == counts
