"""Physical plans stay in the JVM and avoid quadratic joins."""

import pytest

from tokenflow.plans import catalog
from tokenflow.plans.reports import build_reports

# Jobs that write tables or run streams before returning; their plans are reads.
SIDE_EFFECT_JOBS = {n for n in catalog.JOBS if n.startswith(("ingest_", "stream_", "upsert_", "refresh_"))
                    } | {"run_all_reports", "ledger_reconciliation"}
BATCH_JOBS = sorted(set(catalog.JOBS) - SIDE_EFFECT_JOBS)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_quadratic_operators(spark, tiny_dir, name):
    plan = _plan(catalog.JOBS[name](spark, tiny_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan uses {op}"


def test_snapshot_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(catalog.JOBS["label_snapshots"](spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day," in plan


def test_transfer_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(catalog.JOBS["daily_mints"](spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("loaded_at" not in line for line in scan)


def test_top_holders_limit_runs_before_the_day_shuffle(spark, tiny_dir):
    """Each task keeps only the day's top rows before the shuffle on day, so a
    day's shuffle volume is bounded by tasks times the top size, not holders."""
    plan = _plan(catalog.JOBS["top_holders_share"](spark, tiny_dir))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    final = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line]
    assert partial and final
    between = lines[final[0]:partial[0]]
    assert any("Exchange hashpartitioning(day" in line for line in between)


def test_combined_reports_read_each_event_table_once(spark, tiny_dir):
    """The shared inputs are written first; the six reports start from them."""
    files = {f.rsplit("/", 1)[1] for df in build_reports(spark, tiny_dir).values() for f in df.inputFiles()}
    assert files <= {"pool_liquidity.parquet"}
