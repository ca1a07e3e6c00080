"""Hot days, wide amounts and early filters.  The rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tokenflow.plans.context import Study
from tokenflow.sources import cleaning


def test_an_amount_too_wide_for_a_report_fails_it(spark, tiny_dir):
    study = Study(spark, tiny_dir)
    raw = study.raw("token_transfers").where(F.lower("token_address") == study.token).limit(5)
    wide = raw.withColumn("value", F.lit("1" + "0" * 39))
    with pytest.raises(Exception, match="more than 38 digits"):
        cleaning.transfer_events(wide, token=study.token).agg(F.sum("value_raw")).collect()
    assert cleaning.transfer_events(wide).where(F.col("value_raw").isNull()).count() > 0


def test_one_token_s_trades_are_filtered_before_the_shuffle(spark, tiny_dir):
    study = Study(spark, tiny_dir)
    plan = study.token_trades()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter") and study.token in plan[plan.index("Filter"):]
