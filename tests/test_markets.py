"""Hand-computed cases for candles, trade checks, wallet worth and the report of any token."""

import datetime as dt
from decimal import Decimal

import pytest

from tests import builders as b
from tokenflow.plans import jobs
from tokenflow.sources import cleaning, schemas

W = b.WHOLE


@pytest.fixture(scope="module")
def pairs(spark):
    row = (b.POOL, "uniswap", b.QUOTE, b.TOKEN, 1, b.ts("2023-01-01"))
    return cleaning.pair_registry(spark.createDataFrame([row], schemas.PAIR_CREATED))


def _tokens(spark, decimals):
    return spark.createDataFrame([(t, "ethereum", d) for t, d in decimals.items()],
                                 "token_address string, blockchain string, decimals int")


def test_a_later_last_day_only_adds_days(spark, tiny_dir):
    early, late = ({r.day: r for r in jobs.token_report_to_date(spark, tiny_dir, as_of=d).collect()}
                   for d in ("2023-06-30", "2023-12-31"))
    assert early and all(late[day] == row for day, row in early.items())
    assert max(late) > max(early)
