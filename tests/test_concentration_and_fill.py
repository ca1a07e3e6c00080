"""Hand-computed cases for holder concentration and gap-filled pool liquidity."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tokenflow.operators import ledger, pools
from tokenflow.sources import cleaning

D = dt.date.fromisoformat


def _events(spark, rows):
    return cleaning.transfer_events(b.transfers(spark, rows))


def test_top_holders_share_example(spark):
    w = b.WHOLE
    events = _events(spark, [
        (b.ts("2024-01-01"), b.TOKEN, b.ZERO, b.A, 100 * w),
        (b.ts("2024-01-01"), b.TOKEN, b.ZERO, b.B, 50 * w),
        (b.ts("2024-01-01"), b.TOKEN, b.ZERO, b.C, 50 * w),
        (b.ts("2024-01-01"), b.TOKEN, b.ZERO, b.POOL, 30 * w),
        (b.ts("2024-01-02"), b.TOKEN, b.A, b.D, 60 * w),
        (b.ts("2024-01-03"), b.TOKEN, b.B, b.ZERO, 50 * w),
        (b.ts("2024-01-03"), b.OTHER, b.ZERO, b.B, 999 * w),
    ])
    excluded = spark.createDataFrame([(b.POOL,)], "address string")
    rows = ledger.top_holders_share(events, b.TOKEN, "2024-01-01", "2024-01-04", n=2,
                                    excluded=excluded).orderBy("day").collect()
    got = [(r.day, r.top_holders, r.top_balance, r.supply) for r in rows]
    # Day 1 ties B and C at 50 for second place; the sum does not depend on the pick.
    assert got == [
        (D("2024-01-01"), 2, 150.0, 230.0), (D("2024-01-02"), 2, 110.0, 230.0),
        (D("2024-01-03"), 2, 110.0, 180.0), (D("2024-01-04"), 2, 110.0, 180.0),
    ]
    assert [round(r.share, 12) for r in rows] == [
        round(150 / 230, 12), round(110 / 230, 12), round(110 / 180, 12), round(110 / 180, 12)]


@pytest.mark.parametrize("candidates", [None, 3, 4, 1])
def test_top_holders_share_brute_force(spark, candidates):
    """Against a day-by-day recount; small candidate sets make the interval
    pruning cut hard (or, below n, not at all)."""
    w = b.WHOLE
    rows = []
    for i in range(40):
        day = f"2024-01-{1 + i % 5:02d}"
        rows.append((b.ts(day, hh=i % 24), b.TOKEN, b.ZERO, b.addr(0x100 + i % 13), (i + 3) * w))
        rows.append((b.ts(day, hh=i % 24), b.TOKEN, b.addr(0x100 + i % 13),
                     b.addr(0x100 + (i * 7) % 13), (i % 4) * w))
    rows.append((b.ts("2024-01-04"), b.TOKEN, b.addr(0x100), b.ZERO, 1 * w))
    events = _events(spark, rows)
    got = {r.day: r.top_balance for r in
           ledger.top_holders_share(events, b.TOKEN, "2024-01-01", "2024-01-06", n=3,
                                    candidates=candidates).collect()}
    balances: dict[str, int] = {}
    expected = {}
    ordered = sorted(rows, key=lambda r: r[0])
    for k in range(6):
        day = D("2024-01-01") + dt.timedelta(days=k)
        for when, _, src, dst, value in ordered:
            if when.date() == day:
                balances[src] = balances.get(src, 0) - value
                balances[dst] = balances.get(dst, 0) + value
        positive = sorted((v for v in balances.values() if v > 0), reverse=True)
        if positive:
            expected[day] = sum(positive[:3]) / w
    assert got == expected


def test_filled_pool_liquidity_example(spark):
    w = b.WHOLE
    events = _events(spark, [
        (b.ts("2024-01-02"), b.TOKEN, b.A, b.POOL, 10 * w),
        (b.ts("2024-01-02"), b.QUOTE, b.A, b.POOL, 2 * w),
        (b.ts("2024-01-04"), b.TOKEN, b.POOL, b.B, 4 * w),
        (b.ts("2024-01-05"), b.OTHER, b.A, b.POOL, 9 * w),
    ])
    token_prices = spark.createDataFrame(
        [(D("2024-01-03"), 1.5), (D("2024-01-05"), None)], "day date, price double")
    quote_prices = spark.createDataFrame(
        [(D("2024-01-01"), 100.0), (D("2024-01-05"), 200.0)], "day date, quote_price double")
    rows = pools.filled_pool_liquidity(events, b.POOL, b.TOKEN, b.QUOTE, token_prices,
                                       quote_prices, "2024-01-01", "2024-01-06").orderBy("day")
    got = [tuple(r) for r in rows.collect()]
    # A null price does not replace the last known one; days before the first movement have no row.
    assert got == [
        (D("2024-01-02"), 10.0, 2.0, None, 100.0, None),
        (D("2024-01-03"), 10.0, 2.0, 1.5, 100.0, 215.0),
        (D("2024-01-04"), 6.0, 2.0, 1.5, 100.0, 209.0),
        (D("2024-01-05"), 6.0, 2.0, 1.5, 200.0, 409.0),
        (D("2024-01-06"), 6.0, 2.0, 1.5, 200.0, 409.0),
    ]


def test_carry_forward_takes_latest_row_at_or_before_each_day(spark):
    series = spark.createDataFrame(
        [(D("2024-01-02"), 1), (D("2024-01-05"), 2)], "day date, v int")
    rows = pools.carry_forward(series, "2024-01-01", "2024-01-06").orderBy("day").collect()
    assert [(r.day.day, r.v) for r in rows] == [(2, 1), (3, 1), (4, 1), (5, 2), (6, 2)]
    assert "next_day" not in pools.carry_forward(series, "2024-01-01", "2024-01-06").columns
    assert pools.carry_forward(series.where(F.lit(False)), "2024-01-01", "2024-01-06").count() == 0


def test_paired_transfer_reserves_brute_force(spark):
    """Repeated amounts across blocks of a day, both directions, unpaired and
    zero-value movements, and one block with many movements, against listing
    every pair."""
    w = b.WHOLE
    rows = []
    for i in range(60):
        day = f"2024-01-{1 + i % 3:02d}"
        when = b.ts(day, hh=i % 4)
        into = i % 5 != 0
        src, dst = (b.A, b.POOL) if into else (b.POOL, b.B)
        rows.append((when, b.TOKEN, src, dst, (i % 7) * w))
        if i % 6 != 0:
            rows.append((when, b.QUOTE, src, dst, (i % 4) * w))
    hot = b.ts("2024-01-02", hh=22)
    rows += [(hot, b.TOKEN, b.A, b.POOL, (k + 1) * w) for k in range(12)]
    rows += [(hot, b.QUOTE, b.A, b.POOL, (k % 5) * w) for k in range(12)]
    events = _events(spark, rows)
    got = {r.day: (r.token_reserve, r.quote_reserve) for r in
           pools.paired_transfer_reserves(events, b.POOL, b.TOKEN, b.QUOTE).collect()}

    moves = {}
    for when, token, src, dst, value in rows:
        direction, amount = ("in", value) if dst == b.POOL else ("out", -value)
        moves.setdefault((when, direction, token), set()).add(amount)
    pairs = set()
    for (when, direction, token), amounts in moves.items():
        if token == b.TOKEN:
            for q in moves.get((when, direction, b.QUOTE), ()):
                pairs |= {(when.date(), t, q) for t in amounts}
    expected, t_run, q_run = {}, 0, 0
    for day in sorted({d for d, _, _ in pairs}):
        t_run += sum(t for d, t, _ in pairs if d == day)
        q_run += sum(q for d, _, q in pairs if d == day)
        expected[day] = (t_run / w, q_run / w)
    assert got == expected


def test_token_holdings_by_venue_example(spark):
    w = b.WHOLE
    other_pair = b.addr(0x2001)
    events = _events(spark, [
        (b.ts("2024-01-02"), b.TOKEN, b.A, b.POOL, 10 * w),
        (b.ts("2024-01-03"), b.TOKEN, b.POOL, other_pair, 4 * w),
        (b.ts("2024-01-03"), b.QUOTE, b.A, b.POOL, 99 * w),
    ])
    pool_id = "0x" + "ab" * 32
    snapshots = cleaning.snapshot_rows(b.snapshots(spark, [
        ("2023-12-30", pool_id, b.TOKEN, "TKN", 50.0),
        ("2024-01-03", pool_id, b.TOKEN, "TKN", 70.0),
        ("2024-01-03", pool_id, b.TOKEN, "TKN", 60.0),
        ("2024-01-02", pool_id, b.QUOTE, "WETH", 5.0),
    ]))
    prices = spark.createDataFrame(
        [(D("2024-01-02"), 2.0), (D("2024-01-03"), None)], "day date, price double")
    rows = pools.token_holdings_by_venue(events, {"first": b.POOL, "second": other_pair},
                                         snapshots, b.TOKEN, prices, "2024-01-01", "2024-01-03")
    got = sorted(tuple(r) for r in rows.collect())
    # The pool snapshot from before the calendar seeds it; two snapshots on one
    # day keep the larger; a transfer between the pairs moves both; a null
    # price keeps the last known one.
    assert got == [
        (D("2024-01-01"), "weighted", pool_id, 50.0, None, None),
        (D("2024-01-02"), "first", b.POOL, 10.0, 2.0, 20.0),
        (D("2024-01-02"), "weighted", pool_id, 50.0, 2.0, 100.0),
        (D("2024-01-03"), "first", b.POOL, 6.0, 2.0, 12.0),
        (D("2024-01-03"), "second", other_pair, 4.0, 2.0, 8.0),
        (D("2024-01-03"), "weighted", pool_id, 70.0, 2.0, 140.0),
    ]


def test_holder_churn_example(spark):
    w = b.WHOLE
    events = _events(spark, [
        (b.ts("2023-12-31"), b.TOKEN, b.ZERO, b.A, 100 * w),
        (b.ts("2024-01-02"), b.TOKEN, b.A, b.B, 40 * w),
        (b.ts("2024-01-02"), b.TOKEN, b.B, b.B, 5 * w),
        (b.ts("2024-01-03"), b.TOKEN, b.B, b.A, 40 * w),
        (b.ts("2024-01-04"), b.TOKEN, b.A, b.ZERO, 100 * w),
        (b.ts("2024-01-06"), b.TOKEN, b.ZERO, b.C, 7 * w),
        (b.ts("2024-01-06"), b.OTHER, b.ZERO, b.D, 1 * w),
    ])
    rows = ledger.holder_churn(events, b.TOKEN, "2024-01-01", "2024-01-07").orderBy("day").collect()
    # A became a holder before the calendar; the self-transfer changes nothing.
    assert [(r.day.day, r.new_holders, r.lost_holders, r.holders) for r in rows] == [
        (1, 0, 0, 1), (2, 1, 0, 2), (3, 0, 1, 1), (4, 0, 1, 0), (5, 0, 0, 0), (6, 1, 0, 1),
        (7, 0, 0, 1)]


def test_weighted_pool_tvl_example(spark):
    pool, other_pool = "0x" + "ab" * 32, "0x" + "cd" * 32
    snapshots = cleaning.snapshot_rows(b.snapshots(spark, [
        ("2024-01-01", pool, b.TOKEN, "TKN", 10.0),
        ("2024-01-01", pool, b.QUOTE, "WETH", 2.0),
        ("2024-01-02", pool, b.OTHER, "OTH", 5.0),
        ("2024-01-03", pool, b.TOKEN, "TKN", 20.0),
        ("2024-01-01", other_pool, b.QUOTE, "WETH", 99.0),
    ]))
    minute = b.ts
    prices = spark.createDataFrame([
        (minute("2023-12-31"), "ethereum", b.TOKEN.upper().replace("0X", "0x"), "TKN", 18, 1.0),
        (minute("2024-01-02", hh=1), "ethereum", b.QUOTE, "WETH", 18, 100.0),
        (minute("2024-01-02", hh=2), "ethereum", b.QUOTE, "WETH", 18, 200.0),
        (minute("2024-01-03"), "ethereum", b.TOKEN, "TKN", 18, None),
    ], "minute timestamp, blockchain string, contract_address string, symbol string, "
       "decimals int, price double")
    rows = pools.weighted_pool_tvl(snapshots, prices, b.TOKEN, "2024-01-01", "2024-01-03")
    got = sorted(tuple(r) for r in rows.collect())
    # The pool without the token is left out; OTH has no price; the token's
    # price comes from before the calendar; WETH is the day's mean from day 2.
    assert got == [
        (D("2024-01-01"), pool, 2, 1, 10.0),
        (D("2024-01-02"), pool, 3, 2, 10.0 + 2.0 * 150.0),
        (D("2024-01-03"), pool, 3, 2, 20.0 + 2.0 * 150.0),
    ]


def test_holder_cohorts_example(spark):
    w = b.WHOLE
    events = _events(spark, [
        (b.ts("2023-12-31"), b.TOKEN, b.ZERO, b.A, 100 * w),
        (b.ts("2024-01-02"), b.TOKEN, b.A, b.B, 40 * w),
        (b.ts("2024-01-03"), b.TOKEN, b.B, b.A, 40 * w),
        (b.ts("2024-01-04"), b.TOKEN, b.A, b.ZERO, 100 * w),
        (b.ts("2024-01-06"), b.TOKEN, b.ZERO, b.C, 7 * w),
        (b.ts("2024-01-07"), b.TOKEN, b.ZERO, b.A, 1 * w),
    ])
    rows = ledger.holder_cohorts(events, b.TOKEN, "2024-01-01", "2024-01-07").collect()
    got = sorted((r.day.day, r.cohort.isoformat(), r.holders) for r in rows)
    # A joined in December, left on the 4th and came back on the 7th, still in December's cohort.
    assert got == [
        (1, "2023-12-01", 1), (2, "2023-12-01", 1), (2, "2024-01-01", 1), (3, "2023-12-01", 1),
        (6, "2024-01-01", 1), (7, "2023-12-01", 1), (7, "2024-01-01", 1)]


def test_supply_and_holders_with_a_hot_address_brute_force(spark):
    """One router address on a third of all transfers, both directions and to itself."""
    w = b.WHOLE
    router = b.addr(0x7777)
    rows = [(b.ts("2024-01-01"), b.TOKEN, b.ZERO, b.addr(0x300 + k), 50 * w) for k in range(9)]
    for i in range(90):
        day = f"2024-01-{2 + i % 6:02d}"
        user = b.addr(0x300 + i % 9)
        if i % 3 == 0:
            src, dst = (user, router) if i % 2 == 0 else (router, user)
            if i % 9 == 0:
                src = dst = router
        else:
            src, dst = user, b.addr(0x300 + (i * 5) % 9)
        rows.append((b.ts(day, hh=i % 24), b.TOKEN, src, dst, (1 + i % 4) * w))
    rows.append((b.ts("2024-01-05"), b.TOKEN, b.addr(0x301), b.ZERO, 3 * w))
    events = _events(spark, rows)
    got = {r.day: (r.holders, r.supply) for r in
           ledger.supply_and_holders(events, b.TOKEN, "2024-01-01", "2024-01-08").collect()}

    balances: dict[str, int] = {}
    supply = 0
    expected = {}
    for k in range(8):
        day = D("2024-01-01") + dt.timedelta(days=k)
        for when, _, src, dst, value in sorted(rows, key=lambda r: r[0]):
            if when.date() == day:
                balances[src] = balances.get(src, 0) - value
                balances[dst] = balances.get(dst, 0) + value
                supply += value if src == b.ZERO else -value if dst == b.ZERO else 0
        holders = sum(1 for v in balances.values() if v > 0)
        if holders:
            expected[day] = (holders, supply / w)
    assert got == expected
