"""Hand-computed cases that pin down the reports' semantics."""

import datetime as dt

import pytest

from tests import builders as b
from tokenflow.operators import ledger, pools, pricing
from tokenflow.sources import cleaning

D = dt.date.fromisoformat


def _events(spark, rows):
    return cleaning.transfer_events(b.transfers(spark, rows))


@pytest.fixture(scope="module")
def ledger_events(spark):
    w = b.WHOLE
    return _events(spark, [
        (b.ts("2023-12-31"), b.TOKEN, b.ZERO, b.A, 100 * w),
        (b.ts("2024-01-02"), b.TOKEN, b.A, b.B, 40 * w),
        (b.ts("2024-01-02"), b.TOKEN, b.B, b.B, 5 * w),
        (b.ts("2024-01-02"), b.OTHER, b.ZERO, b.D, 999 * w),
        (b.ts("2024-01-03"), b.TOKEN, b.B, b.A, 40 * w),
        (b.ts("2024-01-04"), b.TOKEN, b.A, b.ZERO, 100 * w),
        (b.ts("2024-01-06"), b.TOKEN, b.ZERO, b.C, 7 * w),
    ])


def test_supply_and_holders_example(ledger_events):
    rows = ledger.supply_and_holders(ledger_events, b.TOKEN, "2024-01-01", "2024-01-07").collect()
    got = [(r.day, r.holders, r.supply) for r in rows]
    assert got == [
        (D("2024-01-07"), 1, 7.0), (D("2024-01-06"), 1, 7.0), (D("2024-01-03"), 1, 100.0),
        (D("2024-01-02"), 2, 100.0), (D("2024-01-01"), 1, 100.0),
    ]


def test_cumulative_supply_covers_calendar_and_earlier_mints(ledger_events):
    rows = ledger.cumulative_supply(ledger_events, b.TOKEN, "2024-01-01", "2024-01-07").collect()
    got = sorted((r.day, r.supply) for r in rows)
    assert [s for _, s in got] == [100, 100, 100, 100, 0, 0, 7, 7]
    assert got[0][0] == D("2023-12-31")


def test_holder_count_equals_holder_balance_rows(ledger_events):
    counts = {r.day: r.holders for r in
              ledger.daily_holder_count(ledger_events, b.TOKEN, "2024-01-01", "2024-01-07").collect()}
    rows = ledger.daily_holder_balances(ledger_events, b.TOKEN, "2024-01-01", "2024-01-07").collect()
    per_day = {}
    for r in rows:
        per_day[r.day] = per_day.get(r.day, 0) + 1
        assert r.balance > 0
    assert counts == per_day


def test_signed_legs_of_each_event_sum_to_zero(spark):
    big = 12345678901234567890123456789012345678
    events = _events(spark, [(b.ts("2024-01-01"), b.TOKEN, b.A, b.B, big)])
    legs = ledger.signed_legs(events, b.TOKEN).collect()
    assert sorted(int(r.amount) for r in legs) == [-big, big]


def test_reconciliation_matches_every_day(ledger_events):
    rows = ledger.ledger_reconciliation(ledger_events, b.TOKEN, "2024-01-01", "2024-01-07").collect()
    assert len(rows) == 7 and all(r.matches for r in rows)


def test_pair_tvl_example(spark):
    w = b.WHOLE
    sw = cleaning.swap_events(b.swaps(spark, b.POOL, [
        (b.ts("2024-01-01", 9), 0, 100, 1, 0), (b.ts("2024-01-01", 10), 2, 0, 0, 200),
        (b.ts("2024-01-01", 11), 4, 0, 0, 100), (b.ts("2024-01-03", 9), 0, 100, 5, 0),
    ]))
    sy = cleaning.sync_events(b.syncs(spark, b.POOL, [
        (b.ts("2024-01-01", 0), 9 * w, 900 * w), (b.ts("2024-01-01", 10), 10 * w, 1000 * w),
        (b.ts("2024-01-01", 18), 12 * w, 800 * w), (b.ts("2024-01-02", 10), 11 * w, 850 * w),
        (b.ts("2024-01-03", 10), 15 * w, 700 * w),
    ]))
    pr = b.prices(spark, [(b.ts("2024-01-01", 1), "WETH", 1000.0), (b.ts("2024-01-01", 2), "WETH", 3000.0),
                          (b.ts("2024-01-02", 1), "WETH", 2500.0)])
    qp = pricing.daily_quote_price(pr)
    tp = pricing.cross_price(pricing.daily_swap_ratio(pricing.swap_ratios(sw, b.POOL)), qp)
    rows = pools.reserve_valuation(pools.daily_reserves(sy, b.POOL, "2024-01-01"), tp, qp).collect()
    got = [tuple(r) for r in rows]
    assert got[0] == (D("2024-01-03"), None, 700.0, None, None, 15.0, None, None)
    assert got[1:] == [(D("2024-01-01"), 50.0, 800.0, 40000.0, 2000.0, 12.0, 24000.0, 64000.0)] * 2
    daily = pools.reserve_valuation(pools.last_reserves(sy, b.POOL, "2024-01-01"), tp, qp)
    assert [r.updates for r in daily.collect()] == [1, 2]
    assert [tuple(r) for r in pools.repeat_per_update(daily).collect()] == got


@pytest.fixture(scope="module")
def pool_inputs(spark):
    w = b.WHOLE
    ev = _events(spark, [
        (b.ts("2024-01-01"), b.TOKEN, b.A, b.POOL, 100 * w), (b.ts("2024-01-01"), b.QUOTE, b.A, b.POOL, 5 * w),
        (b.ts("2024-01-02"), b.TOKEN, b.POOL, b.A, 20 * w), (b.ts("2024-01-02"), b.QUOTE, b.A, b.POOL, 1 * w),
        (b.ts("2024-01-03"), b.TOKEN, b.A, b.POOL, 10 * w), (b.ts("2024-01-04"), b.QUOTE, b.A, b.POOL, 2 * w),
    ])
    tr = cleaning.trade_events(b.trades(spark, [
        (b.ts("2024-01-01"), "ethereum", b.TOKEN, b.QUOTE, 10 * w, w, 10.0),
        (b.ts("2024-01-02"), "ethereum", b.TOKEN, b.QUOTE, 10 * w, w, 20.0),
        (b.ts("2024-01-02"), "polygon", b.QUOTE, b.TOKEN, w, 10 * w, 40.0),
        (b.ts("2024-01-02"), "polygon", b.TOKEN, b.QUOTE, 10 * w, w, 90.0),
        (b.ts("2024-01-02"), "ethereum", b.QUOTE, b.TOKEN, w, 100, 1.0),
        (b.ts("2024-01-02"), "ethereum", b.TOKEN, b.QUOTE, 0, w, 1.0),
        (b.ts("2024-01-03"), "ethereum", b.TOKEN, b.QUOTE, 50, w, 2.5e-16),
    ]))
    return ev, tr


@pytest.mark.parametrize("strict,quote_price,expected", [
    (False, None, 246.0), (True, None, 166.0), (False, 2000.0, 12240.0)])
def test_pool_liquidity_example(spark, pool_inputs, strict, quote_price, expected):
    ev, tr = pool_inputs
    price = pricing.daily_trade_price(tr, b.TOKEN, "2024-01-01", strict=strict)
    qp = None
    if quote_price is not None:
        qp = pricing.daily_quote_price(b.prices(spark, [(b.ts("2024-01-02"), "WETH", quote_price)]))
    out = pools.pool_valuation(pools.pool_balances(ev, b.POOL, b.TOKEN, b.QUOTE), price, qp)
    rows = {r.day: r for r in out.collect()}
    assert sorted(rows) == [D("2024-01-01"), D("2024-01-02"), D("2024-01-03")]
    assert (rows[D("2024-01-01")].token_balance, rows[D("2024-01-01")].quote_balance) == (100.0, 5.0)
    assert rows[D("2024-01-01")].liquidity is None
    assert rows[D("2024-01-02")].liquidity == pytest.approx(expected)
    assert rows[D("2024-01-03")].quote_balance is None and rows[D("2024-01-03")].liquidity is None


def test_trade_prices_example(pool_inputs):
    _, tr = pool_inputs
    got = {r.day: r.price for r in pricing.daily_trade_price(tr, b.TOKEN, "2024-01-01").collect()}
    assert got == {D("2024-01-02"): pytest.approx(3.0), D("2024-01-03"): pytest.approx(5.0)}


def test_weighted_pool_example(spark):
    p, other = "0x" + "ab" * 32, "0x" + "cd" * 32
    snaps = cleaning.snapshot_rows(b.snapshots(spark, [
        ("2023-12-31", p, b.TOKEN, None, 5.0), ("2024-01-02", p, b.TOKEN, None, 10.0),
        ("2024-01-02", other, b.TOKEN, None, 99.0), ("2024-01-03", p, b.QUOTE, "WETH", 2.0),
        ("2024-01-04", p, b.TOKEN, None, 20.0), ("2024-01-04", p, b.TOKEN, None, 30.0),
    ]))
    out = pools.weighted_pool_balance(snaps, b.TOKEN, "TKN", "2024-01-01", "2024-01-04", pool_ids=[p])
    got = sorted((r.day, r.symbol, r.balance) for r in out.collect())
    assert got == [(D("2024-01-02"), "TKN", 10.0), (D("2024-01-03"), "TKN", 10.0),
                   (D("2024-01-03"), "WETH", None), (D("2024-01-04"), "TKN", 30.0),
                   (D("2024-01-04"), "WETH", None)]


def test_paired_transfer_reserves_example(spark):
    w = b.WHOLE
    ev = _events(spark, [
        (b.ts("2024-01-01", 9), b.TOKEN, b.A, b.POOL, 10 * w), (b.ts("2024-01-01", 9), b.TOKEN, b.A, b.POOL, 20 * w),
        (b.ts("2024-01-01", 9), b.QUOTE, b.A, b.POOL, 1 * w), (b.ts("2024-01-01", 10), b.TOKEN, b.A, b.POOL, 10 * w),
        (b.ts("2024-01-01", 10), b.QUOTE, b.A, b.POOL, 1 * w), (b.ts("2024-01-01", 11), b.TOKEN, b.A, b.POOL, 5 * w),
        (b.ts("2024-01-02", 9), b.TOKEN, b.POOL, b.A, 4 * w), (b.ts("2024-01-02", 9), b.QUOTE, b.POOL, b.A, 1 * w),
    ])
    out = pools.paired_transfer_reserves(ev, b.POOL, b.TOKEN, b.QUOTE).collect()
    assert sorted((r.day, r.token_reserve, r.quote_reserve) for r in out) == [
        (D("2024-01-01"), 30.0, 2.0), (D("2024-01-02"), 26.0, 1.0)]


def test_single_pass_pool_balances_match_per_asset_balances(pool_inputs):
    ev, _ = pool_inputs
    both = {r.day: (r.token_balance, r.quote_balance)
            for r in pools.pool_balances(ev, b.POOL, b.TOKEN, b.QUOTE).collect()}
    token = {r.day: r.balance for r in pools.pool_asset_balance(ev, b.POOL, b.TOKEN).collect()}
    quote = {r.day: r.balance for r in pools.pool_asset_balance(ev, b.POOL, b.QUOTE).collect()}
    assert {d: v[0] for d, v in both.items()} == token
    assert {d: v[1] for d, v in both.items() if v[1] is not None} == {
        d: q for d, q in quote.items() if d in token}


def test_holder_bands_add_up_to_holder_count(spark, sf_dir):
    from tokenflow.plans.context import Study

    s = Study(spark, sf_dir)
    events = s.token_events()
    bands = ledger.holder_distribution(events, s.token, "2021-06-01", "2023-12-31")
    per_day = {r.day: r.total for r in bands.groupBy("day").sum("holders")
               .withColumnRenamed("sum(holders)", "total").collect()}
    counts = {r.day: r.holders for r in
              ledger.daily_holder_count(events, s.token, "2021-06-01", "2023-12-31").collect()}
    assert per_day == counts
