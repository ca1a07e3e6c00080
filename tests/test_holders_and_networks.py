"""Holders, origins, circles, prices and sessions against plain loops over the same rows."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.plain_ledger import first_transfers
from tokenflow.operators import activity, holdings, networks
from tokenflow.plans import jobs
from tokenflow.plans.context import Study
from tokenflow.sources import cleaning, schemas
from tokenflow.streaming import trade_alerts

W, LAST = b.WHOLE, dt.date(2023, 12, 31)


def rows_of(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def study(spark, odd_dir):
    return Study(spark, odd_dir)


@pytest.fixture(scope="module")
def transfers(study):
    return first_transfers(study.data_dir)


@pytest.fixture(scope="module")
def moved(study, transfers):
    return [r for r in transfers if r["token_address"] == study.token]


@pytest.fixture(scope="module")
def pairs(study):
    return {r["pair_address"].lower() for r in rows_of(study.data_dir, "pair_created")}


def daily_prices(study) -> dict[dt.date, float]:
    by_day = defaultdict(list)
    for r in rows_of(study.data_dir, "minute_prices"):
        if r["contract_address"].lower() == study.token and r["blockchain"] == "ethereum" and r["price"] is not None:
            by_day[r["minute"].date()].append(r["price"])
    return {d: sum(p) / len(p) for d, p in by_day.items()}


def price_at(prices: dict, day: dt.date) -> float:
    return prices[max((d for d in prices if d <= day), default=min(prices))]


def test_origins_follow_first_senders(spark, study, moved, pairs):
    first = {}
    for r in moved:
        if r["value"] and r["from_address"] != r["to_address"]:
            first.setdefault(r["to_address"], r)
    place = {a: (r["block_number"], r["log_index"], r["tx_hash"]) for a, r in first.items()}
    expected = {}
    for address, r in first.items():
        if address == b.ZERO or address in pairs:
            continue
        at, hops = address, 0
        while True:
            before, at, hops = at, first[at]["from_address"], hops + 1
            if at == b.ZERO or at in pairs or at not in first or place[at] >= place[before]:
                break
        expected[address] = (r["from_address"], at, hops)
    found = {r.address: (r.funder, r.source, r.hops) for r in jobs.holder_origins(spark, study.data_dir).collect()}
    assert found == expected and max(h for _, _, h in expected.values()) > 1


def test_long_chains_are_followed_to_their_end(spark):
    chain = [(b.ts("2023-01-01"), b.TOKEN, b.ZERO if i == 1 else b.addr(i - 1), b.addr(i), 5) for i in range(1, 70)]
    events = cleaning.first_deliveries(b.transfers(spark, chain), b.TOKEN)
    pairs = spark.createDataFrame([(b.POOL,)], "pair_address string")
    found = {r.address: (r.source, r.hops) for r in networks.holder_origins(events, b.TOKEN, pairs).collect()}
    assert found == {b.addr(i): (b.ZERO, i) for i in range(1, 70)}


def test_cost_follows_rises_and_falls(spark, study, moved):
    prices, flows = daily_prices(study), defaultdict(lambda: defaultdict(int))
    for r in moved:
        flows[r["to_address"]][r["day"]] += r["value"]
        flows[r["from_address"]][r["day"]] -= r["value"]
    expected = {}
    for address, days in flows.items():
        balance, held, cost = 0, 0.0, 0.0
        for day in sorted(d for d in days if d <= LAST):
            balance += days[day]
            now = max(balance, 0) / W
            cost = cost + (now - held) * price_at(prices, day) if now > held else cost * now / held if held else 0.0
            held = now
        if held > 0:
            expected[address] = (held, cost, held * price_at(prices, LAST))
    found = {r.address: (r.balance, r.cost_usd, r.value_usd) for r in jobs.holder_cost_basis(spark, study.data_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(got == pytest.approx(expected[a], rel=1e-9, abs=1e-9) for a, got in found.items())


def test_first_units_received_are_the_first_sent(spark, study, moved):
    prices, bought, sold = daily_prices(study), defaultdict(list), defaultdict(list)
    for r in sorted(moved, key=lambda r: r["day"]):
        if r["from_address"] != r["to_address"] and r["value"]:
            bought[r["to_address"]].append([r["value"], r["day"]])
            sold[r["from_address"]].append((r["value"], r["day"]))
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for address in sold.keys() - {b.ZERO}:
        lots = bought[address]
        for units, day in sold[address]:
            row = expected[address, day.year]
            row[0] += units
            while units and lots:
                part = min(units, lots[0][0])
                row[1] += part
                row[2] += part / W * price_at(prices, day)
                row[3] += part / W * price_at(prices, lots[0][1])
                units, lots[0][0] = units - part, lots[0][0] - part
                if not lots[0][0]:
                    lots.pop(0)
    found = {(r.address, r.year): (r.sold, r.matched, r.proceeds_usd, r.cost_usd) for r in jobs.realised_profit_fifo(spark, study.data_dir).collect()}
    assert found.keys() == expected.keys()
    for key, (units, matched, proceeds, cost) in expected.items():
        assert found[key] == pytest.approx((units / W, matched / W, proceeds, cost), rel=1e-9, abs=1e-9)


def test_percentiles_equal_full_sorting(spark, study, moved):
    flows = defaultdict(lambda: defaultdict(int))
    for r in moved:
        flows[r["day"]][r["to_address"]] += r["value"]
        flows[r["day"]][r["from_address"]] -= r["value"]
    balances, expected, day = defaultdict(int), {}, min(flows)
    while day <= LAST:
        for address, amount in flows.get(day, {}).items():
            balances[address] += amount
        held = sorted(v for v in balances.values() if v > 0)
        if held and day >= dt.date(2021, 6, 1):
            expected[day] = tuple(float(held[-(-len(held) * p // 100) - 1]) / W for p in (50, 75, 90, 95, 99))
        day += dt.timedelta(days=1)
    found = {r.day: tuple(r)[1:] for r in jobs.holder_balance_percentiles(spark, study.data_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(got == pytest.approx(expected[d]) for d, got in found.items())


def test_equal_balances_count_once_per_holder(spark):
    rows = [(b.ts("2023-01-01"), b.TOKEN, b.ZERO, b.addr(100 + i), 7 * W) for i in range(9)]
    rows += [(b.ts("2023-01-02"), b.TOKEN, b.ZERO, b.A, 10 ** 37), (b.ts("2023-01-03"), b.TOKEN, b.addr(100), b.ZERO, 7 * W)]
    events = cleaning.first_deliveries(b.transfers(spark, rows), b.TOKEN)
    found = {r.day.day: (r.median, r.p90, r.p99) for r in holdings.holder_balance_percentiles(events, b.TOKEN, "2023-01-01", "2023-01-03").collect()}
    assert found == {1: (7.0, 7.0, 7.0), 2: (7.0, 7.0, 1e19), 3: (7.0, 1e19, 1e19)}


def test_transfers_get_the_latest_earlier_price(spark, study, transfers):
    quotes = defaultdict(lambda: defaultdict(list))
    for r in rows_of(study.data_dir, "minute_prices"):
        if r["blockchain"] == "ethereum" and r["price"] is not None:
            quotes[r["contract_address"].lower()][r["minute"]].append(r["price"])
    decimals = {r["token_address"].lower(): r["decimals"] for r in rows_of(study.data_dir, "erc20_tokens") if r["blockchain"] == "ethereum"}
    found = {(r.tx_hash, r.log_index): r for r in jobs.transfers_at_minute_price(spark, study.data_dir).withColumn("price_minute", F.unix_seconds("price_minute")).collect()}
    assert len(found) == len(transfers)
    for r in transfers:
        own, got = quotes[r["token_address"]], found[r["tx_hash"], r["log_index"]]
        minute = max((m for m in own if m <= r["block_time"]), default=None)
        places = decimals.get(r["token_address"])
        price = sum(own[minute]) / len(own[minute]) if minute else None
        assert got.price_minute == (minute and int(minute.timestamp())) and got.price == pytest.approx(price)
        assert got.value_usd == (None if price is None or places is None else pytest.approx(r["value"] / 10 ** places * price))


def plain_circles(links: set[tuple]) -> dict[str, str]:
    onward = defaultdict(set)
    for a, c in links:
        onward[a].add(c)
    reach = {}
    for start in {x for link in links for x in link}:
        seen, todo = set(), [start]
        while todo:
            todo += (new := onward[todo.pop()] - seen)
            seen |= new
        reach[start] = seen
    return {a: min(c for c in reach[a] if a in reach[c]) for a in reach if a in reach[a]}


def test_circles_equal_a_plain_search(spark, study, transfers, pairs):
    kept, expected = defaultdict(lambda: defaultdict(int)), {}
    for r in transfers:
        if r["value"] and r["from_address"] != r["to_address"] and not {r["from_address"], r["to_address"]} & (pairs | {b.ZERO}):
            kept[r["token_address"], r["day"].replace(day=1)][r["from_address"], r["to_address"]] += r["value"]
    for key, links in kept.items():
        circle = plain_circles(set(links))
        for a, root in circle.items():
            sent = sum(v for (x, y), v in links.items() if x == a and circle.get(y) == root)
            expected[(*key, a)] = (root, list(circle.values()).count(root), str(sent))
    found = {(r.token_address, r.month, r.address): (r.circle, r.members, r.sent_raw) for r in jobs.circular_transfers(spark, study.data_dir).collect()}
    assert found == expected and expected


def test_circles_of_a_tangled_month(spark):
    # 1-2-3 and 4-5 are circles with one link between them, 6 only receives, 7 and 8 trade through the pair.
    links = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (5, 6), (9, 1), (10, 9), (9, 10), (2, 1)]
    when = b.ts("2023-05-02")
    rows = [(when, b.TOKEN, b.addr(x), b.addr(y), 10 ** 50 + x) for x, y in links]
    rows += [(when, b.TOKEN, b.addr(7), b.POOL, 1), (when, b.TOKEN, b.POOL, b.addr(7), 1), (when, b.TOKEN, b.addr(8), b.addr(8), 1),
             (when, b.TOKEN, b.addr(6), b.addr(5), 0), (b.ts("2023-06-01"), b.TOKEN, b.addr(6), b.addr(5), 1)]
    registry = spark.createDataFrame([(b.POOL,)], "pair_address string")
    found = networks.circular_transfers(cleaning.first_deliveries(b.transfers(spark, rows)), registry).collect()
    assert {r.address: r.circle for r in found} == {b.addr(i): b.addr(c) for i, c in {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 9: 9, 10: 9}.items()}
    assert {r.address: r.sent_raw for r in found}[b.addr(2)] == str(2 * (10 ** 50 + 2))
    assert networks.circular_transfers(cleaning.first_deliveries(b.transfers(spark, rows[:1])), registry).count() == 0


def test_the_search_for_circles_sends_no_table_through_the_driver(spark, monkeypatch):
    plans, written = [], networks.written

    def noted(df, purpose):
        if purpose != "monthly-flows":  # made with the registry of pairs, which is small
            plans.append(df)
        return written(df, purpose)

    monkeypatch.setattr(networks, "written", noted)
    rows = [(b.ts("2023-05-02"), b.TOKEN, b.addr(x), b.addr(y), 5) for x, y in [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4)]]
    registry = spark.createDataFrame([(b.POOL,)], "pair_address string")
    plans.append(networks.circular_transfers(cleaning.first_deliveries(b.transfers(spark, rows)), registry))
    assert plans[-1].count() == 5
    assert not any("BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString() for df in plans)


def test_amounts_beyond_78_digits_fail_instead_of_vanishing(spark):
    events = cleaning.transfer_events(b.transfers(spark, [(b.ts("2023-05-02"), b.TOKEN, b.A, b.B, "9" * 80)]))
    with pytest.raises(Exception, match="more than 78 digits"):
        networks.circular_transfers(events, spark.createDataFrame([(b.POOL,)], "pair_address string"))


def test_summaries_answer_any_range(spark, study):
    active = defaultdict(set)
    for r in rows_of(study.data_dir, "token_transfers"):
        active[r["token_address"].lower()] |= {(r["block_time"].date(), r[c].lower()) for c in ("from_address", "to_address")}
    ranges = activity.calendar_ranges("2021-01-01", "2023-12-31")
    assert len(ranges) == 40 and len(set(ranges)) == 40
    odd = [*ranges, (dt.date(2022, 2, 3), dt.date(2022, 2, 3)), (dt.date(2021, 11, 5), dt.date(2023, 1, 9))]
    exact = {(t, a, z): len({x for d, x in own if a <= d <= z and x != b.ZERO}) for t, own in active.items() for a, z in odd}
    found = activity.active_addresses(activity.daily_summaries(study.raw("token_transfers")), odd).collect()
    assert {(r.token_address, r.first_day, r.last_day) for r in found} == {k for k, n in exact.items() if n}
    assert all(abs(r.addresses - exact[r.token_address, r.first_day, r.last_day]) <= 0.05 * exact[r.token_address, r.first_day, r.last_day] for r in found)


def test_many_addresses_are_estimated_within_the_bound(spark):
    rows = (spark.range(60_000).select(
        F.lit(b.TOKEN).alias("token_address"), F.lpad(F.hex("id"), 64, "0").alias("tx_hash"), F.lit(1).cast("long").alias("log_index"),
        F.col("id").alias("block_number"), F.timestamp_seconds(F.lit(1_680_000_000) + F.col("id") * 60).alias("block_time"),
        F.concat(F.lit("0x"), F.lpad(F.hex(F.col("id") % 40_000), 40, "0")).alias("from_address"), F.lit(b.ZERO).alias("to_address"),
        F.lit("1").alias("value"), F.current_timestamp().alias("loaded_at")))
    (row,) = activity.active_addresses(activity.daily_summaries(rows), [(dt.date(2023, 1, 1), LAST)]).collect()
    assert row.addresses == pytest.approx(40_000, rel=0.05)


def plain_sessions(trades: list[dict]) -> dict:
    pools, found = defaultdict(list), {}
    for r in {(r["blockchain"], r["tx_hash"].lower(), r["evt_index"]): r for r in sorted(trades, key=lambda r: r["loaded_at"], reverse=True)}.values():
        pools[r["blockchain"], r["project_contract_address"].lower()].append((r["block_time"], r["amount_usd"]))
    for pool, own in pools.items():
        own.sort(key=lambda x: x[0])
        starts = [i for i in range(len(own)) if not i or own[i][0] - own[i - 1][0] >= dt.timedelta(hours=6)]
        for i, j in zip(starts, [*starts[1:], len(own)]):
            usd = [u for _, u in own[i:j] if u is not None]
            found[(*pool, own[i][0].timestamp())] = (own[j - 1][0].timestamp(), j - i, sum(usd) if usd else None)
    return found


def test_missing_trades_are_reported_once(spark, tmp_path):
    day = b.ts("2023-05-01")
    swaps = b.swaps(spark, b.POOL, [(day, 6, 0, 0, 2)] * 4 + [(day + dt.timedelta(days=3), 6, 0, 0, 2)])
    keys = sorted((r.block_number, r.tx_hash, r.log_index) for r in swaps.collect())

    def trade(key, hours):
        return ("ethereum", "uniswap", "2", day.date(), day, 1, key[1].upper().replace("0X", "0x"), key[2], b.POOL, b.A, b.TOKEN, b.QUOTE,
                None, "X", Decimal(2), Decimal(6), None, day + dt.timedelta(hours=hours))

    sources = [str(tmp_path / name) for name in ("swaps", "trades")]
    swaps.union(swaps).coalesce(1).write.parquet(sources[0])
    job = trade_alerts.AlertJob(str(tmp_path / "state"))
    for rows, now in (([trade(keys[0], 24), trade(keys[1], 25), trade(keys[2], 30)], day + dt.timedelta(hours=26)), ([trade(keys[1], 26), trade(keys[2], 31)], None)):
        spark.createDataFrame(rows, schemas.DEX_TRADES).coalesce(1).write.mode("append").parquet(sources[1])
        trade_alerts.run_trade_alerts(spark, *sources, job, now=now)
        found = sorted((r.tx_hash, r.log_index) for r in trade_alerts.trade_alerts(spark, job).collect())
        assert found == sorted(k[1:] for k in (keys[1:4] if now else keys[1:]))
