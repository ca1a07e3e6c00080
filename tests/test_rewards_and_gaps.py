"""Monthly rewards, incomplete histories and price gaps against plain loops over the same rows."""

import datetime as dt
import itertools
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import builders as b
from tests.plain_ledger import evenings, first_transfers
from tokenflow.operators import holdings
from tokenflow.plans import jobs
from tokenflow.plans.context import Study
from tokenflow.sources import cleaning

REWARD = 10 ** 22


@pytest.fixture(scope="module")
def study(spark, odd_dir):
    return Study(spark, odd_dir)


@pytest.fixture(scope="module")
def transfers(study):
    return first_transfers(study.data_dir)


def test_rewards_follow_balance_and_time(spark, study, transfers):
    pairs = {r["pair_address"].lower() for r in pq.read_table(f"{study.data_dir}/pair_created.parquet").to_pylist()}
    weights = defaultdict(lambda: defaultdict(int))
    own = [r for r in transfers if r["token_address"] == study.token]
    for day, held, _ in evenings(own, dt.date(2021, 6, 1), dt.date(2023, 12, 31)):
        if day >= dt.date(2021, 6, 1):
            for address in held.keys() - pairs - {b.ZERO}:
                weights[day.replace(day=1)][address] += held[address]
    expected = {(m, a): REWARD * w // sum(of.values()) for m, of in weights.items() for a, w in of.items()}
    found = {(r.month, r.address): int(r.reward_raw) for r in jobs.holder_rewards(spark, study.data_dir).collect()}
    assert found == expected and len(weights) == 31
    for month, of in weights.items():
        assert 0 <= REWARD - sum(found[month, a] for a in of) < len(of)


def test_rewards_are_exact_to_the_last_unit(spark):
    held = 10 ** 34  # weights have 36 digits, far more than a double holds
    rows = [(b.ts("2023-04-01"), b.TOKEN, b.ZERO, b.A, held), (b.ts("2023-04-11"), b.TOKEN, b.ZERO, b.B, held + 1),
            (b.ts("2023-04-30"), b.TOKEN, b.A, b.POOL, held), (b.ts("2023-05-03"), b.TOKEN, b.B, b.C, held + 1)]
    events = cleaning.first_deliveries(b.transfers(spark, rows), b.TOKEN)
    pairs = spark.createDataFrame([(b.POOL,)], "pair_address string")
    weights = {(4, b.A): 29 * held, (4, b.B): 20 * (held + 1), (5, b.B): 2 * (held + 1), (5, b.C): 29 * (held + 1)}
    for reward in (REWARD, 987_654_321, 1):
        found = holdings.holder_rewards(events, b.TOKEN, pairs, "2023-04-01", "2023-05-31", reward).collect()
        assert {(r.month.month, r.address): int(r.reward_raw) for r in found} == {
            (m, a): reward * w // sum(x for (n, _), x in weights.items() if n == m) for (m, a), w in weights.items()}


def plain_missing(transfers: list[dict]) -> dict:
    balances, found = defaultdict(int), {}
    for r in transfers:
        if r["from_address"] != r["to_address"]:
            for address, change in ((r["to_address"], r["value"]), (r["from_address"], -r["value"])):
                key = r["token_address"], address
                balances[key] += change
                if balances[key] < 0 and address != b.ZERO:
                    since, least = found.get(key, (r["block_time"].timestamp(), 0))
                    found[key] = since, min(least, balances[key])
    return {k: (since, str(-least)) for k, (since, least) in found.items()}


def plain_gaps(syncs: list[dict], pairs: list[dict]) -> dict:
    assets = {r["pair_address"].lower(): (r["token0"].lower(), r["token1"].lower()) for r in pairs}
    blocks = defaultdict(dict)
    for r in sorted(syncs, key=lambda r: (r["block_number"], r["log_index"], r["tx_hash"].lower())):
        pair = r["pair_address"].lower()
        if r["reserve0"] and r["reserve1"] and pair in assets:
            x, y = float(r["reserve0"]), float(r["reserve1"])
            blocks[r["block_number"]][pair] = x / y if assets[pair][0] < assets[pair][1] else y / x
    found = {}
    for two in itertools.permutations(assets, 2):
        if set(assets[two[0]]) == set(assets[two[1]]):
            prices, start = {}, None
            for block in sorted(n for n, of in blocks.items() if of.keys() & set(two)):
                prices |= blocks[block]
                cheap, dear = (prices.get(p) for p in two)
                if cheap and dear and dear > 1.01 * cheap:
                    start = start or block
                    found[(*two, start)] = None, max(dear / cheap, found.get((*two, start), (None, 0))[1])
                elif start:
                    found[(*two, start)] = block, found[(*two, start)][1]
                    start = None
    return found
