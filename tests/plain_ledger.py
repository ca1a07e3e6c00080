"""Day-by-day bookkeeping in plain Python, for reports that follow holders through the calendar."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ZERO, WHOLE = "0x" + "0" * 40, 10 ** 18
BANDS = ((1_000_000, ">=1M"), (1_000, "1k-1M"), (1, "1-1k"), (0, "<1"))


def first_transfers(data_dir: str) -> list[dict]:
    """Every transfer as first delivered, in the order of the chain."""
    found = {}
    for r in sorted(pq.read_table(f"{data_dir}/token_transfers.parquet").to_pylist(), key=lambda r: r["loaded_at"]):
        if r["value"].isdigit():
            r |= {c: r[c].lower() for c in ("token_address", "tx_hash", "from_address", "to_address")}
            found.setdefault((r["tx_hash"], r["log_index"]), r | {"value": int(r["value"]), "day": r["block_time"].date()})
    return sorted(found.values(), key=lambda r: (r["block_number"], r["log_index"], r["tx_hash"]))


def evenings(transfers: list[dict], first: dt.date, last: dt.date):
    """For each day from ``first`` to ``last``: the day and every balance above zero at its end."""
    by_day = defaultdict(list)
    for r in transfers:
        by_day[r["day"]].append(r)
    balances, day = defaultdict(int), min([*by_day, first])
    while day <= last:
        for r in by_day[day]:
            balances[r["from_address"]] -= r["value"]
            balances[r["to_address"]] += r["value"]
        yield day, {a: v for a, v in balances.items() if v > 0}, -balances[ZERO]
        day += dt.timedelta(days=1)


def holder_reports(transfers: list[dict], pairs: set[str], first: dt.date, last: dt.date, top: int) -> dict[str, dict]:
    """Expected rows of one token's holder reports, by their key."""
    out: dict[str, dict] = defaultdict(dict)
    before, since = set(), {}
    for day, held, supply in evenings(transfers, first, last):
        for address in held:
            since.setdefault(address, day.replace(day=1))
        if day >= first:
            out["churn"][day] = (len(held.keys() - before), len(before - held.keys()), len(held))
            out["balances"] |= {(day, a): v / WHOLE for a, v in held.items()}
            if held:
                out["count"][day] = len(held)
            for name, groups in (("cohorts", (since[a] for a in held)),
                                 ("distribution", (next(label for low, label in BANDS if v >= low * WHOLE) for v in held.values()))):
                out[name] |= {(day, group): n for group, n in Counter(groups).items()}
            largest = sorted((v for a, v in held.items() if a not in pairs), reverse=True)[:top]
            if largest:
                out["top"][day] = (len(largest), sum(largest) / WHOLE, supply / WHOLE, sum(largest) / supply if supply > 0 else None)
        before = held.keys()
    return out
