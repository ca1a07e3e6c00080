"""How many different addresses used a token, from small daily summaries.

Distinct counts of different periods cannot be added up.  A HyperLogLog sketch
per token and day can be merged over any range of days, so a question about a
new range reads the summaries and never the transfers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.dates import as_date
from tokenflow.sources.cleaning import ZERO_ADDRESS, normalise_transfers

# A sketch with 2 ** 14 registers is off by 0.8 percent in the standard deviation,
# so that even among thousands of answers hardly one misses by 5 percent.
SKETCH_BITS = 14


def daily_summaries(raw_transfers: DataFrame) -> DataFrame:
    """A sketch of the active addresses of every token and day.

    Senders and receivers count, whatever the value; the zero address does not.
    A sketch does not notice repeats, so repeated deliveries need no removal,
    and it is built in each task before the shuffle, however busy the token.
    """
    legs = (normalise_transfers(raw_transfers)
            .select("token_address", "day", F.explode(F.array("from_address", "to_address")).alias("address"))
            .where(F.col("address") != ZERO_ADDRESS))
    return legs.groupBy("token_address", "day").agg(F.hll_sketch_agg("address", SKETCH_BITS).alias("summary"))


def calendar_ranges(start: str | dt.date, as_of: str | dt.date) -> list[tuple[dt.date, dt.date]]:
    """Every calendar month and year from ``start`` to ``as_of``, and both together."""
    first, last = as_date(start), as_date(as_of)
    begins = [dt.date(y, m, 1) for y in range(first.year, last.year + 1) for m in range(1, 13)]
    months = [(a, b - dt.timedelta(days=1)) for a, b in zip(begins, [*begins[1:], dt.date(last.year + 1, 1, 1)])]
    years = [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in range(first.year, last.year + 1)]
    cut = [(max(a, first), min(b, last)) for a, b in months + years if b >= first and a <= last]
    return list(dict.fromkeys([*cut, (first, last)]))


def active_addresses(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The estimated number of different addresses of every token in each range.

    ``ranges`` are first and last days, both included; they may overlap.  A
    range without an active address has no row.  Columns: token_address,
    first_day, last_day, addresses.
    """
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges])
    within = F.filter(asked, lambda r: F.col("day").between(r.first_day, r.last_day))
    return (summaries.select("token_address", "summary", F.inline(within))
            .groupBy("token_address", "first_day", "last_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("addresses")))
