"""Operators on the graph of senders and receivers: where tokens came from, and circles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.functions import wide
from tokenflow.operators.wide_ledger import wide_events
from tokenflow.session import written
from tokenflow.sources.cleaning import ZERO_ADDRESS


def holder_origins(events: DataFrame, token: str, pairs: DataFrame) -> DataFrame:
    """Follow each address's first sender back to where its tokens came from.

    An address is funded by the sender of the first transfer it received.  The
    way back ends at the zero address, at an exchange pair, or at an address
    that had not received anything earlier itself.  Each pass doubles how far
    every address has looked, so a chain of any length takes as many passes as
    its length has binary digits.  Columns: address, funder, source, hops.
    """
    moved = events.where((F.col("token_address") == token.lower()) & (F.col("value_raw") > 0)
                         & (F.col("from_address") != F.col("to_address")))
    place = F.struct("block_number", "log_index", "tx_hash")
    first = F.min(F.struct(place.alias("place"), F.col("from_address").alias("funder")))
    funded = (moved.where(F.col("to_address") != ZERO_ADDRESS).groupBy(F.col("to_address").alias("address")).agg(first.alias("first"))
              .join(pairs.select(F.col("pair_address").alias("address")), "address", "left_anti")
              .select("address", "first.*"))
    earlier = funded.select(F.col("address").alias("funder"), F.col("place").alias("funder_place"))
    goes_on = F.coalesce(F.col("funder_place") < F.col("place"), F.lit(False))
    found = written(funded.join(earlier, "funder", "left").select(
        "address", "funder", F.col("funder").alias("source"), F.lit(1).cast("long").alias("hops"), goes_on.alias("goes_on")), "origins")
    while not found.where("goes_on").isEmpty():
        beyond = found.select(F.col("address").alias("source"), F.col("source").alias("next_source"),
                              F.col("hops").alias("next_hops"), F.col("goes_on").alias("next_goes_on"))
        moved_on = found.where("goes_on").join(beyond, "source").select(
            "address", "funder", F.col("next_source").alias("source"), (F.col("hops") + F.col("next_hops")).alias("hops"),
            F.col("next_goes_on").alias("goes_on"))
        found = written(found.where("NOT goes_on").unionByName(moved_on), "origins")
    return found.drop("goes_on")


def _shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that meets by key on the executors.

    Files of addresses are much smaller than their rows in memory, so Spark
    would take them for small tables and send them through its driver in every pass.
    """
    return df.hint("merge")


def _least_reaching(links: DataFrame) -> DataFrame:
    """For every address, the least one that reaches it and the least that it reaches.

    ``links`` has ``token_address``, ``month``, ``sender`` and ``receiver``.  An
    address passes on what it knows until nobody learns anything new, so the
    passes grow with the longest of the shortest ways, not with the addresses.
    """
    graph = ["token_address", "month"]
    ends = links.select(*graph, F.explode(F.array("sender", "receiver")).alias("address")).distinct()
    known = written(ends.select("*", F.col("address").alias("before"), F.col("address").alias("after")), "circle-labels")
    while True:
        forward = links.join(_shuffled(known.withColumnRenamed("address", "sender")), [*graph, "sender"]).select(
            *graph, F.col("receiver").alias("address"), F.col("before").alias("new_before"), F.lit(None).cast("string").alias("new_after"))
        backward = links.join(_shuffled(known.withColumnRenamed("address", "receiver")), [*graph, "receiver"]).select(
            *graph, F.col("sender").alias("address"), F.lit(None).cast("string").alias("new_before"), F.col("after").alias("new_after"))
        heard = forward.union(backward).groupBy(*graph, "address").agg(F.min("new_before").alias("new_before"), F.min("new_after").alias("new_after"))
        now = written(known.join(_shuffled(heard), [*graph, "address"]).select(
            *graph, "address", F.least("before", "new_before").alias("before"), F.least("after", "new_after").alias("after"),
            (F.coalesce(F.col("new_before") < F.col("before"), F.lit(False)) | F.coalesce(F.col("new_after") < F.col("after"), F.lit(False)))
            .alias("learned")), "circle-labels")
        known = now.drop("learned")
        if now.where("learned").isEmpty():
            return known


def circular_transfers(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Groups of addresses that passed a token round in circles within a month.

    Two addresses share a circle if transfers of the month lead from each to
    the other.  An address whose least predecessor is also its least successor
    is in that one's circle.  Links between addresses with different
    predecessors or successors lie in no circle and are dropped, and the search
    is repeated on what is left.  The zero address and exchange pairs are left
    out.  Columns: token_address, month, address, circle, members, sent_raw.
    """
    graph = ["token_address", "month"]
    moved = (wide_events(events).where((F.col("value") != "0") & (F.col("from_address") != F.col("to_address"))
                                       & (F.col("from_address") != ZERO_ADDRESS) & (F.col("to_address") != ZERO_ADDRESS)))
    for side in ("from_address", "to_address"):
        moved = moved.join(pairs.select(F.col("pair_address").alias(side)), side, "left_anti")
    flows = written(moved.select("token_address", F.trunc("day", "month").alias("month"), F.col("from_address").alias("sender"),
                                 F.col("to_address").alias("receiver"), *wide.limb_columns(F.col("value")))
                    .groupBy(*graph, "sender", "receiver").agg(*wide.sum_limbs()), "monthly-flows")
    links, found = flows.select(*graph, "sender", "receiver"), None
    while True:
        # Who never received or never sent anything is in no circle.
        senders, receivers = (_shuffled(links.select(*graph, F.col(a).alias(b)).distinct()) for a, b in (("sender", "receiver"), ("receiver", "sender")))
        links = written(links.join(senders, [*graph, "receiver"], "left_semi").join(receivers, [*graph, "sender"], "left_semi"), "circle-links")
        if links.isEmpty():
            break
        known = _least_reaching(links)
        circles = known.where("before = after").select(*graph, "address", F.col("before").alias("circle"))
        found = circles if found is None else found.union(circles)
        open_ends = known.where("before != after")
        for side in ("sender", "receiver"):
            ends = open_ends.select(*graph, F.col("address").alias(side), F.struct("before", "after").alias(f"{side}_ends"))
            links = links.join(_shuffled(ends), [*graph, side])
        links = links.where("sender_ends = receiver_ends").select(*graph, "sender", "receiver")
    if found is None:
        found = flows.limit(0).select(*graph, F.col("sender").alias("address"), F.col("receiver").alias("circle"))
    found = written(found, "circles")
    sizes = found.groupBy(*graph, "circle").agg(F.count("*").alias("members")).where("members > 1")
    sent = flows
    for side in ("sender", "receiver"):
        circle = found.select(*graph, F.col("address").alias(side), F.col("circle").alias(f"{side}_circle"))
        sent = sent.join(_shuffled(circle), [*graph, side])
    sent = wide.normalise(sent.where("sender_circle = receiver_circle").groupBy(*graph, F.col("sender").alias("address")).agg(*wide.sum_limbs()))
    return (found.join(_shuffled(sizes), [*graph, "circle"]).join(_shuffled(sent), [*graph, "address"])
            .select(*graph, "address", "circle", "members", wide.to_digits().alias("sent_raw")))
