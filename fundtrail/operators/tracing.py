"""Trace funds forward in time from alerted accounts."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fundtrail.functions import clock
from fundtrail.operators.gathering import AccountPartitioner
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import distinct_flagged_accounts
from fundtrail.settings import RULES, TransferRules
from fundtrail.sources.scratch import checkpoint

_MIN_TIMESTAMP = -(2**62)


def trace_funds(
    transfers: DataFrame, alerts: DataFrame, rules: TransferRules = RULES
) -> DataFrame:
    """Find the accounts reachable from an alerted account via valid transfers with strictly increasing timestamps.

    Iteration k finds each account's earliest arrival time over paths of at most k transfers. An
    earlier arrival makes more outgoing transfers eligible, so the frontier holds only the accounts
    whose arrival just improved, and the search ends when it is empty. An account's hop count is
    the iteration in which it is first reached.

    Transfers are partitioned by payer once, so iterations do not reshuffle them for the join. A
    transfer always yields its own timestamp as the arrival time, so it is traversed only in the
    iteration in which it becomes eligible.
    """
    edges = transfers.filter("from_acct != to_acct")
    edges = edges.selectExpr(
        "from_acct AS acct", "to_acct", f"{clock.TXN_SECONDS} AS instant"
    )
    partitioner = AccountPartitioner(edges)
    seed_exprs = (
        "acct",
        "0 AS hops",
        f"{_MIN_TIMESTAMP}L AS arrival",
        "bigint(NULL) AS previous",
    )
    reached = checkpoint(
        distinct_flagged_accounts(alerts, "alerted").selectExpr(*seed_exprs)
    )
    non_hub_edges = partitioner.ordinary(edges).persist()
    hub_edges = edges.filter(partitioner.is_hub()).persist()
    try:
        # Spark only knows a cached DataFrame's partitioning once the cache is materialized.
        non_hub_edges.count()
        for iteration in count(1):
            frontier = reached.filter("arrival IS DISTINCT FROM previous").drop("hops")
            if frontier.isEmpty():
                break
            out_edges = non_hub_edges.join(frontier.hint("shuffle_hash"), "acct")
            if partitioner.hubs:
                out_edges = out_edges.union(
                    hub_edges.join(
                        broadcast(frontier.filter(partitioner.is_hub())), "acct"
                    )
                )
            newly_eligible_edges = out_edges.filter(
                "instant > arrival AND (previous IS NULL OR instant <= previous)"
            )
            candidate_arrivals = newly_eligible_edges.selectExpr(
                "to_acct AS acct", f"{iteration} AS hops", "instant AS arrival"
            )
            reached = checkpoint(
                aggregate(
                    reached.drop("previous").unionByName(candidate_arrivals),
                    ["acct"],
                    previous=f"min(arrival) FILTER (WHERE hops < {iteration})",
                    hops="min(hops)",
                    arrival="min(arrival)",
                )
            )
    finally:
        non_hub_edges.unpersist()
        hub_edges.unpersist()
    return reached.filter("hops > 0").selectExpr(
        "acct", "hops", f"{clock.timestamp('arrival', rules)} AS first_reached"
    )
