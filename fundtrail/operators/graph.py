"""Temporal graph of valid transfers: events, node ids, batches and per-account history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundtrail.functions import amounts, clock
from fundtrail.operators.gathering import aggregate_per_account
from fundtrail.operators.grouping import aggregate, top_n_per_group
from fundtrail.operators.joins import Lookup
from fundtrail.operators.ordering import NumberedRows, number_rows
from fundtrail.operators.transfers import get_active_accounts, explode_legs
from fundtrail.settings import GRAPH, RULES, SEED, GraphSettings, TransferRules
from fundtrail.sources.scratch import compact
from fundtrail.sources.versions import VersionStore

# Order legs from newest to oldest. Within one transfer, 'recv' sorts before 'send'.
NEWEST_FIRST = "instant DESC, txn_id DESC, side"

# Maximum number of an account's batches in one window partition.
BATCHES_PER_WINDOW = 16384

# Knuth's multiplicative hash, so evaluation uses the same negative samples in every engine.
_HASH_MULTIPLIER = 2654435761


def _edge_feature_exprs(rules: TransferRules) -> dict[str, str]:
    return {
        "log_amt": "log1p(txn_amt)",
        "is_night": f"int({clock.is_night(clock.HOUR, rules)})",
        "weekday": clock.weekday(rules),
        "first_digit": amounts.leading_digit("txn_amt"),
        "self_flag": amounts.SELF_FLAG,
        "is_foreign": f"int({amounts.is_foreign(rules)})",
    }


def edge_attributes(transfers: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Convert each transfer to an edge with a time key and six features. Supports streaming input."""
    feature_exprs = (
        f"{sql} AS {name}" for name, sql in _edge_feature_exprs(rules).items()
    )
    return transfers.selectExpr(
        "txn_id", "from_acct", "to_acct", f"{clock.TIME_KEY} AS t", *feature_exprs
    )


def build_events(
    transfers: DataFrame, rules: TransferRules = RULES, graph: GraphSettings = GRAPH
) -> DataFrame:
    """Build events with the six edge features in ``msg``. Time order is by ``instant``, then ``txn_id``."""
    instant = clock.TXN_SECONDS if graph.order_by_clock else "bigint(txn_date)"
    t = f"floor({clock.TXN_SECONDS} / 60)" if graph.time_in_minutes else clock.TIME_KEY
    msg = f"array({', '.join(_edge_feature_exprs(rules).values())})"
    return transfers.selectExpr(
        "txn_id",
        "from_acct",
        "to_acct",
        "txn_date",
        f"{instant} AS instant",
        f"{t} AS t",
        f"{msg} AS msg",
    )


def assign_sequence_numbers(events: DataFrame) -> NumberedRows:
    """Add ``seq``, each event's zero-based index in time order."""
    return number_rows(events, ["instant", "txn_id"], "seq", store=compact)


def assign_batches(events: DataFrame, batch_size: int) -> DataFrame:
    """Add ``seq`` and a ``batch_id`` that increments every ``batch_size`` events."""
    return assign_sequence_numbers(events).rows.selectExpr(
        "*", f"seq DIV {batch_size} AS batch_id"
    )


def assign_weekly_batches(events: DataFrame) -> DataFrame:
    """Add the week as ``batch_id``. Unlike with fixed-size batches, the batch count is independent of volume."""
    return events.selectExpr("*", f"{clock.WEEK} AS batch_id")


def account_dictionary(transfers: DataFrame) -> DataFrame:
    """Return each account with a dense ``node_id`` in code point order and a ``receives`` flag for payees."""
    accounts = aggregate(
        explode_legs(transfers), ["acct"], receives="bool_or(side = 'recv')"
    )
    return number_rows(accounts, ["acct"], "node_id").rows


class AccountDictionaryStore:
    """An append-only account dictionary, which keeps existing node ids stable."""

    def __init__(self, spark: SparkSession, root: str):
        self.additions = VersionStore(spark, root)

    def read(self) -> DataFrame:
        """Return ``acct``, ``node_id`` and ``addition``, the zero-based version that added the account."""
        return self.additions.read_all(
            "accounts", {"acct": "string", "node_id": "bigint", "addition": "int"}
        )

    def extend(self, transfers: DataFrame) -> None:
        """Assign the next available ids to new accounts in ``transfers``, in code point order."""
        existing = self.read()
        new_accounts = (
            get_active_accounts(transfers)
            .join(existing, "acct", "left")
            .filter("node_id IS NULL")
            .select("acct")
        )
        new_entries = number_rows(
            new_accounts, ["acct"], "node_id", start=existing.count()
        )
        version = len(self.additions.folders)
        if new_entries.total or version == 0:
            with self.additions.writing() as version_dir:
                new_entries.rows.selectExpr(
                    "*", f"{version} AS addition"
                ).write.parquet(f"{version_dir}/accounts")


def encode_endpoints(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``from_acct`` and ``to_acct`` with their node ids, ``src`` and ``dst``."""
    encoded = Lookup(
        dictionary.select("acct", "node_id"), ["acct"]
    ).attach_to_both_ends(events)
    return encoded.drop("from_acct", "to_acct").withColumnsRenamed(
        {"from_node_id": "src", "to_node_id": "dst"}
    )


def random_draw_expr(epoch: str = "0", seed: int = SEED) -> str:
    """Return SQL for an independent pseudorandom number per event and epoch, unaffected by partitioning."""
    return f"xxhash64({seed}, {epoch}, seq)"


DETERMINISTIC_DRAW_EXPR = f"CAST(seq AS DECIMAL(19)) * {_HASH_MULTIPLIER}"


def negative_node_expr(dictionary: DataFrame, draw_expr: str) -> str:
    """Return SQL that maps ``draw_expr`` to a node id between the minimum and maximum payee id, inclusive."""
    payees = dictionary.filter("receives")
    min_id, max_id = payees.selectExpr(
        "coalesce(min(node_id), 0)", "coalesce(max(node_id), 0)"
    ).first()
    return f"{min_id}L + bigint(pmod({draw_expr}, {max_id - min_id + 1}L))"


def sample_negative_edges(
    events: DataFrame, dictionary: DataFrame, epochs: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample one negative payee per event and epoch, without rejection. Requires ``seq``."""
    negative_dst = negative_node_expr(dictionary, random_draw_expr("epoch", seed))
    per_epoch = encode_endpoints(events, dictionary).selectExpr(
        "*", f"explode(sequence(0, {epochs - 1})) AS epoch"
    )
    return per_epoch.selectExpr(
        "epoch", "seq", "src", "dst", f"{negative_dst} AS fake_dst"
    )


def with_negative_payees(events: DataFrame, draw_expr: str) -> DataFrame:
    """Add ``fake_acct``, the negative payee whose node id is selected by ``draw_expr``. Requires ``seq``."""
    dictionary = account_dictionary(events)
    with_node_id = events.selectExpr(
        "*", f"{negative_node_expr(dictionary, draw_expr)} AS node_id"
    )
    account_lookup = Lookup(dictionary.select("node_id", "acct"), ["node_id"])
    return account_lookup.attach(with_node_id, "seq", prefix="fake_").drop("node_id")


def get_latest_legs_per_batch(legs: DataFrame, limit: int = 1) -> DataFrame:
    """Return the latest ``limit`` legs per account and batch."""
    return top_n_per_group(legs, ["acct", "batch_id"], NEWEST_FIRST, limit)


def with_prior_legs(legs: DataFrame, fields: Sequence[str], limit: int) -> DataFrame:
    """Return one leg per account and batch, with the latest ``limit`` legs of prior batches in ``earlier``.

    Batches must be in time order. With a limit of 1, the returned leg is the latest in its batch.
    """
    return aggregate_per_account(
        legs,
        lambda partitioned: _collect_prior_legs_by_window(
            get_latest_legs_per_batch(partitioned, limit), "acct", fields, limit
        ),
        lambda unpartitioned: _collect_prior_legs_by_span(unpartitioned, fields, limit),
    )


def _collect_prior_legs_by_span(
    legs: DataFrame, fields: Sequence[str], limit: int
) -> DataFrame:
    """Collect prior legs, splitting long histories into spans of batches because a hub appears in
    every batch. The legs preceding each span are found recursively, treating spans as batches.
    """
    (batch_range,) = legs.selectExpr(
        "coalesce(max(batch_id) - min(batch_id), 0)"
    ).first()
    latest_legs = get_latest_legs_per_batch(legs, limit)
    if batch_range < BATCHES_PER_WINDOW:
        return _collect_prior_legs_by_window(latest_legs, "acct", fields, limit)

    span = f"floor(batch_id / {BATCHES_PER_WINDOW})"
    by_span = legs.selectExpr("* EXCEPT (batch_id)", f"{span} AS batch_id")
    span_history = _collect_prior_legs_by_span(by_span, fields, limit).selectExpr(
        "acct", "batch_id AS span", "earlier AS carried"
    )
    return (
        _collect_prior_legs_by_window(
            latest_legs.selectExpr("*", f"{span} AS span"), "acct, span", fields, limit
        )
        .join(span_history, ["acct", "span"])
        .selectExpr(
            *latest_legs.columns,
            f"slice(concat(earlier, carried), 1, {limit}) AS earlier",
        )
    )


def _collect_prior_legs_by_window(
    latest_legs: DataFrame, partition_by: str, fields: Sequence[str], limit: int
) -> DataFrame:
    window = f"PARTITION BY {partition_by} ORDER BY batch_id DESC, {NEWEST_FIRST}"
    prior_window = f"{window} ROWS BETWEEN 1 FOLLOWING AND {limit} FOLLOWING"
    return (
        latest_legs.selectExpr(
            "*",
            f"collect_list(struct({', '.join(fields)})) OVER ({prior_window}) AS earlier",
            f"lead(batch_id) OVER ({window}) <=> batch_id AS has_older_in_batch",
        )
        .filter("NOT has_older_in_batch")
        .drop("has_older_in_batch")
    )


def last_messages(batched: DataFrame) -> DataFrame:
    """Return the leg that updates each account's node memory per batch, with the time since its previous update."""
    return (
        with_prior_legs(explode_legs(batched), ["t"], 1)
        .selectExpr(
            "* EXCEPT (earlier)", "coalesce(get(earlier, 0).t, 0) AS previous_t"
        )
        .selectExpr("*", "t - previous_t AS time_gap")
    )


def recent_neighbors(batched: DataFrame, num_neighbors: int) -> DataFrame:
    """Return the most recent interactions from prior batches for each account and batch."""
    return with_prior_legs(
        explode_legs(batched), ["counterparty", "txn_id"], num_neighbors
    ).selectExpr(
        "acct",
        "batch_id",
        "size(earlier) AS n_neighbors",
        "earlier.counterparty AS neighbors",
        "earlier.txn_id AS txn_ids",
    )


def batch_subgraphs(batched: DataFrame, num_neighbors: int) -> DataFrame:
    """Count the events, accounts, historical edges and nodes that each batch has to load.

    Each leg is referenced by up to ``num_neighbors`` later batches, so accounts are shuffled as arrays of node
    ids. A single task counts a batch's nodes, since a single task also has to load them for training.
    """
    dictionary = account_dictionary(batched)
    id_type = "int" if dictionary.count() <= 2**31 else "bigint"
    endpoint_exprs = (f"{id_type}(src) AS from_acct", f"{id_type}(dst) AS to_acct")
    encoded = compact(
        encode_endpoints(batched, dictionary).selectExpr(
            "txn_id", "instant", "batch_id", *endpoint_exprs
        )
    )
    node_lists = "collect_list(array_distinct(array_prepend(neighbors, acct)))"
    sizes = aggregate(
        recent_neighbors(encoded, num_neighbors),
        ["batch_id"],
        n_accounts="count(*)",
        n_history_edges="sum(n_neighbors)",
        n_nodes=f"bigint(size(array_distinct(flatten({node_lists}))))",
    )
    return aggregate(
        batched, ["batch_id"], n_events="count(*)", min_t="min(t)", max_t="max(t)"
    ).join(sizes, "batch_id")
