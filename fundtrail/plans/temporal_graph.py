"""Jobs that build the graph training input tables from valid transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import feed, graph
from fundtrail.plans.inputs import read_events, read_valid_transfers
from fundtrail.settings import GRAPH, RULES, SEED, GraphSettings, TransferRules
from fundtrail.sources import files, scratch
from fundtrail.sources.tables import read_table
from fundtrail.sources.versions import publish_version


def _read_training_batches(
    spark: SparkSession, data_dir: str, settings: GraphSettings
) -> DataFrame:
    return graph.assign_batches(
        read_events(spark, data_dir, settings, "from_acct", "to_acct", "t"),
        settings.train_batch,
    )


def edge_attributes(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Convert each transfer to a graph edge with a time key and six message features."""
    return graph.edge_attributes(read_valid_transfers(spark, data_dir), rules)


def event_sequence(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Assign each transfer a chronological sequence number, a training batch and an export batch."""
    return graph.assign_sequence_numbers(
        read_events(spark, data_dir, settings)
    ).rows.selectExpr(
        "txn_id",
        "seq",
        f"seq DIV {settings.train_batch} AS train_batch",
        f"seq DIV {settings.export_batch} AS export_batch",
    )


def account_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous graph node ids to all accounts in sorted order."""
    return graph.account_dictionary(read_valid_transfers(spark, data_dir)).select(
        "acct", "node_id"
    )


def extend_account_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign node ids to accounts first seen in new files, preserving existing ids."""
    dictionary_store = graph.AccountDictionaryStore(
        spark, out_dir or scratch.new_scratch_path(spark, "dictionary")
    )
    if not dictionary_store.additions.folders:
        dictionary_store.extend(read_valid_transfers(spark, data_dir))
    dictionary_store.extend(
        feed.parse_valid_transfers(read_table(spark, data_dir, "transfer_lines"))
    )
    return dictionary_store.read().selectExpr(
        "acct", "node_id", "addition > 0 AS is_new"
    )


def build_temporal_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: GraphSettings = GRAPH,
) -> DataFrame:
    """Write the sorted, integer-encoded event table and its account dictionary."""
    events = read_events(spark, data_dir, settings, "from_acct", "to_acct", "t", "msg")
    with publish_version(spark, out_dir) as version_dir:
        accounts = files.write_parquet(
            graph.account_dictionary(events).select("acct", "node_id"),
            f"{version_dir}/accounts.parquet",
        )
        # Sort after encoding so the rows are narrower and are written in an order that compresses well.
        sorted_events = graph.assign_sequence_numbers(
            graph.encode_endpoints(events, accounts)
        ).rows
        encoded_events = sorted_events.select("seq", "txn_id", "src", "dst", "t", "msg")
        stored_events = files.write_parquet(
            encoded_events, f"{version_dir}/events.parquet", **files.ZSTD_OPTIONS
        )
    return stored_events


def last_messages(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Return the transfer that updates each account's memory per batch, with the time since the previous update."""
    return graph.last_messages(
        _read_training_batches(spark, data_dir, settings)
    ).selectExpr(
        "acct",
        "batch_id",
        "txn_id",
        "t",
        "counterparty",
        "side AS direction",
        "previous_t",
        "time_gap",
    )


def recent_neighbors(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Return each account's latest interactions (15 by default) before each batch it appears in."""
    return graph.recent_neighbors(
        _read_training_batches(spark, data_dir, settings), settings.neighbors
    )


def batch_subgraphs(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Compute the size of the subgraph that each training batch must load."""
    return graph.batch_subgraphs(
        _read_training_batches(spark, data_dir, settings), settings.neighbors
    )


def negative_edges(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 2,
    seed: int = SEED,
    settings: GraphSettings = GRAPH,
) -> DataFrame:
    """Sample one payee per transfer and epoch as a negative example for link prediction."""
    events = graph.assign_sequence_numbers(
        read_events(spark, data_dir, settings, "from_acct", "to_acct")
    ).rows
    return graph.sample_negative_edges(
        events, graph.account_dictionary(events), epochs, seed
    )
