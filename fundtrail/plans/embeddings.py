"""Jobs that run the temporal graph network with frozen weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.models.layers import (
    ATTENTION_LAYERS,
    ENCODER_LAYERS,
    LINK_LAYERS,
    MEMORY_LAYERS,
    NODE_LAYERS,
    Weights,
)
from fundtrail.operators import graph, network, training_table
from fundtrail.operators.joins import with_list_flags
from fundtrail.operators.memory import MemoryTable, RevisableMemory
from fundtrail.operators.transfers import explode_legs
from fundtrail.plans import temporal_graph
from fundtrail.plans.inputs import (
    read_events,
    read_sequenced_events,
    read_valid_transfers,
    read_weekly_events,
)
from fundtrail.settings import GRAPH, GraphSettings
from fundtrail.sources import scratch
from fundtrail.sources.csv_files import read_account_csv, write_csv
from fundtrail.sources.tables import read_embeddings, read_table
from fundtrail.sources.versions import fingerprint, publish_version
from fundtrail.sources.weights import read_weights


def write_embeddings(
    events: DataFrame,
    alerts: DataFrame,
    weights: Weights,
    out_dir: str | None,
    settings: GraphSettings = GRAPH,
    compressed: bool = False,
) -> DataFrame:
    """Replay sequenced events from zero-initialized memory and write each account's final state to ``embeddings.csv``.

    The memory is checkpointed under a fingerprint of its inputs. A restart resumes after the last
    completed batch, while a run with different events or weights starts from scratch.
    """
    spark = events.sparkSession
    out_dir = out_dir or scratch.new_scratch_path(spark, "embeddings")
    batched_events = events.selectExpr(
        "*", f"seq DIV {settings.export_batch} AS batch_id"
    )
    input_fingerprint = fingerprint(
        batched_events,
        *(param.tobytes() for layer in MEMORY_LAYERS for param in weights[layer]),
    )
    memory = MemoryTable(
        spark, f"{out_dir}/memory-{input_fingerprint}", weights, keeps_history=False
    )
    memory.advance(explode_legs(batched_events))
    flagged_state = with_list_flags(memory.state(), is_alert=alerts)
    embeddings = flagged_state.selectExpr(
        "acct", "memory AS embedding", "int(is_alert) AS label"
    )
    flat_embeddings = embeddings.selectExpr(
        "acct", *training_table.embedding_column_exprs(settings), "label"
    )
    with publish_version(spark, out_dir) as version_dir, scratch.freeing_shuffle_files(
        spark
    ):
        write_csv(
            flat_embeddings, f"{version_dir}/embeddings.csv", compressed=compressed
        )
    return embeddings


def read_exported_embeddings(
    spark: SparkSession, folder: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    schema = {
        "acct": "string",
        **dict.fromkeys(training_table.embedding_column_names(settings), "double"),
    }
    flat_embeddings = read_account_csv(spark, f"{folder}/embeddings.csv", schema)
    return flat_embeddings.selectExpr(
        "acct", training_table.embedding_array_expr(settings)
    )


def export_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: GraphSettings = GRAPH,
    weights_dir: str | None = None,
) -> DataFrame:
    """Replay all transfers with the stored weights and export each account's final memory with its label."""
    weights = read_weights(spark, weights_dir or data_dir, MEMORY_LAYERS, settings)
    alerts = read_table(spark, data_dir, "alert_accts")
    return write_embeddings(
        read_sequenced_events(spark, data_dir, settings).rows,
        alerts,
        weights,
        out_dir,
        settings,
    )


def build_weekly_memory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: GraphSettings,
    keeps_history: bool = True,
) -> MemoryTable:
    """Initialize a memory table from the stored embeddings and apply all weekly batches."""
    weights = read_weights(spark, data_dir, MEMORY_LAYERS, settings)
    memory = RevisableMemory(
        spark,
        out_dir or scratch.new_scratch_path(spark, "memory"),
        weights,
        keeps_history,
    )
    memory.start_from(read_embeddings(spark, data_dir, settings.memory_dim))
    memory.advance(explode_legs(read_weekly_events(spark, data_dir, settings)))
    return memory


def memory_weekly_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: GraphSettings = GRAPH,
) -> DataFrame:
    """Incrementally update a stored memory table in weekly batches.

    Late-arriving transfers for a processed week roll the table back to before that week, so the result
    matches a full recompute. ``stream_memory`` applies late transfers to the currently open week instead.
    """
    return build_weekly_memory(
        spark, data_dir, out_dir, settings, keeps_history=False
    ).state()


def time_encoding(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Encode the time since each account's previous update as 64 periodic values.

    An encoding is about 20 times the size of its input row, but the date range bounds the number of distinct gaps.
    Rows are therefore clustered by gap before encoding, so repeated values compress well in any file format.
    """
    encoding_expr = network.time_encoding(
        "time_gap", read_weights(spark, data_dir, ["time_enc"], settings)
    )
    messages = temporal_graph.last_messages(spark, data_dir, settings).select(
        "acct", "batch_id", "time_gap"
    )
    clustered_messages = messages.hint("rebalance", "time_gap").sortWithinPartitions(
        "time_gap"
    )
    return clustered_messages.selectExpr("*", f"{encoding_expr} AS encoding")


def edge_messages(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Build the 326-dimensional memory message for each account's latest transfer from stored embeddings."""
    weights = read_weights(spark, data_dir, ["time_enc"], settings)
    events = read_events(spark, data_dir, settings, "from_acct", "to_acct", "t", "msg")
    messages = graph.last_messages(
        graph.assign_batches(events.drop("msg"), settings.train_batch)
    )
    embeddings = read_embeddings(spark, data_dir, settings.memory_dim)
    return network.edge_messages(messages, embeddings, weights, settings, events)


def neighbor_attention(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Combine each account's stored embedding with those of its 15 latest counterparties using attention."""
    return network.neighbor_attention(
        graph.build_events(read_valid_transfers(spark, data_dir), graph=settings),
        read_embeddings(spark, data_dir, settings.memory_dim),
        read_weights(spark, data_dir, ATTENTION_LAYERS, settings),
        settings,
    )


def link_scores(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Compute a link-prediction score for each observed payer-payee pair from stored embeddings."""
    weights = read_weights(spark, data_dir, LINK_LAYERS, settings)
    embeddings = read_embeddings(spark, data_dir, settings.memory_dim)
    return network.link_scores(
        read_valid_transfers(spark, data_dir), embeddings, weights
    )


def link_loss(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Compute the link-prediction loss of the stored embeddings, per batch and for the whole epoch."""
    weights = read_weights(spark, data_dir, LINK_LAYERS, settings)
    events = graph.assign_sequence_numbers(
        read_events(spark, data_dir, settings, "from_acct", "to_acct")
    ).rows
    return network.link_loss(
        events, read_embeddings(spark, data_dir, settings.memory_dim), weights, settings
    )


def temporal_link_replay(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Backtest the full network, scoring each transfer using only data from earlier weeks."""
    weights = read_weights(spark, data_dir, ENCODER_LAYERS, settings)
    events = read_weekly_events(spark, data_dir, settings)
    memory = MemoryTable(spark, scratch.new_scratch_path(spark, "memory"), weights)
    memory.advance(explode_legs(events))
    scored_events = network.replay_links(events, memory.history(), weights, settings)
    return scored_events.selectExpr(
        "txn_id", "int(batch_id) AS week_no", "from_neighbors", "to_neighbors", "logit"
    )


def node_scores(
    spark: SparkSession, data_dir: str, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Score each stored embedding with the stored two-layer network."""
    weights = read_weights(spark, data_dir, NODE_LAYERS, settings)
    return network.node_scores(
        read_embeddings(spark, data_dir, settings.memory_dim), weights
    )
