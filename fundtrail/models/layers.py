"""Neural network layers, applied to one block of rows inside a task.

Each layer returns its output and a ``backward`` function. During training, ``backward`` takes the output
gradient, accumulates the layer's parameter gradients and returns the gradients of its trainable inputs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fundtrail.settings import GraphSettings

# Maps each layer name to its weight matrix (outputs by inputs) and bias.
Weights = dict[str, tuple[np.ndarray, np.ndarray]]
ForwardResult = tuple[np.ndarray, Callable]

EDGE_FEATURE_DIM = 6
MEMORY_LAYERS = ("time_enc", "msg_r", "msg_z", "msg_n", "mem_r", "mem_z", "mem_n")
ATTENTION_LAYERS = (
    "time_enc",
    "att_query",
    "att_key",
    "att_value",
    "att_self",
    "att_edge",
)
LINK_LAYERS = ("link_src", "link_dst", "link_out")
NODE_LAYERS = ("node_hidden", "node_out")
ENCODER_LAYERS = tuple(dict.fromkeys(MEMORY_LAYERS + ATTENTION_LAYERS + LINK_LAYERS))

# Once the targets average this many remaining rows each, one vectorized pass per row is no longer worthwhile.
_MIN_ROWS_PER_PASS = 8
# Number of memory rows per chunk, chosen so that their gates fit in the CPU cache.
_MEMORY_CHUNK_SIZE = 256


class Neighborhood(NamedTuple):
    """Neighbor memory, encoded time delta and edge features per account and slot, with a mask of used slots."""

    values: np.ndarray
    used: np.ndarray

    def match(self, queries: np.ndarray) -> np.ndarray:
        """Return the dot product of each head's query with each slot."""
        return queries @ self.values.swapaxes(1, 2)

    def pool(self, slot_weights: np.ndarray) -> np.ndarray:
        """Return each head's weighted sum of the slots."""
        return slot_weights @ self.values


def layer_shapes(graph: GraphSettings) -> dict[str, tuple[int, int]]:
    memory_dim = graph.memory_dim
    edge_dim = graph.time_dim + EDGE_FEATURE_DIM
    return {
        **dict.fromkeys(ENCODER_LAYERS, (memory_dim, memory_dim)),
        **dict.fromkeys(
            ("msg_r", "msg_z", "msg_n"), (memory_dim, 2 * memory_dim + edge_dim)
        ),
        "time_enc": (graph.time_dim, 1),
        "att_edge": (memory_dim, edge_dim),
        "link_out": (1, memory_dim),
        "node_hidden": (graph.node_hidden_dim, memory_dim),
        "node_out": (1, graph.node_hidden_dim),
    }


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _affine(weights: Weights, name: str, x: np.ndarray) -> np.ndarray:
    matrix, bias = weights[name]
    out = x @ matrix.T
    out += bias
    return out


def _accumulate_gradients(
    gradients: Weights, name: str, d_matrix: np.ndarray, d_bias: np.ndarray
) -> None:
    matrix, bias = gradients.get(name, (0, 0))
    gradients[name] = (matrix + d_matrix, bias + d_bias)


def _accumulate_affine_gradients(
    gradients: Weights, name: str, x: np.ndarray, d_out: np.ndarray
) -> None:
    _accumulate_gradients(gradients, name, d_out.T @ x, d_out.sum(axis=0))


def encode_time(weights: Weights, time_deltas: np.ndarray) -> ForwardResult:
    """Cosine-encode time deltas. They span many periods, so angles are wrapped in float64 for any weight dtype."""
    frequencies, phases = weights["time_enc"]
    cycles = time_deltas[..., None].astype(float) * (
        frequencies[:, 0].astype(float) / (2 * np.pi)
    )
    angles = (cycles - np.rint(cycles)).astype(phases.dtype, copy=False) * (
        2 * np.pi
    ) + phases

    def backward(d_out: np.ndarray, gradients: Weights) -> None:
        d_angles = (-d_out * np.sin(angles)).reshape(-1, len(phases))
        _accumulate_affine_gradients(
            gradients,
            "time_enc",
            time_deltas.reshape(-1, 1).astype(phases.dtype),
            d_angles,
        )

    return np.cos(angles), backward


def update_memory(weights: Weights, message: np.ndarray) -> ForwardResult:
    """Apply a GRU cell. The message starts with the account's own memory and ends with the encoded time delta."""
    memory = message[:, : len(weights["mem_n"][1])]
    reset, update, candidate = (
        _affine(weights, f"msg_{gate}", message) for gate in "rzn"
    )
    reset += _affine(weights, "mem_r", memory)
    update += _affine(weights, "mem_z", memory)
    projected_memory = _affine(weights, "mem_n", memory)
    new_memory = np.empty_like(candidate)
    chunks = [
        slice(start, start + _MEMORY_CHUNK_SIZE)
        for start in range(0, len(message), _MEMORY_CHUNK_SIZE)
    ]
    for chunk in chunks:
        reset[chunk], update[chunk] = sigmoid(reset[chunk]), sigmoid(update[chunk])
        candidate[chunk] = np.tanh(
            candidate[chunk] + reset[chunk] * projected_memory[chunk]
        )
        new_memory[chunk] = (1 - update[chunk]) * candidate[chunk] + update[
            chunk
        ] * memory[chunk]

    def backward(d_out: np.ndarray, gradients: Weights) -> np.ndarray:
        d_candidate, d_reset, d_update = (np.empty_like(candidate) for _ in range(3))
        for chunk in chunks:
            d_candidate[chunk] = (
                d_out[chunk] * (1 - update[chunk]) * (1 - candidate[chunk] ** 2)
            )
            d_reset[chunk] = (
                d_candidate[chunk]
                * projected_memory[chunk]
                * reset[chunk]
                * (1 - reset[chunk])
            )
            d_update[chunk] = (
                d_out[chunk]
                * (memory[chunk] - candidate[chunk])
                * update[chunk]
                * (1 - update[chunk])
            )
        _accumulate_affine_gradients(gradients, "msg_n", message, d_candidate)
        _accumulate_affine_gradients(gradients, "mem_n", memory, d_candidate * reset)
        for gate, d_gate in (("r", d_reset), ("z", d_update)):
            d_matrix = d_gate.T @ message
            d_bias = d_gate.sum(axis=0)
            _accumulate_gradients(gradients, f"msg_{gate}", d_matrix, d_bias)
            _accumulate_gradients(
                gradients, f"mem_{gate}", d_matrix[:, : memory.shape[1]], d_bias
            )
        d_gates = {"msg_r": d_reset, "msg_z": d_update, "msg_n": d_candidate}
        return sum(
            d_gate @ weights[name][0][:, -len(weights["time_enc"][1]) :]
            for name, d_gate in d_gates.items()
        )

    return new_memory, backward


def _per_head_matmul(x: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Multiply (rows, heads, a) by (heads, a, b) per head, giving (rows, heads, b)."""
    return (x.swapaxes(0, 1) @ matrices).swapaxes(0, 1)


def _per_head_gradient(d_out: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.vstack([d_out[:, head].T @ x[:, head] for head in range(x.shape[1])])


def apply_attention(
    weights: Weights,
    memory: np.ndarray,
    neighbors: Neighborhood,
    num_heads: int,
    dropout: np.ndarray | float = 1.0,
) -> ForwardResult:
    """Apply multi-head attention over each account's neighbors, plus a projection of its own memory.

    The key projection is applied to the query and the value projection to the pooled neighbors, which avoids
    a matrix multiplication per neighbor. ``dropout`` scales the attention weights during training.
    """
    num_rows, dim = memory.shape
    scale = (dim // num_heads) ** -0.5
    key_proj, value_proj = (
        np.hstack([weights[name][0], weights["att_edge"][0]]).reshape(
            num_heads, dim // num_heads, -1
        )
        for name in ("att_key", "att_value")
    )
    mask = neighbors.used[:, None, :]
    has_neighbors = neighbors.used.any(axis=1, keepdims=True)

    query = (_affine(weights, "att_query", memory) * scale).reshape(
        num_rows, num_heads, -1
    )
    projected_query = _per_head_matmul(query, key_proj)
    scores = np.where(mask, neighbors.match(projected_query), -1e30)
    attn_weights = np.exp(scores - scores.max(axis=2, keepdims=True))
    attn_weights *= mask / attn_weights.sum(axis=2, keepdims=True)
    pooled = neighbors.pool(attn_weights * dropout)
    attn_output = _per_head_matmul(pooled, value_proj.swapaxes(1, 2)).reshape(
        num_rows, dim
    )
    attn_output += has_neighbors * (weights["att_value"][1] + weights["att_edge"][1])

    def backward(
        d_out: np.ndarray, gradients: Weights
    ) -> tuple[np.ndarray, np.ndarray]:
        d_attn_output = d_out.reshape(num_rows, num_heads, -1)
        d_pooled = _per_head_matmul(d_attn_output, value_proj)
        d_attn_weights = neighbors.match(d_pooled) * dropout
        d_scores = attn_weights * (
            d_attn_weights - (attn_weights * d_attn_weights).sum(axis=2, keepdims=True)
        )
        d_projected_query = neighbors.pool(d_scores)
        d_query = (
            _per_head_matmul(d_projected_query, key_proj.swapaxes(1, 2)).reshape(
                num_rows, dim
            )
            * scale
        )
        d_key = _per_head_gradient(query, d_projected_query)
        d_value = _per_head_gradient(d_attn_output, pooled)
        d_bias = (has_neighbors * d_out).sum(axis=0)
        _accumulate_gradients(
            gradients, "att_key", d_key[:, :dim], np.zeros_like(d_bias)
        )
        _accumulate_gradients(gradients, "att_value", d_value[:, :dim], d_bias)
        _accumulate_gradients(
            gradients, "att_edge", d_key[:, dim:] + d_value[:, dim:], d_bias
        )
        _accumulate_affine_gradients(gradients, "att_query", memory, d_query)
        _accumulate_affine_gradients(gradients, "att_self", memory, d_out)
        d_slots = np.hstack([d_scores, attn_weights * dropout]).swapaxes(
            1, 2
        ) @ np.hstack([projected_query, d_pooled])
        return (
            d_query @ weights["att_query"][0] + d_out @ weights["att_self"][0],
            d_slots,
        )

    return attn_output + _affine(weights, "att_self", memory), backward


def scatter_add_rows(
    sums: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Add each row of ``values`` to the row of ``sums`` given by ``indices``, in place and in input order.

    Each pass adds one whole row per target. The remaining rows of a few hubs are then added element by element.
    """
    remaining = np.arange(len(indices))
    width = values.shape[1]
    while True:
        targets, first_positions = np.unique(indices[remaining], return_index=True)
        if len(targets) <= len(remaining) // _MIN_ROWS_PER_PASS:
            break
        sums[targets] += values[remaining[first_positions]]
        remaining = np.delete(remaining, first_positions)
    np.add.at(
        sums.ravel(),
        (indices[remaining, None] * width + np.arange(width)).ravel(),
        values[remaining].ravel(),
    )
    return sums


def score_links(
    weights: Weights, vectors: np.ndarray, payers: np.ndarray, payees: np.ndarray
) -> ForwardResult:
    """Compute the logit of each payer-payee pair of rows in ``vectors``, projecting per account, not per pair."""
    hidden = _affine(weights, "link_src", vectors)[payers]
    hidden += _affine(weights, "link_dst", vectors)[payees]
    np.maximum(hidden, 0, out=hidden)
    (out_weight,), (out_bias,) = weights["link_out"]

    def backward(d_out: np.ndarray, gradients: Weights) -> np.ndarray:
        d_hidden = d_out[:, None] * out_weight * (hidden > 0)
        d_payers, d_payees = (
            scatter_add_rows(np.zeros_like(vectors), idx, d_hidden)
            for idx in (payers, payees)
        )
        _accumulate_affine_gradients(gradients, "link_out", hidden, d_out[:, None])
        _accumulate_affine_gradients(gradients, "link_src", vectors, d_payers)
        _accumulate_affine_gradients(gradients, "link_dst", vectors, d_payees)
        return d_payers @ weights["link_src"][0] + d_payees @ weights["link_dst"][0]

    return np.einsum("ij,j->i", hidden, out_weight) + out_bias, backward


def score_payees(
    weights: Weights, payers: np.ndarray, payees: np.ndarray
) -> ForwardResult:
    """Like ``score_links``, but for frozen vectors. ``payees`` stacks several candidates for each payer row."""
    candidates = payees.reshape(-1, payees.shape[2])
    hidden = _affine(weights, "link_dst", candidates)
    by_candidate = hidden.reshape(len(payees), len(payers), -1)
    by_candidate += _affine(weights, "link_src", payers)
    np.maximum(hidden, 0, out=hidden)
    (out_weight,), (out_bias,) = weights["link_out"]

    def backward(d_out: np.ndarray, gradients: Weights) -> None:
        d_hidden = d_out[:, None] * out_weight
        d_hidden *= hidden > 0
        _accumulate_affine_gradients(gradients, "link_out", hidden, d_out[:, None])
        _accumulate_affine_gradients(
            gradients,
            "link_src",
            payers,
            d_hidden.reshape(by_candidate.shape).sum(axis=0),
        )
        _accumulate_affine_gradients(gradients, "link_dst", candidates, d_hidden)

    return hidden @ out_weight + out_bias, backward


def score_nodes(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Compute each vector's logit. Unlike BLAS, einsum gives bit-identical results for equal rows at any position."""
    (matrix, bias), ((out_weight,), (out_bias,)) = (
        weights["node_hidden"],
        weights["node_out"],
    )
    hidden = np.maximum(np.einsum("ij,kj->ik", vectors, matrix) + bias, 0)
    return np.einsum("ij,j->i", hidden, out_weight) + out_bias
