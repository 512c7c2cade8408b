"""Compress vectors to one byte per subvector using exact-integer product quantization (Jégou et al., 2011).

Codebooks are trained on all vectors with Lloyd's algorithm. Each task sorts its subvectors locally along
a Hilbert curve and stores them as flat blocks, so no vectors are shuffled. Each iteration scans these
blocks once and returns a sum per centroid. Integer sums have no rounding error, so neither codebooks nor
codes depend on partitioning.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col
from pyspark.sql.types import StructType

from fundtrail.llm import documents
from fundtrail.llm.flat_blocks import FlatBlocks, hilbert_order
from fundtrail.llm.lots import rebatch
from fundtrail.llm.vector_search import to_matrix
from fundtrail.operators.blocks import to_list_array
from fundtrail.operators.grouping import aggregate
from fundtrail.sources import files
from fundtrail.sources.scratch import temporary_folder

# Number of vector components a task sorts per batch.
VALUES_PER_BATCH = 1 << 22

_IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"


@dataclass(frozen=True)
class ProductQuantizationSettings:
    """Codebook training settings. Each component ``x`` is converted to the integer ``floor(scale * x)``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            not 1 <= self.entries <= 256
            or min(self.parts, self.scale) < 1
            or self.rounds < 0
        ):
            raise ValueError(
                "needs 1 to 256 entries, positive parts and scale, and rounds >= 0"
            )


class Codebooks(NamedTuple):
    """One codebook per subspace. ``entries`` holds integer centroids, indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """Return a fingerprint of the codebooks: the digest of their components, in order, as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Replace ``embedding`` with ``code`` (each subvector's nearest centroid index as a byte) and ``error``.

        ``error`` is the squared reconstruction error in scaled units. Ties are broken by the lower index. Rows
        whose vector is null or contains a null or non-finite value are dropped. Short vectors are zero-padded.
        The job fails if a vector is longer than the codebooks cover or if its error could overflow 64 bits.
        Other columns are preserved unless they are named ``code`` or ``error``.
        """
        rows = vectors.filter(_IS_FINITE).selectExpr(
            "struct(* EXCEPT (embedding)) AS row", "embedding"
        )
        schema = (
            StructType([rows.schema["row"]]).add("code", "binary").add("error", "long")
        )
        return documents.unwrap_rows(
            rows.mapInArrow(self._encode, schema), code=col("code"), error=col("error")
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a code, in the original units."""
        subspaces = np.arange(len(self.entries))

        @arrow_udf("array<double>")
        def reconstruct(codes: pa.Array) -> pa.Array:
            indexes = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
                len(codes), len(subspaces)
            )
            return to_list_array(
                self.entries[subspaces, indexes].reshape(len(codes), -1) / self.scale
            )

        return reconstruct(code)

    def _lots(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        num_subspaces, _, sub_dim = self.entries.shape
        for batch in rebatch(
            batches, ceil(VALUES_PER_BATCH / (num_subspaces * sub_dim))
        ):
            yield batch, _split_subvectors(
                batch["embedding"], num_subspaces, sub_dim, self.scale
            )

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, subvectors in self._lots(batches):
            codes = np.empty((len(batch), len(subvectors)), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            for subspace, (points, centroids) in enumerate(
                zip(subvectors, self.entries)
            ):
                order = hilbert_order(points)
                blocks = FlatBlocks.of(points[order])
                assignments, distances = blocks.nearest(
                    centroids, blocks.shortlists(centroids)
                )
                codes[order, subspace] = assignments.ravel()[: len(batch)]
                errors[order] += distances.ravel()[: len(batch)]
            code_array = pa.Array.from_buffers(
                pa.binary(len(subvectors)), len(batch), [None, pa.py_buffer(codes)]
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "code": code_array.cast(pa.binary()),
                    "error": errors,
                }
            )

    def _store(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, subvectors in self._lots(batches):
            for subspace, points in enumerate(subvectors):
                blocks = FlatBlocks.of(points[hilbert_order(points)])
                yield pa.record_batch(
                    {"part": [subspace], "blocks": [pickle.dumps(tuple(blocks))]}
                )


def fit_codebooks(
    vectors: DataFrame,
    settings: ProductQuantizationSettings = ProductQuantizationSettings(),
) -> Codebooks:
    """Train codebooks with Lloyd's algorithm, initialized from the vectors with the smallest ``vec_id``.

    Each iteration moves a centroid to the floor of its cluster's mean; empty clusters keep their centroid.
    The number of centroids is capped at the number of vectors, so empty input produces none. Rows that
    ``encode`` drops are excluded, and duplicates are each counted. During initialization, null ids sort last
    and ties are broken by vector. Vectors are zero-padded to the maximum length, rounded up to a multiple
    of ``settings.parts``.
    """
    valid_df = vectors.filter(_IS_FINITE).select("vec_id", "embedding")
    (max_dim,) = valid_df.selectExpr("greatest(max(size(embedding)), 1)").first()
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(settings.entries)
        .toArrow()["embedding"]
    )
    codebooks = Codebooks(
        _split_subvectors(
            seeds, settings.parts, ceil(max_dim / settings.parts), settings.scale
        ),
        settings.scale,
    )
    with temporary_folder(vectors.sparkSession) as temp_dir:
        blocks = valid_df.select("embedding").mapInArrow(
            codebooks._store, "part bigint, blocks binary"
        )
        blocks = files.write_parquet(
            blocks, f"{temp_dir}/blocks", **files.UNCOMPRESSED_OPTIONS
        )
        for _ in range(settings.rounds):
            codebooks = codebooks._replace(
                entries=_update_centroids(codebooks.entries, blocks)
            )
    return codebooks


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, num_subspaces: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Scale vectors to integers and split them into an array indexed by (subspace, vector, component)."""
    if (
        len(vectors)
        and pc.max(pc.list_value_length(vectors)).as_py() > num_subspaces * sub_dim
    ):
        raise ValueError(
            f"a vector is longer than the {num_subspaces * sub_dim} components that the codebooks cover"
        )
    scaled = np.floor(
        scale * to_matrix(vectors, num_subspaces * sub_dim).astype(np.float64)
    )
    max_magnitude = isqrt((2**63 - 1) // (num_subspaces * sub_dim)) // 2
    if np.abs(scaled).max(initial=0) > max_magnitude:
        raise OverflowError(
            f"errors fit 64 bits only for components within {max_magnitude // scale}; lower the scale"
        )
    return (
        scaled.astype(np.int64)
        .reshape(len(scaled), num_subspaces, sub_dim)
        .swapaxes(0, 1)
    )


def _update_centroids(entries: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Run one Lloyd iteration, computing partial sums per task and aggregating them in Spark."""
    partial_sums = blocks.mapInArrow(
        partial(_sum_by_centroid, entries), "place bigint, total bigint"
    )
    totals = np.zeros((*entries.shape[:2], entries.shape[2] + 1), object)
    for flat_idx, total in aggregate(
        partial_sums, ["place"], total="sum(CAST(total AS DECIMAL(28)))"
    ).collect():
        totals.flat[flat_idx] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries).astype(np.int64)


def _sum_by_centroid(
    entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((*entries.shape[:2], entries.shape[2] + 1), np.int64)
    for batch in batches:
        for subspace, payload in zip(batch["part"].tolist(), batch["blocks"]):
            totals[subspace] += FlatBlocks(*pickle.loads(payload.as_buffer())).totals(
                entries[subspace]
            )
    yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})
