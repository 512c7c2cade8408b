"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

The base model is the additively smoothed unigram ``(c + a) / (N + a * (V + 1))``, where the ``+ 1`` reserves
probability mass for out-of-vocabulary (OOV) words. The full model keeps the same OOV mass and distributes
the rest over the ``vocabulary`` based on context (see ``maxent``). Both distributions sum to one, so their
scores are comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fundtrail.llm import documents
from fundtrail.llm.maxent import MaxEnt
from fundtrail.llm.vocabulary import Vocabulary
from fundtrail.llm.word_classes import BRANCHES, WordClasses
from fundtrail.sources.scratch import materialize

_BLOCK_ROWS = 2048
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training hyperparameters.

    Training runs for one epoch, split into ``syncs`` rounds, and merges the tasks' updates after each round.
    Each task trains on about ``task_tokens`` tokens. Each feature has ``2 ** table_bits`` rows of weights.
    """

    smoothing: float = 0.1
    table_bits: int = 16
    syncs: int = 2
    task_tokens: int = 1 << 21
    rate: float = 6.0
    inertia: float = 100.0


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    smoothing: float
    context: MaxEnt

    @classmethod
    def fit(
        cls,
        vocabulary: Vocabulary,
        encoded_df: DataFrame,
        settings: LanguageModelSettings = LanguageModelSettings(),
    ) -> LanguageModel:
        """Train on the rows that the vocabulary was built from and has encoded.

        Each document's sync round, partition and sort position are derived from its hash, so the model
        is independent of the input partitioning and a retried task produces the same update.
        """
        word_counts, token_counts = (
            vocabulary.runs[name].to_numpy() for name in ("words", "tokens")
        )
        context_model = MaxEnt.untrained(
            WordClasses.of_runs(
                word_counts, token_counts + settings.smoothing * word_counts
            ),
            settings.table_bits,
        )
        n_tasks = max(
            ceil(vocabulary.tokens / settings.syncs / settings.task_tokens), 1
        )
        round_key, partition_key, sort_key = (
            xxhash64(lit(salt), *documents.KEY_COLUMNS)
            for salt in ("share", "task", "turn")
        )
        for sync_round in range(settings.syncs):
            round_df = encoded_df.filter(pmod(round_key, settings.syncs) == sync_round)
            partitioned_df = round_df.repartitionById(
                n_tasks, pmod(partition_key, n_tasks).cast("int")
            ).sortWithinPartitions(sort_key)
            context_model = _train_sync_round(
                context_model, vocabulary, partitioned_df, settings
            )
        return cls(vocabulary, settings.smoothing, context_model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's text with the base and full models.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probabilities ``base_score`` and ``score``.
        Null or empty text is scored as a single end token, and long text is not truncated. Duplicate rows and
        rows with a null id are scored normally. Empty input gives an empty result. Other columns are ignored.
        """
        return self.score_encoded(self.vocabulary.encode(docs))

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Score rows already encoded by the vocabulary. See ``score``."""
        decode = self.vocabulary.decoder()
        context_model = self.context
        smoothing = self.smoothing
        known_mass = self.vocabulary.tokens + smoothing * self.vocabulary.words
        log_total = log10(known_mass + smoothing)
        log_known_prob = log10(known_mass or 1) - log_total
        log_oov_prob = log10(smoothing) - log_total

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_model = context_model.copy()
            for chunk, (tokens, counts) in decode(batches):
                sum_per_text = partial(
                    np.add.reduceat, indices=np.cumsum(tokens.lengths) - tokens.lengths
                )
                n_known = sum_per_text((counts > 0).take(tokens.code), dtype=np.int64)
                oov_adjustment = (
                    n_known * log_known_prob + (tokens.lengths - n_known) * log_oov_prob
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": tokens.lengths,
                        "n_known": n_known,
                        "base_score": sum_per_text(
                            (np.log10(counts + smoothing) - log_total).take(tokens.code)
                        ),
                        "score": sum_per_text(local_model.log_probabilities(tokens))
                        + oov_adjustment,
                    }
                )

        return encoded_df.select("doc_id", "text", "rare").mapInArrow(
            score_partition, _SCORE_SCHEMA
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Build a vocabulary and train a model on the full text of every row, including duplicates.

    If the input is empty, the model treats every token as out of vocabulary.
    """
    vocabulary = Vocabulary.count(docs)
    return LanguageModel.fit(vocabulary, vocabulary.encode(docs), settings)


def _train_sync_round(
    global_model: MaxEnt,
    vocabulary: Vocabulary,
    encoded_df: DataFrame,
    settings: LanguageModelSettings,
) -> MaxEnt:
    """Train a copy of the global model on each partition and merge the updates.

    A weight row's learning rate decays with its visit count, so each task's delta is weighted by that
    row's local ``inertia + visits``. Weighted deltas and visit counts are summed across tasks per block
    of rows. Only the sums, which are the size of the model, are collected to the driver.
    """
    decode = vocabulary.decoder()

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = global_model.copy()
        for _, texts in decode(batches):
            local_model.learn(texts.tokens, settings.rate, settings.inertia)
        deltas = (local_model.weights - global_model.weights).astype(np.float16)
        visits = local_model.visits - global_model.visits
        for start in range(0, len(visits), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            if visits[block].any():
                visit_stats = np.stack(
                    [visits[block], settings.inertia + local_model.visits[block]],
                    dtype=np.float32,
                )
                yield pa.record_batch(
                    {
                        "start": [start],
                        "change": [deltas[block].tobytes()],
                        "loads": [visit_stats.tobytes()],
                    }
                )

    updates = encoded_df.select("text", "rare").mapInArrow(
        train_partition, "start bigint, change binary, loads binary"
    )
    summed_updates = materialize(
        updates.repartition("start").mapInArrow(
            _sum_updates, "start bigint, sums binary"
        )
    )
    weights = global_model.weights.copy()
    visits = global_model.visits.copy()
    for start, packed_sums in summed_updates.collect():
        sums = np.frombuffer(packed_sums, np.float32).reshape(-1, BRANCHES + 1)
        block = slice(start, start + len(sums))
        visits[block] += sums[:, -1]
        weights[block] += sums[:, :-1] / (settings.inertia + visits[block, None])
    return global_model._replace(weights=weights, visits=visits)


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, delta, visit_stats in zip(
            batch["start"].tolist(), batch["change"], batch["loads"]
        ):
            visits, inertia = (
                np.frombuffer(visit_stats.as_buffer(), np.float32)
                .reshape(2, -1)
                .astype(np.float64)
            )
            weighted_delta = (
                np.frombuffer(delta.as_buffer(), np.float16).reshape(-1, BRANCHES)
                * inertia[:, None]
            )
            sums[start] = sums.get(start, 0) + np.c_[weighted_delta, visits]
    for start, total in sums.items():
        yield pa.record_batch(
            {"start": [start], "sums": [total.astype(np.float32).tobytes()]}
        )
