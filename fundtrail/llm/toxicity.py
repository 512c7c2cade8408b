"""A toxicity classifier that feeds averaged character n-gram embeddings into a linear softmax layer.

Each word is represented as a bag of n-grams (Bojanowski et al., 2017), so an unseen misspelling shares
most of its embeddings with the known word. The embeddings and output layer are trained jointly
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from fundtrail.llm import documents
from fundtrail.llm.sampling import stratified_sample
from fundtrail.llm.subwords import SubwordBags
from fundtrail.llm.words import iter_text_chunks, make_text_udf
from fundtrail.settings import SEED
from fundtrail.sources.scratch import materialize

_LABELS = (0, 1)
_SIGNS = np.array([-1, 1], np.float32)
_MINIBATCH_BYTES = 1 << 19
_MOMENT_DECAY = 0.9
_BIAS_LEARNING_RATE = 0.05
_RELEVANCE_POWER = 1.5
_MIN_RELEVANCE = 1e-6


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling limits and hyperparameters for training the toxicity classifier.

    Each label contributes at most ``examples_per_label`` untruncated texts and ``bytes_per_label`` bytes
    in total. Each of the ``2 ** bucket_bits`` n-gram buckets has an embedding. Training cycles through
    the sample in 512 KiB minibatches for ``steps`` steps or one epoch, whichever is longer.
    """

    examples_per_label: int = 3000
    bytes_per_label: int = 16 << 20
    bucket_bits: int = 20
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 1.0
    weight_decay: float = 0.001


class ToxicityModel(NamedTuple):
    bucket_bits: int
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text or text with no words uses only the bias."""
        bucket_bits = self.bucket_bits
        bucket_logits = self.embeddings @ (_SIGNS @ self.output)
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _predict_probabilities(
                    SubwordBags.of(texts, bucket_bits), bucket_logits, bias
                )
            )

        return make_text_udf(score_batch, "double")(text)


def _predict_probabilities(
    bags: SubwordBags, bucket_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return the softmax probability of label 1 for each text.

    Both layers are linear, so averaging each n-gram's contribution to the logit difference is
    equivalent to averaging the embeddings first, and needs only one scalar per n-gram.
    """
    return np.exp(-np.logaddexp(0, -bags.average(bucket_logits) - _SIGNS @ bias))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns. Each score depends only on ``text``."""
    return docs.filter(model.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to 1.
    Identical texts are deduplicated. If either class has no examples, including when the input is empty,
    every text gets the same score, which is below 0.5 unless all examples are toxic. Other columns
    are ignored.
    """
    examples, label_counts = _sample_training_examples(docs, labels, settings)
    chunks = list(
        iter_text_chunks(examples.combine_chunks().to_batches(), _MINIBATCH_BYTES)
    )
    relevance = _compute_bucket_relevance(chunks, settings.bucket_bits)
    model = ToxicityModel(
        settings.bucket_bits,
        embeddings=np.zeros((len(relevance), settings.dimensions), np.float32),
        output=np.random.default_rng(SEED)
        .standard_normal((len(_LABELS), settings.dimensions))
        .astype(np.float32),
        bias=np.log(label_counts + [2, 1]),
    )
    sample_counts = np.bincount(examples["toxic"].to_numpy(), minlength=len(_LABELS))
    if sample_counts.all():
        # Weight examples by their label's inverse sampling rate to account for the unsampled rows.
        weights = label_counts / sample_counts / label_counts.sum()
        bags = (
            SubwordBags.of(chunk["text"], settings.bucket_bits).compacted()
            for chunk in chunks
        )
        _train(
            model,
            list(zip(bags, (chunk["toxic"].to_numpy() for chunk in chunks))),
            weights,
            relevance,
            settings,
        )
    return model


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[pa.Table, np.ndarray]:
    """Return the training sample and the document count per label before sampling."""
    texts = documents.texts(docs).select("doc_id", "text")
    labels = labels.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(toxic AS INT) AS toxic"
    )
    labels = (
        labels.filter(col("toxic").isin(*_LABELS))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels, counts = stratified_sample(
        labels, "toxic", ["doc_id"], settings.examples_per_label
    )
    sampled = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    sampled = materialize(
        sampled.selectExpr(
            "*", "xxhash64(toxic, text) AS draw", "octet_length(text) AS size"
        )
    )

    # A doc_id can match multiple texts, so limit the row count again after the join.
    sizes = (
        sampled.select("draw", "toxic", "size")
        .orderBy("draw")
        .limit(len(_LABELS) * settings.examples_per_label)
    )
    remaining_bytes = dict.fromkeys(_LABELS, settings.bytes_per_label)
    selected_hashes = []
    for row_hash, label, size in sizes.collect():
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(row_hash)
    examples = (
        sampled.filter(f"draw IN ({', '.join(map(str, selected_hashes)) or 'NULL'})")
        .toArrow()
        .sort_by("draw")
    )
    return examples, np.array([counts.get(label, 0) for label in _LABELS])


def _compute_bucket_relevance(
    chunks: list[pa.RecordBatch], bucket_bits: int
) -> np.ndarray:
    """Score the association between each bucket's presence and the label from 0 to 1, using the G statistic."""
    doc_freq = np.zeros((len(_LABELS), 1 << bucket_bits), np.int32)
    totals = np.zeros((len(_LABELS), 1), np.int32)
    for chunk in chunks:
        bags = SubwordBags.of(chunk["text"], bucket_bits)
        for label, buckets in zip(chunk["toxic"].tolist(), bags.buckets_by_text()):
            doc_freq[label, buckets] += 1
            totals[label] += 1
    g_statistic = np.zeros(1 << bucket_bits)
    for counts in (doc_freq, totals - doc_freq):
        for observed, total in zip(counts, totals):
            expected = counts.sum(axis=0) * total / max(totals.sum(), 1)
            g_statistic += observed * np.log(
                observed.clip(min=1) / expected.clip(min=1e-9)
            )
    relevance = (
        g_statistic.clip(min=0) / max(g_statistic.max(), 1e-9)
    ) ** _RELEVANCE_POWER
    return relevance.clip(min=_MIN_RELEVANCE).astype(np.float32)


def _train(
    model: ToxicityModel,
    batches: list[tuple[tuple[np.ndarray, SubwordBags], np.ndarray]],
    class_weights: np.ndarray,
    relevance: np.ndarray,
    settings: ToxicitySettings,
) -> None:
    """Minimize weighted cross-entropy in place with Adam, updating only the embeddings used by each minibatch.

    A few words can make a long text toxic. With a uniform step size, the many benign n-grams would
    overfit the examples first, so each embedding's update is scaled by its relevance.
    """
    embedding_opt, output_opt, bias_opt = (
        _Adam(size) for size in (len(relevance), settings.dimensions, 1)
    )
    num_steps = max(settings.steps, len(batches))
    for step, ((buckets, bags), labels) in zip(range(num_steps), cycle(batches)):
        vectors = model.embeddings.take(buckets, axis=0)
        direction = _SIGNS @ model.output
        errors = (
            _predict_probabilities(bags, vectors @ direction, model.bias) - labels
        ) * class_weights[labels]
        # An embedding's gradient is its bucket's backpropagated error times ``direction``.
        bucket_grads = bags.spread(errors, len(buckets)).astype(np.float32)
        lr = settings.learning_rate * min(1, 2 - 2 * step / num_steps)
        model.output[:] -= np.outer(
            _SIGNS, lr * output_opt.move(bucket_grads @ vectors)
        )
        model.bias[:] -= _SIGNS * _BIAS_LEARNING_RATE * bias_opt.move(errors.sum())
        vectors *= 1 - lr * settings.weight_decay
        vectors -= np.outer(
            lr * relevance[buckets] * embedding_opt.move(bucket_grads, buckets),
            np.sign(direction),
        )
        model.embeddings[buckets] = vectors


class _Adam:
    """Sparse Adam optimizer whose moment estimates decay only for entries that receive a gradient."""

    def __init__(self, size: int):
        self.moments = np.zeros((3, size), np.float32)

    def move(
        self, gradient: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        bias_correction, first_moment, second_moment = (
            _MOMENT_DECAY * moment[indices] + (1 - _MOMENT_DECAY) * term
            for moment, term in zip(self.moments, (1, gradient, gradient**2))
        )
        for moment, value in zip(
            self.moments, (bias_correction, first_moment, second_moment)
        ):
            moment[indices] = value
        return first_moment / np.sqrt(second_moment * bias_correction + 1e-36)
