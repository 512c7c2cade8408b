"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns. See each operator's docstring for how it handles null,
empty, very long and duplicate texts. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundtrail.llm import queries
from fundtrail.llm.line_dedup import dedup_lines
from fundtrail.llm.mixing import resample_documents
from fundtrail.llm.simhash import drop_near_duplicates
from fundtrail.llm.toxicity import drop_toxic, fit_toxicity
from fundtrail.sources.scratch import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = fit_toxicity(
        queries.read(spark, sf_dir, "documents"), queries.read(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one character of an earlier line. The next stage handles documents left empty."""
    deduped = dedup_lines(docs, report=None)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", expr("if(text IS NULL OR n_chars IS NULL, n_chars, length(text))")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.NEAR_DUPLICATES)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target language mix at the same corpus size, oversampling underrepresented languages."""
    return resample_documents(
        docs, queries.fit_language_classifier(docs), queries.LANGUAGE_TARGETS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 2048-token sequences, keeping similar documents adjacent."""
    return queries.pack_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared checkpoint directory and read back. A checkpoint is deleted
    once the next one is written, so only the final output remains after a run.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return queries.read(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
