"""Naive Bayes over hashed words, which gives each document a share in every domain. Uses built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, log, when

from fundtrail.llm import documents
from fundtrail.llm.sampling import stratified_sample
from fundtrail.operators.grouping import aggregate
from fundtrail.sources.scratch import materialize

# The model is broadcast. This many weights take 32 MB.
MAX_WEIGHTS = 1 << 22

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """``weights`` has a row per seen ``bucket``, with its log probability in the i-th domain as ``w<i>``."""

    domains: list[str]
    buckets: int
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        examples_per_domain: int = 1000,
        buckets: int = 1 << 15,
    ) -> DomainClassifier:
        """Learn from the documents that ``labels`` gives a ``domain``, at most ``examples_per_domain`` of each.

        Labels that are null, name no document or name another domain are ignored. A domain without a
        word to learn from is left out.
        """
        if buckets * len(domains) > MAX_WEIGHTS:
            raise ValueError(f"buckets times domains may be at most {MAX_WEIGHTS}")
        texts = documents.texts(docs)
        labels = labels.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(domain AS STRING) AS domain"
        )
        labels = labels.filter(col("domain").isin(list(domains))).join(
            texts.select("doc_id"), "doc_id", "left_semi"
        )
        drawn, _ = stratified_sample(labels, "domain", ["doc_id"], examples_per_domain)
        words = _explode_word_buckets(
            texts.join(broadcast(drawn.distinct()), "doc_id"), ["domain"], buckets
        )
        counts = materialize(
            aggregate(
                words.filter("bucket IS NOT NULL"), ["domain", "bucket"], n="count(*)"
            )
        )
        totals = dict(counts.groupBy("domain").sum("n").collect())
        learnt = [domain for domain in domains if domain in totals]
        # Every domain is smoothed as if it were the smallest, so that a word that it lacks costs each the same.
        floor = _SMOOTHING / min(totals.values(), default=1)
        shares = (
            F.sum(when(col("domain") == name, col("n")).otherwise(0)) / totals[name]
            for name in learnt
        )
        logs = [log(share + floor).alias(f"w{at}") for at, share in enumerate(shares)]
        return cls(
            learnt,
            buckets,
            counts.groupBy("bucket").agg(count("*").alias("seen_in"), *logs),
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Per document: its key, ``n_rows`` that repeat it, ``n_tokens`` and ``posterior``, an array like ``domains``.

        Words are not independent, so their summed evidence is divided by the root of their number. That
        keeps a short or mixed text between domains. A text without known words is shared evenly.
        """
        words = _explode_word_buckets(
            documents.texts(docs), documents.KEY_COLUMNS, self.buckets
        )
        names = [f"w{at}" for at in range(len(self.domains))]
        sums = aggregate(
            words.join(broadcast(self.weights), "bucket", "left"),
            documents.KEY_COLUMNS,
            n_rows="count_if(at = 0)",
            n_words="count(bucket)",
            **{name: f"coalesce(sum({name}), 0)" for name in names},
        )
        evidence = ", ".join(
            f"{name} / sqrt(greatest(n_words, 1) * n_rows)" for name in names
        )
        return (
            sums.selectExpr(
                "*", f"CAST(array({evidence}) AS ARRAY<DOUBLE>) AS evidence"
            )
            .selectExpr(
                "*", "transform(evidence, x -> exp(x - array_max(evidence))) AS odds"
            )
            .selectExpr(
                *documents.KEY_COLUMNS,
                "n_rows",
                "n_words DIV n_rows AS n_tokens",
                "aggregate(odds, 0D, (total, x) -> total + x, total -> transform(odds, x -> x / total)) AS posterior",
            )
        )


def _explode_word_buckets(
    texts: DataFrame, keep: Sequence[str], buckets: int
) -> DataFrame:
    """A row per piece between ASCII white space. Every text has the piece ``at`` 0; an empty piece has no bucket."""
    pieces = texts.selectExpr(*keep, r"posexplode(split(text, '\\s+')) AS (at, word)")
    return pieces.selectExpr(
        *keep, "at", f"if(word = '', NULL, pmod(hash(word), {buckets})) AS bucket"
    )
