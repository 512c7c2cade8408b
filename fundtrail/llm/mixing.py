"""Resample a corpus to target shares of domains, where a document may belong to several. Uses built-in functions only.

A document with ``t`` tokens, posterior ``p`` and rate ``r`` is expected to give ``r * t * p[k]`` tokens to
domain ``k``. The rates minimize the squared gaps between these totals and the targets, each gap over
the domain's supply, by projected gradient descent. A step is one aggregation, which returns a number
per domain.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from fundtrail.llm import documents
from fundtrail.llm.domains import DomainClassifier
from fundtrail.settings import SEED
from fundtrail.sources.scratch import materialize

log = logging.getLogger(__name__)

_STEPS_PER_TABLE = 8
_DRAW_BITS = 53


@dataclass(frozen=True)
class MixSettings:
    """Rates have no upper bound unless ``max_rate`` sets one; at 1, no document is repeated.

    ``total_tokens`` defaults to the corpus's size, or less if under ``max_rate`` the scarcest domain cannot fill
    its share of that. The descent ends when no total is off, or still moves, by ``tolerance`` of it. A warning
    is logged if the total shrinks, or if ``max_steps`` ends the descent first.
    """

    max_rate: float = math.inf
    total_tokens: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = SEED


class Mixture(NamedTuple):
    """``wanted`` and ``expected`` are tokens per domain; they differ if the targets cannot be met."""

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]
    converged: bool


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> Mixture:
    """Give every row ``n_tokens``, a ``posterior`` map, a ``rate`` and ``copies``, the rate rounded by a seeded hash.

    Tokens are words between ASCII white space. ``targets`` are relative weights. A domain of the
    classifier that has none is to be left out; the weight of one that the classifier or the corpus lacks
    is shared among the others. If no weight remains, all rates are equal.

    A long text counts whole, and one from no known domain counts towards those that it resembles.
    A null or empty text weighs nothing, and its rate follows its even posterior. Rows that repeat an id
    and a text each count, and get the same result. An empty table stays empty. Other columns are ignored.
    """
    rated, wanted, expected, converged = _fit_sampling_rates(
        docs, classifier, targets, settings
    )
    rates = rated.select(
        expr(f"nullif(doc_order, {documents.NULL_ID_SENTINEL}L)").alias("doc_id"),
        "n_tokens",
        map_from_arrays(
            lit(classifier.domains).cast("array<string>"), "posterior"
        ).alias("posterior"),
        "rate",
        "copies",
        explode(sequence(lit(1), "n_rows")).alias("row_no"),
    )
    by_domain = (dict(zip(classifier.domains, tokens)) for tokens in (wanted, expected))
    return Mixture(rates.drop("row_no"), *by_domain, converged)


def resample_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Every whole row, as many times as ``fit_mixture`` says."""
    chosen = (
        _fit_sampling_rates(docs, classifier, targets, settings)[0]
        .filter("copies > 0")
        .select(*documents.KEY_COLUMNS, "copies")
    )
    kept = documents.wrap_rows(docs).join(chosen, documents.KEY_COLUMNS)
    return documents.unwrap_rows(kept.selectExpr("row", "explode(sequence(1, copies))"))


def _fit_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    settings: MixSettings,
) -> tuple[DataFrame, list[float], list[float], bool]:
    if (
        not all(0 <= weight < math.inf for weight in targets.values())
        or not settings.max_rate > 0
    ):
        raise ValueError(
            "needs finite, non-negative target weights and a positive max_rate"
        )
    rated = materialize(classifier.posteriors(docs)).withColumn("rate", lit(1.0))
    supply = _sum_tokens_by_domain(rated, len(classifier.domains))
    weights = [
        targets.get(domain, 0) if tokens else 0
        for domain, tokens in zip(classifier.domains, supply)
    ]
    weights = weights if any(weights) else supply
    shares = [weight / (sum(weights) or 1) for weight in weights]
    fillable = (
        settings.max_rate * tokens / share
        for tokens, share in zip(supply, shares)
        if share
    )
    total = (
        min([sum(supply), *fillable])
        if settings.total_tokens is None
        else settings.total_tokens
    )
    if settings.total_tokens is None and total < (1 - settings.tolerance) * sum(supply):
        log.warning(
            "max_rate %g shrinks the mix to %.0f of %.0f tokens",
            settings.max_rate,
            total,
            sum(supply),
        )
    wanted, expected, converged = [share * total for share in shares], supply, False

    for step in range(1, settings.max_steps + 1):
        # With documents weighed by their tokens the loss has curvature 1 at most, so a full step is safe.
        excess = [
            (got - goal) / (tokens or 1)
            for got, goal, tokens in zip(expected, wanted, supply)
        ]
        rated = rated.withColumn(
            "rate",
            _clip_rate(col("rate") - _dot("posterior", excess), settings.max_rate),
        )
        rated = rated if step % _STEPS_PER_TABLE else materialize(rated)
        before, expected = expected, _sum_tokens_by_domain(rated, len(supply))
        if converged := any(
            math.dist(expected, other) <= settings.tolerance * total
            for other in (wanted, before)
        ):
            break
    else:
        log.warning(
            "after %d steps the rates give %s tokens, not %s",
            settings.max_steps,
            expected,
            wanted,
        )

    draw = pmod(
        xxhash64(lit(settings.seed), *documents.KEY_COLUMNS), lit(1 << _DRAW_BITS)
    ) / (1 << _DRAW_BITS)
    return (
        rated.withColumn("copies", floor(col("rate") + draw)),
        wanted,
        expected,
        converged,
    )


def _sum_tokens_by_domain(rated: DataFrame, domains: int) -> list[float]:
    totals = ", ".join(
        f"coalesce(sum(rate * n_rows * n_tokens * posterior[{at}]), 0)"
        for at in range(domains)
    )
    return rated.selectExpr(f"array({totals})").first()[0] if domains else []


def _dot(name: str, values: list[float]) -> Column:
    products = zip_with(name, lit(values).cast("array<double>"), lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda total, x: total + x)


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return least(greatest(rate, lit(0.0)), lit(float(max_rate)))
