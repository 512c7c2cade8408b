"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fundtrail.plans import (
    accounts,
    classifiers,
    embeddings,
    estimates,
    graph_training,
    ingest,
    investigation,
    labels,
    model_audit,
    model_inputs,
    monitoring,
    score_log,
    self_training,
    temporal_graph,
    transfers,
)
from fundtrail.streaming import jobs as streams

_MODULES = (
    ingest,
    transfers,
    accounts,
    temporal_graph,
    embeddings,
    graph_training,
    model_inputs,
    labels,
    classifiers,
    self_training,
    model_audit,
    monitoring,
    score_log,
    investigation,
    estimates,
    streams,
)
_PATHS = ("data_dir", "input_dir", "input_file")


def _is_job_function(function: Callable) -> bool:
    """Return whether the function requires only a session and a path, and returns a DataFrame."""
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return signature.return_annotation == "DataFrame" and required in (
        ["spark", path] for path in _PATHS
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and _is_job_function(function)
}
