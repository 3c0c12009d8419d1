"""Registry of the jobs that run on a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerscore.plans import (
    analysis,
    behaviour,
    features,
    file_scoring,
    ingest,
    monitoring,
    outcomes,
    review,
    scoring,
    training,
    valuation,
)
from ledgerscore.streaming import jobs as streams

JOB_MODULES = (
    file_scoring,
    scoring,
    training,
    features,
    ingest,
    analysis,
    review,
    outcomes,
    behaviour,
    valuation,
    monitoring,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
