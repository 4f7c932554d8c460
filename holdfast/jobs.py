"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.plans import (
    auditing,
    evaluation,
    features,
    loading,
    profiling,
    scoring,
    training,
)
from holdfast.streaming import customers, loads, outcomes, requests

Job = Callable[..., DataFrame]

_MODULES = (
    loading,
    auditing,
    profiling,
    features,
    training,
    evaluation,
    scoring,
    requests,
    loads,
    customers,
    outcomes,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
