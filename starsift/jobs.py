"""Job registry, keyed by name, for the CLI and workflow orchestrators."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starsift.plans import (
    dashboard,
    graph,
    ingest,
    load,
    maintenance,
    recommendations,
    refresh,
    semantics,
    sentiment,
    text,
)
from starsift.streaming import deliveries, reports

Jobs = dict[str, Callable[..., DataFrame]]

MODULES = (
    ingest,
    load,
    maintenance,
    dashboard,
    text,
    sentiment,
    semantics,
    recommendations,
    graph,
    refresh,
    deliveries,
    reports,
)


def _is_job(function: Callable) -> bool:
    """Check for a public function that takes ``spark, tables`` first and returns a DataFrame."""
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "tables"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and _is_job(function)
    }


JOBS = discover_jobs(*MODULES)
