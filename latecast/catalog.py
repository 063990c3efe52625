"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from latecast.plans import (
    analysis,
    assistant,
    evaluation,
    experiments,
    exploration,
    marks,
    policies,
    preparation,
    reporting,
    scoring,
    streams,
    summaries,
    whatif,
)

MODULES = (
    preparation,
    exploration,
    scoring,
    experiments,
    evaluation,
    summaries,
    reporting,
    whatif,
    analysis,
    policies,
    assistant,
    marks,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
