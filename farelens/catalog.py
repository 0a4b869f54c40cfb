"""Registry of jobs that can be run by name, grouped by input type."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from farelens import plans
from farelens.streaming import jobs


def _discover_jobs(input_param: str) -> dict[str, Callable]:
    """Find public plan and streaming functions whose signature starts `(spark, <input_param>)`."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in [*map(importlib.import_module, module_names), jobs]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", input_param]
    }


# Queries and batch jobs that read a folder of tables.
TABLE_JOBS = _discover_jobs("data_dir")
# Batch jobs that read a folder of text or CSV files.
FILE_JOBS = _discover_jobs("folder")
# Streaming jobs that watch a folder for new files.
STREAM_JOBS = _discover_jobs("input_dir")
