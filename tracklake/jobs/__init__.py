"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take ``out``, the data lake root. If it is omitted, they write to a
temporary directory that exists for the lifetime of the application.

Where a job can be expressed in SQL, the ``<JOB>_SQL`` constant next to it holds an equivalent
DuckDB query over views named after the input tables. The tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs (the public functions defined in this package's modules), keyed by name."""
    modules = [
        import_module(f"{__name__}.{name}")
        for _, name, _ in pkgutil.iter_modules(__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
