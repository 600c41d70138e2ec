"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from spokehouse import plans, streaming

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the functions in `plans` and `streaming` whose required parameters are exactly `spark` and `data_dir`."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if function.__module__ == module.name and required == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs
