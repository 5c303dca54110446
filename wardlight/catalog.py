"""Job registry. A job is a function ``run_<name>(spark, data_dir, ...)`` that returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlight import jobs, models, plans, streaming

Job = Callable[..., DataFrame]


def available_jobs() -> dict[str, Job]:
    """Return all jobs by name. Any ``run_`` function in the scanned packages is discovered automatically."""
    modules = (
        importlib.import_module(module.name)
        for package in (jobs, plans, models, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("run_")
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Job) -> dict[str, object]:
    """Return the job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
