"""The catalogue of ready-made jobs.

A job is a function of a session and a folder of input tables that returns its result. One that
writes tables also takes an ``output_dir``; without it, they go to scratch storage.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("riskloom.plans", "riskloom.streaming")
_JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Decorator: offer a function on the command line, under its own name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Every job by name, in the order of the modules that hold them."""
    for package in map(import_module, _PACKAGES):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items(), key=lambda named: named[1].__module__))


def get_job_summary(function: Job) -> str:
    """What a job does, in one line."""
    return inspect.getdoc(function).partition("\n")[0]


def writes_tables(function: Job) -> bool:
    return "output_dir" in inspect.signature(function).parameters
