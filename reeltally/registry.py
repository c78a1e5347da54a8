"""Job discovery. A job is a public function defined in a package's `jobs` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "maintenance", "analytics", "learning", "streaming")


def all_jobs(packages: Sequence[str] = PACKAGES) -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    modules = [import_module(f"reeltally.{package}.jobs") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
