"""The jobs, one package per subject.

A job takes DataFrames or paths and its settings. Each package's ``queries`` module runs the jobs with
their standard settings over a data folder, and the ``.sql`` files beside it state the same results
in DuckDB's SQL, for the tests to compare with.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession

Function = TypeVar("Function", bound=Callable)


class Source(Protocol):
    """Turns an address from the command line into a batch job's input."""

    def read(self, spark: SparkSession, address: str, /) -> DataFrame: ...


class StreamSource(Protocol):
    """Turns an address from the command line into the input of a job that takes a ``StreamRun``."""

    def stream(
        self, spark: SparkSession, address: str, batch_limit: int | None, /
    ) -> DataFrame: ...


@dataclass(frozen=True)
class Job:
    function: Callable
    inputs: Mapping[str, Source | StreamSource]


JOBS: dict[str, Job] = {}


def job(**inputs: Source | StreamSource) -> Callable[[Function], Function]:
    """Offer a function on the command line. ``inputs`` says how to read each DataFrame parameter."""

    def offer(function: Function) -> Function:
        JOBS[function.__name__.replace("_", "-")] = Job(function, inputs)
        return function

    return offer


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of all ``queries`` modules, by name."""
    found = {}
    for package in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{package.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = function
    return found


@job()
def list_queries() -> None:
    """Print the name and the purpose of each standard query."""
    for name, function in discover_queries().items():
        print(f"{name}: {inspect.getdoc(function)}")


@job()
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run one of the standard queries over the tables of a data folder."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name!r}; see list-queries")
    return queries[name](spark, data_dir)


def load_reference_sql() -> dict[str, str]:
    """The DuckDB statements that lie beside the queries, by query name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
