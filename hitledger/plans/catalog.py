"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hitledger.plans import (
    audience,
    breakdowns,
    cleaning,
    estimates,
    learning,
    live,
    loading,
    navigation,
    reliability,
    reports,
    timeline,
)

_QUERY_MODULES = (
    cleaning,
    reports,
    loading,
    timeline,
    breakdowns,
    audience,
    navigation,
    reliability,
    estimates,
    learning,
    live,
)


@dataclass(frozen=True)
class Query:
    """A query function with its topic (module name) and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    topic: str
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(
        member,
        module.__name__.rpartition(".")[2],
        vars(module).get(f"{name.upper()}_SQL"),
    )
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
