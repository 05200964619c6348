"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans import (
    audience,
    audits,
    catalogue,
    categories,
    estimates,
    evidence,
    files,
    network,
    predictions,
    preparation,
    streams,
    updates,
)

_MODULES = (
    files,
    preparation,
    audits,
    categories,
    evidence,
    audience,
    catalogue,
    estimates,
    network,
    predictions,
    updates,
    streams,
)


class Query(NamedTuple):
    """A query function, its description, and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


QUERIES = {
    name: Query(
        member, inspect.getdoc(member), getattr(module, f"{name.upper()}_SQL", None)
    )
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
