"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    anomalies,
    bar_streams,
    bar_table,
    bars,
    dashboard,
    exports,
    feed,
    ingest,
    launches,
    live,
    market,
    metadata,
    models,
    topics,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    topics,
    bars,
    launches,
    bar_streams,
    bar_table,
    metadata,
    dashboard,
    exports,
    live,
    feed,
    anomalies,
    market,
    models,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
