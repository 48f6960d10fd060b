"""Helpers for composing column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` or ``struct``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields. Structs compare field by field, nulls first."""
    return F.struct(*alias_columns(**fields))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def let(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once however often it is referenced."""
    return F.get(F.transform(F.array(value), function), 0)


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Filters
    on a generator's output are not pushed down, so a single-row generator limits an expression
    such as a parse to one evaluation per row. Filters on other columns still reach the scan.
    """
    return F.inline(F.array(record(**columns)))


def force_exchange_reuse(df: DataFrame) -> DataFrame:
    """Make all branches of a query share a single scan and shuffle of ``df``.

    Spark reuses an exchange only if it is identical in every branch, so this blocks per-branch
    column pruning.
    """
    return df.select(evaluate_once(**{name: F.col(name) for name in df.columns}))
