"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)


def named(name: str) -> Column:
    """Reference a column by its literal ``name``, which may contain spaces, dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, however many downstream filters reference it.

    Catalyst inlines a projected expression into every predicate it pushes below the projection.
    Generators cannot be inlined, so an expensive parse is wrapped in a single-row generator.
    Filters on other columns are still pushed down to the scan.
    """
    return explode(array(value))


def join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def or_zero(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return coalesce(value, lit(0))


def row_hash(column_names: Iterable[str]) -> Column:
    """Hash the columns, distinguishing ``(a, null)`` from ``(null, a)`` unlike Spark's own hash."""
    return xxhash64(
        *[struct(named(name).isNull(), named(name)) for name in column_names]
    )
