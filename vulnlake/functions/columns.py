"""General helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    explode,
    from_json,
    get,
    inline,
    lit,
    nanvl,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def total(values: Iterable[Column]) -> Column:
    """Sum one or more column expressions."""
    return reduce(operator.add, values)


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def fill_null(value: Column | str, default: Any) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other number."""
    return nanvl(value, lit(None).cast("double"))


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    first, *rest = cases
    expression = when(*first)
    for condition, value in rest:
        expression = expression.when(condition, value)
    return expression.otherwise(otherwise)


def grade_by_thresholds(
    value: Column, thresholds: Mapping[str, float], otherwise: Any = None
) -> Column:
    """Return the first grade whose threshold the value meets. Thresholds must be in descending order."""
    return case_when(
        ((value >= threshold, grade) for grade, threshold in thresholds.items()),
        otherwise,
    )


def map_value(key: Column, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up a key in a small static mapping, falling back to `otherwise`."""
    literal_map = create_map(
        *(lit(item) for entry in mapping.items() for item in entry)
    )
    return fill_null(try_element_at(literal_map, key), otherwise)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return struct(*alias_columns(fields))


def complex_literal(value: Any, data_type: str) -> Column:
    """Encode a bounded-size array or struct as a single literal. `lit` would build one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(complex_literal(rows, f"array<struct<{schema}>>"))
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that `select` evaluates it only once per row.

    During predicate pushdown, Catalyst inlines an aliased expression into every filter it pushes below the alias.
    Filters on a generator's output cannot be pushed below the generator, so the value is wrapped in `explode`.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which can then reuse it in higher-order function lambdas."""
    return get(transform(array(value), lambda bound_value: body(bound_value)), 0)
