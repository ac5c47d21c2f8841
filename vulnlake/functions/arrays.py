"""Helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    flatten,
    get,
    lit,
    transform,
    when,
)


def coalesce_array(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Map each element to an array and flatten the result, treating null arrays at either level as empty."""
    return flatten(
        transform(coalesce_array(items), lambda item: coalesce_array(func(item)))
    )


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the predicate, or null if none does."""
    return get(F.filter(items, lambda item: predicate(item)), 0)


def find_positions(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based positions of the elements that match the predicate."""
    return array_compact(
        transform(items, lambda item, index: when(predicate(item), index + 1))
    )


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def array_sum(values: Column) -> Column:
    """Sum an array's elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(counts: Column) -> Column:
    """Compute prefix sums of non-negative counts, in time linear in their sum.

    `aggregate` would copy its growing accumulator at every step. Instead, each count is unary-encoded as
    that many `false` values and a `true` terminator, so the n-th prefix sum is the n-th terminator's position minus n.
    """
    unary_encoded = flat_map(
        counts, lambda count: array_append(array_repeat(lit(False), count), True)
    )
    terminator_positions = find_positions(
        unary_encoded, lambda is_terminator: is_terminator
    )
    return transform(terminator_positions, lambda position, index: position - index - 1)
