"""Helpers to evaluate an expensive expression once and reuse its result."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, *transforms: Callable[[Column], Column]) -> Column:
    """Apply a chain of unary functions to a value, computing each intermediate result once.

    Spark does not eliminate common subexpressions inside array lambdas or conditional branches,
    but it does bind a lambda's argument, so the value is wrapped in a single-element array.
    """
    return F.get(reduce(F.transform, transforms, F.array(value)), 0)


def compute_once(value: Column) -> Column:
    """Return the value as a top-level column that downstream filters and joins do not recompute.

    Predicate pushdown inlines a projected expression into the filter. Spark cannot inline the
    output of a generator, so the value is wrapped in a single-row generator.
    """
    return F.explode(F.array(value))


def compute_all_once(**values: Column) -> Column:
    """Like `compute_once`, but produce one named column per keyword argument."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in values.items())))
    )
