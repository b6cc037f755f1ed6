"""Helpers for building column expressions and avoiding repeated evaluation of expensive ones."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import cache, reduce, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, transform


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for string arguments. Calls with Column arguments bypass the cache.

    Building a parser expression takes thousands of JVM calls, and streaming jobs need it for every micro-batch.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: Column | str, **kwargs: Column | str) -> Column:
        is_cacheable = all(isinstance(arg, str) for arg in (*args, *kwargs.values()))
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def once(value: Column) -> Column:
    """Wrap `value` as a top-level column that downstream filters read instead of recomputing.

    Predicate pushdown inlines a projected expression into the filter, which re-parses a page for
    every reference. Spark cannot push the filter below a generator.
    """
    return explode_outer(array(value))
