"""Helpers that keep expression trees small and avoid re-evaluating subexpressions."""

import json
from collections.abc import Callable, Iterable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    element_at,
    from_json,
    inline,
    lit,
    transform,
)


def built_once(build: Callable) -> Callable:
    """Cache an expression builder's results per Spark application, since each expression node costs a JVM call."""
    cached_build = cache(lambda _, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return element_at(transform(array(value), lambda bound: body(bound)), 1)


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. Unlike a projection, a generator is not duplicated by predicate pushdown."""
    return inline(array(struct))


def constant(value: list | dict, schema: str) -> Column:
    """Convert nested Python data to a single literal."""
    return from_json(lit(json.dumps(value)), schema)


def isin_large_list(text: Column, values: Iterable[str]) -> Column:
    """Test membership like ``isin``, but send a long list to the JVM as one literal instead of value by value."""
    return array_contains(constant(list(values), "array<string>"), text)
