"""Memoization of Column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[[str], Column]) -> Callable[[str], Column]:
    """Cache the result of ``build`` per name and SparkContext.

    Each step in building an expression takes several JVM calls, and a stream needs the same expressions every trigger.
    """

    @cache
    def build_cached(_: SparkContext, name: str) -> Column:
        return build(name)

    @wraps(build)
    def wrapper(name: str) -> Column:
        return build_cached(SparkContext.getOrCreate(), name)

    return wrapper
