"""Helpers to cache column expressions per process and evaluate them once per row."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import array, transform

P = ParamSpec("P")
T = TypeVar("T")


def reusable(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize the expression that ``build`` returns when called with column names and constants.

    Each operator in an expression takes several JVM calls, which adds up to seconds in a job that
    plans the same tables for every load. Expressions are immutable and not bound to a session, so
    they are safe to share.
    """
    cached_build = lru_cache(maxsize=256, typed=True)(build)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        has_column_args = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (build if has_column_args else cached_build)(*args, **kwargs)

    return wrapper


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it.

    Inside an array function's lambda, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]
