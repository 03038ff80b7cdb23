"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expression: Column) -> Column:
    """Add an optimization barrier so that predicate pushdown does not duplicate the expression."""
    return explode(array(expression))


def bind_once(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expression that is evaluated once, however often it is referenced."""
    return transform(array(expression), func)[0]
