"""Arithmetic helpers with explicit handling of null, NaN and division by zero.

Spark orders NaN above every number, so a plain ``x > limit`` is true for NaN. These helpers guard against that.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when

DECIMAL_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. True if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. False if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return holds(condition).cast("int")


def is_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite. Never null, and supports Parquet predicate pushdown."""
    return all_of(
        c.isNotNull() & (c > -math.inf) & (c < math.inf) for c in map(as_column, values)
    )


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise 0."""
    return finite_or_null(value).otherwise(0.0)


def nan_to_null(value: Column | str) -> Column:
    """Cast the value to double and replace NaN with null so that it never satisfies a comparison."""
    return nanvl(as_column(value).cast("double"), lit(None).cast("double"))


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum the value over rows that match the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
