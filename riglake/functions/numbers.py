"""Numeric expressions and aggregates with explicit handling of null, NaN and infinity."""

import operator
import sys
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    try_subtract,
    unix_micros,
    when,
)

NANOS_PER_SECOND = 1_000_000_000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600

# Distinct-count sketches use 2**14 registers, which gives a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def is_within(limit: float, *values: Column | str) -> Column:
    """Check whether every value is between ``-limit`` and ``limit`` inclusive. Null values return false."""
    return coalesce(all_of(F.abs(value) <= limit for value in values), lit(False))


def is_finite(*values: Column | str) -> Column:
    """Return true if none of the values are null, NaN or infinite."""
    return is_within(sys.float_info.max, *values)


def finite_or_null(column_name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return when(is_finite(column_name), col(column_name))


def squared_norm(components: Iterable[Column]) -> Column:
    """Return the squared Euclidean norm of a vector."""
    return sum_columns(component * component for component in components)


def seconds_between_nanos(start: Column, end: Column) -> Column:
    """Return the seconds between two nanosecond timestamps, subtracting before casting to preserve precision."""
    overflow_fallback = end.cast("double") - start.cast("double")
    return (
        coalesce(try_subtract(end, start).cast("double"), overflow_fallback)
        / NANOS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from one timestamp to another."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from one timestamp to another."""
    return (unix_micros(end) - unix_micros(start)) / (60 * MICROS_PER_SECOND)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of all rows where the condition is true."""
    return count_if(condition) / count("*")


def approx_quantiles(
    value: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return an approximate quantile aggregate per named probability, all computed from one bounded-size sketch."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
