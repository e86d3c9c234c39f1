"""Numeric guards that replace invalid values with null, and null-aware statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    col,
    covar_pop,
    least,
    lit,
    log,
    signum,
    size,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite; null for null input. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def all_finite(values: ColumnOrName) -> Column:
    """Check whether an array is non-empty and has no null, NaN or infinite elements.

    Both array scans support codegen, whereas a lambda would be interpreted per element. Nulls are detected because
    ``array_contains`` returns null when there is no match and the array contains a null.
    """
    has_neg_inf = array_contains(values, lit(-math.inf).cast("float"))
    return coalesce((array_max(values) < math.inf) & ~has_neg_inf, lit(False))


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), column(value))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    value = column(value)
    return when((value > 0) & (value < math.inf), value)


def log_ratio(end_price: ColumnOrName, start_price: ColumnOrName) -> Column:
    """Compute the log return between two prices; null if either is null."""
    return log(try_divide(end_price, start_price))


def array_mean(values: ColumnOrName) -> Column:
    """Compute the mean of a numeric array; null if the array is empty."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, value: acc + value), size(values)
    )


def is_non_constant(value: ColumnOrName) -> Column:
    """Aggregate function: check for at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def slope(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the least-squares slope of ``y`` on ``x``; null if ``x`` is constant."""
    return when(is_non_constant(x), try_divide(covar_pop(x, y), var_pop(x)))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation, clamped to [-1, 1]; null if either input is constant."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        is_non_constant(x) & is_non_constant(y),
        signum(pearson) * least(F.abs(pearson), lit(1.0)),
    )
