"""Aggregates that are exact for constant input.

Merging partial sums introduces floating-point error, so Spark's standard deviation of a constant column can be 1e-17
instead of 0. Statistics that divide by it would then report spurious outliers and significance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, var_samp, when


def _is_constant(value: Column) -> Column:
    return F.min(value) == F.max(value)


def mean(value: Column) -> Column:
    """Return the mean of the non-null values."""
    return when(_is_constant(value), F.min(value)).otherwise(avg(value))


def variance(value: Column) -> Column:
    """Return the sample variance (divisor n - 1); null for fewer than two values."""
    return when(
        count(value) > 1, when(_is_constant(value), 0.0).otherwise(var_samp(value))
    )


def deviation(value: Column) -> Column:
    """Return the sample standard deviation; null for fewer than two values."""
    return sqrt(variance(value))


def skewness(value: Column) -> Column:
    """Return the bias-adjusted sample skewness; null for fewer than three values and 0 for a constant."""
    n = count(value).cast("double")
    adjusted = F.skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    return when(n > 2, when(_is_constant(value), 0.0).otherwise(adjusted))


def moments(value: Column) -> list[Column]:
    """Return the aggregates ``n``, ``mean``, ``std``, ``min_value`` and ``max_value``."""
    return [
        count(value).alias("n"),
        mean(value).alias("mean"),
        deviation(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
