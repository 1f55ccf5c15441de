"""Row-wise expressions whose null handling differs from standard SQL."""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    date_from_unix_date,
    exp,
    explode,
    expr,
    floor,
    lit,
    log1p,
    rint,
    try_element_at,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return col(quoted(name))


def double(value: float | None) -> Column:
    """Create a literal typed as double, even when the value is null."""
    return lit(value).cast("double")


def _as_double_sql(name: str) -> str:
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def as_double(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return expr(_as_double_sql(name))


def as_double_array(names: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, replacing NaN with null."""
    return expr(f"array({', '.join(map(_as_double_sql, names))})")


def inf_to_null(value: Column) -> Column:
    """Replace positive and negative infinity with null."""
    return when(F.abs(value) < math.inf, value)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that filtering on its negation keeps the row."""
    return coalesce(condition, lit(False))


def any_of(conditions: Sequence[Column]) -> Column:
    """Return whether any condition is true; never null."""
    combined = lit(False)
    for condition in conditions:
        combined = combined | condition
    return null_to_false(combined)


def is_in(value: Column, candidates: Sequence) -> Column:
    """Return whether a value exactly matches one of ``candidates``; false when it is null."""
    return null_to_false(value.isin(*candidates))


def clip(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp a value to [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round for display as NumPy does: scale, round half to even, scale back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def log_loss(margin: Column) -> Column:
    """Compute -log(p) from an outcome's log-odds, without overflow at either extreme."""
    return log1p(exp(-F.abs(margin))) + (F.abs(margin) - margin) / 2


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a key in a small dictionary; null when the key is not found."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key)


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive expression in ``explode`` so the optimizer cannot inline it into every filter that uses it."""
    return explode(array(value))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
