"""Trim z-score outliers until convergence (sigma clipping), without a full scan on every iteration.

Only values far from the mean are removed, so values within one standard deviation of it (the *core*) are aggregated
once, and each iteration scans only the rest (the *tails*). The remaining values always lie in a single interval, so
the filter predicate does not grow. If that interval no longer covers the core, the split is recomputed.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyframe.functions import aggregates
from tallyframe.functions.columns import as_double
from tallyframe.operators.outliers import Z_SCORE_THRESHOLD
from tallyframe.runtime import create_local_df, materialize


class _Summary(NamedTuple):
    n: int
    mean: float | None
    squares: float

    @classmethod
    def of(cls, df: DataFrame) -> "_Summary":
        value = col("value")
        n, mean, variance = df.agg(
            count(value), aggregates.mean(value), aggregates.variance(value)
        ).first()
        return cls(n, mean, variance * (n - 1) if n > 1 else 0.0)

    def pooled_with(self, other: "_Summary") -> "_Summary":
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        sum_squares_between = delta * delta * self.n * other.n / n
        return _Summary(
            n,
            self.mean + delta * other.n / n,
            self.squares + other.squares + sum_squares_between,
        )

    @property
    def deviation(self) -> float | None:
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None


@dataclass(frozen=True)
class _Split:
    core_low: float
    core_high: float
    core: _Summary
    tails: DataFrame

    @classmethod
    def at(cls, df: DataFrame, low: float, high: float) -> "_Split":
        in_core = col("value").between(low, high)
        return cls(
            low, high, _Summary.of(df.filter(in_core)), materialize(df.filter(~in_core))
        )

    def summarise(self, lower: float, upper: float) -> _Summary:
        return self.core.pooled_with(
            _Summary.of(self.tails.filter(col("value").between(lower, upper)))
        )


def trim_outliers_iteratively(
    df: DataFrame, measure: str, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return (round_no, n, mean, std, removed) for each iteration, including the last, which removes nothing."""
    values_df = materialize(df.select(as_double(measure).alias("value")).dropna())
    lower, upper = -math.inf, math.inf
    stats = _Summary.of(values_df)
    split = None
    history = []
    while True:
        n = stats.n
        mean = stats.mean
        std = stats.deviation
        if std and math.isfinite(std):
            lower = max(lower, mean - threshold * std)
            upper = min(upper, mean + threshold * std)
            if split is None or lower > split.core_low or upper < split.core_high:
                split = _Split.at(
                    values_df, max(lower, mean - std), min(upper, mean + std)
                )
            stats = split.summarise(lower, upper)
        history.append((len(history) + 1, n, mean, std, n - stats.n))
        if stats.n == n:
            return create_local_df(
                df.sparkSession,
                history,
                "round_no int, n long, mean double, std double, removed long",
            )
