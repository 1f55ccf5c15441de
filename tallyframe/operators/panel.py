"""Panel data operators that track units (companies, industries) over consecutively numbered periods.

Rows are always aggregated to one per unit and period before a window function is applied. Window partition size is
therefore bounded by the number of periods, even for a skewed unit that accounts for a third of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from tallyframe.functions.columns import column, quoted
from tallyframe.operators.frequencies import with_share
from tallyframe.operators.gaps import filter_complete_rows


def previous_period_value(value: str, unit_keys: Sequence[str], period: str) -> Column:
    """Return the previous period's value, or null if that period is missing. Requires one row per unit and period."""
    window = Window.partitionBy(*map(quoted, unit_keys)).orderBy(quoted(period))
    return when(
        lag(column(period)).over(window) == column(period) - 1,
        lag(column(value)).over(window),
    )


def summarise_coverage(df: DataFrame, unit: str, period: str) -> DataFrame:
    """Return each unit's first_period, last_period, answered and missed period counts, longest_gap and surplus_rows."""
    current = column(period)
    counts_df = (
        filter_complete_rows(df, [unit, period])
        .groupBy(quoted(unit), current)
        .agg(count("*").alias("_rows"))
    )
    gap = (
        current
        - lag(current).over(Window.partitionBy(quoted(unit)).orderBy(current))
        - 1
    )
    gaps_df = counts_df.withColumn("_gap", coalesce(gap, lit(0)))
    return gaps_df.groupBy(quoted(unit)).agg(
        F.min(current).alias("first_period"),
        F.max(current).alias("last_period"),
        count("*").alias("answered"),
        F.sum("_gap").alias("missed"),
        F.max("_gap").alias("longest_gap"),
        F.sum(col("_rows") - 1).alias("surplus_rows"),
    )


def count_transitions(
    df: DataFrame, unit: str, period: str, state: str, moment: str
) -> DataFrame:
    """Count state transitions between consecutive periods as (from_state, to_state, transitions, share of from_state).

    A unit's state in a period comes from the row with the latest ``moment`` timestamp, with nulls treated as earliest.
    Ties are broken by the lowest state.
    """
    sort_key = struct(
        column(moment).isNull(),
        -unix_micros(column(moment)),
        column(state).alias("state"),
    )
    by_period = filter_complete_rows(df, [unit, period, state]).groupBy(
        quoted(unit), quoted(period)
    )
    states_df = by_period.agg(F.min(sort_key)["state"].alias("to_state"))
    transitions_df = states_df.select(
        previous_period_value("to_state", [unit], period).alias("from_state"),
        "to_state",
    ).dropna()
    counts_df = transitions_df.groupBy("from_state", "to_state").agg(
        count("*").alias("transitions")
    )
    return with_share(counts_df, "transitions", within=["from_state"])
