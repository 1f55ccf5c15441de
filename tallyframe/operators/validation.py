"""Validate rows against named rules. A rule is a predicate that is true for invalid rows; null is not a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from tallyframe.functions.columns import any_of, null_to_false


def filter_valid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that violate no rules."""
    return df.filter(~any_of(list(rules.values())))


def invalid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that violate at least one rule, with a boolean violation column per rule."""
    return df.filter(any_of(list(rules.values()))).withColumns(
        {name: null_to_false(rule) for name, rule in rules.items()}
    )
