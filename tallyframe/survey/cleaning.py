"""Transform raw responses into the clean table. The order of the steps affects the result:

1. Drop invalid rows first, so that they do not bias the medians.
2. Impute missing scores with the medians of the remaining rows, duplicates included.
3. Drop the response ID before deduplicating, so that a response resubmitted under a new ID counts once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallyframe.functions.columns import double
from tallyframe.operators.duplicates import (
    count_duplicates,
    distinct_rows,
    find_redundant_rows,
)
from tallyframe.operators.gaps import fill_missing, compute_medians, nan_to_null
from tallyframe.operators.reshape import combine_single_row_tables, union_by_name
from tallyframe.operators.validation import filter_valid_rows
from tallyframe.survey.rules import is_invalid, validity_rules, with_derived_columns
from tallyframe.survey.schema import RESPONSE_ID, REVENUE_PER_EMPLOYEE, SCORES

_FILL_COLUMNS = dict(zip(SCORES, ["maturity_fill", "employee_fill", "customer_fill"]))


def filter_valid_responses(raw: DataFrame) -> DataFrame:
    """Return the responses that pass all validation rules. Supports streaming DataFrames."""
    return filter_valid_rows(raw, validity_rules())


def clean_responses(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Validate, impute and deduplicate raw responses. Idempotent; unknown columns pass through.

    Computes the medians eagerly by scanning the score and validation columns. It also detects duplicates up front, so
    that only those rows are shuffled with all their columns. Passing the required ``columns`` skips that detection
    and returns the same rows using a single shuffle of fewer columns.
    """
    return distinct_rows(clean_without_deduplication(raw), columns)


def clean_without_deduplication(
    raw: DataFrame, fill_values: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Apply every cleaning step except deduplication. ``fill_values`` defaults to the medians."""
    valid = filter_valid_responses(nan_to_null(raw))
    return with_derived_columns(
        fill_missing(valid, fill_values or compute_medians(valid, SCORES)).drop(
            RESPONSE_ID
        )
    )


def audit_cleaning(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Return a one-row reconciliation of row counts, columns and imputed values. Computes ``clean`` if omitted."""
    raw = nan_to_null(raw)
    medians = compute_medians(filter_valid_responses(raw), SCORES)
    if needs_deduplication := clean is None:
        clean = clean_without_deduplication(raw, medians)

    imputed_counts = [
        count_if(~is_invalid() & isnull(score))
        for score, median in medians.items()
        if median is not None
    ]
    raw_counts = raw.agg(
        count("*").alias("raw_rows"),
        count_if(is_invalid()).alias("invalid_removed"),
        sum(imputed_counts, lit(0).cast("long")).alias("cells_filled"),
    )
    return combine_single_row_tables(
        raw_counts, count_duplicates(clean, merged=needs_deduplication)
    ).select(
        "raw_rows",
        lit(len(raw.columns)).alias("raw_columns"),
        col("row_count").alias("clean_rows"),
        lit(len(clean.columns)).alias("clean_columns"),
        "invalid_removed",
        (col("raw_rows") - col("invalid_removed") - col("row_count")).alias(
            "duplicates_removed"
        ),
        *(double(medians[score]).alias(name) for score, name in _FILL_COLUMNS.items()),
        "cells_filled",
        col("duplicate_rows").alias("duplicates_left"),
        lit(RESPONSE_ID in clean.columns).alias("has_response_id"),
        lit(REVENUE_PER_EMPLOYEE in clean.columns).alias("has_revenue_per_employee"),
    )


def trace_removals(raw: DataFrame) -> DataFrame:
    """Return (response_id, reason, kept_as, rows_removed) for every response with rows removed by cleaning.

    The reason is ``invalid`` or ``repeat``. For ``repeat``, ``kept_as`` is the lowest ID among the duplicates.
    """
    raw = nan_to_null(raw)
    valid = filter_valid_responses(raw)
    invalid = (
        raw.filter(is_invalid())
        .groupBy(RESPONSE_ID)
        .agg(count("*").alias("rows_removed"))
    )
    duplicates = find_redundant_rows(
        fill_missing(valid, compute_medians(valid, SCORES)), RESPONSE_ID
    )
    removals = union_by_name(
        invalid.withColumn("reason", lit("invalid")),
        duplicates.withColumn("reason", lit("repeat")),
    )
    return removals.select(RESPONSE_ID, "reason", "kept_as", "rows_removed")
