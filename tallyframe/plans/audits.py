"""Data quality jobs that profile the raw responses and audit the changes made by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.operators.duplicates import count_column_conflicts, count_key_versions
from tallyframe.operators.frequencies import (
    build_level_dictionary,
    find_spelling_variants,
)
from tallyframe.operators.ordering import first_rows
from tallyframe.operators.significance import level_drift, measure_drift
from tallyframe.operators.structure import (
    describe_columns,
    count_missing_patterns,
    rank_columns_by_missing_count,
)
from tallyframe.sources.store import Store
from tallyframe.survey import quality
from tallyframe.survey.cleaning import audit_cleaning, trace_removals
from tallyframe.survey.loading import store_invalid
from tallyframe.survey.rules import revenue_per_employee
from tallyframe.survey.schema import (
    CATEGORIES,
    EMPLOYEES,
    FLOAT_COLUMNS,
    RESPONSE_ID,
    REVENUE,
    REVENUE_PER_EMPLOYEE,
)
from tallyframe.survey.tables import LATER_EXTRACT, read_raw, read_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw responses with the lowest IDs."""
    return first_rows(read_raw(spark, data_dir), 5)


def column_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type and non-null count of each raw column."""
    return describe_columns(read_raw(spark, data_dir))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted, indexed dictionary of the levels in each categorical column, with row counts."""
    return build_level_dictionary(read_raw(spark, data_dir), CATEGORIES)


def stray_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of more frequent levels, which split one level into several groups in reports."""
    return find_spelling_variants(read_raw(spark, data_dir), CATEGORIES)


def raw_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of every numeric raw column."""
    return quality.describe_numeric_columns(read_raw(spark, data_dir))


def raw_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit missing values, duplicates, ranges, stages and consistency, and write invalid records for manual review."""
    raw_df = read_raw(spark, data_dir)
    store_invalid(raw_df, Store(spark, output_dir).section("reports"))
    return quality.audit_responses(raw_df)


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rows, duplicates and missing scores by survey source and collection method."""
    return quality.audit_groups(
        read_raw(spark, data_dir), ["survey_source", "data_collection_method"]
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by missing value count, excluding fully populated columns."""
    return rank_columns_by_missing_count(read_raw(spark, data_dir))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing value patterns to distinguish skipped survey sections from isolated missing values."""
    return count_missing_patterns(read_raw(spark, data_dir))


def repeated_response_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate response IDs, distinguishing exact duplicates from conflicting versions."""
    return count_key_versions(read_raw(spark, data_dir), RESPONSE_ID).filter(
        col("row_count") > 1
    )


def conflicting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the response IDs with conflicting values in each column, to show which fields respondents correct."""
    conflicts_df = count_column_conflicts(read_raw(spark, data_dir), RESPONSE_ID)
    return conflicts_df.withColumnRenamed("conflicting_keys", "conflicting_ids")


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the responses that fail validation, with the rules that each one violates."""
    return quality.list_invalid_responses(read_raw(spark, data_dir))


def investment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the responses whose reported and derived investment per employee differ by more than one dollar."""
    return quality.list_investment_mismatches(read_raw(spark, data_dir))


def raw_revenue_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive revenue per employee for every raw response, including invalid ones."""
    ratio = revenue_per_employee().alias(REVENUE_PER_EMPLOYEE)
    return read_raw(spark, data_dir).select(RESPONSE_ID, REVENUE, EMPLOYEES, ratio)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shapes before and after cleaning, dropped rows by reason, imputed values and remaining duplicates."""
    return audit_cleaning(read_raw(spark, data_dir))


def removed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why cleaning dropped rows for each response ID, since the clean table has no IDs to trace them by."""
    return trace_removals(read_raw(spark, data_dir))


def range_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw and clean ranges of employee count, revenue and adoption rate."""
    return quality.compare_raw_and_clean_ranges(read_raw(spark, data_dir))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the later extract for drift in missing values and means before it is merged."""
    return measure_drift(
        read_raw(spark, data_dir),
        read_table(spark, data_dir, LATER_EXTRACT),
        FLOAT_COLUMNS,
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the later extract for distribution drift in the categorical columns before it is merged."""
    return level_drift(
        read_raw(spark, data_dir),
        read_table(spark, data_dir, LATER_EXTRACT),
        CATEGORIES,
    )
