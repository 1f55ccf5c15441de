"""Approximate aggregation jobs that trade a small, known error for fewer scans and smaller shuffles."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.estimates import (
    count_outliers_with_estimated_fences,
    estimate_cardinalities,
    estimate_distinct_cube,
    estimate_quartiles,
)
from tallyframe.survey.schema import NUMERIC_COLUMNS, SKEWED_MEASURES
from tallyframe.survey.tables import read_clean, read_raw


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric raw column in one scan."""
    return estimate_quartiles(
        read_raw(spark, data_dir), NUMERIC_COLUMNS
    ).withColumnRenamed("measure", "column_name")


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the skewed clean measures using IQR fences from approximate quartiles."""
    return count_outliers_with_estimated_fences(
        read_clean(spark, data_dir, SKEWED_MEASURES, reused=True), SKEWED_MEASURES
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to distinguish categorical columns from IDs and measures."""
    return estimate_cardinalities(read_raw(spark, data_dir))


def approx_company_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company counts by country and year, with totals that count each company once."""
    company_counts_df = estimate_distinct_cube(
        read_raw(spark, data_dir), "company_id", ["country", "survey_year"]
    )
    return company_counts_df.withColumnRenamed(
        "distinct_estimate", "companies_estimate"
    )
