"""Quarterly trend jobs for industries and companies. Rows without a valid quarter are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.panel import (
    summarise_coverage,
    previous_period_value,
    count_transitions,
)
from tallyframe.survey.rules import period_label, period_number
from tallyframe.survey.schema import COMPANY_QUARTER, HIGH_ADOPTION, MATURITY, STAGE
from tallyframe.survey.tables import read_clean


def _read_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_clean(spark, data_dir, [*COMPANY_QUARTER, *columns]).withColumn(
        "period", period_number()
    )


def quarterly_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-adoption rate and mean maturity by industry and quarter, with the previous quarter's rate."""
    panel_df = filter_complete_rows(
        _read_panel(spark, data_dir, "industry", HIGH_ADOPTION, MATURITY),
        ["industry", "period"],
    )
    trend_df = panel_df.groupBy("industry", "survey_year", "quarter", "period").agg(
        count("*").alias("row_count"),
        count_distinct("company_id").alias("companies"),
        avg(col(HIGH_ADOPTION).cast("int")).alias("rate"),
        avg(MATURITY).alias("mean_maturity"),
    )
    return trend_df.withColumn(
        "previous_rate", previous_period_value("rate", ["industry"], "period")
    ).drop("period")


def company_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's first and last quarter, missing quarters and responses in excess of one per quarter."""
    return summarise_coverage(
        _read_panel(spark, data_dir), "company_id", "period"
    ).select(
        "company_id",
        period_label(col("first_period")).alias("first_period"),
        period_label(col("last_period")).alias("last_period"),
        col("answered").alias("quarters_answered"),
        col("missed").alias("quarters_missed"),
        "longest_gap",
        "surplus_rows",
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company transitions between adoption stages in consecutive quarters."""
    panel_df = _read_panel(spark, data_dir, STAGE, "submitted_at")
    transitions_df = count_transitions(
        panel_df, "company_id", "period", state=STAGE, moment="submitted_at"
    )
    return transitions_df.withColumnsRenamed(
        {"from_state": "from_stage", "to_state": "to_stage"}
    )
