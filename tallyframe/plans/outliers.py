"""Outlier detection and sensitivity analysis jobs. None of them removes rows from the clean table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.outliers import (
    Fences,
    summarise_capping,
    find_fences,
    find_group_outliers,
    find_z_score_outliers,
)
from tallyframe.operators.trimming import trim_outliers_iteratively
from tallyframe.sources.store import Store
from tallyframe.survey import exploration
from tallyframe.survey.loading import CLEAN_TABLE
from tallyframe.survey.schema import (
    COMPANY_QUARTER,
    INVESTMENT,
    REVENUE,
    SKEWED_MEASURES,
)
from tallyframe.survey.tables import clean_store, read_clean


def _read_skewed_measures_with_fences(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, Fences]]:
    clean_df = read_clean(spark, data_dir, [*keep, *SKEWED_MEASURES], reused=True)
    return clean_df, find_fences(clean_df, SKEWED_MEASURES)


def outlier_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IQR outliers for each skewed measure and z-score outliers (|z| > 3) for investment."""
    return exploration.count_outliers(
        *_read_skewed_measures_with_fences(spark, data_dir)
    )


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the clean rows whose revenue, employee count or investment is outside the IQR fences."""
    return exploration.flag_outliers(
        *_read_skewed_measures_with_fences(spark, data_dir, COMPANY_QUARTER)
    )


def zscore_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clean rows whose investment per employee is more than three standard deviations from the mean."""
    return find_z_score_outliers(
        read_clean(spark, data_dir, [*COMPANY_QUARTER, INVESTMENT], reused=True),
        INVESTMENT,
    )


def iterated_zscore_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim investment outliers (|z| > 3) until convergence, to detect those masked by more extreme ones."""
    return trim_outliers_iteratively(
        read_clean(spark, data_dir, [INVESTMENT]), INVESTMENT
    )


def company_history_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue outliers using per-company IQR fences. These are usually data entry errors."""
    clean_df = read_clean(spark, data_dir, [*COMPANY_QUARTER, REVENUE], reused=True)
    return find_group_outliers(clean_df, REVENUE, ["company_id"])


def sensitivity_capped_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the clean table with added columns for the skewed measures capped at their IQR fences."""
    if not (store := clean_store(spark)):
        store = Store(spark)
        store.replace(CLEAN_TABLE, read_clean(spark, data_dir))
    clean_df = store.read(CLEAN_TABLE)
    shape_before = clean_df.columns, clean_df.count()
    capped_df = exploration.capped_view(
        clean_df, find_fences(clean_df, SKEWED_MEASURES)
    )
    reloaded_df = store.read(CLEAN_TABLE)
    if (reloaded_df.columns, reloaded_df.count()) != shape_before:
        raise RuntimeError(
            "The stored clean table changed shape while its capped copy was being made."
        )
    return capped_df


def sensitivity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how capping at the IQR fences changes the mean and spread of each skewed measure."""
    return summarise_capping(*_read_skewed_measures_with_fences(spark, data_dir))


def box_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for investment per employee and the three capped measures."""
    return exploration.compute_box_plot_stats(
        read_clean(spark, data_dir, SKEWED_MEASURES, reused=True)
    )


def box_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the box plot outlier values with their row counts."""
    return exploration.find_box_plot_outliers(
        read_clean(spark, data_dir, SKEWED_MEASURES, reused=True)
    )
