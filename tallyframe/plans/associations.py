"""Correlation analysis and significance testing jobs for the cleaned survey responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.operators.correlation import (
    correlation_grid,
    spearman_correlation_matrix,
    rank_correlated_pairs,
    find_most_correlated_pair,
)
from tallyframe.operators.significance import (
    chi_square_tests,
    crosstabs,
    welch_anova,
    welch_tests,
)
from tallyframe.sources.store import Store
from tallyframe.survey import exploration
from tallyframe.survey.schema import (
    CLEAN_MEASURES,
    CORRELATED_MEASURES,
    EXPLANATORY_CATEGORIES,
    HIGH_ADOPTION,
    MATURITY,
    PRODUCTIVITY,
    PROFILE_MEASURES,
    SKEWED_MEASURES,
    STAGE,
    STAGE_LABELS,
)
from tallyframe.survey.tables import read_clean


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the seven adoption and outcome measures."""
    return correlation_grid(
        read_clean(spark, data_dir, CORRELATED_MEASURES), CORRELATED_MEASURES
    )


def strongest_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pair with the highest absolute correlation among the seven adoption and outcome measures."""
    return find_most_correlated_pair(
        read_clean(spark, data_dir, CORRELATED_MEASURES), CORRELATED_MEASURES
    ).drop("n")


def industry_strongest_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most strongly correlated pair of measures in each industry.

    A pair requires at least three rows, because any two points are collinear.
    """
    clean_df = read_clean(spark, data_dir, ["industry", *CORRELATED_MEASURES])
    return find_most_correlated_pair(
        clean_df, CORRELATED_MEASURES, by=["industry"], min_rows=3, tie_margin=1e-12
    )


def all_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations for all numeric measures and rank the pairs by strength."""
    return rank_correlated_pairs(
        read_clean(spark, data_dir, CLEAN_MEASURES), CLEAN_MEASURES
    )


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust Spearman correlations for the skewed measures, maturity and productivity."""
    measures = [*SKEWED_MEASURES, MATURITY, PRODUCTIVITY]
    return spearman_correlation_matrix(read_clean(spark, data_dir, measures), measures)


def maturity_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean maturity between high and low adopters with Welch's unequal-variance t-test."""
    return exploration.run_maturity_difference_test(
        read_clean(spark, data_dir, [MATURITY, HIGH_ADOPTION])
    )


def measure_welch_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test between high and low adopters for every numeric measure."""
    return welch_tests(
        read_clean(spark, data_dir, [*CLEAN_MEASURES, HIGH_ADOPTION]),
        CLEAN_MEASURES,
        HIGH_ADOPTION,
    )


def stage_welch_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's ANOVA on each profile measure across the four valid adoption stages."""
    clean_df = read_clean(spark, data_dir, [STAGE, *PROFILE_MEASURES])
    return welch_anova(
        clean_df.filter(col(STAGE).isin(*STAGE_LABELS)), PROFILE_MEASURES, STAGE
    )


def size_adoption_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate company size and high adoption, including the expected counts under independence."""
    return exploration.size_crosstab(
        read_clean(spark, data_dir, ["company_size", HIGH_ADOPTION])
    )


def size_chi_square_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a chi-square test of independence on company size and high adoption, and write its contingency table."""
    report_store = Store(spark, output_dir).section("reports")
    crosstab_df = report_store.replace(
        "size_adoption_crosstab", size_adoption_crosstab(spark, data_dir)
    )
    return exploration.run_size_independence_test(crosstab_df)


def category_chi_square_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each explanatory categorical column against high adoption."""
    clean_df = read_clean(spark, data_dir, [*EXPLANATORY_CATEGORIES, HIGH_ADOPTION])
    crosstabs_df = crosstabs(clean_df, EXPLANATORY_CATEGORIES, HIGH_ADOPTION)
    return chi_square_tests(crosstabs_df, EXPLANATORY_CATEGORIES, HIGH_ADOPTION)
