"""Jobs that compute overall and grouped summary statistics of the clean responses and prepare chart data."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.charts import pair_plot
from tallyframe.operators.frequencies import rate_by_level, rate_cube
from tallyframe.operators.gaps import impute_group_medians
from tallyframe.operators.summary import describe_groups
from tallyframe.survey import exploration
from tallyframe.survey.cleaning import (
    clean_without_deduplication,
    filter_valid_responses,
)
from tallyframe.survey.schema import (
    EXPLANATORY_CATEGORIES,
    HIGH_ADOPTION,
    MATURITY,
    PAIR_PLOT_MEASURES,
    PEER_GROUP,
    PROFILE_MEASURES,
    RESPONSE_ID,
    SCORES,
    SKEWED_MEASURES,
    STAGE,
    SUMMARY_MEASURES,
)
from tallyframe.survey.tables import clean_store, read_clean, read_raw


def descriptive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, exact quartiles and skewness of the four summary measures."""
    return exploration.summarise_measures(
        read_clean(spark, data_dir, SUMMARY_MEASURES, reused=True)
    )


def high_adoption_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of clean rows with high and low adoption."""
    return exploration.compute_adoption_shares(
        read_clean(spark, data_dir, [HIGH_ADOPTION])
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows per adoption stage, most frequent first, including stages with no rows after cleaning."""
    return exploration.count_stages(
        read_raw(spark, data_dir), read_clean(spark, data_dir, [STAGE])
    )


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of the five profile measures per adoption stage, standardised across stages for a heatmap."""
    return exploration.profile_stages(
        read_clean(spark, data_dir, [STAGE, *PROFILE_MEASURES])
    )


def high_adoption_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of company-quarters at partial or full adoption by company size, lowest first."""
    return exploration.adoption_by_size(
        read_clean(spark, data_dir, ["company_size", HIGH_ADOPTION])
    )


def high_adoption_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-adoption rate for each level of each explanatory categorical column."""
    clean_df = read_clean(spark, data_dir, [*EXPLANATORY_CATEGORIES, HIGH_ADOPTION])
    return rate_by_level(clean_df, EXPLANATORY_CATEGORIES, HIGH_ADOPTION)


def adoption_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-adoption rate and mean maturity by region, industry and company size, with all subtotals."""
    dimensions = ["region", "industry", "company_size"]
    clean_df = read_clean(spark, data_dir, [*dimensions, HIGH_ADOPTION, MATURITY])
    return rate_cube(clean_df, dimensions, HIGH_ADOPTION, MATURITY).withColumnRenamed(
        "mean", "mean_maturity"
    )


def peer_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the skewed measures by industry and company size, so companies are compared with their peers."""
    clean_df = read_clean(spark, data_dir, [*PEER_GROUP, *SKEWED_MEASURES], reused=True)
    return describe_groups(clean_df, SKEWED_MEASURES, PEER_GROUP)


def peer_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing scores in valid responses with medians by industry and company size instead of a global median."""
    valid_df = filter_valid_responses(read_raw(spark, data_dir)).select(
        RESPONSE_ID, *PEER_GROUP, *SCORES
    )
    return impute_group_medians(valid_df, SCORES, PEER_GROUP)


def histograms_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram bins for three raw and two clean measures."""
    clean_df = read_clean(spark, data_dir, list(exploration.CLEAN_BINS), reused=True)
    return exploration.compare_histograms(read_raw(spark, data_dir), clean_df)


def _read_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_df = (
        read_clean(spark, data_dir)
        if clean_store(spark)
        else clean_without_deduplication(read_raw(spark, data_dir))
    )
    return exploration.draw_plot_sample(clean_df)


def plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 3,000 clean rows for plotting."""
    return _read_plot_sample(spark, data_dir).drop("item")


def scatter_jitter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled scatter plot points for maturity vs. productivity and company age vs. jittered adoption."""
    return exploration.scatter_points(_read_plot_sample(spark, data_dir))


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter points and histograms for a 4x4 pair plot of the sample."""
    return pair_plot(
        _read_plot_sample(spark, data_dir), PAIR_PLOT_MEASURES, HIGH_ADOPTION
    )
