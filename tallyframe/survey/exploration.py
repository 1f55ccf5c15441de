"""Exploratory reports on the clean table. Materialise it first: quartiles and ranges require multiple scans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from tallyframe.functions.columns import (
    any_of,
    null_to_false,
    map_lookup,
    as_double,
    round_half_even,
)
from tallyframe.operators.charts import box_fliers, box_plots, histograms, jitter
from tallyframe.operators.frequencies import rate_by_group, value_counts, with_share
from tallyframe.operators.ordering import with_position
from tallyframe.operators.outliers import (
    Z_SCORE_THRESHOLD,
    Fences,
    cap_with_quartiles,
    with_capped_columns,
    z_score,
)
from tallyframe.operators.quantiles import Quantiles
from tallyframe.operators.reshape import union_by_name
from tallyframe.operators.sampling import sample_distinct_rows
from tallyframe.operators.significance import chi_square_tests, crosstabs, welch_tests
from tallyframe.operators.summary import describe, profile_groups
from tallyframe.runtime import run_concurrently
from tallyframe.survey.schema import (
    ADOPTION_LABELS,
    COMPANY_QUARTER,
    EMPLOYEES,
    HIGH_ADOPTION,
    INVESTMENT,
    MATURITY,
    PRODUCTIVITY,
    PROFILE_MEASURES,
    REVENUE,
    REVENUE_PER_EMPLOYEE,
    SKEWED_MEASURES,
    STAGE,
    STAGE_LABELS,
    SUMMARY_MEASURES,
)

# Histogram bin counts per measure, for the clean and raw tables.
CLEAN_BINS = {"ai_adoption_rate": 20, REVENUE_PER_EMPLOYEE: 30}
RAW_BINS = {REVENUE: 30, EMPLOYEES: 30, INVESTMENT: 30}

# Box plots show uncapped investment per employee, and each skewed measure after capping.
BOX_PLOT_MEASURES = [INVESTMENT, *(f"{measure}_capped" for measure in SKEWED_MEASURES)]

# Plots use a sample to avoid overplotting. Statistics are never computed from the sample.
SAMPLE_SIZE = 3000
SAMPLE_SEED = 42
JITTER = 0.08

_SHORT_NAMES = {REVENUE: "revenue", EMPLOYEES: "employees", INVESTMENT: "investment"}


def summarise_measures(clean: DataFrame) -> DataFrame:
    """Return descriptive statistics for the summary measures, with skewness both unrounded and rounded for display."""
    return describe(clean, SUMMARY_MEASURES).withColumn(
        "skewness_rounded", round_half_even(col("skewness"))
    )


def compute_adoption_shares(clean: DataFrame) -> DataFrame:
    """Return the count and share of high- and low-adoption rows."""
    return with_share(value_counts(clean, HIGH_ADOPTION), "row_count")


def count_stages(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rank adoption stages by clean row count, including stages that appear only in the raw table."""
    return with_position(
        value_counts(clean, STAGE, levels_from=raw), [desc("row_count"), STAGE]
    )


def adoption_by_size(clean: DataFrame) -> DataFrame:
    """Rank the company sizes by their high-adoption rate, lowest first."""
    return with_position(
        rate_by_group(clean, ["company_size"], HIGH_ADOPTION), ["rate", "company_size"]
    )


def profile_stages(clean: DataFrame) -> DataFrame:
    """Return each profile measure's mean per stage and its z-score across stages. Unknown stages have a null label."""
    label = map_lookup(col(STAGE), STAGE_LABELS).alias("stage_label")
    return profile_groups(clean, PROFILE_MEASURES, STAGE).select(
        STAGE, "measure", label, "mean", "z"
    )


def compare_histograms(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Compute histograms of the raw and clean measures, labelled by the ``version`` column."""
    binned = run_concurrently(
        raw.sparkSession,
        lambda: histograms(raw, RAW_BINS),
        lambda: histograms(clean, CLEAN_BINS),
    )
    return union_by_name(
        *(
            bins.select(lit(name).alias("version"), "*")
            for name, bins in zip(("raw", "clean"), binned)
        )
    )


def _outlier_flags(fences: Mapping[str, Fences]) -> dict[str, Column]:
    flags = {
        name: fences[measure].exclude(as_double(measure))
        for measure, name in _SHORT_NAMES.items()
    }
    return flags | {"any": any_of(list(flags.values()))}


def flag_outliers(clean: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return an outlier flag for each skewed measure and a combined flag, without dropping any rows."""
    flags = [
        flag.alias(f"{name}_flag") for name, flag in _outlier_flags(fences).items()
    ]
    return clean.select(*COMPANY_QUARTER, *SKEWED_MEASURES, *flags)


def count_outliers(clean: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Count rows outside the outlier fences and, as a cross-check, investment outliers by z-score."""
    flags = _outlier_flags(fences) | {
        "zscore": null_to_false(F.abs(z_score(clean, INVESTMENT)) > Z_SCORE_THRESHOLD)
    }
    counts = [count_if(flag).alias(f"{name}_flagged") for name, flag in flags.items()]
    return clean.agg(count("*").alias("clean_rows"), *counts)


def capped_view(clean: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return the clean table with capped measures added. Raises if it already contains capped columns."""
    view = with_capped_columns(clean, fences)
    if len(view.columns) != len(clean.columns) + len(fences):
        raise ValueError(
            "The clean table must not hold capped columns; they belong to this view alone."
        )
    return view


def _prepare_box_plot_measures(clean: DataFrame) -> tuple[DataFrame, Quantiles]:
    capped, quartiles = cap_with_quartiles(clean, SKEWED_MEASURES)
    return capped, {measure: quartiles[measure] for measure in BOX_PLOT_MEASURES}


def compute_box_plot_stats(clean: DataFrame) -> DataFrame:
    """Compute box plot statistics. Capped measures use the quartiles of the capped values."""
    return box_plots(*_prepare_box_plot_measures(clean))


def find_box_plot_outliers(clean: DataFrame) -> DataFrame:
    """Return the outlier points (fliers) of the box plots."""
    return box_fliers(*_prepare_box_plot_measures(clean))


def size_crosstab(clean: DataFrame) -> DataFrame:
    """Return the contingency table as (company_size, high_adoption, observed, expected)."""
    cells = crosstabs(clean, ["company_size"], HIGH_ADOPTION)
    return cells.select(
        col("level").alias("company_size"), HIGH_ADOPTION, "observed", "expected"
    )


def run_size_independence_test(crosstab: DataFrame) -> DataFrame:
    """Run a chi-square test of independence on the result of :func:`size_crosstab`."""
    cells = crosstab.withColumn("column_name", lit("company_size"))
    return chi_square_tests(cells, ["company_size"], HIGH_ADOPTION).drop("column_name")


def run_maturity_difference_test(clean: DataFrame) -> DataFrame:
    """Run Welch's t-test for a difference in mean maturity between high and low adopters."""
    return welch_tests(clean, [MATURITY], HIGH_ADOPTION).drop("measure")


def draw_plot_sample(clean: DataFrame) -> DataFrame:
    """Sample distinct rows for plotting, numbered in ``item``. The input does not need to be deduplicated."""
    return sample_distinct_rows(clean, SAMPLE_SIZE, SAMPLE_SEED)


def scatter_points(sample: DataFrame) -> DataFrame:
    """Return scatter plot points for maturity vs. productivity and company age vs. the jittered adoption flag."""
    return sample.select(
        *(name for name in COMPANY_QUARTER if name in sample.columns),
        MATURITY,
        PRODUCTIVITY,
        "company_age",
        HIGH_ADOPTION,
        map_lookup(col(HIGH_ADOPTION), ADOPTION_LABELS).alias("adoption_group"),
        jitter(col(HIGH_ADOPTION).cast("int"), ["item"], JITTER, SAMPLE_SEED).alias(
            "jittered_flag"
        ),
    )
