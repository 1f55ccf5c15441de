"""Hypothesis tests computed from counts and moments aggregated in Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyframe.functions import aggregates
from tallyframe.functions.columns import column, is_in
from tallyframe.functions.tails import (
    chi_square_p_value,
    f_test_p_value,
    student_t_p_value,
)
from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.reshape import (
    melt_levels,
    union_by_name,
    with_placeholder_rows,
)
from tallyframe.operators.summary import compute_summary_stats, aggregate_by_measure
from tallyframe.runtime import materialize

ALPHA = 0.05
TEST_RESULT_COLUMNS = ["dof", "p_value", "reject_null"]


def _with_test_result(df: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return df.withColumn("p_value", p_value).withColumn(
        "reject_null", col("p_value") < alpha
    )


def _compare_means(
    df: DataFrame, measures: Sequence[str], flag: str, alpha: float
) -> DataFrame:
    """Return Welch's t-test per measure, with rows, n, mean and variance for each group (``_high``, ``_low``)."""
    value = col("value")
    agg_exprs = {
        "rows": count("*"),
        "n": count(value),
        "mean": aggregates.mean(value),
        "variance": aggregates.variance(value),
    }
    stats_df = aggregate_by_measure(
        df, measures, [expr.alias(name) for name, expr in agg_exprs.items()], [flag]
    )
    pivot_exprs = [
        F.max(when(column(flag) == is_high, col(name))).alias(f"{name}_{suffix}")
        for name in agg_exprs
        for suffix, is_high in (("high", True), ("low", False))
    ]
    pivoted_df = (
        with_placeholder_rows(stats_df, "measure", measures)
        .groupBy("measure")
        .agg(*pivot_exprs)
    )

    n_high, n_low = col("n_high"), col("n_low")
    se_sq_high = col("variance_high") / n_high
    se_sq_low = col("variance_low") / n_low
    is_testable = (
        (n_high > 1) & (n_low > 1) & (col("variance_high") + col("variance_low") > 0)
    )
    se_sq = se_sq_high + se_sq_low
    t = (col("mean_high") - col("mean_low")) / sqrt(se_sq)
    dof = 1 / (
        (se_sq_high / se_sq) ** 2 / (n_high - 1)
        + (se_sq_low / se_sq) ** 2 / (n_low - 1)
    )
    results_df = pivoted_df.withColumns(
        {"t_statistic": when(is_testable, t), "dof": when(is_testable, dof)}
    )
    p_value = student_t_p_value(col("t_statistic"), col("dof"))
    return _with_test_result(results_df.fillna(0, ["n_high", "n_low"]), p_value, alpha)


def welch_tests(
    df: DataFrame, measures: Sequence[str], flag: str, alpha: float = ALPHA
) -> DataFrame:
    """Test each measure for a difference in means between flagged (high) and unflagged (low) rows (Welch, 1947).

    Returns (measure, n_high, n_low, mean_high, mean_low, t_statistic, dof, p_value, reject_null). The last four are
    null if either group has fewer than two values or both have zero variance.
    """
    results_df = _compare_means(df, measures, flag, alpha)
    return results_df.select(
        "measure",
        "n_high",
        "n_low",
        "mean_high",
        "mean_low",
        "t_statistic",
        *TEST_RESULT_COLUMNS,
    )


def welch_anova(
    df: DataFrame, measures: Sequence[str], group: str, alpha: float = ALPHA
) -> DataFrame:
    """Test each measure for any difference in means among groups with unequal variances (Welch, 1951).

    Returns (measure, groups, n, f_statistic, dof_between, dof_within, p_value, reject_null). Only groups with nonzero
    variance are included, and the test result is null if there are fewer than two of them.
    """
    n, mean = col("n"), col("mean")
    weight = n / col("std") ** 2
    stats_df = materialize(
        compute_summary_stats(
            filter_complete_rows(df, [group]), measures, [group]
        ).filter(col("std") > 0)
    )
    totals_df = stats_df.groupBy("measure").agg(
        F.sum(weight).alias("_weight"),
        (F.sum(weight * mean) / F.sum(weight)).alias("_centre"),
    )
    joined_df = with_placeholder_rows(
        stats_df.join(broadcast(totals_df), "measure"), "measure", measures
    )

    k = count(n)
    mean_square_between = F.sum(weight * (mean - col("_centre")) ** 2) / (k - 1)
    correction = F.sum((1 - weight / col("_weight")) ** 2 / (n - 1)) / (k * k - 1)
    results_df = joined_df.groupBy("measure").agg(
        k.alias("groups"),
        zeroifnull(F.sum(n)).alias("n"),
        when(k > 1, mean_square_between / (1 + 2 * (k - 2) * correction)).alias(
            "f_statistic"
        ),
        when(k > 1, k - 1).alias("dof_between"),
        when(k > 1, 1 / (3 * correction)).alias("dof_within"),
    )
    return _with_test_result(
        results_df,
        f_test_p_value(col("f_statistic"), col("dof_between"), col("dof_within")),
        alpha,
    )


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return union_by_name(
        old_df.withColumn("_is_new", lit(False)),
        new_df.withColumn("_is_new", lit(True)),
    )


def measure_drift(
    old_df: DataFrame, new_df: DataFrame, measures: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Report drift per measure between two tables: percent missing, means, and Welch's t-test of new minus old."""

    def missing_percent(suffix: str) -> Column:
        return (
            100.0 * (col(f"rows_{suffix}") - col(f"n_{suffix}")) / col(f"rows_{suffix}")
        )

    return _compare_means(
        _union_old_and_new(old_df, new_df), measures, "_is_new", alpha
    ).select(
        "measure",
        missing_percent("low").alias("missing_percent_old"),
        missing_percent("high").alias("missing_percent_new"),
        col("mean_low").alias("mean_old"),
        col("mean_high").alias("mean_new"),
        "t_statistic",
        "dof",
        "p_value",
        col("reject_null").alias("shifted"),
    )


def crosstabs(
    df: DataFrame,
    categories: Sequence[str],
    outcome: str,
    values: Sequence = (False, True),
) -> DataFrame:
    """Cross-tabulate each categorical column with an outcome, as (column_name, level, ``outcome``, observed, expected).

    Only rows with a non-null level and an outcome in ``values`` are counted. Every observed level is paired with every
    observed outcome, with a count of 0 where no row has both. ``expected`` is the count under independence.
    """
    melted_df = melt_levels(
        df.filter(is_in(column(outcome), values)), categories, keep=[outcome]
    )
    outcome_counts = array(*(count_if(column(outcome) == value) for value in values))
    by_level = melted_df.groupBy("column_name", "level")
    level_counts_df = materialize(
        by_level.agg(count("*").alias("level_rows"), outcome_counts.alias("counts"))
    )
    totals_df = level_counts_df.groupBy("column_name").agg(
        F.sum("level_rows").alias("all_rows"),
        array(*(F.sum(col("counts")[index]) for index in range(len(values)))).alias(
            "totals"
        ),
    )
    joined_df = level_counts_df.join(broadcast(totals_df), "column_name")
    cells_df = joined_df.select("*", posexplode("counts").alias("place", "observed"))
    value = get(lit(list(values)), "place")
    outcome_total = get("totals", "place")
    expected = col("level_rows").cast("double") * outcome_total / col("all_rows")
    crosstab_df = cells_df.filter(outcome_total > 0)
    return crosstab_df.select(
        "column_name",
        "level",
        value.alias(outcome),
        "observed",
        expected.alias("expected"),
    )


def chi_square_tests(
    crosstab_df: DataFrame,
    categories: Sequence[str],
    outcome: str,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Pearson's chi-square test of independence on the output of :func:`crosstabs`.

    Returns (column_name, n, chi2, dof, p_value, reject_null); all statistics except n are null for a column with no
    rows. Contingency tables with one degree of freedom use the continuity correction of Yates (1934).
    """
    abs_diff = F.abs(col("observed") - col("expected"))
    num_outcomes = count_distinct(column(outcome))
    num_levels = try_divide(count("observed"), num_outcomes).cast("long")
    dof = (num_levels - 1) * (num_outcomes - 1)
    uncorrected = F.sum(abs_diff**2 / col("expected"))
    corrected = F.sum(greatest(abs_diff - 0.5, lit(0.0)) ** 2 / col("expected"))
    chi2 = when(dof == 0, 0.0).when(dof == 1, corrected).otherwise(uncorrected)
    by_column = with_placeholder_rows(crosstab_df, "column_name", categories).groupBy(
        "column_name"
    )
    results_df = by_column.agg(
        zeroifnull(F.sum("observed")).alias("n"), chi2.alias("chi2"), dof.alias("dof")
    )
    return _with_test_result(
        results_df, chi_square_p_value(col("chi2"), col("dof")), alpha
    )


def level_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    categories: Sequence[str],
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each categorical column for distribution drift, returning (column_name, n, chi2, dof, p_value, shifted)."""
    crosstab_df = crosstabs(_union_old_and_new(old_df, new_df), categories, "_is_new")
    return chi_square_tests(
        crosstab_df, categories, "_is_new", alpha
    ).withColumnRenamed("reject_null", "shifted")
