import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyframe.operators.comoments import compute_comoments, merge_comoments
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
from tallyframe.operators.summary import describe, profile_groups
from tallyframe.runtime import create_local_df
from tests.support import assert_rows_equal


def test_describe_matches_pandas_including_all_null_columns(spark):
    columns = {
        "four": [1, 2, 3, 10],
        "same": [1, 1, 1],
        "two": [1, 2],
        "one": [5],
        "none": [],
    }
    pdf = pd.DataFrame(
        {name: pd.Series(values, dtype=float) for name, values in columns.items()}
    )
    stats = pdf.describe().T.assign(skew=pdf.skew()).astype(object)
    expected = [
        (name, int(n), *rest)
        for name, n, *rest in stats.where(stats.notna(), None).itertuples()
    ]
    assert_rows_equal(
        describe(spark.createDataFrame(pa.table(pdf)), list(columns)), expected
    )


def test_profile_weights_groups_equally(spark):
    rows = [("a", 1.0, 0.1)] * 50 + [
        ("b", 2.0, 0.1),
        ("c", 3.0, 0.1),
        ("d", None, 0.1),
        (None, 99.0, 0.1),
    ]
    profile_df = profile_groups(
        create_local_df(spark, rows, "g string, x double, flat double"),
        ["x", "flat"],
        "g",
    )
    expected_x_rows = [
        ("a", "x", 1.0, -1.0),
        ("b", "x", 2.0, 0.0),
        ("c", "x", 3.0, 1.0),
        ("d", "x", None, None),
    ]
    assert_rows_equal(
        profile_df, expected_x_rows + [(group, "flat", 0.1, None) for group in "abcd"]
    )


def test_correlations_use_pairwise_complete_rows(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    rng, n = np.random.default_rng(3), 1000
    base = rng.normal(size=n)
    rare_mask = rng.random(n) < 0.2
    pdf = pd.DataFrame(
        {
            "base": np.where(rng.random(n) < 0.1, np.nan, base),
            "far_from_zero": 1e6 + base + rng.normal(size=n),
            "rare": np.where(rare_mask, -base + rng.normal(size=n), np.nan),
            "constant_with_rare": np.where(rare_mask, 0.1, base),
            "shifted_with_rare": np.where(rare_mask, base, 1e9),
            "never_with_rare": np.where(rare_mask, np.nan, base),
        }
    )
    counts = pdf.notna().T.astype(int) @ pdf.notna().astype(int)
    corr = pdf.corr()
    expected = [
        (a, b, counts[a][b], None if math.isnan(corr[a][b]) else corr[a][b])
        for a in pdf
        for b in pdf
    ]
    df = spark.createDataFrame(pa.table(pdf)).repartition(3)
    assert_rows_equal(correlation_grid(df, list(pdf)).drop("r_rounded"), expected)


def test_merged_comoments_match_full_dataset_comoments():
    values = np.random.default_rng(4).normal(5, 2, (3, 40))
    values[0, :25] = values[1, 30:] = np.nan
    merged = merge_comoments(
        compute_comoments(values[:, :20]), compute_comoments(values[:, 20:])
    )
    np.testing.assert_allclose(merged, compute_comoments(values))


def test_most_correlated_pair_preserves_sign_and_breaks_ties_by_column_order(spark):
    rows = [(1, -1, 1, 5), (2, -2, 2, 5), (4, -4, 4, 5)]
    df = create_local_df(spark, rows, "c long, b long, a long, flat long").coalesce(1)
    assert_rows_equal(find_most_correlated_pair(df, df.columns), [("c", "b", 3, -1.0)])
    assert find_most_correlated_pair(df, ["a", "flat"]).isEmpty()
    expected = [
        ("a", "b", 3, -1.0, 1),
        ("a", "flat", 3, None, 2),
        ("b", "flat", 3, None, 3),
    ]
    assert_rows_equal(rank_correlated_pairs(df, ["flat", "b", "a"]), expected)


@pytest.mark.parametrize("seed", range(3))
def test_correlation_tie_breaking_ignores_floating_point_error(spark, seed):
    names = list("abcdef")
    rows = np.random.default_rng(seed).uniform(0, 99, (2, 6)).round(2).tolist()
    df = create_local_df(spark, rows, ", ".join(f"{name} double" for name in names))
    assert find_most_correlated_pair(df, names).first()[:2] == ("a", "b")
    ranked = [
        row[:2]
        for row in rank_correlated_pairs(df, names).orderBy("position").collect()
    ]
    assert ranked == sorted(ranked)


def test_correlations_handle_more_groups_than_per_task_limit(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1500")
    df = spark.range(0, 4800, 1, 1).selectExpr(
        "id % 1200 AS g", "id AS x", "-2 * id AS y"
    )
    assert_rows_equal(
        find_most_correlated_pair(df, ["x", "y"], by=["g"]),
        [(group, "x", "y", 4, -1.0) for group in range(1200)],
    )


def test_welch_test_matches_manual_calculation_and_is_null_when_undefined(spark):
    rows = [
        (True, 4.0, 0.1, 1.0),
        (True, 6.0, 0.1, None),
        (False, 1.0, 0.3, 2.0),
        (False, 3.0, 0.3, 4.0),
    ]
    df = create_local_df(
        spark,
        [*rows, (None, 9.0, 9.0, 9.0)],
        "flag boolean, x double, flat double, few double",
    )
    t = 3 / math.sqrt(2)
    expected = [
        ("x", 2, 2, 5.0, 2.0, t, 2.0, 1 - t / math.sqrt(2 + t * t), False),
        ("flat", 2, 2, 0.1, 0.3, None, None, None, None),
        ("few", 1, 2, 1.0, 3.0, None, None, None, None),
    ]
    assert_rows_equal(welch_tests(df, ["x", "flat", "few"], "flag"), expected)


@pytest.mark.parametrize(
    ("counts", "wanted"),
    [
        ([(10, 20), (20, 10)], (60, 5.4, 1, math.erfc(math.sqrt(2.7)), True)),
        ([(10, 20), (20, 10), (15, 15)], (90, 20 / 3, 2, math.exp(-10 / 3), True)),
        ([(4, 0), (0, 4), (2, 2)], (12, 8.0, 2, math.exp(-4), True)),
        ([(5, 5), (5, 6)], (21, 0.0, 1, 1.0, False)),
        ([(3, 0), (4, 0)], (7, 0.0, 0, 1.0, False)),
        ([], (0, None, None, None, None)),
    ],
)
def test_chi_square_applies_yates_correction_only_with_one_degree_of_freedom(
    spark, counts, wanted
):
    rows = [
        (str(level), flag)
        for level, (n_true, n_false) in enumerate(counts)
        for flag in [True] * n_true + [False] * n_false
    ]
    crosstab_df = crosstabs(
        create_local_df(spark, [*rows, (None, True)], "size string, flag boolean"),
        ["size"],
        "flag",
    )
    assert_rows_equal(
        chi_square_tests(crosstab_df, ["size"], "flag"), [("size", *wanted)]
    )


def test_crosstab_accepts_custom_outcome_list(spark):
    rows = (
        [("s", "a")] * 4
        + [("s", "b")] * 2
        + [("l", "b")] * 2
        + [("l", "c")] * 4
        + [("l", "unlisted")]
    )
    crosstab_df = crosstabs(
        create_local_df(spark, rows, "size string, stage string"),
        ["size"],
        "stage",
        list("abcd"),
    )
    observed = {"s": (4, 2, 0), "l": (0, 2, 4)}
    assert_rows_equal(
        crosstab_df,
        [
            ("size", size, *cell, 2.0)
            for size in observed
            for cell in zip("abc", observed[size])
        ],
    )
    assert_rows_equal(
        chi_square_tests(crosstab_df, ["size"], "stage"),
        [("size", 12, 8.0, 2, math.exp(-4), True)],
    )


def test_two_group_anova_matches_t_test(spark):
    df = spark.range(30).selectExpr(
        "id % 3 = 0 AS flag", "sin(id) * (1 + id % 3) + id % 3 AS x"
    )
    t = welch_tests(df, ["x"], "flag").first()
    assert_rows_equal(
        welch_anova(df, ["x"], "flag"),
        [("x", 2, 30, t.t_statistic**2, 1, t.dof, t.p_value, t.reject_null)],
    )


def test_spearman_correlations_match_pandas_with_many_ties(spark, either_size):
    rng, n = np.random.default_rng(7), 4000
    base = rng.normal(size=n)
    pdf = pd.DataFrame(
        {
            "hot": np.maximum(base, 0),
            "long tail": np.exp(5 * (base + rng.normal(size=n))),
        }
    )
    pdf.loc[:99, "long tail"] = np.nan
    corr = pdf.dropna().corr(method="spearman")
    actual_df = spearman_correlation_matrix(
        spark.createDataFrame(pa.table(pdf)), list(pdf)
    ).drop("r_rounded")
    assert_rows_equal(
        actual_df, [(a, b, n - 100, corr[a][b]) for a in pdf for b in pdf]
    )
