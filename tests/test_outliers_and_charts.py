import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from tallyframe.operators.charts import box_plots, histograms
from tallyframe.operators.outliers import (
    Fences,
    cap_with_quartiles,
    find_fences,
    find_group_outliers,
    with_capped_columns,
    find_z_score_outliers,
)
from tallyframe.operators.quantiles import column_quantiles
from tallyframe.operators.sampling import sample_distinct_rows
from tallyframe.operators.trimming import trim_outliers_iteratively
from tallyframe.plans.summaries import pair_grid, plot_sample, scatter_jitter_points
from tallyframe.runtime import create_local_df
from tallyframe.survey.exploration import capped_view
from tallyframe.survey.schema import PAIR_PLOT_MEASURES
from tests.awkward_data import write_learnable_dataset
from tests.support import assert_rows_equal, run_duckdb_query, collect_rows


def make_single_column_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "x double")


def test_fences_flag_and_cap_outliers_and_preserve_nulls(spark):
    df = make_single_column_df(spark, [1, 2, 3, 10, None])
    fences = find_fences(df, ["x"])
    assert fences == {"x": Fences(-2.75, 9.25)}
    actual_df = with_capped_columns(df, fences).select(
        "x_capped", fences["x"].exclude(col("x"))
    )
    assert_rows_equal(
        actual_df,
        [(1.0, False), (2.0, False), (3.0, False), (9.25, True), (None, False)],
    )
    with pytest.raises(ValueError, match="must not hold capped"):
        capped_view(with_capped_columns(df, fences), fences)


@pytest.mark.parametrize(
    ("values", "wanted"),
    [
        ([1, 2, 3, 10], (4, 1.75, 2.5, 4.75, 1.0, 4.75, 0, 1)),
        ([1, 2, 3, 4, 7], (5, 2.0, 3.0, 4.0, 1.0, 7.0, 0, 0)),
    ],
)
def test_whiskers_end_at_observed_values_clamped_to_quartiles(spark, values, wanted):
    df = make_single_column_df(spark, values)
    assert_rows_equal(box_plots(df, column_quantiles(df, ["x"])), [("x", *wanted)])


@pytest.mark.parametrize("values", [[1, 2, 3, 10], [-90, 1, 2, 3], [None]])
def test_quartiles_after_capping_match_recomputed_quartiles(spark, values):
    capped_df, quartiles = cap_with_quartiles(
        make_single_column_df(spark, values), ["x"]
    )
    assert quartiles == column_quantiles(capped_df, ["x", "x_capped"])


def test_fences_are_computed_per_group(spark, either_size):
    groups = {
        "on_fence": [1, 2, 3, 4, 7],
        "beyond": [1, 2, 3, 4, 8],
        "single": [500],
        None: [1, 1, 1, 1, 99],
    }
    df = create_local_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "g string, x double",
    )
    assert_rows_equal(find_group_outliers(df, "x", ["g"]), [("beyond", 8.0, 2.0, 4.0)])


def test_constant_column_has_no_z_score_outliers(spark):
    assert find_z_score_outliers(
        make_single_column_df(spark, [0.1] * 100).repartition(7), "x"
    ).isEmpty()


@pytest.mark.parametrize("spread", [0.5, 3.0])
def test_iterative_trimming_matches_numpy_reference(spark, spread):
    rng = np.random.default_rng(5)
    current = values = np.concatenate(
        [rng.lognormal(0, spread, 3000), -rng.lognormal(0, spread, 300), [1e12]]
    )
    expected = []
    while not expected or expected[-1][-1]:
        inliers = current[np.abs(current - current.mean()) <= 3 * current.std(ddof=1)]
        expected.append(
            (
                len(expected) + 1,
                len(current),
                current.mean(),
                current.std(ddof=1),
                len(current) - len(inliers),
            )
        )
        current = inliers
    assert_rows_equal(
        trim_outliers_iteratively(
            make_single_column_df(spark, [*values, None, math.nan]), "x"
        ),
        expected,
    )


def test_histograms_match_numpy_at_bin_edges(spark):
    columns = {
        "tenths": np.arange(101) / 10,
        "just_below_an_edge": [0, 0.3, 1],
        "thirds": np.arange(-30, 61) / 3 + 0.1,
        "constant": [4.0, 4.0],
        "empty": [],
    }
    bins = {
        "tenths": 100,
        "just_below_an_edge": 10,
        "thirds": 30,
        "constant": 4,
        "empty": 2,
    }
    expected = []
    for name, n_bins in bins.items():
        counts, edges = np.histogram(columns[name], n_bins)
        expected += [
            (name, i, edges[i], edges[i + 1], counts[i]) for i in range(n_bins)
        ]
    pdf = pd.DataFrame(
        {name: pd.Series(values, dtype=float) for name, values in columns.items()}
    )
    assert_rows_equal(
        histograms(spark.createDataFrame(pa.table(pdf)), bins), expected, rel=0, abs_=0
    )


def test_sample_depends_only_on_distinct_rows_and_seed(spark):
    df = spark.range(5000)
    sample = collect_rows(sample_distinct_rows(df, 100, seed=1))
    duplicated_df = (
        df.orderBy(desc("id"))
        .repartition(7)
        .union(spark.range(100_000).select(col("id") * 0))
    )
    assert sorted(item for _, item in sample) == list(range(100))
    assert_rows_equal(sample_distinct_rows(duplicated_df, 100, seed=1), sample)
    assert set(collect_rows(sample_distinct_rows(df, 100, seed=2))) != set(sample)
    assert sample_distinct_rows(spark.range(7), 100, seed=1).count() == 7


@pytest.fixture(scope="module", params=["sample", "made up"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.01"
    return write_learnable_dataset(tmp_path_factory.mktemp("data"))


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return plot_sample(spark, str(data_dir)).toArrow()


def test_plot_sample_is_representative_of_clean_rows(sample, data_dir):
    clean = run_duckdb_query("clean_responses", data_dir)
    assert (
        len(set(collect_rows(sample))) == sample.num_rows == min(3000, clean.num_rows)
    )
    assert set(collect_rows(sample)) <= set(collect_rows(clean))
    for name in ("high_adoption", "survey_year", "company_size"):
        sample_freq, clean_freq = (
            table[name].to_pandas().value_counts(normalize=True)
            for table in (sample, clean)
        )
        assert sample_freq.sub(clean_freq, fill_value=0).abs().max() < 0.05


def test_jitter_is_uniform_around_each_flag_value(spark, data_dir, sample):
    points = scatter_jitter_points(spark, str(data_dir)).toArrow()
    assert_rows_equal(
        points.select(range(7)), collect_rows(sample.select(points.column_names[:7]))
    )
    for (flag, label), group in points.to_pandas().groupby(
        ["high_adoption", "adoption_group"]
    ):
        counts, _ = np.histogram(group.jittered_flag - int(flag), 4, (-0.08, 0.08))
        assert label == ("Partial/full adoption" if flag else "Low/no adoption")
        assert counts.sum() == len(group)
        assert counts / len(group) == pytest.approx([0.25] * 4, abs=0.05)


def test_pair_grid_uses_same_sample_in_every_cell(spark, data_dir, sample):
    grid = pair_grid(spark, str(data_dir)).toArrow().to_pandas().sort_values("item")
    cells = dict(list(grid.groupby(["grid_row", "grid_col"])))
    wide_pdf = pd.DataFrame(
        {
            name: cells[(i + 1) % 4, i].x.to_numpy()
            for i, name in enumerate(PAIR_PLOT_MEASURES)
        }
    )
    assert len(cells) == 16
    assert_rows_equal(
        pa.table(wide_pdf), collect_rows(sample.select(PAIR_PLOT_MEASURES))
    )
    for (i, j), cell in cells.items():
        counts, edges = np.histogram(wide_pdf.iloc[:, i].dropna(), 20)
        expected = (
            (edges[:-1], counts)
            if i == j
            else (wide_pdf.iloc[:, j], wide_pdf.iloc[:, i])
        )
        np.testing.assert_array_equal((cell.x, cell.y), expected)
