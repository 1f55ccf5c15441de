import numpy as np
import pytest

from tallyframe.plans import estimates
from tallyframe.survey.schema import NUMERIC_COLUMNS, SKEWED_MEASURES
from tests.awkward_data import write_edge_case_dataset
from tests.support import run_duckdb_query


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    """Return the sample or edge-case dataset. Uses the largest sample because sketches are exact on small tables."""
    return (
        data_root / "sf0.1"
        if request.param == "sample"
        else write_edge_case_dataset(tmp_path_factory.mktemp("data"))
    )


@pytest.fixture(scope="module")
def raw(data_dir):
    return run_duckdb_query("raw_responses", data_dir).to_pandas()


def assert_rank_is_close(values, estimate, p):
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, raw):
    rows = estimates.approx_numeric_quartiles(spark, str(data_dir)).collect()
    assert sorted(row.column_name for row in rows) == sorted(NUMERIC_COLUMNS)
    for row in rows:
        values = raw[row.column_name].dropna()
        if values.empty:
            assert row[1:] == (0, None, None, None, None, None)
            continue
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_rank_is_close(values, estimate, p)


def test_outlier_counts_are_exact_for_approx_fences(spark, data_dir):
    clean_pdf = run_duckdb_query("clean_responses", data_dir).to_pandas()
    rows = estimates.approx_outlier_fences(spark, str(data_dir)).collect()
    assert sorted(row.measure for row in rows) == sorted(SKEWED_MEASURES)
    for row in rows:
        values = clean_pdf[row.measure].dropna()
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert_rank_is_close(values, row.q1, 0.25)
        assert_rank_is_close(values, row.q3, 0.75)
        assert (row.n, row.lower_fence, row.upper_fence) == (
            len(values),
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert row.flagged_count == np.count_nonzero(
            ~values.between(row.lower_fence, row.upper_fence)
        )


def test_approx_cardinalities_are_within_five_percent(spark, data_dir, raw):
    actual = (
        estimates.approx_column_cardinality(spark, str(data_dir))
        .toPandas()
        .set_index("column_name")
    )
    assert actual.non_null_count.to_dict() == raw.count().to_dict()
    assert actual.distinct_estimate.to_dict() == pytest.approx(
        raw.nunique().to_dict(), rel=0.05, abs=2
    )


def test_company_reach_totals_count_distinct_companies(spark, data_dir, raw):
    responses = raw[["company_id", "country", "survey_year"]].dropna()
    actual = estimates.approx_company_reach(spark, str(data_dir)).collect()
    country_years = set(zip(responses.country, responses.survey_year))
    expected_groups = {
        (country, year)
        for a, b in country_years
        for country in (a, None)
        for year in (b, None)
    }
    assert len(actual) == len(expected_groups)
    assert {(row.country, row.survey_year) for row in actual} == expected_groups
    for country, year, row_count, estimate in actual:
        group = responses[
            ((responses.country == country) | (country is None))
            & ((responses.survey_year == year) | (year is None))
        ]
        assert row_count == len(group)
        assert estimate == pytest.approx(group.company_id.nunique(), rel=0.05, abs=2)
