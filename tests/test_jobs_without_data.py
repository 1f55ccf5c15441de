"""Check that jobs neither fail nor produce spurious values on empty or nearly empty input."""

import math

import pyarrow.parquet as pq
import pytest

from tallyframe.plans.catalog import all_jobs
from tallyframe.plans.sql import has_statement
from tallyframe.survey.tables import LATER_EXTRACT, RESPONSES, SCHEMAS
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    collect_rows,
    run_selected_jobs,
    write_responses,
)

# The study jobs are expected to fail without responses and are tested separately.
JOBS = [
    name for name in all_jobs() if name not in ("survey_study_run", "own_layout_study")
]

# These jobs list columns, measures, bins or totals, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "adoption_driver_ranking": 36,
    "adoption_odds_model": 4,
    "all_measure_correlations": 276,
    "approx_column_cardinality": 43,
    "approx_company_reach": 1,
    "approx_numeric_quartiles": 27,
    "approx_outlier_fences": 3,
    "box_summaries": 4,
    "category_chi_square_screen": 12,
    "category_drift": 13,
    "cleaning_audit": 1,
    "column_structure": 43,
    "conflicting_fields": 42,
    "correlation_matrix": 49,
    "descriptive_summary": 4,
    "extract_drift": 15,
    "histograms_before_after": 140,
    "iterated_zscore_trim": 1,
    "load_inventory": 3,
    "maturity_welch_test": 1,
    "measure_welch_screen": 24,
    "outlier_investigation": 1,
    "pair_grid": 80,
    "productivity_regression": 5,
    "range_comparison": 3,
    "rank_correlation_matrix": 25,
    "raw_numeric_summary": 27,
    "raw_quality_audit": 13,
    "sensitivity_effect": 3,
    "size_chi_square_test": 1,
    "stage_welch_anova": 5,
    "within_company_effects": 7,
}


def write_empty_dataset(output_dir, data_root):
    for table in SCHEMAS:
        schema = pq.read_schema(data_root / "sf0.001" / f"{table}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{table}.parquet")
    return output_dir


@pytest.fixture(scope="module")
def blank_dir(data_root, tmp_path_factory):
    data_dir = write_empty_dataset(tmp_path_factory.mktemp("blank"), data_root)
    for table in (RESPONSES, LATER_EXTRACT):
        write_responses(data_dir / f"{table}.parquet", [{"response_id": 1}])
    return data_dir


@pytest.fixture(scope="module")
def on_blank_response(request, spark, blank_dir):
    return run_selected_jobs(request, spark, blank_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, data_root, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_empty_dataset(tmp_path_factory.mktemp("empty"), data_root)
    )


def assert_floats_finite(table):
    assert all(
        math.isfinite(value)
        for row in collect_rows(table)
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_tables(on_empty_tables, job):
    table, _ = on_empty_tables[job].result()
    assert table.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
    assert_floats_finite(table)


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_single_response_with_null_answers(
    on_blank_response, blank_dir, job
):
    table, _ = on_blank_response[job].result()
    assert_floats_finite(table)
    if has_statement(job):
        assert_tables_equal(table, run_duckdb_query(job, blank_dir))
