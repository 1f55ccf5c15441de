"""Compare every job that has a SQL equivalent with DuckDB, on both the sample and edge-case datasets."""

import pytest

from tallyframe.plans.catalog import all_jobs
from tallyframe.plans.sql import has_statement
from tests.awkward_data import write_edge_case_dataset
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    recorded_plans,
    run_selected_jobs,
)

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "collect_list",
    "percentile(",
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    return (
        data_root / "sf0.01"
        if request.param == "sample"
        else write_edge_case_dataset(tmp_path_factory.mktemp("data"))
    )


@pytest.fixture(scope="module")
def run(request, spark, data_dir):
    with recorded_plans(spark) as plans:
        return run_selected_jobs(request, spark, data_dir), plans


@pytest.mark.parametrize("job", [name for name in all_jobs() if has_statement(name)])
def test_job_matches_sql_reference(run, data_dir, job):
    futures, _ = run
    table, plan = futures[job].result()
    assert table.num_rows > 0
    assert_tables_equal(table, run_duckdb_query(job, data_dir))
    assert not [op for op in UNSCALABLE_OPERATORS if op in plan]


def test_intermediate_plans_have_no_unscalable_operators(run):
    _, plans = run
    assert not [
        line
        for plan in plans
        for line in plan.splitlines()
        if any(op in line for op in UNSCALABLE_OPERATORS)
    ]
