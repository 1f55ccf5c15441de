"""Helpers for building test data and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe.plans.catalog import all_jobs
from tallyframe.plans.sql import render_statement
from tallyframe.survey.schema import RESPONSE_SCHEMA
from tallyframe.survey.tables import SCHEMAS

_DEFAULTS_BY_TYPE = {
    "bigint": 1,
    "double": 1.0,
    "string": "x",
    "timestamp": datetime(2024, 2, 1, tzinfo=UTC),
}
_DEFAULT_RESPONSE = {
    field.name: _DEFAULTS_BY_TYPE[field.dataType.simpleString()]
    for field in RESPONSE_SCHEMA
} | {
    "survey_year": 2024,
    "quarter": "Q1",
    "company_size": "small",
    "company_age": 10,
    "num_employees": 100,
    "annual_revenue_usd_millions": 10.0,
    "ai_adoption_stage": "pilot",
    "ai_investment_per_employee": 1000.0,
}


def make_response(**overrides) -> dict:
    """Build a survey response from valid, consistent defaults with ``overrides`` applied."""
    assert overrides.keys() <= _DEFAULT_RESPONSE.keys()
    return _DEFAULT_RESPONSE | overrides


def make_responses_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(RESPONSE_SCHEMA))


def make_responses_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_responses_arrow_table(rows), RESPONSE_SCHEMA)


def write_responses(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_responses_arrow_table(rows), path)


def make_zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_duckdb_query(name: str, data_dir: Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            if (path := data_dir / f"{table}.parquet").exists():
                connection.read_parquet(str(path)).create_view(table)
        return pa.table(connection.sql(render_statement(name)))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding differences cannot misalign the compared rows."""
    exact = ["" if isinstance(value, float) else str(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact, [float(f"{value:.7g}") for value in floats], floats


def _is_close(actual, expected, rel: float, abs_: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=abs_)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: list[tuple],
    rel: float = 1e-8,
    abs_: float = 1e-12,
) -> None:
    """Assert that rows match, ignoring order. Floats are compared within a tolerance, other values exactly."""
    rows = collect_rows(actual)
    assert len(rows) == len(
        expected
    ), f"{len(rows)} rows instead of {len(expected)}: {rows[:5]}"
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(map(tuple, expected), key=_sort_key)
    ):
        if not all(
            _is_close(a, b, rel, abs_) for a, b in zip(row, expected_row, strict=True)
        ):
            pytest.fail(f"found  {row}\nwanted {expected_row}")


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    table = _to_arrow(actual)
    assert [(field.name, field.type) for field in table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows_equal(table, collect_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written. AQE must be disabled because it hides shuffle nodes."""

    def sum_shuffle_bytes(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected, counted, checkpointed or written in any thread while active."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(get_executed_plan(df))
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        yield plans


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: Path
) -> dict[str, Future]:
    """Run the jobs for a module's selected tests concurrently. Return futures of (Arrow table, plan) by job name."""

    def run_job(name: str) -> tuple[pa.Table, str]:
        result_df = all_jobs()[name](spark, str(data_dir))
        return result_df.toArrow(), get_executed_plan(result_df)

    selected = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    job_names = {item.callspec.params["job"] for item in selected}
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}
