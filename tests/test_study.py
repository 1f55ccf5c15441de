from pathlib import Path

import pyarrow as pa
import pytest

from tallyframe.cli import main
from tallyframe.plans.catalog import all_jobs
from tallyframe.plans.loads import own_layout_study, survey_study_run
from tallyframe.plans.sql import has_statement
from tallyframe.sources.store import Store
from tallyframe.survey import study
from tallyframe.survey.schema import RESPONSE_SCHEMA
from tests.awkward_data import csv_line
from tests.plain_deliveries import iter_validated_records, reference_read_deliveries
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
    make_response,
    collect_rows,
    write_responses,
    make_zip_bytes,
)

MATRIX_REPORTS = {
    "wide_correlations": ("correlation_matrix", "measure_a", "measure_b", "r"),
    "wide_stage_means": ("stage_profile", "ai_adoption_stage", "measure", "mean"),
    "wide_stage_scores": ("stage_profile", "ai_adoption_stage", "measure", "z"),
    "wide_observed_counts": (
        "size_adoption_crosstab",
        "company_size",
        "high_adoption",
        "observed",
    ),
    "wide_expected_counts": (
        "size_adoption_crosstab",
        "company_size",
        "high_adoption",
        "expected",
    ),
}


def test_findings_and_reports_match_reference_sql_on_delivered_rows(
    spark, data_root, tmp_path
):
    responses, _ = reference_read_deliveries(
        data_root / "sf0.01" / "delivery_files.parquet"
    )
    write_responses(tmp_path / "survey_responses.parquet", responses)

    def query_values(name, *columns, **filters):
        (row,) = [
            row
            for row in run_duckdb_query(name, tmp_path).to_pylist()
            if filters.items() <= row.items()
        ]
        return [row[column] for column in columns]

    expected = [
        *query_values("cleaning_audit", "raw_rows", "clean_rows"),
        *query_values("raw_quality_audit", "value", check_name="duplicate_rows"),
        *query_values("raw_quality_audit", "value", check_name="invalid_rows"),
        *query_values("raw_quality_audit", "value", check_name="investment_mismatches"),
        *query_values("high_adoption_shares", "share", high_adoption=True),
        *query_values("outlier_investigation", "any_flagged", "zscore_flagged"),
        *query_values("strongest_correlation", "measure_a", "measure_b", "r"),
        *query_values("maturity_welch_test", "t_statistic", "reject_null"),
        *query_values("size_chi_square_test", "chi2", "reject_null"),
    ]
    assert_rows_equal(
        survey_study_run(spark, str(data_root / "sf0.01"), str(tmp_path / "out")),
        [expected],
    )
    report_store = Store(spark, str(tmp_path / "out" / "reports"))
    reports_without_sql = [
        name for name in report_store.tables() if not has_statement(name)
    ]
    assert reports_without_sql == [
        "findings",
        "pair_grid",
        "plot_sample",
        "scatter_jitter_points",
        *sorted(MATRIX_REPORTS),
    ]
    for name, (
        source_report,
        index_col,
        pivot_col,
        value_col,
    ) in MATRIX_REPORTS.items():
        expected = (
            run_duckdb_query(source_report, tmp_path)
            .to_pandas()
            .pivot(index=index_col, columns=pivot_col, values=value_col)
        )
        actual_df = report_store.read(name).select(
            index_col, *map(str, expected.columns)
        )
        assert_rows_equal(
            actual_df,
            collect_rows(pa.table(expected.rename(columns=str).reset_index())),
        )
    for name in filter(has_statement, report_store.tables()):
        assert_tables_equal(report_store.read(name), run_duckdb_query(name, tmp_path))


def test_study_of_delivery_directories_can_restart_after_interruption(
    spark, tmp_path, monkeypatch
):
    def make_csv_bytes(*rows):
        return "\n".join(
            map(csv_line, [RESPONSE_SCHEMA.names, *(row.values() for row in rows)])
        ).encode()

    files = {
        "plain/answers.csv": make_csv_bytes(
            make_response(), make_response(response_id=2)
        ),
        "zipped/archive.zip": make_zip_bytes(
            {"answers.csv": make_csv_bytes(make_response(ai_adoption_stage="full"))}
        ),
    }
    for relative_path, content in files.items():
        (tmp_path / "in" / relative_path).parent.mkdir(parents=True)
        (tmp_path / "in" / relative_path).write_bytes(content)
    argv = [
        "study",
        f"--deliveries={tmp_path / 'in'}",
        f"--output={tmp_path / 'out'}",
        "--csv-name=answers.csv",
    ]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "write_reports", raise_interrupted)
        main(argv)
    main(argv)

    output_store = Store(spark, str(tmp_path / "out"))
    assert_rows_equal(
        output_store.section("elt").inventory(), [("raw", 3, 43), ("clean", 2, 44)]
    )
    assert_rows_equal(
        output_store.section("reports").read("findings"),
        [(3, 2, 0, 0, 0, 0.5, 0, 0, *[None] * 5, 0.0, False)],
    )


def test_study_of_single_archive_uses_source_schema(spark, tmp_path):
    # The extra column names collide with columns that the reports add.
    columns = [*sorted(study.REQUIRED_COLUMNS), "Cost (est.)", "position", "item"]
    rows = [
        make_response() | {"Cost (est.)": cost, "position": 7, "item": "NA"}
        for cost in ("1.5", "1.50", "2")
    ]
    csv_text = "\n".join(
        map(csv_line, [columns, *([row[name] for name in columns] for row in rows)])
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "archive.zip").write_bytes(
        make_zip_bytes({"responses.csv": csv_text.encode()})
    )

    findings = study.run_study(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), own_layout=True
    ).first()
    assert findings[:7] == (
        3,
        len(columns),
        2,
        len(columns) + 1,
        "Cost (est.):double|item:double|position:bigint",
        4,
        1,
    )
    assert_rows_equal(
        Store(spark, tmp_path / "out" / "etl").read("clean").select("`Cost (est.)`"),
        [(1.5,), (2.0,)],
    )


def test_branch_study_ingestion_matches_reference_reader(spark, data_root):
    records = iter_validated_records(data_root / "sf0.01" / "branch_deliveries.parquet")
    valid_records = [fields for *_, reason, _, fields in records if not reason]
    columns = {name for fields in valid_records for name in fields}
    findings = own_layout_study(spark, str(data_root / "sf0.01")).first()
    assert (findings.raw_rows, findings.raw_columns) == (
        len(valid_records),
        len(columns),
    )
    extra_columns = [
        entry.rpartition(":")[0] for entry in findings.extra_columns.split("|")
    ]
    assert extra_columns == sorted(columns - set(RESPONSE_SCHEMA.names))


def test_study_reports_missing_required_columns(spark, tmp_path):
    (tmp_path / "responses.csv").write_text("response_id\n1\n")
    with pytest.raises(ValueError, match="ai_adoption_stage"):
        study.run_study(spark, str(tmp_path), None, own_layout=True)


def test_study_without_responses_fails_before_overwriting_tables(spark, tmp_path):
    (tmp_path / "in" / "first").mkdir(parents=True)
    (tmp_path / "in" / "first" / "notes.txt").write_text("nothing yet")
    with pytest.raises(FileNotFoundError, match="responses.csv"):
        study.run_study(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "etl").exists()


def test_cli_lists_jobs_and_stores_result(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    main(
        [
            "run",
            "missing_values",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    stored_df = Store(spark, str(tmp_path / "results")).read("missing_values")
    assert_tables_equal(
        stored_df, run_duckdb_query("missing_values", data_root / "sf0.001")
    )


def test_docs_list_every_job_with_its_docstring_summary():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert not [
        name
        for name, job in all_jobs().items()
        if f"`{name}` | {job.__doc__.splitlines()[0]}" not in jobs_doc
    ]
