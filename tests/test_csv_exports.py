"""Tests for parsing and loading CSV exports. All malformed CSV input is synthetic."""

import csv
from datetime import UTC, datetime
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyframe.functions.csv_text import MISSING_TOKENS, split_record
from tallyframe.operators.structure import classify_column_type
from tallyframe.plans.loads import csv_export_load
from tallyframe.runtime import create_local_df
from tallyframe.sources.csv_exports import (
    infer_column_types,
    parse_export,
    read_csv,
    read_lines,
)
from tallyframe.sources.store import Store
from tallyframe.survey.schema import CATEGORIES
from tests.awkward_data import csv_line
from tests.support import assert_rows_equal, collect_rows


def make_lines_df(spark, *lines):
    return create_local_df(
        spark, enumerate(lines, start=1), "line_no long, line string"
    )


def split(spark, lines):
    return [
        row[0]
        for row in collect_rows(
            make_lines_df(spark, *lines).select(split_record(col("line")))
        )
    ]


def test_split_record_round_trips_csv_writer_output(spark):
    records = [
        list(fields)
        for fields in product(
            ["", "a", '"', ",", '",', "\\", " é ", "a\r\nb"], repeat=3
        )
    ]
    records.append(['",' * 40_000, "x" * 100_000])
    assert split(spark, map(csv_line, records)) == records


def test_split_record_returns_null_for_invalid_quoting(spark):
    assert (
        split(
            spark, ['"open', 'a"b', '"a"b', ' "a"', '"a" ', 'a,"b""', "a\nb", '"a"\n']
        )
        == [None] * 8
    )


def test_each_line_is_accepted_rejected_or_skipped(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    lines = [
        "n,x,at,text",
        ' +7 ,-1.5e2,2024-03-10 02:30:00,"x ""y"", z"',
        "NA,.5,None,none",
        "",
        "3",
        '1,2,,"open',
        "about 50,2,,a,",
        "1.0,5%",
        "1,Infinity",
        "1,2,2025-02-30 10:00:00",
        "9223372036854775808",
    ]
    parsed = parse_export(
        make_lines_df(spark, *lines),
        StructType.fromDDL("n long, x double, at timestamp, text string"),
    )
    utc_timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    assert_rows_equal(
        parsed.accepted(),
        [
            (7, -150.0, utc_timestamp, 'x "y", z'),
            (None, 0.5, None, "none"),
            (3, None, None, None),
        ],
    )
    bad_values = [("bad_value", name) for name in ("n", "x", "at", "n")]
    reasons = [("broken_quoting", None), ("too_many_fields", None), *bad_values]
    assert_rows_equal(
        parsed.rejected(),
        [
            (line_no, lines[line_no - 1], *reason)
            for line_no, reason in enumerate(reasons, start=6)
        ],
    )


def test_type_inference_ignores_missing_value_tokens(spark):
    null_lines = [f"{token},{token},{token},{token}" for token in MISSING_TOKENS]
    lines = [
        "whole,huge,real,text,empty",
        "1,9223372036854775808,1e3,none",
        " 2 ,1,2,3",
        "x,x,x,x,x,x",
        '"x',
        *null_lines,
    ]
    column_types = [
        ("whole", "bigint", 2, 0),
        ("huge", "double", 2, 0),
        ("real", "double", 2, 0),
        ("text", "string", 2, 1),
    ]
    expected = [
        (i, *column)
        for i, column in enumerate([*column_types, ("empty", "double", 0, 0)], start=1)
    ]
    assert_rows_equal(infer_column_types(make_lines_df(spark, *lines)), expected)


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, configure, either_size
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    for name, n_lines in (("long.csv", 1500), ("short.csv", 3)):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, n_lines + 1))
        )
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 1503
    assert all(line.line_no == int(line.line) for line in lines)


def test_read_csv_matches_pandas(spark, tmp_path):
    path = tmp_path / "table.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [
                ["line", "a.b", "reason"],
                [1, "NA", "none"],
                [2, 2.5, "None"],
                [3, 4, 'x "y", z'],
            ]
        )
    expected = pd.read_csv(path).astype(object)
    actual = read_csv(spark, str(path)).accepted()
    assert actual.dtypes == [
        ("line", "bigint"),
        ("a.b", "double"),
        ("reason", "string"),
    ]
    assert_rows_equal(
        actual, list(expected.where(expected.notna(), None).itertuples(index=False))
    )


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="Expected the columns"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("b long, a long"))
    (tmp_path / "second.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_export_load_tags_categorical_columns_and_reconciles_line_counts(
    spark, data_root, tmp_path
):
    accepted_df = csv_export_load(spark, str(data_root / "sf0.01"), str(tmp_path))
    rejected_df = Store(spark, str(tmp_path / "intake")).read("quarantine")
    lines = pd.read_parquet(data_root / "sf0.01" / "export_lines.parquet")
    assert {
        field.name
        for field in accepted_df.schema
        if classify_column_type(field) == "category"
    } == set(CATEGORIES)
    assert (
        accepted_df.count() + rejected_df.count()
        == ((lines.line_no > 1) & (lines.line != "")).sum()
    )
