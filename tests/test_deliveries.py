"""The corrupt archives and malformed CSV text in these tests are synthetic."""

import io
import logging
import random
import tracemalloc
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tallyframe.plans.loads import (
    delivery_load,
    delivery_manifest,
    delivery_rejected_records,
)
from tallyframe.runtime import create_local_df
from tallyframe.sources.deliveries import (
    DeliveredFiles,
    parse_deliveries,
    read_delivery_folders,
)
from tallyframe.sources.store import Store
from tallyframe.sources.unpacking import BLOCK_BYTES, split_csv_blocks, open_member
from tests.awkward_data import csv_line
from tests.plain_deliveries import (
    reference_parse_records,
    reference_read_deliveries,
    reference_rejected_records,
)
from tests.support import assert_rows_equal, make_zip_bytes


def parse(spark, files: dict[str, bytes] | DeliveredFiles):
    if isinstance(files, dict):
        files = DeliveredFiles(
            create_local_df(spark, files.items(), "file_path string, content binary")
        )
    return parse_deliveries(
        files, StructType.fromDDL("n long, text string"), "data.csv", "data.zip"
    )


def parse_records_by_block(text: str, block_bytes: int) -> list[str]:
    blocks = list(split_csv_blocks(lambda: io.BytesIO(text.encode()), block_bytes))
    assert b"".join(blocks) == text.encode()
    return [
        record
        for block in blocks
        for _, record, _ in reference_parse_records(block.decode())
    ]


@settings(deadline=None, derandomize=True)
@given(
    records=st.lists(st.lists(st.text('a",\r\né'), min_size=2, max_size=3)),
    line_ending=st.sampled_from(["\n", "\r\n"]),
    block_bytes=st.integers(1, 9),
)
def test_csv_records_round_trip(records, line_ending, block_bytes):
    lines = [csv_line(record) for record in records]
    assert parse_records_by_block(line_ending.join(lines), block_bytes) == lines


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.text('a",\r\n', max_size=30), st.integers(1, 9))
def test_malformed_csv_parsing_is_independent_of_block_size(text, block_bytes):
    assert parse_records_by_block(text, block_bytes) == [
        record for _, record, _ in reference_parse_records(text)
    ]


def test_unclosed_quote_does_not_buffer_rest_of_file():
    content = b'1,"open\n' + (b"2," + b"x" * 1000 + b"\n") * 30_000
    tracemalloc.start()
    try:
        assert sum(map(len, split_csv_blocks(lambda: io.BytesIO(content)))) == len(
            content
        )
        assert tracemalloc.get_traced_memory()[1] < 5 * BLOCK_BYTES
    finally:
        tracemalloc.stop()


def test_random_text_records_and_line_numbers_match_reference_parser(spark):
    rng = random.Random(1)
    texts = {
        str(i): "a,b\n" + "".join(rng.choices('a",\r\n', [3, 3, 1, 1, 3], k=25))
        for i in range(300)
    }
    records_df = (
        parse(
            spark,
            {f"{folder}/data.csv": text.encode() for folder, text in texts.items()},
        )
        .records()
        .rows
    )
    expected = [
        (folder, line_no, record if fields is None else None)
        for folder, text in texts.items()
        for line_no, record, fields in list(reference_parse_records(text))[1:]
    ]
    assert_rows_equal(
        records_df.selectExpr(
            "folder", "line_no", "if(reason = 'broken_quoting', line, NULL)"
        ),
        expected,
    )


def test_corrupt_archive_never_raises_or_returns_wrong_bytes():
    content = b"n,text\n1,abc\n" * 20
    archive = make_zip_bytes({"data.csv": content})
    bit_flipped = [
        archive[:i] + bytes([byte ^ mask]) + archive[i + 1 :]
        for i, byte in enumerate(archive)
        for mask in (1, 255)
    ]
    for corrupted in bit_flipped + [archive[:i] for i in range(len(archive))]:
        status, open_file = open_member(lambda: io.BytesIO(corrupted), "data.csv")
        assert open_file().read() == (content if status == "zip" else b"")


def test_each_folder_uses_preferred_source_or_reports_failure_status(
    spark, either_size
):
    uncompressed_zip = make_zip_bytes(
        {"data.csv": b"n\n" + b"5\n" * 200_000 + b"777\n"}, zipfile.ZIP_STORED
    )
    deliveries = parse(
        spark,
        {
            "both/data.csv": b"n,text\n1,plain",
            "both/data.zip": make_zip_bytes({"data.csv": b"n,text\n1,older"}),
            "zipped/data.zip": make_zip_bytes(
                {"backup/data.csv": b"n\n9", "data.csv": b"n,text\n2,zipped\nx,bad"}
            ),
            "header_only/data.csv": b"n,text\n",
            "header_only/data.zip": b"not needed",
            "empty/data.csv": b"",
            "cut_off/data.zip": uncompressed_zip[:100],
            "bad_checksum/data.zip": uncompressed_zip.replace(b"777", b"778"),
            "other_member/data.zip": make_zip_bytes({"Data.csv": b"n\n9"}),
            "other_files/Data.csv": b"n\n9",
            "other_files/old/data.csv": b"n\n9",
        },
    )
    assert_rows_equal(
        deliveries.records().accepted("folder"),
        [("both", 1, "plain"), ("zipped", 2, "zipped")],
    )
    zero_row_statuses = {
        "header_only": "csv",
        "empty": "csv",
        "cut_off": "unreadable_archive",
        "bad_checksum": "unreadable_archive",
        "other_member": "member_missing",
        "other_files": "no_data",
    }
    expected = [
        ("both", "csv", 1, 0),
        ("zipped", "zip", 1, 1),
        *((*entry, 0, 0) for entry in zero_row_statuses.items()),
    ]
    assert_rows_equal(deliveries.manifest(), expected)


def test_columns_match_by_name_and_only_malformed_lines_are_rejected(spark):
    reordered_csv = 'text,extra,n\r\n"two\r\nlines",?,1\r\n\r\n"open,?,2\r\nok,?,3\r\n"a",?,4,surplus\r\nshort'
    files = {
        "a/data.csv": reordered_csv.encode("utf-8-sig"),
        "b/data.csv": b"n\n5\n6,surplus\n",
    }
    records = parse(spark, files).records()
    assert_rows_equal(
        records.accepted(), [(1, "two\r\nlines"), (3, "ok"), (None, "short"), (5, None)]
    )
    rejected_df = records.rejected().select("folder", "line_no", "reason")
    assert_rows_equal(
        rejected_df,
        [
            ("a", 5, "broken_quoting"),
            ("a", 7, "too_many_fields"),
            ("b", 3, "too_many_fields"),
        ],
    )


def test_manifest_lists_every_delivery_folder_on_disk(spark, tmp_path):
    root = tmp_path / "drops 100%"
    files = {
        "data.zip": make_zip_bytes({"data.csv": b"n\n1"}),
        "a b/data.csv": b"n\n2",
        "a b/old/data.csv": b"n\n9",
        "_late/data.csv": b"n\n3",
        ".hidden/data.zip": b"",
        "emptied/data.csv": b"",
        "emptied/data.zip": make_zip_bytes({"data.csv": b"n\n9"}),
    }
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "nothing").mkdir()

    deliveries = parse(spark, read_delivery_folders(spark, f"{root}/"))
    assert_rows_equal(
        deliveries.records().accepted("folder").drop("text"),
        [("", 1), ("a b", 2), ("_late", 3)],
    )
    statuses = {"": "zip", ".hidden": "unreadable_archive", "nothing": "no_data"}
    statuses |= dict.fromkeys(["a b", "_late", "emptied"], "csv")
    assert_rows_equal(
        deliveries.manifest().select("folder", "status"), list(statuses.items())
    )


def test_extra_column_types_are_inferred_from_all_accepted_values(spark):
    files = {
        "a/data.csv": b"n,Cost (est.),code,whole,unused\n1,1.50,007,3,\nbad,1,1,x,x",
        "b/data.csv": b"code,Cost (est.),folder\nB7,2,NA",
    }
    df = parse(spark, files).in_own_layout()
    expected_types = {
        "n": "bigint",
        "Cost (est.)": "double",
        "code": "string",
        "folder": "double",
        "unused": "double",
    }
    assert df.dtypes == [*expected_types.items(), ("whole", "bigint")]
    assert_rows_equal(
        df, [(1, 1.5, "007", None, None, 3), (None, 2.0, "B7", None, None, None)]
    )


@pytest.mark.parametrize("on_disk", [False, True])
def test_large_file_is_parsed_by_multiple_tasks(spark, configure, tmp_path, on_disk):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = "n,text\n" + "".join(f'{i},"{"x" * 100}\n"\n' for i in range(1, 30_001))
    archive = make_zip_bytes({"data.csv": text.encode()})
    (tmp_path / "data.zip").write_bytes(archive)
    files = (
        read_delivery_folders(spark, str(tmp_path))
        if on_disk
        else {"huge/data.zip": archive}
    )
    accepted_df = parse(spark, files).records().accepted("line_no")
    assert accepted_df.filter("line_no = 2 * n").count() == 30_000
    assert sum("kind=record" in file for file in accepted_df.inputFiles()) > 3


def test_sample_rejected_records_match_reference_parser(spark, data_root):
    data_dir = data_root / "sf0.01"
    tables = ("delivery_files", "branch_deliveries")
    expected = [
        (table, *row)
        for table in tables
        for row in reference_rejected_records(data_dir / f"{table}.parquet")
    ]
    assert_rows_equal(delivery_rejected_records(spark, str(data_dir)), expected)


def test_sample_delivery_load_matches_reference_parser(
    spark, data_root, tmp_path, caplog
):
    data_dir = data_root / "sf0.01"
    responses, manifest = reference_read_deliveries(data_dir / "delivery_files.parquet")
    with caplog.at_level(logging.ERROR):
        assert_rows_equal(
            delivery_load(spark, str(data_dir), str(tmp_path)),
            [tuple(row.values()) for row in responses],
        )
    assert_rows_equal(delivery_manifest(spark, str(data_dir)), manifest)

    intake_store = Store(spark, str(tmp_path / "intake"))
    failed = [
        (folder, status)
        for folder, status, *_ in manifest
        if status not in ("csv", "zip")
    ]
    assert_rows_equal(intake_store.read("failed_deliveries"), failed)
    assert f"{len(failed)} delivery folders failed" in caplog.text
    assert intake_store.read("quarantine").count() == sum(
        rejected_count for *_, rejected_count in manifest
    )
