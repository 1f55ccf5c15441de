from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tallyframe.operators.versions import count_changes, upsert_latest
from tallyframe.runtime import create_local_df
from tallyframe.sources.store import Store
from tallyframe.survey import loading
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_response,
    make_responses_df,
    collect_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_read_returns_latest_replacement_and_subsequent_appends(spark, store):
    store.append("numbers", spark.range(5))
    store.replace("numbers", store.read("numbers").filter("id < 2"))
    store.append("numbers", spark.range(7, 8))
    assert_rows_equal(store.read("numbers"), [(0,), (1,), (7,)])
    assert_rows_equal(store.sql("SELECT sum(id) FROM {numbers}"), [(8,)])
    assert_rows_equal(store.inventory(), [("numbers", 3, 1)])


def test_failed_write_leaves_table_unchanged(spark, store):
    failing_df = spark.range(5).select(
        when(col("id") < 4, col("id")).otherwise(raise_error("stop")).alias("id")
    )
    store.replace("numbers", spark.range(1))
    for name in ("numbers", "never_finished"):
        with pytest.raises(PySparkException):
            store.replace(name, failing_df)
    assert store.tables() == ["numbers"]
    assert_rows_equal(store.read("numbers"), [(0,)])


def test_write_without_success_marker_is_ignored(spark, store):
    store.replace("numbers", spark.range(1))
    store.replace("numbers", spark.range(9))
    Path(store.folders("numbers")[0], "_SUCCESS").unlink()
    assert not store.has_version("numbers", 1)
    assert store.read("numbers").count() == 1


def test_discard_replaced_deletes_only_folders_written_by_same_instance(spark, store):
    store.replace("numbers", spark.range(1))
    previous_run_folders = store.folders("numbers")
    new_store = Store(spark, store.root)
    new_store.replace("numbers", spark.range(2))
    new_store.replace("numbers", spark.range(3))
    new_store.discard_replaced("numbers")
    assert new_store.unused_folders("numbers") == previous_run_folders
    assert new_store.read("numbers").count() == 3


def test_published_tables_can_be_queried_through_the_catalog(spark, store):
    store.append("numbers", spark.range(2))
    store.append("numbers", spark.range(3))
    store.publish("published")
    assert spark.table("published.numbers").count() == 5


def test_rejects_unknown_and_unsafe_table_names(store):
    with pytest.raises(KeyError, match="no table"):
        store.read("absent")
    with pytest.raises(ValueError, match="A name is"):
        store.read("../outside")


def test_etl_and_elt_produce_same_clean_rows(spark, store):
    raw_df = make_responses_df(
        spark,
        [
            make_response(),
            make_response(),
            make_response(num_employees=0),
            make_response(company_id=2),
        ],
    )
    expected = [("etl", "clean", 2, 44), ("elt", "clean", 2, 44), ("elt", "raw", 4, 43)]
    assert_rows_equal(loading.load_etl_and_elt(raw_df, store), expected)
    assert_rows_equal(
        store.section("etl").read("clean"),
        collect_rows(store.section("elt").read("clean")),
    )
    assert store.section("reports").read("invalid_records").count() == 1


def test_upsert_keeps_latest_version_and_is_idempotent(spark, store, either_size):
    def make_version(response_id, day, remarks):
        submitted_at = day and datetime(2024, 1, day, tzinfo=UTC)
        return make_response(
            response_id=response_id, submitted_at=submitted_at, remarks=remarks
        )

    initial_rows = [
        make_version(1, 2, "newer"),
        make_version(2, 1, "old"),
        make_version(3, 1, "z"),
        make_version(4, 1, "a"),
        make_version(5, 1, "a"),
    ]
    updates = [
        make_version(1, 1, "older"),
        make_version(2, 2, None),
        make_version(3, 1, "a"),
        make_version(3, 1, "b"),
        make_version(4, None, "z"),
    ]
    loading.initialize_merged_table(
        make_responses_df(spark, initial_rows), "first", store
    )
    for _ in range(2):
        merged_df = loading.upsert_extract(
            make_responses_df(spark, [*updates, make_version(6, None, "new")]),
            "later",
            store,
        )
        remarks_df = merged_df.select("response_id", "remarks")
        assert_rows_equal(
            remarks_df.filter("origin = 'first'"), [(1, "newer"), (4, "a"), (5, "a")]
        )
        assert_rows_equal(
            remarks_df.filter("origin = 'later'"), [(2, None), (3, "b"), (6, "new")]
        )


def test_upsert_does_not_shuffle_target_table(spark, store, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    extract_df = make_responses_df(
        spark, [make_response(response_id=i) for i in range(100)]
    )
    loading.initialize_merged_table(extract_df, "first", store)
    configure("spark.sql.shuffle.partitions", "13")
    assert (
        len(loading.upsert_extract(extract_df, "later", store).inputFiles())
        == store.buckets("raw").count
        == 8
    )

    target_df = Store(spark, store.root).read("raw")
    merged_df = upsert_latest(
        target_df,
        extract_df.withColumn("origin", lit("third")),
        "response_id",
        "submitted_at",
        buckets=8,
    )
    plan_above_scan, scan, _ = get_executed_plan(merged_df).partition(
        "FileScan parquet"
    )
    assert scan and "Exchange" not in plan_above_scan
    assert not spark.catalog.listTables("default", "tallyframe_*")


def test_bucket_count_scales_with_table_size_with_one_file_per_bucket(
    spark, store, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(loading, "BUCKET_BYTES", 20_000)
    initial_rows = [
        make_response(response_id=i % 300, remarks="a" if i < 300 else "b")
        for i in range(310)
    ]
    updates = [make_response(response_id=i, remarks="c") for i in (299, 300, 300)]
    initial_df = loading.initialize_merged_table(
        make_responses_df(spark, initial_rows), "first", store
    )
    merged_df = loading.upsert_extract(
        make_responses_df(spark, updates), "later", store
    )
    assert (
        len(initial_df.inputFiles())
        == len(merged_df.inputFiles())
        == store.buckets("raw").count
        == 6
    )
    assert_rows_equal(
        merged_df.select("response_id", "remarks"),
        list(enumerate("b" * 10 + "a" * 289 + "c" * 2)),
    )


def test_changed_row_counts_as_removed_and_added(spark):
    before_df = create_local_df(
        spark, [("a", 1), ("a", None), ("a", None), (None, 3)], "key string, x long"
    )
    after_df = create_local_df(
        spark, [("a", 2), ("a", None), ("b", 3)], "key string, x long"
    )
    assert_rows_equal(
        count_changes(before_df, after_df, ["key"]),
        [("a", 3, 2, 1, 2), (None, 1, 0, 0, 1), ("b", 0, 1, 1, 0)],
    )
