import math
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.cli import main
from tallyframe.operators.outliers import Fences
from tallyframe.plans.catalog import all_jobs
from tallyframe.sources.store import Store
from tallyframe.streaming.settings import STATE_PARTITIONS_SETTING
from tallyframe.streaming.sinks import StoreSink
from tallyframe.streaming.sources import (
    REPLAY_BATCHES,
    replay_table,
    stream_lines,
    stream_rows,
)
from tallyframe.survey import monitoring
from tallyframe.survey.schema import RESPONSE_SCHEMA
from tallyframe.survey.tables import EXPORT_LINES, LATER_EXTRACT, RESPONSES
from tests.awkward_data import csv_line, write_edge_case_dataset
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
    make_response,
    make_responses_df,
    write_responses,
)


class Inbox:
    """Test harness with an input directory for response files and an output store for streaming monitors."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folder = root / "inbox"
        self.output = root / "output"
        self.folder.mkdir()

    def deliver(self, *rows):
        """Stage a Parquet file and move it in atomically, so a running stream never reads a partial file."""
        staging_path = self.folder.with_name("in_transit.parquet")
        write_responses(staging_path, list(rows))
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def run(self, monitor, **sink_options):
        sink = StoreSink(Store(self.spark, str(self.output)), **sink_options)
        return monitor(
            stream_rows(
                self.spark, str(self.folder), RESPONSE_SCHEMA, files_per_batch=1
            ),
            sink,
        )

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        commit_path = max(self.output.glob("_checkpoints/*/commits/[0-9]*"))
        commit_path.unlink()
        commit_path.with_name(f".{commit_path.name}.crc").unlink()


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure(STATE_PARTITIONS_SETTING, "2")
    return Inbox(spark, tmp_path)


def test_deduplication_state_survives_restart_and_batch_replay(inbox):
    inbox.deliver(make_response(remarks="a"), make_response(remarks="a", response_id=2))
    inbox.deliver(make_response(remarks="b", ai_maturity_score=None))
    inbox.run(monitoring.keep_distinct_answers)
    inbox.forget_last_commit()
    inbox.deliver(
        make_response(remarks="a", response_id=9),
        make_response(remarks="b", ai_maturity_score=math.nan),
        make_response(remarks="late", submitted_at=datetime(2001, 1, 1, tzinfo=UTC)),
        make_response(remarks="undated", submitted_at=None),
    )
    distinct_df = inbox.run(monitoring.keep_distinct_answers)
    assert_rows_equal(
        distinct_df.select("remarks"), [("a",), ("b",), ("late",), ("undated",)]
    )


def test_out_of_order_response_is_counted_without_replacing_latest_across_compaction(
    inbox,
):
    def make_dated_response(company_id, day):
        return make_response(
            company_id=company_id,
            response_id=day,
            submitted_at=datetime(2024, 1, day, tzinfo=UTC),
        )

    inbox.deliver(make_dated_response(1, 5), make_dated_response(2, 1))
    inbox.deliver(make_dated_response(1, 9), make_dated_response(None, 9))
    inbox.deliver(
        make_dated_response(3, 1), make_dated_response(1, 20) | {"num_employees": 0}
    )
    inbox.run(monitoring.track_latest_answers, compact_every=2)
    inbox.forget_last_commit()
    inbox.deliver(make_dated_response(1, 2))
    latest_df = inbox.run(monitoring.track_latest_answers, compact_every=2)
    assert_rows_equal(
        latest_df.select("company_id", "response_id", "responses_seen"),
        [(1, 9, 3), (2, 1, 1), (3, 1, 1)],
    )
    assert len(Store(inbox.spark, str(inbox.output)).folders("latest_answers")) == 2


def test_ingestion_is_exactly_once_after_failure_between_table_writes(
    inbox, monkeypatch
):
    original_append = Store.append

    def fail_on_quarantine(store, name, *args):
        if name == "quarantine":
            raise OSError("made-up outage")
        original_append(store, name, *args)

    def ingest():
        sink = StoreSink(Store(inbox.spark, inbox.output))
        return monitoring.ingest_export(
            stream_lines(inbox.spark, str(inbox.folder)), sink
        )

    (inbox.folder / "export.csv").write_text(
        f"{csv_line(RESPONSE_SCHEMA.names)}\n1\nunreadable\n"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "append", fail_on_quarantine)
        ingest()
    assert_rows_equal(ingest().select("accepted_rows", "rejected_rows"), [(1, 1)])


def raise_staff_alerts(responses, sink):
    return monitoring.raise_outlier_alerts(
        responses, {"num_employees": Fences(1.0, 50.0)}, sink
    )


@pytest.mark.parametrize(
    "monitor, columns, wanted",
    [
        (
            monitoring.land_responses,
            ["response_id", "status"],
            [(1, "accepted"), (2, "quarantined"), (3, "accepted")],
        ),
        (
            monitoring.track_adoption_by_size,
            ["row_count", "high_count", "rate"],
            [(2, 1, 0.5)],
        ),
        (
            monitoring.track_stage_statistics,
            ["ai_adoption_stage", "n"],
            [("pilot", 1), ("full", 1)] * 5,
        ),
        (
            raise_staff_alerts,
            ["response_id", "side"],
            [(1, "high"), (2, "low"), (3, "high")],
        ),
    ],
)
def test_output_is_exactly_once_after_lost_commit(inbox, monitor, columns, wanted):
    inbox.deliver(
        make_response(response_id=1), make_response(response_id=2, num_employees=0)
    )
    inbox.run(monitor)
    inbox.forget_last_commit()
    inbox.deliver(make_response(response_id=3, ai_adoption_stage="full"))
    assert_rows_equal(inbox.run(monitor).select(columns), wanted)


def test_appended_batches_share_one_directory(spark, inbox):
    for response_id in range(25):
        inbox.deliver(make_response(response_id=response_id))
    inbox.run(raise_staff_alerts)
    store = Store(spark, inbox.output)
    assert (
        store.tables() == ["outlier_alerts"]
        and len(store.folders("outlier_alerts")) == 1
    )
    assert_rows_equal(
        store.read("outlier_alerts").select("response_id"), [(i,) for i in range(25)]
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, inbox):
    Store(spark, inbox.output).append("distinct_answers", spark.range(1))
    inbox.deliver(make_response())
    with pytest.raises(FileExistsError, match="no checkpoint"):
        inbox.run(monitoring.keep_distinct_answers)


def test_stream_with_trigger_interval_runs_until_stopped(spark, inbox):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inbox.run, monitoring.track_daily_quality, interval="100 milliseconds"
        )
        store = Store(spark, inbox.output)
        deadline = time.monotonic() + 120
        try:
            for batch_id in range(2):
                inbox.deliver(make_response())
                while not store.has_version("daily_quality", batch_id):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result().select("row_count"), [(2,)])


def test_boundary_and_missing_values_do_not_trigger_alerts(inbox):
    fences = {
        "annual_revenue_usd_millions": Fences(1.0, 20.0),
        "num_employees": Fences(None, None),
    }
    inbox.deliver(
        *(
            make_response(annual_revenue_usd_millions=value)
            for value in (0.5, 1.0, 20.0, 21.0, None, math.nan)
        )
    )
    alerts_df = inbox.run(
        lambda responses, sink: monitoring.raise_outlier_alerts(responses, fences, sink)
    )
    assert_rows_equal(
        alerts_df.select("value", "side", "fence"),
        [(0.5, "low", 1.0), (21.0, "high", 20.0)],
    )


def test_resumed_alerts_keep_original_fences_when_history_changes(spark, tmp_path):
    for run_index, num_employees in enumerate((100, 500)):
        write_responses(
            tmp_path / f"{RESPONSES}.parquet",
            [make_response(num_employees=num_employees)],
        )
        write_responses(
            tmp_path / f"{LATER_EXTRACT}.parquet" / f"{run_index}.parquet",
            [make_response(num_employees=500)],
        )
        alerts_df = all_jobs()["stream_outlier_alerts"](
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_rows_equal(alerts_df.select("value", "fence"), [(500.0, 100.0)] * 2)


def test_cli_computes_fences_from_stored_clean_table(spark, inbox, tmp_path):
    Store(spark, tmp_path / "history").replace(
        "clean", make_responses_df(spark, [make_response()])
    )
    inbox.deliver(make_response(), make_response(num_employees=101))
    main(
        [
            "watch",
            "alerts",
            f"--inbox={inbox.folder}",
            f"--output={inbox.output}",
            f"--history={tmp_path}/history",
        ]
    )
    alerts_df = Store(spark, inbox.output).section("alerts").read("outlier_alerts")
    assert_rows_equal(alerts_df, [(1, 1, "num_employees", 101.0, "high", 100.0)])


def test_empty_inbox_returns_empty_tables_until_data_arrives(inbox):
    assert inbox.run(monitoring.track_daily_quality).isEmpty()
    assert inbox.run(monitoring.land_responses).isEmpty()
    inbox.deliver(make_response())
    assert inbox.run(monitoring.land_responses).count() == 1


def test_state_store_uses_configured_partitions_and_preserves_session_conf(
    spark, inbox
):
    original_conf = spark.conf.getAll
    inbox.deliver(make_response())
    inbox.run(monitoring.track_daily_quality)
    assert (
        len(list(inbox.output.glob("_checkpoints/daily_quality/state/0/[0-9]*"))) == 2
    )
    assert spark.conf.getAll == original_conf


def test_csv_files_are_ingested_once_with_line_numbers(spark, inbox):
    header = csv_line(RESPONSE_SCHEMA.names)
    store = Store(spark, str(inbox.output))
    # The line with the unclosed quote is intentionally malformed.
    for filename, body in (("first.csv", '1\n\n"open\n'), ("second.csv", "2\n3\n")):
        (inbox.folder / filename).write_text(f"{header}\n{body}")
        file_counts_df = monitoring.ingest_export(
            stream_lines(spark, str(inbox.folder)), StoreSink(store)
        )
    assert_rows_equal(
        file_counts_df.select("accepted_rows", "rejected_rows"), [(1, 1), (2, 0)]
    )
    assert_rows_equal(
        store.read("quarantine").select("line_no", "reason"), [(4, "broken_quoting")]
    )


@pytest.mark.parametrize("files", [1, 11, 12])
def test_replay_uses_multiple_batches_and_resumes_with_new_rows(spark, tmp_path, files):
    store = Store(spark, str(tmp_path / "output"))
    for start, end, num_partitions in ((0, 120, files), (120, 200, 1)):
        spark.range(start, end, 1, num_partitions).write.mode("append").parquet(
            str(tmp_path / "table")
        )
        stream_df = replay_table(
            str(tmp_path / "table"), "id long", store.section("staging")
        )
        assert_rows_equal(
            StoreSink(store).append(stream_df, "ids"), [(i,) for i in range(end)]
        )
        assert (
            len(list(tmp_path.glob("output/_checkpoints/ids/commits/[0-9]*")))
            >= REPLAY_BATCHES
        )


def test_backfills_resumed_after_appends_match_reference_sql(
    spark, tmp_path, configure
):
    configure(STATE_PARTITIONS_SETTING, "1")
    full_data_dir = write_edge_case_dataset(tmp_path)
    streaming_jobs = {
        name: job for name, job in all_jobs().items() if name.startswith("stream_")
    }

    def run_incrementally(name: str):
        data_dir = tmp_path / name
        for run_index in range(2):
            for table in (RESPONSES, LATER_EXTRACT, EXPORT_LINES):
                rows = pq.read_table(full_data_dir / f"{table}.parquet")
                # The history used to compute the outlier fences stays fixed across runs.
                split_index = (
                    len(rows)
                    if (name, table) == ("stream_outlier_alerts", RESPONSES)
                    else len(rows) // 2
                )
                (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    [rows[:split_index], rows[split_index:]][run_index],
                    data_dir / f"{table}.parquet" / f"{run_index}.parquet",
                )
            result = streaming_jobs[name](
                spark, str(data_dir), str(data_dir / "output")
            ).toArrow()
        return result

    with ThreadPoolExecutor(4) as pool:
        for name, result in zip(
            streaming_jobs, pool.map(run_incrementally, streaming_jobs)
        ):
            assert_tables_equal(result, run_duckdb_query(name, full_data_dir))
