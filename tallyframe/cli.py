"""Command-line interface: list jobs, run a job, run the full study, or ingest files from an inbox directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.outliers import find_fences
from tallyframe.plans.catalog import all_jobs
from tallyframe.runtime import build_session
from tallyframe.sources.store import Store
from tallyframe.streaming.sinks import StoreSink
from tallyframe.streaming.sources import stream_lines, stream_rows
from tallyframe.survey import monitoring
from tallyframe.survey.loading import CLEAN_TABLE, CSV_NAME
from tallyframe.survey.schema import RESPONSE_SCHEMA, SKEWED_MEASURES
from tallyframe.survey.study import run_study
from tallyframe.survey.tables import CLEAN_STORE_SETTING

_RESPONSE_MONITORS = {
    "landing": monitoring.land_responses,
    "distinct": monitoring.keep_distinct_answers,
    "adoption": monitoring.track_adoption_by_size,
    "quality": monitoring.track_daily_quality,
    "stages": monitoring.track_stage_statistics,
    "companies": monitoring.track_latest_answers,
}
_MAX_DISPLAY_COLUMNS = 10


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job on a data folder")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument("--output", help="folder for the job's tables and its result")
    run.add_argument(
        "--clean-store",
        help="store whose clean table is used instead of cleaning again",
    )
    run.set_defaults(action=_run)

    study = subparsers.add_parser(
        "study", help="run the whole study on delivered files"
    )
    study.add_argument(
        "--deliveries",
        required=True,
        help="folder with the deliveries, or a .parquet table of files",
    )
    study.add_argument(
        "--output", required=True, help="folder for the tables and reports"
    )
    study.add_argument(
        "--csv-name",
        default=CSV_NAME,
        help="name of the CSV file in each folder or archive",
    )
    study.add_argument(
        "--own-layout",
        action="store_true",
        help="take the columns from the headers, unknown ones too",
    )
    study.set_defaults(action=_run_study_command)

    watch = subparsers.add_parser("watch", help="take in the new files of an inbox")
    watch.add_argument("monitor", choices=["csv", "alerts", *_RESPONSE_MONITORS])
    watch.add_argument(
        "--inbox",
        required=True,
        help="folder of CSV files for csv, else of Parquet files",
    )
    watch.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep watching at this interval, such as "1 minute"',
    )
    watch.add_argument(
        "--history", help="for alerts: the store whose clean table sets the fences"
    )
    watch.set_defaults(action=_run_watch_command)
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.clean_store:
        spark.conf.set(CLEAN_STORE_SETTING, options.clean_store)
    job = all_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, options.data, options.output)
        if accepts_output_dir
        else job(spark, options.data)
    )
    return (
        Store(spark, options.output).section("results").replace(options.job, result)
        if options.output
        else result
    )


def _run_study_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_study(
        spark, options.deliveries, options.output, options.csv_name, options.own_layout
    )


def _run_watch_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    sink = StoreSink(
        Store(spark, options.output).section(options.monitor), options.every
    )
    if options.monitor == "csv":
        return monitoring.ingest_export(stream_lines(spark, options.inbox), sink)
    responses = stream_rows(spark, options.inbox, RESPONSE_SCHEMA)
    if options.monitor == "alerts":
        fences = find_fences(
            Store(spark, options.history).read(CLEAN_TABLE), SKEWED_MEASURES
        )
        return monitoring.raise_outlier_alerts(responses, fences, sink)
    return _RESPONSE_MONITORS[options.monitor](responses, sink)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        options.command == "watch"
        and options.monitor == "alerts"
        and not options.history
    ):
        parser.error("alerts need --history")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = options.action(build_session(options.master), options)
    result.show(
        options.show, truncate=60, vertical=len(result.columns) > _MAX_DISPLAY_COLUMNS
    )
