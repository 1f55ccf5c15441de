"""Backfill jobs that replay a stored table through a streaming query and return the sink's output.

Each job writes its tables and checkpoint to its own section of ``output_dir`` and resumes from the checkpoint on rerun.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.outliers import Fences, find_fences
from tallyframe.runtime import create_local_df
from tallyframe.sources.store import Store
from tallyframe.streaming.sinks import StoreSink
from tallyframe.streaming.sources import replay_table
from tallyframe.survey import monitoring
from tallyframe.survey.rules import RULE_COLUMNS
from tallyframe.survey.schema import (
    INVESTMENT,
    MATURITY,
    PROFILE_MEASURES,
    RESPONSE_ID,
    SCORES,
    SKEWED_MEASURES,
    STAGE,
)
from tallyframe.survey.tables import (
    EXPORT_LINES,
    LATER_EXTRACT,
    RESPONSES,
    SCHEMAS,
    read_clean,
    table_path,
)

_FENCES_TABLE = "fences"


def _create_sink(
    spark: SparkSession, output_dir: str | None, section: str
) -> StoreSink:
    return StoreSink(Store(spark, output_dir).section(section))


def _replay_as_stream(
    data_dir: str, table: str, sink: StoreSink, columns: Sequence[str] = ("*",)
) -> DataFrame:
    return replay_table(
        table_path(data_dir, table),
        SCHEMAS[table],
        sink.store.section("replay"),
        columns,
    )


def _get_or_create_fences(data_dir: str, store: Store) -> dict[str, Fences]:
    """Compute and store IQR fences from historical clean data on the first run, then reuse them even if it changes."""
    if not store.has_table(_FENCES_TABLE):
        fences_by_measure = find_fences(
            read_clean(store.spark, data_dir, SKEWED_MEASURES, reused=True),
            SKEWED_MEASURES,
        )
        rows = [
            (measure, fences.lower, fences.upper)
            for measure, fences in fences_by_measure.items()
        ]
        store.replace(
            _FENCES_TABLE,
            create_local_df(
                store.spark, rows, "measure string, lower double, upper double"
            ),
        )
    return {
        measure: Fences(lower, upper)
        for measure, lower, upper in store.read(_FENCES_TABLE).collect()
    }


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV export exactly once into raw and quarantine tables, and return their row counts per file."""
    sink = _create_sink(spark, output_dir, "csv_ingest")
    return monitoring.ingest_export(
        _replay_as_stream(data_dir, EXPORT_LINES, sink), sink
    )


def stream_validated_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming responses, landing the valid ones with derived columns and quarantining the rest."""
    sink = _create_sink(spark, output_dir, "validated_landing")
    return monitoring.land_responses(_replay_as_stream(data_dir, RESPONSES, sink), sink)


def stream_distinct_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate responses by content, regardless of response ID or how late a duplicate arrives."""
    sink = _create_sink(spark, output_dir, "distinct_responses")
    return monitoring.keep_distinct_answers(
        _replay_as_stream(data_dir, RESPONSES, sink), sink
    )


def stream_adoption_by_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the running high-adoption rate by quarter and company size."""
    sink = _create_sink(spark, output_dir, "adoption_by_size")
    return monitoring.track_adoption_by_size(
        _replay_as_stream(data_dir, RESPONSES, sink), sink
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor invalid rows, missing scores and investment mismatches by submission date."""
    sink = _create_sink(spark, output_dir, "daily_quality")
    columns = [
        "submitted_at",
        "ai_budget_percentage",
        INVESTMENT,
        *SCORES,
        *RULE_COLUMNS,
    ]
    return monitoring.track_daily_quality(
        _replay_as_stream(data_dir, RESPONSES, sink, columns), sink
    )


def stream_stage_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the running count, mean, standard deviation and range of the profile measures by adoption stage."""
    sink = _create_sink(spark, output_dir, "stage_statistics")
    columns = [STAGE, *PROFILE_MEASURES, *RULE_COLUMNS]
    return monitoring.track_stage_statistics(
        _replay_as_stream(data_dir, RESPONSES, sink, columns), sink
    )


def stream_latest_company_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest valid response per company, handling out-of-order events."""
    sink = _create_sink(spark, output_dir, "latest_company_state")
    columns = [
        "company_id",
        RESPONSE_ID,
        "submitted_at",
        STAGE,
        MATURITY,
        *RULE_COLUMNS,
    ]
    return monitoring.track_latest_answers(
        _replay_as_stream(data_dir, RESPONSES, sink, columns), sink
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each value in the later extract that is outside the IQR fences of the historical clean data."""
    sink = _create_sink(spark, output_dir, "outlier_alerts")
    fences = _get_or_create_fences(data_dir, sink.store)
    stream_df = _replay_as_stream(
        data_dir, LATER_EXTRACT, sink, [RESPONSE_ID, "company_id", *SKEWED_MEASURES]
    )
    return monitoring.raise_outlier_alerts(stream_df, fences, sink)
