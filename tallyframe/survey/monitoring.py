"""Streaming ingestion and monitoring of survey responses.

Each function writes a stream to a sink and returns the stored result. No watermarks are set, because responses can
arrive months late and must still be counted. Results are therefore independent of arrival order and batch boundaries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from tallyframe.functions.columns import to_utc_date
from tallyframe.operators.frequencies import rate_by_group
from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.outliers import Fences, find_fence_outliers
from tallyframe.operators.reshape import union_by_name
from tallyframe.operators.summary import compute_summary_stats
from tallyframe.operators.validation import invalid_rows
from tallyframe.runtime import run_concurrently
from tallyframe.sources.csv_exports import number_lines, parse_export, validate_header
from tallyframe.sources.csv_records import ParsedRecords
from tallyframe.streaming.distinct import deduplicate_stream
from tallyframe.streaming.sinks import StoreSink
from tallyframe.survey.cleaning import filter_valid_responses
from tallyframe.survey.loading import QUARANTINE_TABLE, RAW_TABLE
from tallyframe.survey.rules import (
    has_investment_mismatch,
    has_missing_score,
    is_invalid,
    validity_rules,
    with_derived_columns,
)
from tallyframe.survey.schema import (
    HIGH_ADOPTION,
    MATURITY,
    PROFILE_MEASURES,
    RESPONSE_ID,
    RESPONSE_SCHEMA,
    REVENUE_PER_EMPLOYEE,
    STAGE,
)

ACCEPTED_TABLE = "accepted"


def ingest_export(lines: DataFrame, sink: StoreSink) -> DataFrame:
    """Route incoming CSV lines to the raw or quarantine table, and return per-file ingestion statistics.

    ``lines`` is a stream of numbered lines, or of text files from :func:`tallyframe.streaming.sources.stream_lines`.
    """

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        if "line_no" not in batch_df.columns:
            batch_df = number_lines(batch_df)
            validate_header(batch_df, RESPONSE_SCHEMA)
        return parse_export(batch_df, RESPONSE_SCHEMA).rows

    routes = {
        RAW_TABLE: lambda df: ParsedRecords(df).accepted("file_name"),
        QUARANTINE_TABLE: lambda df: ParsedRecords(df).rejected(),
    }
    raw, quarantine = sink.route(lines, routes, prepare=parse_batch)
    ingested = union_by_name(
        raw.select("file_name", "submitted_at"),
        quarantine.select("file_name", "reason"),
    )
    return ingested.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("accepted_rows"),
        count("reason").alias("rejected_rows"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )


def land_responses(responses: DataFrame, sink: StoreSink) -> DataFrame:
    """Append valid responses, with their derived columns, to the accepted table and quarantine invalid ones."""
    accepted, quarantine = run_concurrently(
        responses.sparkSession,
        lambda: sink.append(
            with_derived_columns(filter_valid_responses(responses)), ACCEPTED_TABLE
        ),
        lambda: sink.append(
            invalid_rows(responses, validity_rules()), QUARANTINE_TABLE
        ),
    )
    ingested = union_by_name(
        accepted.withColumn("status", lit("accepted")),
        quarantine.withColumn("status", lit("quarantined")),
    )
    return ingested.select(
        RESPONSE_ID, "company_id", "status", REVENUE_PER_EMPLOYEE, HIGH_ADOPTION
    )


def keep_distinct_answers(responses: DataFrame, sink: StoreSink) -> DataFrame:
    """Deduplicate responses, ignoring the response ID, and append them to the sink."""
    return sink.append(
        deduplicate_stream(responses.drop(RESPONSE_ID)), "distinct_answers"
    )


def raise_outlier_alerts(
    responses: DataFrame, fences: Mapping[str, Fences], sink: StoreSink
) -> DataFrame:
    """Append an alert for every incoming value outside the fixed outlier fences."""
    return sink.append(
        find_fence_outliers(responses, fences, [RESPONSE_ID, "company_id"]),
        "outlier_alerts",
    )


def track_adoption_by_size(responses: DataFrame, sink: StoreSink) -> DataFrame:
    """Maintain the high-adoption rate per quarter and company size over deduplicated valid responses."""
    keys = ["survey_year", "quarter", "company_size"]
    valid = filter_complete_rows(
        with_derived_columns(filter_valid_responses(responses)), keys
    ).drop(RESPONSE_ID)
    rates = rate_by_group(
        deduplicate_stream(valid, [*keys, HIGH_ADOPTION]), keys, HIGH_ADOPTION
    )
    return sink.upsert(rates, "adoption_by_size", keys)


def track_daily_quality(responses: DataFrame, sink: StoreSink) -> DataFrame:
    """Maintain counts of invalid rows, rows with missing scores and investment mismatches per UTC submission date."""
    daily_counts = responses.groupBy(to_utc_date(col("submitted_at")).alias("day")).agg(
        count("*").alias("row_count"),
        count_if(is_invalid()).alias("invalid_rows"),
        count_if(has_missing_score()).alias("score_gap_rows"),
        count_if(has_investment_mismatch()).alias("investment_mismatches"),
    )
    return sink.upsert(daily_counts, "daily_quality", ["day"])


def track_stage_statistics(responses: DataFrame, sink: StoreSink) -> DataFrame:
    """Maintain per-stage count, mean, standard deviation and range of the profile measures over valid responses."""
    valid = filter_complete_rows(filter_valid_responses(responses), [STAGE])
    return sink.upsert(
        compute_summary_stats(valid, PROFILE_MEASURES, [STAGE]),
        "stage_statistics",
        [STAGE, "measure"],
    )


def track_latest_answers(responses: DataFrame, sink: StoreSink) -> DataFrame:
    """Maintain the latest valid response for each company.

    Using ``max`` over a struct allows map-side aggregation, and a late-arriving older response never overwrites a
    newer one.
    """
    valid = filter_complete_rows(filter_valid_responses(responses), ["company_id"])
    by_company = valid.groupBy("company_id").agg(
        F.max(struct("submitted_at", RESPONSE_ID, STAGE, MATURITY)).alias("latest"),
        count("*").alias("responses_seen"),
    )
    latest_fields = [
        f"latest.{name}" for name in (RESPONSE_ID, "submitted_at", STAGE, MATURITY)
    ]
    return sink.upsert(
        by_company.select("company_id", *latest_fields, "responses_seen"),
        "latest_answers",
        ["company_id"],
    )
