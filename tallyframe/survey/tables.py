"""Readers for a data directory that stores each input table as ``<name>.parquet`` (a file or a directory)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.gaps import nan_to_null
from tallyframe.runtime import materialize
from tallyframe.sources.store import Store
from tallyframe.survey.cleaning import clean_responses
from tallyframe.survey.loading import CLEAN_TABLE
from tallyframe.survey.schema import RESPONSE_SCHEMA

CLEAN_STORE_SETTING = "spark.tallyframe.cleanStore"

RESPONSES = "survey_responses"
LATER_EXTRACT = "later_extract"
EXPORT_LINES = "export_lines"
DELIVERY_FILES = "delivery_files"
BRANCH_DELIVERIES = "branch_deliveries"
COUNTRY_INDEX = "country_index"
INDUSTRY_BENCHMARKS = "industry_benchmarks"

SCHEMAS = {
    RESPONSES: RESPONSE_SCHEMA,
    LATER_EXTRACT: RESPONSE_SCHEMA,
    EXPORT_LINES: "line_id long, file_name string, line_no long, line string",
    DELIVERY_FILES: "file_path string, content binary",
    BRANCH_DELIVERIES: "file_path string, content binary",
    COUNTRY_INDEX: "country string, readiness_index double, income_per_head_usd double, policy_stance string",
    INDUSTRY_BENCHMARKS: (
        "industry string, benchmark_adoption_rate double, benchmark_maturity_score double, "
        "benchmark_productivity_change double"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, converting NaN to null."""
    return nan_to_null(
        spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses, including duplicates and invalid rows."""
    return read_table(spark, data_dir, RESPONSES)


def clean_store(spark: SparkSession) -> Store | None:
    """Return the store containing the precomputed clean table, if one is configured for the session."""
    root = spark.conf.get(CLEAN_STORE_SETTING, None)
    return Store(spark, root) if root else None


def read_clean(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    reused: bool = False,
) -> DataFrame:
    """Read the clean responses, optionally selecting ``columns``. Set ``reused`` if they will be read more than once.

    Uses the precomputed clean table if the session configures a store; otherwise cleans the raw responses on the fly.
    """
    if store := clean_store(spark):
        return store.read(CLEAN_TABLE).select(*(columns or ["*"]))
    clean_df = clean_responses(
        spark.read.schema(RESPONSE_SCHEMA).parquet(table_path(data_dir, RESPONSES)),
        columns,
    )
    return materialize(clean_df) if reused else clean_df
