"""Ingestion jobs that load source files into tables. Output goes to a new temp directory if ``output_dir`` is unset."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from tallyframe.operators.reshape import union_by_name
from tallyframe.operators.versions import count_changes
from tallyframe.runtime import run_concurrently
from tallyframe.sources.csv_exports import infer_column_types, parse_export
from tallyframe.sources.deliveries import DeliveredFiles
from tallyframe.sources.store import Store
from tallyframe.survey import loading
from tallyframe.survey.schema import MATURITY, RESPONSE_SCHEMA
from tallyframe.survey.study import run_study
from tallyframe.survey.tables import (
    BRANCH_DELIVERIES,
    DELIVERY_FILES,
    EXPORT_LINES,
    LATER_EXTRACT,
    RESPONSES,
    read_raw,
    read_table,
    table_path,
)

_QUARTER_KEYS = ["survey_year", "quarter"]


def _read_delivered_files(
    spark: SparkSession, data_dir: str, table: str
) -> DeliveredFiles:
    return DeliveredFiles(read_table(spark, data_dir, table))


def survey_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study end to end on the delivered files, write all tables and reports, and return the findings."""
    return run_study(spark, table_path(data_dir, DELIVERY_FILES), output_dir)


def own_layout_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study end to end on the branch files, using the columns in their headers, including unknown ones."""
    return run_study(
        spark, table_path(data_dir, BRANCH_DELIVERIES), output_dir, own_layout=True
    )


def csv_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV export into typed raw rows and quarantine malformed lines."""
    return loading.parse_and_quarantine_export(
        read_table(spark, data_dir, EXPORT_LINES),
        Store(spark, output_dir).section("intake"),
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed export lines with their location and rejection reason so they can be repaired."""
    parsed_export = parse_export(
        read_table(spark, data_dir, EXPORT_LINES), RESPONSE_SCHEMA
    )
    return loading.store_rejected(
        parsed_export, Store(spark, output_dir).section("intake")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the CSV export's schema and count the non-numeric values in each column."""
    return infer_column_types(read_table(spark, data_dir, EXPORT_LINES))


def delivery_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load responses from each delivery folder's CSV file, falling back to the copy in its archive."""
    deliveries = loading.parse_response_deliveries(
        _read_delivered_files(spark, data_dir, DELIVERY_FILES)
    )
    loading.store_delivery_audit(deliveries, Store(spark, output_dir).section("intake"))
    return deliveries.records().accepted("folder")


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and record count for each delivery folder, or the reason no file was read."""
    return loading.parse_response_deliveries(
        _read_delivered_files(spark, data_dir, DELIVERY_FILES), keep_values=False
    ).manifest()


def delivery_rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed delivery records with their folder, line and rejection reason."""
    rejection_store = Store(spark, output_dir).section("rejections")

    def quarantine_rejected_records(table: str) -> DataFrame:
        deliveries = loading.parse_response_deliveries(
            _read_delivered_files(spark, data_dir, table), keep_values=False
        )
        quarantine_df = loading.store_delivery_audit(
            deliveries, rejection_store.section(table)
        )
        return quarantine_df.select(lit(table).alias("origin"), "*").withColumnRenamed(
            "line", "record"
        )

    return union_by_name(
        *run_concurrently(
            spark,
            *(
                partial(quarantine_rejected_records, table)
                for table in (DELIVERY_FILES, BRANCH_DELIVERIES)
            )
        )
    )


def etl_clean_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw responses and overwrite the clean table, without writing a raw table."""
    output_store = Store(spark, output_dir)
    return loading.load_etl(
        read_raw(spark, data_dir),
        output_store.section("etl"),
        output_store.section("reports"),
    )


def elt_raw_then_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into a raw table, then build the clean table from it in the same store."""
    output_store = Store(spark, output_dir)
    accepted_df = loading.parse_and_quarantine_export(
        read_table(spark, data_dir, EXPORT_LINES), output_store.section("intake")
    )
    return loading.load_elt(accepted_df, output_store.section("elt"))


def load_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ETL and ELT loads and list the tables in each store with their row and column counts."""
    return loading.load_etl_and_elt(read_raw(spark, data_dir), Store(spark, output_dir))


def extract_replace_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first extract, overwrite the raw and clean tables from the later one, and summarise both by quarter."""
    store = Store(spark, output_dir).section("elt")
    for extract in (RESPONSES, LATER_EXTRACT):
        loading.load_elt(read_table(spark, data_dir, extract), store)
    tables = (loading.RAW_TABLE, loading.CLEAN_TABLE)
    for name in tables:
        store.discard_replaced(name)
    combined_df = union_by_name(
        *(store.read(name).withColumn("table_name", lit(name)) for name in tables)
    )
    return combined_df.groupBy("table_name", *_QUARTER_KEYS).agg(
        count("*").alias("row_count"), avg(MATURITY).alias("mean_maturity")
    )


def extract_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated responses, then upsert the later extract, keeping the latest version of each response."""
    store = Store(spark, output_dir).section("merged")
    loading.initialize_merged_table(read_raw(spark, data_dir), RESPONSES, store)
    return loading.upsert_extract(
        read_table(spark, data_dir, LATER_EXTRACT), LATER_EXTRACT, store
    )


def clean_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the later extract, refresh the clean table, and count its changed rows per quarter."""
    store = Store(spark, output_dir).section("merged")
    initial_df = loading.initialize_merged_table(
        read_raw(spark, data_dir), RESPONSES, store
    )
    previous_clean_df, merged_df = run_concurrently(
        spark,
        lambda: loading.refresh_clean(initial_df, store),
        lambda: loading.upsert_extract(
            read_table(spark, data_dir, LATER_EXTRACT), LATER_EXTRACT, store
        ),
    )
    return count_changes(
        previous_clean_df, loading.refresh_clean(merged_df, store), _QUARTER_KEYS
    )
