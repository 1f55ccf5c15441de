"""Load responses into a store. Every load is idempotent and safe to rerun after an interruption."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyframe.operators.versions import get_max_row_per_key, upsert_latest
from tallyframe.runtime import run_concurrently, estimate_table_bytes
from tallyframe.sources.csv_exports import parse_export
from tallyframe.sources.csv_records import ParsedRecords
from tallyframe.sources.deliveries import (
    DeliveredFiles,
    ParsedDeliveries,
    list_failed_folders,
    log_failures,
    parse_deliveries,
)
from tallyframe.sources.store import BucketSpec, Store
from tallyframe.survey.cleaning import clean_responses
from tallyframe.survey.quality import list_invalid_responses
from tallyframe.survey.schema import RESPONSE_ID, RESPONSE_SCHEMA

RAW_TABLE = "raw"
CLEAN_TABLE = "clean"
QUARANTINE_TABLE = "quarantine"
MANIFEST_TABLE = "manifest"
FAILED_DELIVERIES_TABLE = "failed_deliveries"
INVALID_RECORDS_TABLE = "invalid_records"

CSV_NAME = "responses.csv"
ARCHIVE_NAME = "archive.zip"

# Target bucket size. An upsert holds each bucket in memory twice: sorted for the join, and sorted for the write.
BUCKET_BYTES = 256 * 1024 * 1024


def _store_compacted(rows: DataFrame, name: str, store: Store) -> DataFrame:
    """Rebalance and write a small subset of a large table, to avoid writing one small file per input split."""
    return store.replace(name, rows.hint("rebalance"))


def store_rejected(parsed: ParsedRecords, ingest_store: Store) -> DataFrame:
    """Write records that failed parsing to the quarantine table, and return it."""
    return _store_compacted(parsed.rejected(), QUARANTINE_TABLE, ingest_store)


def store_invalid(raw: DataFrame, report_store: Store) -> DataFrame:
    """Write responses that fail validation to the invalid records table, and return it."""
    return _store_compacted(
        list_invalid_responses(raw), INVALID_RECORDS_TABLE, report_store
    )


def parse_and_quarantine_export(lines: DataFrame, ingest_store: Store) -> DataFrame:
    """Parse a CSV export, quarantine the rejected lines and return the typed responses."""
    parsed = parse_export(lines, RESPONSE_SCHEMA).landed()
    store_rejected(parsed, ingest_store)
    return parsed.accepted()


def parse_response_deliveries(
    files: DeliveredFiles, csv_name: str = CSV_NAME, keep_values: bool = True
) -> ParsedDeliveries:
    """Parse delivered files using the response schema."""
    return parse_deliveries(files, RESPONSE_SCHEMA, csv_name, ARCHIVE_NAME, keep_values)


def store_delivery_audit(
    deliveries: ParsedDeliveries, ingest_store: Store
) -> DataFrame:
    """Write the manifest, failed deliveries and quarantine tables, and return the quarantine table."""

    def store_manifest_and_failures() -> None:
        manifest = ingest_store.replace(MANIFEST_TABLE, deliveries.manifest())
        log_failures(
            ingest_store.replace(
                FAILED_DELIVERIES_TABLE, list_failed_folders(manifest)
            ),
            ingest_store.location(FAILED_DELIVERIES_TABLE),
        )

    return run_concurrently(
        ingest_store.spark,
        store_manifest_and_failures,
        lambda: store_rejected(deliveries.records(), ingest_store),
    )[1]


def load_etl(raw: DataFrame, store: Store, report_store: Store) -> DataFrame:
    """Run the ETL load: write and return only the clean table. Invalid rows are written to ``report_store``."""
    clean, _ = run_concurrently(
        store.spark,
        lambda: store.replace(CLEAN_TABLE, clean_responses(raw)),
        lambda: store_invalid(raw, report_store),
    )
    return clean


def load_elt(raw: DataFrame, store: Store) -> DataFrame:
    """Run the ELT load: write the raw table, clean the stored copy, then write and return the clean table."""
    return store.replace(CLEAN_TABLE, clean_responses(store.replace(RAW_TABLE, raw)))


def load_etl_and_elt(raw: DataFrame, output: Store) -> DataFrame:
    """Load into the ``etl`` and ``elt`` sections and return (store, table_name, row_count, column_count).

    Raises if the two clean tables differ in row or column count.
    """
    etl = output.section("etl")
    elt = output.section("elt")
    run_concurrently(
        output.spark,
        lambda: load_etl(raw, etl, output.section("reports")),
        lambda: load_elt(raw, elt),
    )
    inventories = [
        output.section(name).inventory().select(lit(name).alias("store"), "*")
        for name in ("etl", "elt")
    ]
    inventory = output.section("reports").replace(
        "load_inventory", inventories[0].unionByName(inventories[1])
    )
    shapes = set(
        inventory.filter(col("table_name") == CLEAN_TABLE)
        .select("row_count", "column_count")
        .collect()
    )
    if len(shapes) != 1:
        raise RuntimeError(
            f"The ETL and ELT clean tables differ in shape: {sorted(shapes)}."
        )
    return inventory


def _choose_bucket_spec(rows: DataFrame) -> BucketSpec:
    """Use one bucket per shuffle partition, or more if sorting a bucket would spill to disk."""
    min_buckets = math.ceil(estimate_table_bytes(rows) / BUCKET_BYTES)
    return BucketSpec(
        RESPONSE_ID,
        max(
            min_buckets, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
    )


def initialize_merged_table(extract: DataFrame, origin: str, store: Store) -> DataFrame:
    """Create the bucketed raw table for later upserts, with the latest version of each response and its origin."""
    buckets = _choose_bucket_spec(extract)
    latest = get_max_row_per_key(
        extract, [RESPONSE_ID], ["submitted_at"], buckets.count
    )
    return store.replace(
        RAW_TABLE, latest.withColumn("origin", lit(origin)), buckets=buckets
    )


def upsert_extract(extract: DataFrame, origin: str, store: Store) -> DataFrame:
    """Upsert an extract into the raw table by response ID. The operation is idempotent."""
    existing = store.read(RAW_TABLE)
    incoming = extract.withColumn("origin", lit(origin))
    buckets = store.buckets(RAW_TABLE) or _choose_bucket_spec(existing)
    merged = upsert_latest(
        existing, incoming, RESPONSE_ID, "submitted_at", buckets.count
    )
    return store.replace(RAW_TABLE, merged, buckets=buckets)


def refresh_clean(merged: DataFrame, store: Store) -> DataFrame:
    """Rebuild the clean table from a merged raw table.

    This is a full refresh rather than an incremental update: new rows shift the medians, which can change any imputed
    score and therefore which rows are duplicates.
    """
    return store.replace(CLEAN_TABLE, clean_responses(merged.drop("origin")))
