"""Streaming file sources, and replay of stored tables as file streams."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.operators.gaps import nan_to_null
from tallyframe.sources.csv_exports import with_file_metadata
from tallyframe.sources.filesystem import FileSystem
from tallyframe.sources.store import Store
from tallyframe.streaming.sinks import StoreSink

FILES_PER_BATCH = 5000
REPLAY_BATCHES = 3

_ARRIVALS_NAME = "arrivals"
_MIN_FILES_PER_BATCH = 4
_MAX_ROWS_PER_FILE = 2_000_000


def stream_rows(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema, converting NaN to null."""
    return nan_to_null(
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_path)
    )


def stream_lines(
    spark: SparkSession, input_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from a directory as (file_name, block_start, line)."""
    return with_file_metadata(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(input_path)
    )


def replay_table(
    path: str, schema: StructType | str, staging: Store, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Replay the selected columns of a Parquet table in several micro-batches to backfill a streaming job.

    Files added since the last run are first copied to ``staging`` and split into smaller files, so that even a few
    source files yield several batches. Reruns are therefore incremental and process only new rows.
    """
    spark = staging.spark
    row_count = max(spark.read.schema(schema).parquet(path).count(), 1)
    rows_per_file = min(
        math.ceil(row_count / REPLAY_BATCHES / _MIN_FILES_PER_BATCH), _MAX_ROWS_PER_FILE
    )
    files_per_batch = min(
        math.ceil(row_count / REPLAY_BATCHES / rows_per_file), FILES_PER_BATCH
    )
    # The file source requires a directory or a glob, so convert a single file path to a glob matching only that file.
    source_path = (
        f"{path[:-1]}[{path[-1]}]" if FileSystem(spark, path).is_file(path) else path
    )
    source_stream = stream_rows(spark, source_path, schema).select(*columns)
    StoreSink(staging).append(source_stream, _ARRIVALS_NAME, rows_per_file)
    return stream_rows(
        spark,
        staging.stream_folder(_ARRIVALS_NAME),
        source_stream.schema,
        files_per_batch,
    )
