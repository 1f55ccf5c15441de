"""Spark session utilities: shared scratch space, checkpointing, size estimation and concurrent actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, struct, to_json, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyframe.functions.columns import quoted

SMALL_TABLE_SETTING = "spark.tallyframe.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 * 1024 * 1024
MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share many stages, such as cleaning; the default cache size of 100 evicts their compiled classes too soon.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tallyframe").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tallyframe-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory to avoid recomputation and survive executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning and predicate pushdown.
    """
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(scratch_path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(scratch_path)
    return (
        materialized_df.select(*map(quoted, df.columns))
        if partition_by
        else materialized_df
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(16),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + zeroifnull(octet_length(value))
    if isinstance(data_type, (ArrayType, MapType)):
        return 8 * _estimate_value_bytes(to_json(value), StringType())
    return lit(8)


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a table's in-memory size in bytes with a single scan."""
    return df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0


def is_small_table(df: DataFrame) -> bool:
    """Scan a stored or materialized table and return whether it is small enough to broadcast or sort in one task."""
    max_bytes = int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )
    return estimate_table_bytes(df) <= max_bytes


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one job start while another finishes its last tasks. Threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
