"""Load delivery folders, each containing a CSV file, a ZIP archive with a copy of it, both or neither.

Top-level files belong to the folder "". Unlike in an export, each file has its own header, and quoted fields may
contain line breaks. When text is not a valid record, only its first line is rejected.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    instr,
    isnotnull,
    isnull,
    left,
    lit,
    map_from_arrays,
    posexplode,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.functions.columns import quoted
from tallyframe.functions.csv_text import (
    INFERRED_TYPES,
    inferred_type,
    parse_field,
    split_records_by_line,
    split_record,
)
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.reshape import union_by_name
from tallyframe.runtime import create_local_df, materialize, materialize_to_parquet
from tallyframe.sources.csv_records import RecordLayout, ParsedRecords, parse_records
from tallyframe.sources.filesystem import FileSystem
from tallyframe.sources.unpacking import (
    BLOCK_SCHEMA,
    LISTING_SCHEMA,
    list_folders,
    unpack_files,
)

LOADED_STATUSES = ("csv", "zip")
_MAX_LOGGED_FAILURES = 10
# Row kinds in the materialized output: a parsed record, a file's status and header, and an unparsed text block.
_RECORD, _FILE, _BLOCK = "record", "file", "block"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveredFiles:
    """A file listing with each ``file_path`` relative to ``root``, or with a ``content`` column if there is no root."""

    table: DataFrame
    root: fs.FileSystem | None = None


@dataclass(frozen=True)
class ParsedDeliveries:
    """The result of a load: all folders, and the materialized rows for their files and records."""

    folders: DataFrame
    rows: DataFrame

    def _of_kind(self, kind: str) -> DataFrame:
        return self.rows.where(col("kind") == kind)

    def records(self) -> ParsedRecords:
        """Return the parsed records, with ``folder`` and the starting ``line_no`` as source metadata."""
        return ParsedRecords(
            self._of_kind(_RECORD).drop("kind", "status", "header", "text", "extras")
        )

    def manifest(self) -> DataFrame:
        """Return (folder, status, accepted_rows, rejected_rows) for every folder.

        The status is either the source used, ``csv`` or ``zip``, or the failure reason: ``no_data``,
        ``unreadable_file``, ``unreadable_archive`` or ``member_missing``.
        """
        outcomes_df = union_by_name(
            self.rows.select("folder", "status", "kind", "reason"), self.folders
        )
        return outcomes_df.groupBy("folder").agg(
            coalesce(F.max("status"), lit("no_data")).alias("status"),
            count_if((col("kind") == _RECORD) & isnull("reason")).alias(
                "accepted_rows"
            ),
            count("reason").alias("rejected_rows"),
        )

    def in_own_layout(self) -> DataFrame:
        """Return the accepted records with exactly the columns listed in the file headers.

        Columns not in the schema come last, in code point order, with types inferred from all their values.
        """
        headers_df = (
            self._of_kind(_FILE)
            .where(col("header") != "")
            .select(explode(split_record(col("header"))))
        )
        header_names = {name for (name,) in headers_df.distinct().collect()}
        accepted_df = self._of_kind(_RECORD).where(isnull("reason"))
        cells_df = accepted_df.select(explode("extras").alias("name", "text"))
        types = dict(cells_df.groupBy("name").agg(inferred_type(col("text"))).collect())
        known_names = [
            name
            for name in self.rows.schema["record"].dataType.names
            if name in header_names
        ]
        extra_cols = [
            parse_field(
                try_element_at("extras", lit(name)),
                INFERRED_TYPES[types.get(name, "double")],
            ).alias(name)
            for name in sorted(header_names.difference(known_names))
        ]
        return accepted_df.select(
            *(col(f"record.{quoted(name)}") for name in known_names), *extra_cols
        )


def read_delivery_folders(spark: SparkSession, location: str) -> DeliveredFiles:
    """List the files in ``location`` and its immediate subfolders, including hidden or empty files and folders.

    Files are listed and later streamed on the executors, from any file system that PyArrow supports.
    """
    filesystem, path = fs.FileSystem.from_uri(FileSystem(spark, location).uri(location))
    root = fs.SubTreeFileSystem(path, filesystem)
    listing_args = partial(list_folders, root=root), from_arrow_schema(LISTING_SCHEMA)
    top_level_df = (
        create_local_df(spark, [("/",)], "file_path string")
        .mapInArrow(*listing_args)
        .where(col("file_path") != "/")
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    files_df = repartitioned_df.mapInArrow(*listing_args).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path"
    )
    return DeliveredFiles(materialize(files_df), root)


def parse_deliveries(
    files: DeliveredFiles,
    schema: StructType,
    csv_name: str,
    archive_name: str,
    keep_values: bool = True,
) -> ParsedDeliveries:
    """Parse and materialize each folder's ``csv_name``, falling back to the member of that name in ``archive_name``.

    Columns are matched by header name, and missing columns are null. Each file's first block (usually the whole file)
    is parsed by the task that reads it. Only the remaining blocks are shuffled, to distribute large deliveries across
    the cluster. If ``keep_values`` is false, accepted records can be counted but not read.
    """

    def parse_and_materialize(blocks_df: DataFrame) -> DataFrame:
        rows_df = _parse_blocks(blocks_df, schema)
        return materialize_to_parquet(
            rows_df if keep_values else rows_df.drop("record", "extras"),
            partition_by=["kind", "reason"],
        )

    path = col("file_path")
    slash_pos = instr("file_path", "/")
    files_df = files.table.withColumns(
        {"folder": left(path, slash_pos - 1), "name": substr(path, slash_pos + 1)}
    )
    blocks_df = _select_preferred_files(files_df, csv_name, archive_name).mapInArrow(
        partial(unpack_files, member=csv_name, root=files.root),
        from_arrow_schema(BLOCK_SCHEMA),
    )
    rows_df = parse_and_materialize(
        blocks_df.withColumn("parse_now", isnotnull("status"))
    )
    unparsed_df = rows_df.where(col("kind") == _BLOCK).select(
        "folder", "status", "header", "line_no", "text"
    )
    if not unparsed_df.isEmpty():
        repartitioned_df = unparsed_df.repartition(
            "folder", "line_no"
        ).withColumnRenamed("line_no", "first_line")
        rows_df = rows_df.unionByName(
            parse_and_materialize(repartitioned_df.withColumn("parse_now", lit(True)))
        )
    return ParsedDeliveries(files_df.select("folder"), rows_df)


def _select_preferred_files(
    files_df: DataFrame, csv_name: str, archive_name: str
) -> DataFrame:
    """Select each folder's CSV file, or its archive if there is no CSV file. Only archives go through the join."""
    candidates_df = files_df.where(col("name").isin(csv_name, archive_name))
    folders_with_both_df = materialize(
        candidates_df.groupBy("folder").count().where(col("count") > 1).select("folder")
    )
    archives_df = join_lookup(
        files_df.where(col("name") == archive_name),
        folders_with_both_df,
        ["folder"],
        "anti",
    )
    selected_df = files_df.where(col("name") == csv_name).unionByName(archives_df)
    return selected_df.withColumn("is_archive", col("name") == archive_name)


def _parse_blocks(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per record in the blocks marked ``parse_now``, one per unparsed block, and one per file."""
    header_names = col("names")
    parse_now = col("parse_now")
    is_record = col("slot") > 0

    def get_position(name: Column) -> Column:
        return (array_position(header_names, name) - 1).cast("int")

    extra_names = array_except(header_names, lit(schema.names))
    layout = {
        "places": transform(lit(schema.names), get_position),
        "other_places": map_from_arrays(
            extra_names, transform(extra_names, get_position)
        ),
        "width": zeroifnull(array_size(header_names)),
    }
    # Slot 0 is a placeholder for the block itself.
    slots = array_prepend(
        when(parse_now, split_records_by_line(col("text"))).otherwise(array()), ""
    )
    lines_df = (
        blocks_df.withColumn("names", split_record(col("header")))
        .withColumns(layout | {"slots": slots, "text": when(~parse_now, col("text"))})
        .select("*", posexplode("slots").alias("slot", "line"))
        .where(
            when(is_record, col("line") != "").otherwise(
                isnotnull("status") | ~parse_now
            )
        )
        .select(
            "folder",
            (col("first_line") + greatest(col("slot") - 1, lit(0))).alias("line_no"),
            when(is_record, _RECORD)
            .when(parse_now, _FILE)
            .otherwise(_BLOCK)
            .alias("kind"),
            *(when(~is_record, col(name)).alias(name) for name in ("status", "header")),
            "text",
            "line",
            *layout,
        )
    )
    parsed_df = parse_records(
        lines_df, schema, RecordLayout(*map(col, layout))
    ).rows.drop(*layout)
    return parsed_df.withColumn("reason", when(col("kind") == _RECORD, col("reason")))


def list_failed_folders(manifest_df: DataFrame) -> DataFrame:
    """Return (folder, status) for the folders that failed to load."""
    return manifest_df.where(~col("status").isin(*LOADED_STATUSES)).select(
        "folder", "status"
    )


def log_failures(failures_df: DataFrame, report_location: str) -> None:
    """Log an error if any folder failed, with a few examples and the location of the full list."""
    if examples := failures_df.orderBy("folder").take(_MAX_LOGGED_FAILURES):
        summary = ", ".join(
            f"{folder or 'the top level'} ({status})" for folder, status in examples
        )
        log.error(
            "%d delivery folders failed, including %s. All are listed in %s.",
            failures_df.count(),
            summary,
            report_location,
        )
