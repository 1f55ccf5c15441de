"""Read CSV exports with one record per line and the same header in every file.

An export is loaded as a DataFrame of (file_name, line_no, line), so even a single large file is parsed in parallel.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import StructField, StructType

from tallyframe.functions.csv_text import (
    INFERRED_TYPES,
    inferred_type,
    is_number,
    split_record,
)
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.reshape import with_placeholder_rows
from tallyframe.runtime import create_local_df, materialize
from tallyframe.sources.csv_records import (
    ParsedRecords,
    parse_records,
    with_parsed_fields,
)

_INFERENCE_SCHEMA = "position int, column_name string, inferred_type string, present_count long, non_numeric_count long"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select (file_name, block_start, line) from a batch or streaming text source."""
    metadata_exprs = [
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
    ]
    return text_df.selectExpr(*metadata_exprs, "value AS line")


def number_lines(df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file, using cumulative block line counts to avoid shuffling the lines."""
    block_keys = ["file_name", "block_start"]
    lines_df = materialize(df.withColumn("read_order", monotonically_increasing_id()))
    blocks_df = lines_df.groupBy(*block_keys).agg(
        F.max("read_order").alias("last_read"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = materialize(
        blocks_df.select(*block_keys, (last_line_no - col("last_read")).alias("shift"))
    )
    line_no = col("read_order") + col("shift")
    return join_lookup(lines_df, offsets_df, block_keys, "inner").select(
        "file_name", line_no.alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as a DataFrame of numbered lines."""
    return number_lines(with_file_metadata(spark.read.text(path)))


def read_header_names(lines_df: DataFrame) -> list[str]:
    """Return the column names from the files' shared header, or an empty list if there are no files."""
    headers = (
        lines_df.filter(col("line_no") == 1)
        .select(split_record(col("line")))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"The files have different headers, such as {headers[0][0]} and {headers[1][0]}."
        )
    if headers and headers[0][0] is None:
        raise ValueError("The header is not a valid CSV record.")
    return headers[0][0] if headers else []


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((col("line_no") != 1) & (col("line") != ""))


def parse_export(lines_df: DataFrame, schema: StructType) -> ParsedRecords:
    """Parse every line except headers and empty lines."""
    return parse_records(_filter_data_lines(lines_df), schema)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each column's type from all well-formed lines, ignoring missing-value tokens.

    Returns (position, column_name, inferred_type, present_count, non_numeric_count). Any non-numeric value
    makes a column ``string``. Otherwise it is ``bigint`` if it has values and all fit that type, else ``double``.
    """
    column_names = read_header_names(lines_df)
    if not column_names:
        return create_local_df(lines_df.sparkSession, [], _INFERENCE_SCHEMA)
    text = col("text")
    well_formed_df = with_parsed_fields(_filter_data_lines(lines_df)).filter(
        array_size("fields") <= len(column_names)
    )
    cells_df = well_formed_df.select(posexplode("fields").alias("place", "text"))
    stats_df = (
        with_placeholder_rows(cells_df, "place", range(len(column_names)))
        .groupBy("place")
        .agg(
            count(text).alias("present_count"),
            count_if(~is_number(text)).alias("non_numeric_count"),
            inferred_type(text).alias("inferred_type"),
        )
    )
    return stats_df.select(
        (col("place") + 1).alias("position"),
        get(lit(column_names), "place").alias("column_name"),
        "inferred_type",
        "present_count",
        "non_numeric_count",
    )


def infer_schema(lines_df: DataFrame) -> StructType:
    """Return the result of :func:`infer_column_types` as a schema."""
    column_types = sorted(infer_column_types(lines_df).collect())
    return StructType(
        [
            StructField(row.column_name, INFERRED_TYPES[row.inferred_type])
            for row in column_types
        ]
    )


def validate_header(lines_df: DataFrame, schema: StructType) -> None:
    """Raise unless every header lists the schema's columns in order, since fields are matched by position."""
    column_names = read_header_names(lines_df)
    if column_names and column_names != schema.names:
        raise ValueError(
            f"Expected the columns {schema.names}, but the header has {column_names}."
        )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> ParsedRecords:
    """Read CSV files with a header, using the given schema or inferring one."""
    lines_df = read_lines(spark, path)
    if schema is None:
        return parse_export(lines_df, infer_schema(lines_df))
    validate_header(lines_df, schema)
    return parse_export(lines_df, schema)
