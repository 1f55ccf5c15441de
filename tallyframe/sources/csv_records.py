"""Parse CSV records against a schema, quarantining invalid records instead of failing the load."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    struct,
    transform,
    transform_values,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StringType, StructType

from tallyframe.functions.columns import with_optimizer_barrier
from tallyframe.functions.csv_text import missing_to_null, parse_field, split_record
from tallyframe.runtime import materialize_to_parquet


@dataclass(frozen=True)
class ParsedRecords:
    """One row per record: its source metadata columns, the typed ``record`` and the rejection ``reason``, if any."""

    rows: DataFrame

    def landed(self) -> "ParsedRecords":
        """Materialize to Parquet, partitioned by rejection reason so later reads can prune partitions and columns."""
        return ParsedRecords(materialize_to_parquet(self.rows, partition_by=["reason"]))

    def accepted(self, *metadata_cols: str) -> DataFrame:
        """Return the valid records, with any ``metadata_cols`` before the typed columns."""
        return self.rows.filter(col("reason").isNull()).select(
            *metadata_cols, "record.*"
        )

    def rejected(self) -> DataFrame:
        """Return the source metadata columns, ``line``, ``reason`` and ``bad_column`` of each rejected record."""
        return self.rows.filter(col("reason").isNotNull()).drop("record")


def with_parsed_fields(df: DataFrame) -> DataFrame:
    """Split ``line`` into a ``fields`` array with missing values as null. The array is null if quoting is malformed."""
    return df.withColumn(
        "fields", with_optimizer_barrier(missing_to_null(split_record(col("line"))))
    )


class RecordLayout(NamedTuple):
    """The zero-based field positions of a record.

    ``places`` holds the position of each schema column, negative if it is absent. ``other_places`` maps extra column
    names to their positions, and ``width`` is the maximum number of fields.
    """

    places: Column
    other_places: Column
    width: Column


def parse_records(
    df: DataFrame, schema: StructType, layout: RecordLayout | None = None
) -> ParsedRecords:
    """Parse the ``line`` column. All other columns pass through as source metadata.

    Fields follow the schema's order unless a ``layout`` is given, whose extra columns are kept as strings in the
    ``extras`` map. Short records are padded with nulls. The rejection reason is the first of ``broken_quoting``,
    ``too_many_fields`` and ``bad_value`` that applies.
    """
    fields = aligned_fields = col("fields")
    extra_cols = []
    if layout:
        aligned_fields = transform(layout.places, lambda pos: get(fields, pos))
        extra_cols = [
            transform_values(
                layout.other_places, lambda _, pos: get(fields, pos)
            ).alias("extras")
        ]
    has_too_many_fields = array_size(fields) > (layout.width if layout else len(schema))
    format_error = when(fields.isNull(), "broken_quoting").when(
        has_too_many_fields, "too_many_fields"
    )
    typed_df, record, invalid_positions = _cast_fields(
        with_parsed_fields(df).withColumn("texts", aligned_fields), schema
    )
    sort_keys = transform(
        invalid_positions,
        lambda i: struct(layout.places[i] if layout else i, i.alias("column")),
    )
    first_invalid = array_min(sort_keys)["column"]
    validated_df = typed_df.withColumn(
        "bad_column", when(format_error.isNull(), get(lit(schema.names), first_invalid))
    )
    reason = coalesce(format_error, when(isnotnull("bad_column"), "bad_value"))
    return ParsedRecords(
        validated_df.select(
            *(name for name in df.columns if name != "line"),
            when(reason.isNotNull(), col("line")).alias("line"),
            reason.alias("reason"),
            "bad_column",
            record.alias("record"),
            *extra_cols,
        )
    )


def _cast_fields(df: DataFrame, schema: StructType) -> tuple[DataFrame, Column, Column]:
    """Cast the ``texts`` array. Returns the DataFrame, the typed struct and the positions that failed to cast.

    All columns of the same type are cast in one loop. An expression per column would make the generated code for a
    wide schema too large for the JIT compiler.
    """
    raw_values = col("texts")

    def get_position_if_invalid(pos: Column, value: Column) -> Column:
        return when(value.isNull() & get(raw_values, pos).isNotNull(), pos)

    values = [get(raw_values, pos) for pos in range(len(schema))]
    invalid_positions = [array().cast("array<int>")]
    non_string_types = dict.fromkeys(
        field.dataType for field in schema if field.dataType != StringType()
    )
    for type_index, data_type in enumerate(non_string_types):
        positions = [
            pos for pos, field in enumerate(schema) if field.dataType == data_type
        ]
        converted_col = f"_converted_{type_index}"
        values_to_cast = transform(lit(positions), lambda pos: get(raw_values, pos))
        df = df.withColumn(
            converted_col, transform(values_to_cast, _make_field_parser(data_type))
        )
        invalid_positions.append(
            zip_with(lit(positions), converted_col, get_position_if_invalid)
        )
        for i, pos in enumerate(positions):
            values[pos] = get(converted_col, i)
    record = struct(
        *(
            value.alias(field.name, metadata=field.metadata)
            for value, field in zip(values, schema)
        )
    )
    return df, record, array_compact(concat(*invalid_positions))


def _make_field_parser(data_type: DataType) -> Callable[[Column], Column]:
    return lambda text: parse_field(text, data_type)
