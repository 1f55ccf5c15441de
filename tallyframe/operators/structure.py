"""Profile a table's structure: shape, column types and missing values."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyframe.functions.columns import column, map_lookup, quoted
from tallyframe.operators.frequencies import with_share
from tallyframe.operators.gaps import nan_to_null
from tallyframe.operators.ordering import global_row_number

CATEGORY_METADATA = {"kind": "category"}


def mark_categories(schema: StructType, categories: Sequence[str]) -> StructType:
    """Mark columns as categorical in their metadata, which Parquet preserves. Apply it with ``df.to(schema)``."""
    fields = {field.name: field for field in schema}
    for name in categories:
        field = fields[name]
        fields[name] = StructField(
            name, field.dataType, field.nullable, field.metadata | CATEGORY_METADATA
        )
    return StructType(list(fields.values()))


def classify_column_type(field: StructField) -> str:
    """Classify a column as category, integer, float or text, falling back to its Spark type name."""
    if CATEGORY_METADATA.items() <= field.metadata.items():
        return "category"
    for base_type, kind in (
        (IntegralType, "integer"),
        (FractionalType, "float"),
        (StringType, "text"),
    ):
        if isinstance(field.dataType, base_type):
            return kind
    return field.dataType.typeName()


def numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the integer and float columns, in schema order."""
    return [
        field.name
        for field in schema
        if classify_column_type(field) in ("integer", "float")
    ]


def shape(df: DataFrame) -> DataFrame:
    """Return one row: ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def non_null_counts(df: DataFrame) -> Column:
    """Return an aggregate expression mapping each column name to its non-null count. NaN is treated as null."""
    count_exprs = [
        (
            f"count(nanvl({quoted(name)}, NULL))"
            if dtype in ("double", "float")
            else f"count({quoted(name)})"
        )
        for name, dtype in df.dtypes
    ]
    return map_from_arrays(lit(df.columns), expr(f"array({', '.join(count_exprs)})"))


def _count_non_nulls_by_column(df: DataFrame) -> DataFrame:
    totals_df = df.agg(
        count("*").alias("row_count"), non_null_counts(df).alias("present")
    )
    return totals_df.select(
        "row_count",
        posexplode("present").alias("place", "column_name", "non_null_count"),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return (column_name, position, kind, columns_of_kind, non_null_count, row_count) for each column."""
    kinds = [classify_column_type(field) for field in df.schema]
    kind = get(lit(kinds), "place")
    return _count_non_nulls_by_column(df).select(
        "column_name",
        (col("place") + 1).alias("position"),
        kind.alias("kind"),
        map_lookup(kind, Counter(kinds)).alias("columns_of_kind"),
        "non_null_count",
        "row_count",
    )


def rank_columns_by_missing_count(df: DataFrame) -> DataFrame:
    """Return (column_name, missing_count, missing_percent, position) for incomplete columns, most missing first."""
    missing = col("row_count") - col("non_null_count")
    incomplete_columns_df = _count_non_nulls_by_column(df).filter(missing > 0)
    missing_stats_df = incomplete_columns_df.select(
        "column_name",
        missing.alias("missing_count"),
        (100.0 * missing / col("row_count")).alias("missing_percent"),
    )
    return missing_stats_df.withColumn(
        "position", global_row_number(desc("missing_count"), "column_name")
    )


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Return (missing_columns, columns_missing, row_count, share) for each distinct pattern of missing values.

    Column names are comma-separated, in schema order. Complete rows have an empty pattern.
    """
    null_cols = array_compact(
        array(*(when(column(name).isNull(), name) for name in df.columns))
    )
    counts_df = (
        nan_to_null(df)
        .groupBy(null_cols.alias("lacking"))
        .agg(count("*").alias("row_count"))
    )
    names = array_join("lacking", ",").alias("missing_columns")
    size = F.size("lacking").alias("columns_missing")
    return with_share(counts_df.select(names, size, "row_count"), "row_count")
