"""Strict CSV parsing expressions.

Spark's CSV reader repairs malformed quoting, supports only one null token and casts text such as ``1d`` to a
number. These expressions distinguish those cases for loads that must account for every input line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    count,
    count_if,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

# Missing-value tokens written by spreadsheets and statistics packages. Case-sensitive: "none" is a valid value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The quantifiers are possessive, so that a field of any length matches without backtracking or recursion.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
# Try an unquoted line, a valid (possibly multiline) record, then one malformed line, followed by the line ending.
NEXT_RECORD_PATTERN = rf'([^"\r\n]*+|{RECORD_PATTERN}|[^\n]*?)(?:\r?\n|(?![\s\S]))'

INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_record(record: Column) -> Column:
    """Split an RFC 4180 record into its unquoted fields; null if the text is not exactly one valid record."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    has_no_quoting = ~(
        record.contains('"') | record.contains("\r") | record.contains("\n")
    )
    is_valid = record.rlike(rf"\A{RECORD_PATTERN}\z")
    return when(has_no_quoting, split(record, ",")).when(
        is_valid, transform(raw_fields, _unquote)
    )


def split_records_by_line(text: Column) -> Column:
    """Split CSV text into one element per line: the record starting on that line, or "" if there is none."""

    def pad_record(record: Column) -> Column:
        num_continuation_lines = octet_length(record) - octet_length(
            replace(record, lit("\n"))
        )
        return concat(array(record), array_repeat(lit(""), num_continuation_lines))

    return flatten(
        transform(regexp_extract_all(text, lit(NEXT_RECORD_PATTERN)), pad_record)
    )


def missing_to_null(fields: Column) -> Column:
    """Replace the missing-value tokens in an array of fields with null."""
    return transform(fields, lambda field: when(~field.isin(*MISSING_TOKENS), field))


def is_number(text: Column) -> Column:
    """Return whether text is a decimal number with an optional sign, fraction, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``; null if invalid. Timestamps are UTC, formatted as ``yyyy-MM-dd HH:mm:ss``."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(is_number(text), text.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return when(
            text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast(data_type)
        )
    return text.try_cast(data_type)


def inferred_type(text: Column) -> Column:
    """Infer a column's type: string if any value is non-numeric, bigint if values exist and all fit, else double."""
    all_integers = (count(text) > 0) & (
        count(parse_field(text, LongType())) == count(text)
    )
    return (
        when(count_if(~is_number(text)) > 0, "string")
        .when(all_integers, "bigint")
        .otherwise("double")
    )
