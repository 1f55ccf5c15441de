"""Column expressions for words and lines. A word is a sequence of characters other than ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

_CONTROL_WHITESPACE = "\t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each whitespace character with a space. Literal replacements are twice as fast as a regex."""
    normalized = null_to_empty(text)
    for char in _CONTROL_WHITESPACE:
        normalized = replace(normalized, lit(char), lit(" "))
    return normalized


def words(text: Column | str) -> Column:
    """Split text into words. Null input returns an empty array."""
    return array_remove(split(normalize_whitespace(text), " "), "")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null input returns a single empty line."""
    return split(null_to_empty(text), "\n")


def has_word(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return btrim(text, lit(f" {_CONTROL_WHITESPACE}")) != ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every array element when it is referenced inside a lambda.
    """
    return transform(array(value), body)[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array and return them sorted."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return total(transform(spans, lambda interval: interval["end"] - interval["start"]))
