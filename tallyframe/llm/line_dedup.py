"""Deduplicate repeated runs of lines with a suffix array, using only DataFrame operations.

Each line is hashed to a 64-bit id. A unique line cannot be part of a repeat, so unique lines split the corpus into
segments, and identical segments are deduplicated before sorting. In the suffix array of the distinct segments, an
interval of adjacent suffixes with a long enough common prefix holds all occurrences of one run. The first occurrence
is kept. The spans of the others are merged into maximal repeated runs and removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyframe.llm.numbering import with_sparse_rank
from tallyframe.llm.suffix_array import build_suffix_array
from tallyframe.llm.text import (
    total_span_length,
    has_word,
    let,
    split_lines,
    merge_spans,
    span,
)
from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import materialize_to_parquet


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("version")
    ).alias("document")


def _numbered_lines(long_line_chars: int) -> Column:
    """Return (number, id) for each line that contains a word. The lowest bit of the id flags long lines."""

    def build_entry(line: Column, line_number: Column) -> Column:
        line_id = shiftleft(xxhash64(line), 1) + (length(line) >= long_line_chars).cast(
            "long"
        )
        return when(
            has_word(line), struct(line_number.alias("number"), line_id.alias("id"))
        )

    return array_compact(transform(split_lines("text"), build_entry))


def _find_duplicate_line_runs(docs: DataFrame, long_line_chars: int) -> DataFrame:
    """Return maximal segments of lines that each occur at least twice in the corpus, as (document, numbers, symbols)."""
    entries = materialize_to_parquet(
        docs.select(
            _document_key(),
            posexplode(_numbered_lines(long_line_chars)).alias("place", "line"),
        )
    )
    entries = entries.select("document", "place", "line.*")
    duplicate_ids = materialize_to_parquet(
        entries.groupBy("id").count().filter("count > 1").select("id")
    )
    sorted_lines = sort_array(collect_set(struct("place", "number", "id"))).alias("own")
    segment_starts = transform(
        "own",
        lambda line, i: when(
            ~get("own", i - 1)["place"].eqNullSafe(line["place"] - 1), i
        ),
    )

    def split_segments(starts: Column) -> Column:
        ends = array_append(F.slice(starts, 2, size(starts)), size("own"))
        return zip_with(
            starts, ends, lambda start, end: F.slice("own", start + 1, end - start)
        )

    return materialize_to_parquet(
        join_lookup(entries, duplicate_ids, ["id"], "semi")
        .groupBy("document")
        .agg(sorted_lines)
        .select(
            "document",
            explode(let(array_compact(segment_starts), split_segments)).alias(
                "stretch"
            ),
        )
        .select(
            "document",
            col("stretch.number").alias("numbers"),
            col("stretch.id").alias("symbols"),
        )
    )


def _find_repeated_spans(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return each sequence's sufficiently long runs (``all_runs``) and those that occurred earlier (``later_runs``)."""
    is_long = col("symbol").bitwiseAND(1) == 1
    depths = when(is_long, lit(sorted({1, min_lines}))).otherwise(lit([min_lines]))
    prefixes = suffixes.withColumn("depth", explode(depths)).filter("length >= depth")
    interval_start = F.max(when(col("lcp") < col("depth"), col("index")))
    # An LCP interval may start in an earlier range partition. This aggregate has at most two rows per range.
    range_last_starts = prefixes.groupBy("depth", "range").agg(
        interval_start.alias("last")
    )
    preceding_ranges = (
        Window.partitionBy("depth")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_starts = broadcast(
        range_last_starts.select(
            "depth", "range", F.max("last").over(preceding_ranges).alias("carried")
        )
    )
    interval_id = coalesce(
        interval_start.over(Window.partitionBy("depth", "range").orderBy("index")),
        "carried",
    )
    run_span = span(col("offset"), col("offset") + col("depth"))
    runs = prefixes.join(preceding_starts, ["depth", "range"]).withColumns(
        {"interval": interval_id, "run": run_span}
    )
    first_occurrences = runs.groupBy("depth", "interval").agg(
        F.min(struct("sequence", "run")).alias("first")
    )
    return (
        runs.join(
            first_occurrences.select("first.*", lit(True).alias("stays")),
            ["sequence", "run"],
            "left",
        )
        .groupBy("sequence")
        .agg(
            merge_spans(collect_list(when(col("stays").isNull(), col("run")))).alias(
                "later_runs"
            ),
            merge_spans(collect_list("run")).alias("all_runs"),
        )
    )


def _remove_spans(all_lines: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(all_lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(all_lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, long_line_chars: int = 100
) -> DataFrame:
    """Remove duplicate lines of any length, whether repeated alone or in a run, keeping the first occurrence.

    Repeated runs shorter than ``min_lines`` are kept, except for lines of at least ``long_line_chars`` characters.

    Occurrences are ordered by document id, nulls first, then by line number. Lines are split on line feeds and compared
    exactly. Blank lines neither break nor form a run, and are only removed from between two removed lines.

    Every row yields (doc_id, text, n_lines, n_removed, spans), with the remaining text and the zero-based ranges of
    removed lines. A null text stays null and has no lines, an empty text has one, and long texts are not truncated.
    Rows with the same id and text are treated as one document and get the same result; other rows that share an id are
    ordered by a hash of the text.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    segments = _find_duplicate_line_runs(docs, long_line_chars)
    position = struct("document", col("numbers")[0].alias("number"))
    first_occurrences = segments.groupBy("symbols").agg(F.min(position).alias("first"))
    distinct_segments = materialize_to_parquet(
        with_sparse_rank(first_occurrences, "sequence", "first")
    )
    segment_runs = materialize_to_parquet(
        distinct_segments.join(
            _find_repeated_spans(build_suffix_array(distinct_segments), min_lines),
            "sequence",
        )
    )

    runs_to_remove = when(position == col("first"), col("later_runs")).otherwise(
        col("all_runs")
    )
    line_span = span(get("numbers", col("start")), get("numbers", col("end") - 1) + 1)
    removed_spans = (
        join_lookup(segments, segment_runs, ["symbols"], "inner")
        .select("document", "numbers", inline(runs_to_remove))
        .groupBy("document")
        .agg(sort_array(collect_list(line_span)).alias("spans"))
    )
    spans = coalesce("spans", array())
    remaining_text = let(
        split_lines("text"), lambda all_lines: _remove_spans(all_lines, spans)
    )
    return (
        docs.select(_document_key(), "doc_id", "text")
        .join(removed_spans.hint("shuffle_hash"), "document", "left")
        .select(
            "doc_id",
            when(col("spans").isNull(), col("text"))
            .otherwise(remaining_text)
            .alias("text"),
            when(col("text").isNull(), 0)
            .otherwise(size(split_lines("text")))
            .cast("long")
            .alias("n_lines"),
            total_span_length(spans).alias("n_removed"),
            spans.alias("spans"),
        )
    )
