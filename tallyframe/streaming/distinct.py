"""Deduplicate a stream, regardless of how late the duplicates arrive."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyframe.functions.columns import quoted
from tallyframe.functions.hashing import row_fingerprint
from tallyframe.runtime import register_module_by_value

register_module_by_value(__name__)


def deduplicate_stream(
    stream_df: DataFrame, output_cols: Sequence[str] | None = None
) -> DataFrame:
    """Emit each distinct input row once, with all its columns or only ``output_cols``.

    There is no watermark, since a duplicate may arrive arbitrarily late. State therefore grows with the number of
    distinct rows, but it holds only their 128-bit fingerprints.
    """
    selected_cols = stream_df.columns if output_cols is None else output_cols
    hashed_df = stream_df.select(
        *map(quoted, selected_cols), row_fingerprint(stream_df.columns).alias("_row")
    )
    is_first_in_batch = arrow_udf(_flag_first_in_batch, "boolean").asNondeterministic()
    return (
        hashed_df.filter(is_first_in_batch("_row.first", "_row.second"))
        .dropDuplicates(["_row"])
        .drop("_row")
    )


def _flag_first_in_batch(first: pa.Array, second: pa.Array) -> pa.Array:
    """Flag the first occurrence of each fingerprint in an Arrow batch. The rows themselves stay in the JVM.

    This limits skew. Streaming deduplication has no map-side step of its own, so every copy of a row would otherwise
    be shuffled to one task, even if that row makes up a third of the input.
    """
    indexed_table = pa.table(
        {"first": first, "second": second, "place": np.arange(len(first))}
    )
    first_occurrences = indexed_table.group_by(
        ["first", "second"], use_threads=False
    ).aggregate([("place", "min")])
    return pa.array(
        np.bincount(first_occurrences["place_min"].to_numpy(), minlength=len(first)) > 0
    )
