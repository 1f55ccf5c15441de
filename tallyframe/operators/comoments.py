"""Compute centred sums of squares and cross-products for every pair of measures in a single scan.

With SQL aggregates, k measures cost k^2 buffer updates per row. Instead, each task computes the same sums with four
matrix multiplications per Arrow batch, and Spark merges one partial aggregate per task, group and pair.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.functions.columns import as_double, quoted
from tallyframe.runtime import register_module_by_value

register_module_by_value(__name__)

_PARTIAL_SCHEMA = (
    "index_a int, index_b int, n long, "
    "mean_a double, mean_b double, squares_a double, squares_b double, products double"
)
_MAX_GROUPS_IN_MEMORY = 1000
_CANCELLATION_THRESHOLD = 1e-4


class Comoments(NamedTuple):
    """Square matrices whose entry [a, b] describes measure a over the rows where both a and b are present."""

    n: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def compute_comoments(values: np.ndarray) -> Comoments:
    """Compute the co-moments of a matrix with one row per measure, treating non-finite values as missing."""
    is_finite = np.isfinite(values)
    centres = np.array(
        [
            [np.median(row[mask]) if mask.any() else 0.0]
            for row, mask in zip(values, is_finite)
        ]
    )
    centred = np.where(is_finite, values - centres, 0.0)
    weights = is_finite.astype(float)
    n = weights @ weights.T
    sums = centred @ weights.T
    raw_squares = (centred * centred) @ weights.T
    offsets = sums / np.maximum(n, 1)
    result = Comoments(
        n,
        centres + offsets,
        raw_squares - sums * offsets,
        centred @ centred.T - sums * offsets.T,
    )

    # Catastrophic cancellation occurs when a pair's rows are far from the measure's centre, so recentre on those rows.
    for a, b in np.argwhere(result.squares < _CANCELLATION_THRESHOLD * raw_squares):
        recentred = compute_comoments(values[[a, b]][:, is_finite[a] & is_finite[b]])
        for matrix, pair_matrix in zip(result, recentred):
            matrix[a, b], matrix[b, a] = pair_matrix[0, 1], pair_matrix[1, 0]
    return result


def merge_comoments(left: Comoments, right: Comoments) -> Comoments:
    """Merge two sets of co-moments using the parallel algorithm of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.means - left.means
    return Comoments(
        n,
        np.where(left.n > 0, left.means + delta * right_weight, right.means),
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )


def _iter_groups(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    values = np.stack(
        [measure.to_numpy(zero_copy_only=False) for measure in batch.columns[len(by) :]]
    )
    if not by:
        yield (), values
        return
    indexed = pa.table(batch.select(by)).append_column(
        "_row", pa.array(np.arange(batch.num_rows))
    )
    groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for key, row_indices in zip(groups.select(by).to_pylist(), groups["_row_list"]):
        yield tuple(key.values()), values[:, row_indices.values.to_numpy()]


def _iter_partial_batches(
    partials: dict[tuple, Comoments], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for key, (n, means, squares, products) in partials.items():
        a, b = np.triu_indices(len(n))
        stats = [
            a,
            b,
            n[a, b].astype(int),
            means[a, b],
            means[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(
            [*([key_value] * len(a) for key_value in key), *stats], schema=schema
        )


def _summarise_partition(
    batches: Iterable[pa.RecordBatch], by: list[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    partials = {}
    for batch in batches:
        for key, values in _iter_groups(batch, by):
            comoments = compute_comoments(values)
            partials[key] = (
                merge_comoments(partials[key], comoments)
                if key in partials
                else comoments
            )
        if len(partials) > _MAX_GROUPS_IN_MEMORY:
            yield from _iter_partial_batches(partials, schema)
            partials = {}
    yield from _iter_partial_batches(partials, schema)


def pairwise_comoments(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``..., index_a, index_b, n, mean_a, mean_b, squares_a, squares_b, products).

    There is one row per pair of indices ``index_a <= index_b`` into ``measures``. Statistics use only the rows where
    both values are present, and pairs with no such rows are omitted. The sum of squares is exactly 0 for a measure
    that is constant over those rows.
    """
    group_cols = [quoted(key) for key in by]
    values = df.select(
        *group_cols,
        *(as_double(name).alias(f"_value_{i}") for i, name in enumerate(measures)),
    )
    schema = StructType(
        [*values.schema[: len(by)], *StructType.fromDDL(_PARTIAL_SCHEMA)]
    )
    partials = values.mapInArrow(
        partial(_summarise_partition, by=list(by), schema=to_arrow_schema(schema)),
        schema,
    )

    n = col("n")
    pair_keys = [*group_cols, "index_a", "index_b"]
    window = Window.partitionBy(*pair_keys)
    mean_shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - F.sum(n * col(f"mean_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }

    def merge_squares(side: str) -> Column:
        means = col(f"mean_{side}")
        squares = col(f"squares_{side}")
        is_constant = (F.max(squares) == 0) & (F.min(means) == F.max(means))
        return when(is_constant, 0.0).otherwise(
            F.sum(squares + n * col(f"shift_{side}") ** 2)
        )

    with_shifts = partials.where(n > 0).withColumns(mean_shifts)
    return with_shifts.groupBy(*pair_keys).agg(
        F.sum(n).alias("n"),
        *(
            (F.sum(n * col(f"mean_{side}")) / F.sum(n)).alias(f"mean_{side}")
            for side in "ab"
        ),
        *(merge_squares(side).alias(f"squares_{side}") for side in "ab"),
        F.sum(col("products") + n * col("shift_a") * col("shift_b")).alias("products"),
    )
