"""Build model features from raw columns. All statistics are computed from the training rows only."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    log,
    posexplode,
    transform,
    zeroifnull,
)

from tallyframe.functions import aggregates
from tallyframe.functions.columns import column, inf_to_null, as_double_array, quoted
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.summary import aggregate_by_measure
from tallyframe.runtime import materialize

# Beyond roughly this many standard deviations, a feature grows only logarithmically. This limits the effect of an
# outlier on the prediction while keeping the transform strictly monotonic.
_LINEAR_DEVIATIONS = 5.0
_PRIOR_ROWS = 20


def numeric_inputs(train: DataFrame, measures: Sequence[str]) -> Column:
    """Return an array of the standardised measures, with outliers compressed by an asinh transform."""
    return transform(
        standardised(train, measures),
        lambda z: _LINEAR_DEVIATIONS * asinh(z / _LINEAR_DEVIATIONS),
    )


def standardised(train: DataFrame, measures: Sequence[str]) -> Column:
    """Return an array of z-scores, using each measure's mean and sample standard deviation in ``train``.

    Missing and infinite values map to 0 (the mean), as do all values of a measure that is constant in ``train``.
    """
    finite_value = inf_to_null(col("value"))
    stats_rows = aggregate_by_measure(
        train,
        measures,
        [aggregates.mean(finite_value), aggregates.deviation(finite_value)],
    ).collect()
    stats_by_measure = {
        name: (mean, stddev) if stddev else (math.nan, math.nan)
        for name, mean, stddev in stats_rows
    }
    means, stddevs = (
        lit([stats_by_measure[name][stat_index] for name in measures])
        for stat_index in (0, 1)
    )

    def standardise(value: Column, index: Column) -> Column:
        return coalesce(inf_to_null((value - means[index]) / stddevs[index]), lit(0.0))

    return transform(as_double_array(measures), standardise)


def missing_indicators(measures: Sequence[str]) -> Column:
    """Return an array with 1 for each missing measure and 0 otherwise."""
    return transform(
        as_double_array(measures), lambda value: value.isNull().cast("double")
    )


def encode_categories(
    df: DataFrame, train: DataFrame, categorical_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Encode each categorical column by weight of evidence: its level's log-odds shift for ``label_col`` in ``train``.

    Rare levels are shrunk towards zero, unseen levels are encoded as zero, and null is treated as a separate level.
    Encodings are joined from a lookup table, so there is no limit on cardinality.
    """
    levels = posexplode(
        array(*(column(name).cast("string") for name in categorical_cols))
    ).alias("place", "_level")
    count_exprs = count_if(column(label_col)).alias("high"), count("*").alias("size")
    level_counts = materialize(
        train.select(quoted(label_col), levels)
        .groupBy("place", "_level")
        .agg(*count_exprs)
    )
    num_positives, num_rows = (
        level_counts.filter("place = 0")
        .agg(zeroifnull(F.sum("high")), zeroifnull(F.sum("size")))
        .first()
    )
    base_rate = (num_positives + 1) / (num_rows + 2)
    smoothed_rate = (col("high") + _PRIOR_ROWS * base_rate) / (
        col("size") + _PRIOR_ROWS
    )
    woe = (
        log(smoothed_rate / (1 - smoothed_rate)) - math.log(base_rate / (1 - base_rate))
    ).alias("_shift")
    for index, name in enumerate(categorical_cols):
        woe_lookup = level_counts.filter(col("place") == index).select("_level", woe)
        joined = join_lookup(
            df.withColumn("_level", column(name).cast("string")), woe_lookup, ["_level"]
        )
        df = joined.withColumn(name, coalesce("_shift", lit(0.0))).drop(
            "_level", "_shift"
        )
    return df


def assemble_vector(*feature_arrays: Column) -> Column:
    """Concatenate feature arrays into an MLlib vector."""
    return array_to_vector(concat(*feature_arrays))
