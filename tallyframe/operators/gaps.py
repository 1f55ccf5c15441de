"""Normalise missing values to null and impute them with exact medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tallyframe.functions.columns import column, double, as_double, quoted
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.quantiles import MEDIAN, column_quantiles, group_quantiles
from tallyframe.operators.reshape import melt_measures
from tallyframe.runtime import materialize, run_concurrently


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. Spark would otherwise sort NaN above every number."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {
            name: expr(f"if(isnan({quoted(name)}), NULL, {quoted(name)})")
            for name in float_cols
        }
    )


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.dropna(subset=[quoted(name) for name in columns])


def filter_finite_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep rows where all ``measures`` are finite."""
    return df.filter(
        " AND ".join(
            f"abs(double({quoted(name)})) < double('Infinity')" for name in measures
        )
    )


def compute_medians(df: DataFrame, measures: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each measure, or None for a measure with no values."""
    return {
        measure: quantiles["median"]
        for measure, quantiles in column_quantiles(df, measures, MEDIAN).items()
    }


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill missing values. Columns are cast to double because the median of integers may be fractional."""
    return df.withColumns(
        {
            name: coalesce(as_double(name), double(value))
            for name, value in fill_values.items()
        }
    )


def impute_group_medians(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Impute missing values with the median of each group defined by ``keys``, and add ``cells_filled``.

    Fall back to the global median when a row has a null key or its group has no values.
    """
    median_cols = {measure: f"_median_{i}" for i, measure in enumerate(measures)}

    def compute_group_medians() -> DataFrame:
        medians = group_quantiles(
            melt_measures(filter_complete_rows(df, keys), measures, keys),
            [*keys, "measure"],
            MEDIAN,
        )
        pivoted = (
            medians.groupBy(*map(quoted, keys))
            .pivot("measure", list(measures))
            .agg(F.max("median"))
        )
        return materialize(pivoted.withColumnsRenamed(median_cols))

    group_medians, global_medians = run_concurrently(
        df.sparkSession, compute_group_medians, lambda: compute_medians(df, measures)
    )
    imputed = {
        name: coalesce(
            as_double(name), column(median_cols[name]), double(global_medians[name])
        )
        for name in measures
    }
    cells_filled = sum(
        (as_double(name).isNull() & value.isNotNull()).cast("int")
        for name, value in imputed.items()
    )
    joined = join_lookup(df, group_medians, keys)
    return joined.withColumns(imputed | {"cells_filled": cells_filled}).drop(
        *median_cols.values()
    )
