"""Segment rows using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyframe.models.convergence import fit_until_converged
from tallyframe.models.features import assemble_vector, standardised
from tallyframe.operators.gaps import filter_complete_rows

# Iteration stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def find_segments(
    df: DataFrame, measures: Sequence[str], num_segments: int, seed: int = 42
) -> DataFrame:
    """Cluster the complete rows by k-means on the standardised measures and add a zero-based ``segment`` column.

    There are fewer than ``num_segments`` segments only if there are fewer distinct points.
    """
    complete_df = filter_complete_rows(df, measures)
    if complete_df.isEmpty():
        return complete_df.withColumn("segment", lit(0))
    features_df = complete_df.withColumn(
        "_point", assemble_vector(standardised(complete_df, measures))
    )
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
    )
    return (
        fit_until_converged(kmeans, features_df.select("_point"))
        .transform(features_df)
        .drop("_point")
    )
