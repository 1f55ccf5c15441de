"""Fit MLlib models on the training rows of a DataFrame and score all of its rows.

Every row gets a prediction: missing values are imputed with the training mean, and a per-feature indicator lets the
model learn from missingness. The input is scanned several times, so it should be stored or materialized.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from tallyframe.functions.columns import (
    clip,
    column,
    inf_to_null,
    map_lookup,
    as_double,
)
from tallyframe.models.convergence import fit_until_converged
from tallyframe.models.features import (
    assemble_vector,
    missing_indicators,
    numeric_inputs,
)

# A small ridge penalty keeps the solution finite and unique when features are collinear or classes are separable.
RIDGE_PENALTY = 1e-4


def fit_classifier(train: DataFrame, family: str) -> LogisticRegressionModel:
    """Fit a logistic regression of ``_label`` on ``_inputs``. Features must already be on comparable scales."""
    params = {
        "featuresCol": "_inputs",
        "labelCol": "_label",
        "regParam": RIDGE_PENALTY,
        "tol": 1e-4,
        "family": family,
    }
    return fit_until_converged(LogisticRegression(**params), train)


def _prepare_features(
    df: DataFrame, measures: Sequence[str], label: Column, is_train: Column
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with ``_inputs``, and the labelled training rows with ``_inputs`` and ``_label``."""
    is_labelled_train = is_train & label.isNotNull()
    features_df = df.withColumn(
        "_inputs",
        assemble_vector(
            numeric_inputs(df.filter(is_labelled_train), measures),
            missing_indicators(measures),
        ),
    )
    return features_df, features_df.filter(is_labelled_train).select(
        "_inputs", label.cast("double").alias("_label")
    )


def predict_probability(
    df: DataFrame, measures: Sequence[str], label_col: str, is_train: Column
) -> DataFrame:
    """Add ``probability``, the predicted probability that ``label_col`` is true, or 0.5 without training data."""
    features_df, train = _prepare_features(df, measures, column(label_col), is_train)
    if train.isEmpty():
        return df.withColumn("probability", lit(0.5))
    scored = fit_classifier(train, "binomial").transform(features_df)
    return scored.select(
        *map(column, df.columns),
        vector_to_array(col("probability"))[1].alias("probability")
    )


def predict_class(
    df: DataFrame,
    measures: Sequence[str],
    label_col: str,
    classes: Sequence[str],
    is_train: Column,
) -> DataFrame:
    """Add ``predicted``, the most likely of ``classes``, or the first class without training data."""
    class_to_index = {name: index for index, name in enumerate(classes)}
    features_df, train = _prepare_features(
        df, measures, map_lookup(column(label_col), class_to_index), is_train
    )
    if train.isEmpty():
        return df.withColumn("predicted", lit(classes[0]))
    scored = fit_classifier(train, "multinomial").transform(features_df)
    predicted = get(lit(list(classes)), col("prediction").cast("int"))
    return scored.select(*map(column, df.columns), predicted.alias("predicted"))


def predict_value(
    df: DataFrame, measures: Sequence[str], target_col: str, is_train: Column
) -> DataFrame:
    """Add ``predicted``, a linear regression estimate clipped to the training range, or 0 without training data."""
    features_df, train = _prepare_features(
        df, measures, inf_to_null(as_double(target_col)), is_train
    )
    min_label, max_label = train.agg(F.min("_label"), F.max("_label")).first()
    if min_label == max_label:
        return df.withColumn("predicted", lit(min_label or 0.0))
    model = LinearRegression(
        featuresCol="_inputs",
        labelCol="_label",
        regParam=RIDGE_PENALTY,
        solver="normal",
    ).fit(train)
    predicted = clip(col("prediction"), lit(min_label), lit(max_label))
    return model.transform(features_df).select(
        *map(column, df.columns), predicted.alias("predicted")
    )
