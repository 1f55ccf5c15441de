"""Rank features by ablation importance.

A logistic regression is fitted on the training rows. Each feature is then ablated in turn by replacing it with its best
linear prediction from the other features. Its importance is the increase in mean log loss on the held-out rows. A
feature therefore gets no credit for redundant information, and a single scan scores all features without refitting.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc_nulls_last,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyframe.functions.columns import column, map_lookup, as_double_array
from tallyframe.models.features import (
    assemble_vector,
    numeric_inputs,
    encode_categories,
)
from tallyframe.models.linear import compute_scatter_stats
from tallyframe.models.prediction import RIDGE_PENALTY, fit_classifier
from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.ordering import global_row_number
from tallyframe.operators.reshape import with_placeholder_rows
from tallyframe.runtime import materialize, run_concurrently, register_module_by_value

register_module_by_value(__name__)


class _ImportanceModel(NamedTuple):
    """Logistic regression parameters and the statistics needed for feature ablation.

    The ``surprise`` matrix maps centred features to the residuals from regressing each one on the others.
    """

    intercept: float
    weights: np.ndarray
    centre: np.ndarray
    surprise: np.ndarray


def rank_features(
    df: DataFrame,
    categorical_cols: Sequence[str],
    measures: Sequence[str],
    label_col: str,
    is_train: Column,
) -> DataFrame:
    """Rank features by descending importance for predicting ``label_col``.

    Return (column_name, kind, importance, std_error, held_out_rows, position). An importance within about two standard
    errors of zero is indistinguishable from noise.
    """
    labelled_df = filter_complete_rows(df, [label_col])
    feature_names = [*categorical_cols, *measures]
    train = labelled_df.filter(is_train)
    encoded_df, scaled_features = run_concurrently(
        df.sparkSession,
        lambda: encode_categories(
            labelled_df.withColumn("is_train", is_train),
            train,
            categorical_cols,
            label_col,
        ),
        lambda: numeric_inputs(train, measures),
    )
    label = column(label_col).cast("double").alias("_label")
    examples = materialize(
        encoded_df.select(
            concat(as_double_array(categorical_cols), scaled_features).alias("inputs"),
            label,
            "is_train",
        )
    )
    model = _fit(examples.filter("is_train"), len(feature_names))

    held_out = examples.filter("NOT is_train")
    losses = held_out.mapInArrow(
        partial(_compute_ablation_losses, model),
        "place long, n long, total double, squares double",
    )
    n, total = F.sum("n"), F.sum("total")
    variance = try_divide(
        greatest(F.sum("squares") - total * total / n, lit(0.0)), n - 1
    )
    feature_name = map_lookup(col("place"), dict(enumerate(feature_names)))
    scores = (
        with_placeholder_rows(losses, "place", range(len(feature_names)))
        .groupBy("place")
        .agg(
            feature_name.alias("column_name"),
            when(col("place") < len(categorical_cols), "category")
            .otherwise("numeric")
            .alias("kind"),
            (total / n).alias("importance"),
            sqrt(variance / n).alias("std_error"),
            zeroifnull(n).alias("held_out_rows"),
        )
    )
    position = global_row_number(desc_nulls_last("importance"), "column_name")
    return scores.drop("place").withColumn("position", position)


def _fit(train: DataFrame, num_features: int) -> _ImportanceModel:
    if train.select("_label").distinct().count() < 2:
        return _ImportanceModel(
            0.0, np.zeros(num_features), np.zeros(num_features), np.eye(num_features)
        )
    wide_df = train.selectExpr(
        *(f"inputs[{index}] AS x{index}" for index in range(num_features))
    )
    classifier, scatter = run_concurrently(
        train.sparkSession,
        lambda: fit_classifier(
            train.withColumn("_inputs", assemble_vector(col("inputs"))), "binomial"
        ),
        lambda: compute_scatter_stats(wide_df, wide_df.columns),
    )
    precision = np.linalg.inv(
        scatter.products / scatter.n + RIDGE_PENALTY * np.eye(num_features)
    )
    return _ImportanceModel(
        classifier.intercept,
        classifier.coefficients.toArray(),
        scatter.means,
        precision / np.diag(precision),
    )


def _compute_ablation_losses(
    model: _ImportanceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count, sum and sum of squares of the log loss increase from ablation, per batch and feature."""
    num_features = len(model.weights)
    for batch in batches:
        features = batch["inputs"].flatten().to_numpy().reshape(-1, num_features)
        signs = 2 * batch["_label"].to_numpy()[:, None] - 1
        log_odds = (features @ model.weights + model.intercept)[:, None]
        ablated_log_odds = (
            log_odds - (features - model.centre) @ model.surprise * model.weights
        )
        loss_delta = np.logaddexp(0, -signs * ablated_log_odds) - np.logaddexp(
            0, -signs * log_odds
        )
        sums = {
            "total": loss_delta.sum(axis=0),
            "squares": (loss_delta * loss_delta).sum(axis=0),
        }
        yield pa.record_batch(
            {
                "place": np.arange(num_features),
                "n": np.full(num_features, batch.num_rows),
            }
            | sums
        )
