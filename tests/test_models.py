import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyframe.models import convergence
from tallyframe.models.features import numeric_inputs, encode_categories
from tallyframe.models.fixed_effects import fit_two_way_fixed_effects
from tallyframe.models.importance import rank_features
from tallyframe.models.linear import fit_least_squares, principal_components
from tallyframe.models.odds import fit_log_odds
from tallyframe.models.prediction import (
    predict_class,
    predict_probability,
    predict_value,
)
from tallyframe.models.segments import find_segments
from tallyframe.plans import models
from tallyframe.runtime import create_local_df
from tallyframe.survey.schema import CORRELATED_MEASURES, PROFILE_MEASURES, STAGE_LABELS
from tests.awkward_data import write_learnable_dataset
from tests.support import assert_rows_equal, run_duckdb_query


@pytest.fixture(scope="module", params=["sample", "made up"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return str(write_learnable_dataset(tmp_path_factory.mktemp("data")))


@pytest.fixture(scope="module")
def clean(data_dir):
    return run_duckdb_query("clean_responses", Path(data_dir)).to_pandas()


def design_matrix(pdf, predictors):
    return np.column_stack([np.ones(len(pdf)), pdf[predictors]])


def area_under_curve(scores, labels):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_least_squares_matches_numpy(spark, data_dir, clean):
    pdf = clean.dropna(
        subset=[*models.PRODUCTIVITY_PREDICTORS, "productivity_change_percent"]
    )
    x = design_matrix(pdf, models.PRODUCTIVITY_PREDICTORS)
    y = pdf.productivity_change_percent
    coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 5))
    r_squared = 1 - rss / (y.var(ddof=0) * len(y))
    terms = zip(
        ["intercept", *models.PRODUCTIVITY_PREDICTORS], coefficients, std_errors
    )
    assert_rows_equal(
        models.productivity_regression(spark, data_dir),
        [(*term, len(y), r_squared) for term in terms],
    )


def test_principal_components_match_numpy(spark, data_dir, clean):
    pdf = clean[CORRELATED_MEASURES].dropna()
    _, eigenvalues, eigenvectors = np.linalg.svd(pdf.corr())
    expected = [
        (
            component + 1,
            measure,
            loading * np.sign(max(eigenvector, key=abs)),
            eigenvalues[component] / 7,
            len(pdf),
        )
        for component, eigenvector in enumerate(eigenvectors)
        for measure, loading in zip(CORRELATED_MEASURES, eigenvector)
    ]
    assert_rows_equal(
        models.measure_principal_components(spark, data_dir), expected, abs_=1e-10
    )


def test_linear_models_return_no_estimates_for_collinear_or_constant_columns(spark):
    df = spark.range(50).selectExpr(
        "id / 10 AS x", "id * 0.3D + 1 AS twin", "0.1D AS flat", "id % 7 AS y"
    )
    for predictor in ("twin", "flat"):
        expected = [
            (term, None, None, 50, None) for term in ("intercept", "x", predictor)
        ]
        assert_rows_equal(fit_least_squares(df, ["x", predictor], "y"), expected)
    assert principal_components(df, ["x", "flat"]).isEmpty()


def test_odds_model_solves_likelihood_equations(spark, data_dir, clean):
    pdf = clean.dropna(subset=models.ODDS_PREDICTORS)
    rows_by_term = {
        row.term: row for row in models.adoption_odds_model(spark, data_dir).collect()
    }
    x = design_matrix(pdf, models.ODDS_PREDICTORS)
    logits = x @ [
        rows_by_term[term].coefficient
        for term in ["intercept", *models.ODDS_PREDICTORS]
    ]
    assert {row.n for row in rows_by_term.values()} == {len(pdf)}
    assert (
        np.abs(x.T @ (pdf.high_adoption - 1 / (1 + np.exp(-logits))) / len(pdf)).max()
        < 1e-10
    )


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        (
            [(0, False)] * 3 + [(0, True), (1, False)] + [(1, True)] * 2,
            [math.log(1 / 3), math.log(6)],
        ),
        ([(0, False), (1, False), (2, True), (3, True)], [None, None]),
        ([(0, False), (1, False), (1, True), (3, True)], [None, None]),
        ([(0, True), (1, True)], [None, None]),
        ([(1, False), (1, True)], [None, None]),
    ],
    ids=[
        "two by two",
        "separated",
        "separated but for a tie",
        "one outcome",
        "constant predictor",
    ],
)
def test_log_odds_are_defined_only_when_classes_overlap(spark, rows, wanted):
    actual_df = fit_log_odds(
        create_local_df(spark, rows, "x long, flag boolean").coalesce(1), ["x"], "flag"
    )
    assert_rows_equal(
        actual_df,
        [(term, value, len(rows)) for term, value in zip(["intercept", "x"], wanted)],
    )


def test_adoption_classifier_beats_baselines_on_held_out_year(spark, data_dir, clean):
    scored = models.high_adoption_classifier(spark, data_dir).toArrow().to_pandas()
    test = scored[scored.held_out]
    last_year = clean[clean.survey_year == 2026]
    assert (len(scored), len(test)) == (len(clean), len(last_year))
    assert scored.probability.between(0, 1).all()
    baseline_auc = area_under_curve(
        last_year.ai_maturity_score, last_year.high_adoption
    )
    assert area_under_curve(test.probability, test.high_adoption) >= baseline_auc + 0.01
    prior = scored[~scored.held_out].high_adoption.mean()
    assert ((test.probability - test.high_adoption) ** 2).mean() <= 0.6 * (
        (prior - test.high_adoption) ** 2
    ).mean()


def test_stage_classifier_beats_majority_class_baseline(spark, data_dir, clean):
    scored = models.adoption_stage_classifier(spark, data_dir).toArrow().to_pandas()
    test = scored[scored.row_use == "test"]
    assert len(scored) == len(clean)
    assert set(scored.predicted_stage) == set(STAGE_LABELS)
    assert (
        (scored.row_use == "unlabelled") == ~scored.ai_adoption_stage.isin(STAGE_LABELS)
    ).all()
    baseline_accuracy = test.ai_adoption_stage.value_counts(normalize=True).max()
    assert (
        test.predicted_stage == test.ai_adoption_stage
    ).mean() >= baseline_accuracy + 0.1


def test_model_imputation_beats_median_baseline(spark, data_dir):
    scored = models.learned_maturity_fill(spark, data_dir).toArrow().to_pandas()
    test = scored[scored.row_use == "test"]
    median = scored[scored.row_use == "train"].ai_maturity_score.median()
    assert np.isfinite(scored.predicted).all()
    assert (
        scored.filled_score == scored.ai_maturity_score.fillna(scored.predicted)
    ).all()
    y_true = test.ai_maturity_score
    assert np.linalg.norm(test.predicted - y_true) <= 0.75 * np.linalg.norm(
        median - y_true
    )


def test_segments_are_compact(spark, data_dir, clean):
    pdf = models.profile_segments(spark, data_dir).toArrow().to_pandas()
    standardized = (pdf[PROFILE_MEASURES] - pdf[PROFILE_MEASURES].mean()) / pdf[
        PROFILE_MEASURES
    ].std()
    centroids = standardized.groupby(pdf.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert len(pdf) == len(clean.dropna(subset=PROFILE_MEASURES))
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.62 * (standardized.to_numpy() ** 2).sum()
    )


def test_held_out_rows_do_not_affect_fit_and_missing_or_extreme_values_are_scored(
    spark,
):
    train_rows = [(float(x), x + x % 3 > 10, True) for x in range(20)]

    def fit_and_predict(held_out_rows):
        df = create_local_df(
            spark, train_rows + held_out_rows, "x double, flag boolean, train boolean"
        ).coalesce(1)
        return [
            row.probability
            for row in predict_probability(df, ["x"], "flag", col("train")).collect()
        ]

    probabilities = fit_and_predict(
        [(x, False, False) for x in (None, math.nan, math.inf, 1e300)]
    )
    assert probabilities[:20] == pytest.approx(fit_and_predict([]))
    assert all(0 <= value <= 1 for value in probabilities)


def test_constant_training_label_is_predicted_for_all_rows(spark):
    df = create_local_df(
        spark,
        [(1.0, "b", 2.0), (None, "b", 2.0), (3.0, None, None)],
        "x double, class string, y double",
    )
    assert_rows_equal(
        predict_class(df, ["x"], "class", ["a", "b", "c"], lit(True)).select(
            "predicted"
        ),
        [("b",)] * 3,
    )
    assert_rows_equal(
        predict_value(df, ["x"], "y", lit(True)).select("predicted"), [(2.0,)] * 3
    )


def test_informative_features_rank_above_noise_and_redundant_features(spark):
    rng, n = np.random.default_rng(6), 8000
    pdf = pd.DataFrame(
        {name: rng.normal(size=n) for name in ("strong", "weak", "noise")}
    )
    pdf["telling"], pdf["idle"] = rng.choice(["a", "b", None], n), rng.integers(
        30, size=n
    ).astype(str)
    pdf["echo"] = pdf.strong + rng.normal(size=n)
    pdf["flag"] = 3 * pdf.strong + 0.5 * pdf.weak + 2.5 * (
        pdf.telling == "a"
    ) > rng.logistic(size=n)
    df = spark.createDataFrame(pa.table(pdf.assign(train=np.arange(n) < 6000)))
    ranking_df = rank_features(
        df,
        ["idle", "telling"],
        ["echo", "noise", "weak", "strong"],
        "flag",
        col("train"),
    )
    ranked = ranking_df.orderBy("position").collect()
    assert [row.column_name for row in ranked[:3]] == ["strong", "telling", "weak"]
    assert [row.importance > 3 * row.std_error for row in ranked] == [True] * 3 + [
        False
    ] * 3
    assert {row.held_out_rows for row in ranked} == {2000}


def test_driver_ranking_includes_all_features_except_adoption_stage(spark, data_dir):
    ranked = (
        models.adoption_driver_ranking(spark, data_dir).orderBy("position").collect()
    )
    assert [row.position for row in ranked] == list(range(1, 37))
    assert "ai_adoption_stage" not in [row.column_name for row in ranked]
    assert "ai_adoption_rate" in [row.column_name for row in ranked[:3]]


@pytest.mark.parametrize(
    "wild", [(1e12, 0.0, True), (1e12, 0.0, False), (1e12, 1e12, True)]
)
def test_log_odds_solve_likelihood_equations_with_extreme_outlier(spark, wild):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(200, 2)), columns=["a", "b"])
    pdf["flag"] = pdf.a + pdf.b + rng.logistic(size=200) > 0
    pdf.loc[200] = wild
    estimates = fit_log_odds(
        spark.createDataFrame(pa.table(pdf)).coalesce(1), ["a", "b"], "flag"
    ).collect()
    signed_design = design_matrix(pdf, ["a", "b"]) * np.where(pdf.flag, 1, -1)[:, None]
    abs_residuals = np.exp(
        -np.logaddexp(0, signed_design @ [row.coefficient for row in estimates])
    )
    assert np.abs(abs_residuals @ signed_design).max() < 1e-6


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: fit_log_odds(df, ["x"], "flag"),
        lambda df: predict_probability(df, ["x"], "flag", lit(True)),
        lambda df: find_segments(df, ["x"], 3),
    ],
)
def test_fit_raises_convergence_error_at_max_iterations(spark, monkeypatch, fit):
    monkeypatch.setattr(convergence, "MAX_ITERATIONS", 1)
    with pytest.raises(convergence.ConvergenceError):
        fit(
            spark.range(0, 50, 1, 1).selectExpr(
                "id AS x", "id > 30 OR id % 7 = 0 AS flag"
            )
        )


def test_each_category_is_encoded_separately_and_unseen_category_is_zero(
    spark, either_size
):
    df = spark.range(10_001).selectExpr(
        "id", "string(nullif(id, 0)) AS level", "id % 2 = 0 AS flag"
    )
    weight = math.log(11 / 10)
    expected = [
        *((i, -weight if i % 2 else weight) for i in range(10_000)),
        (10_000, 0.0),
    ]
    assert_rows_equal(
        encode_categories(df, df.where("id < 10000"), ["level"], "flag").drop("flag"),
        expected,
    )


def test_numeric_input_transform_is_strictly_increasing(spark):
    feature_col = numeric_inputs(spark.range(10).toDF("x"), ["x"])[0]
    actual = [
        row[0]
        for row in spark.range(12)
        .selectExpr("pow(10, id) AS x")
        .select(feature_col)
        .collect()
    ]
    assert actual == sorted(set(actual)) and actual[-1] < 150


def fit_dummy_variable_regression(
    pdf, outcome_col, treatment_col, unit_col, period_col
):
    pdf = pdf.dropna(subset=[outcome_col, unit_col, period_col])
    dummies = pd.get_dummies(pdf[[unit_col, period_col]].astype(str)).to_numpy(float)
    treatment_and_outcome = pdf[[treatment_col, outcome_col]].to_numpy(float)
    x, y = (
        treatment_and_outcome
        - dummies @ np.linalg.lstsq(dummies, treatment_and_outcome)[0]
    ).T
    effect = x @ y / (x @ x)
    cluster_scores = (
        pd.Series(x * (y - effect * x)).groupby(pdf[unit_col].to_numpy()).sum()
    )
    return (
        outcome_col,
        len(pdf),
        len(cluster_scores),
        effect,
        np.linalg.norm(cluster_scores) / (x @ x),
    )


def test_within_company_effects_match_dummy_variable_regression(spark, data_root):
    pdf = run_duckdb_query("clean_responses", data_root / "sf0.001").to_pandas()
    pdf["period"] = 4 * pdf.survey_year + pdf.quarter.map(
        {"Q1": 0, "Q2": 1, "Q3": 2, "Q4": 3}
    )
    expected = [
        fit_dummy_variable_regression(pdf, y, "high_adoption", "company_id", "period")
        for y in models.ADOPTION_OUTCOMES
    ]
    assert_rows_equal(
        models.within_company_effects(spark, str(data_root / "sf0.001")), expected
    )


def test_fixed_effects_handle_disconnected_panel_and_return_null_for_collinear_treatment(
    spark,
):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"unit": rng.integers(0, 12, 200), "y": rng.normal(size=200)})
    pdf["period"] = rng.integers(0, 4, 200) + 10 * (pdf.unit < 6)
    pdf["flag"] = np.where(pdf.unit < 6, pdf.period > 11, rng.random(200) < 0.5)
    pdf["explained"], pdf["absent"] = pdf.y.where(pdf.unit < 6), np.nan
    panel_df = spark.createDataFrame(pa.table(pdf))
    actual_df = fit_two_way_fixed_effects(
        panel_df, ["y", "explained", "absent"], "flag", "unit", ["period"]
    )
    undefined_rows = [
        ("explained", pdf.explained.count(), 6, None, None),
        ("absent", 0, 0, None, None),
    ]
    assert_rows_equal(
        actual_df,
        [
            fit_dummy_variable_regression(pdf, "y", "flag", "unit", "period"),
            *undefined_rows,
        ],
    )
