"""Jobs that fit models to the responses. Predictive models hold out the last survey year for evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from tallyframe.functions.columns import null_to_false, is_in
from tallyframe.functions.hashing import uniform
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
from tallyframe.survey.cleaning import filter_valid_responses
from tallyframe.survey.schema import (
    CLEAN_MEASURES,
    COMPANY_QUARTER,
    CORRELATED_MEASURES,
    EMPLOYEES,
    EXPLANATORY_CATEGORIES,
    HIGH_ADOPTION,
    MATURITY,
    PRODUCTIVITY,
    PROFILE_MEASURES,
    QUARTERS,
    RESPONSE_ID,
    STAGE,
    STAGE_LABELS,
)
from tallyframe.survey.tables import read_clean, read_raw

HOLDOUT_YEAR = 2026

# Exclude the adoption rate from the classifiers to avoid target leakage: it almost fully determines the stage.
ADOPTION_PREDICTORS = [
    MATURITY,
    "ai_training_hours",
    "ai_budget_percentage",
    "tools_used",
    "active_projects",
    "tasks_automated_percent",
    EMPLOYEES,
    "company_age",
]
MATURITY_PREDICTORS = [
    "ai_adoption_rate",
    "ai_training_hours",
    "ai_budget_percentage",
    PRODUCTIVITY,
    "tasks_automated_percent",
]
ODDS_PREDICTORS = [MATURITY, "ai_training_hours", "ai_budget_percentage"]
PRODUCTIVITY_PREDICTORS = [
    MATURITY,
    "ai_adoption_rate",
    "ai_training_hours",
    "ai_budget_percentage",
]
ADOPTION_OUTCOMES = [
    PRODUCTIVITY,
    "revenue_growth_percent",
    "cost_reduction_percent",
    "jobs_displaced",
    "jobs_created",
    "employee_satisfaction_score",
    "customer_satisfaction",
]

_RANKING_TRAIN_FRACTION = 0.8


def _is_holdout() -> Column:
    return null_to_false(col("survey_year") == HOLDOUT_YEAR)


def adoption_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of high adoption on maturity, training hours and budget."""
    return fit_log_odds(
        read_clean(spark, data_dir, [*ODDS_PREDICTORS, HIGH_ADOPTION]),
        ODDS_PREDICTORS,
        HIGH_ADOPTION,
    )


def productivity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of productivity change on maturity, adoption rate, training hours and budget."""
    clean_df = read_clean(spark, data_dir, [*PRODUCTIVITY_PREDICTORS, PRODUCTIVITY])
    return fit_least_squares(clean_df, PRODUCTIVITY_PREDICTORS, PRODUCTIVITY)


def within_company_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of high adoption on each outcome, with company and quarter fixed effects."""
    clean_df = read_clean(
        spark, data_dir, [*COMPANY_QUARTER, HIGH_ADOPTION, *ADOPTION_OUTCOMES]
    )
    panel_df = clean_df.filter(is_in(col("quarter"), QUARTERS))
    effects_df = fit_two_way_fixed_effects(
        panel_df,
        ADOPTION_OUTCOMES,
        HIGH_ADOPTION,
        "company_id",
        ["survey_year", "quarter"],
    )
    return effects_df.withColumnRenamed("units", "companies")


def measure_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the seven correlated measures and return the loadings and explained variance."""
    return principal_components(
        read_clean(spark, data_dir, CORRELATED_MEASURES), CORRELATED_MEASURES
    )


def high_adoption_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a high-adoption classifier on company measures and return the predicted probability for every clean row."""
    clean_df = read_clean(
        spark,
        data_dir,
        [*COMPANY_QUARTER, HIGH_ADOPTION, *ADOPTION_PREDICTORS],
        reused=True,
    )
    scored_df = predict_probability(
        clean_df, ADOPTION_PREDICTORS, HIGH_ADOPTION, is_train=~_is_holdout()
    )
    return scored_df.select(
        *COMPANY_QUARTER, HIGH_ADOPTION, _is_holdout().alias("held_out"), "probability"
    )


def adoption_stage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an adoption stage classifier and score the clean rows, including those with a missing or unknown stage."""
    stages = list(STAGE_LABELS)
    clean_df = read_clean(
        spark, data_dir, [*COMPANY_QUARTER, STAGE, *ADOPTION_PREDICTORS], reused=True
    )
    split = (
        when(~is_in(col(STAGE), stages), "unlabelled")
        .when(_is_holdout(), "test")
        .otherwise("train")
    )
    scored_df = predict_class(
        clean_df, ADOPTION_PREDICTORS, STAGE, stages, is_train=split == "train"
    )
    return scored_df.select(
        *COMPANY_QUARTER,
        STAGE,
        split.alias("row_use"),
        col("predicted").alias("predicted_stage")
    )


def learned_maturity_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing maturity scores in valid responses by regression, which is more accurate than a global median."""
    split = (
        when(isnull(MATURITY), "fill").when(_is_holdout(), "test").otherwise("train")
    )
    valid_df = filter_valid_responses(read_raw(spark, data_dir))
    model_input_df = valid_df.select(
        RESPONSE_ID, MATURITY, split.alias("row_use"), *MATURITY_PREDICTORS
    )
    scored_df = predict_value(
        model_input_df,
        MATURITY_PREDICTORS,
        MATURITY,
        is_train=col("row_use") == "train",
    )
    return scored_df.drop(*MATURITY_PREDICTORS).withColumn(
        "filled_score", coalesce(MATURITY, "predicted")
    )


def profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company-quarters into four segments by profile measures, for comparison with the reported stages."""
    clean_df = read_clean(
        spark, data_dir, [*COMPANY_QUARTER, STAGE, *PROFILE_MEASURES], reused=True
    )
    return find_segments(clean_df, PROFILE_MEASURES, len(STAGE_LABELS))


def adoption_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in predicting high adoption, evaluated on a random 20% test split."""
    clean_df = read_clean(
        spark,
        data_dir,
        [*EXPLANATORY_CATEGORIES, *CLEAN_MEASURES, HIGH_ADOPTION],
        reused=True,
    )
    is_train = uniform(CLEAN_MEASURES, seed=42) < _RANKING_TRAIN_FRACTION
    return rank_features(
        clean_df, EXPLANATORY_CATEGORIES, CLEAN_MEASURES, HIGH_ADOPTION, is_train
    )
