"""The survey response schema and the column groups used in the analysis."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyframe.operators.structure import mark_categories, numeric_columns

_INTEGER = LongType()
_FLOAT = DoubleType()
_TEXT = StringType()

# Raw response columns and their types, in schema order.
_COLUMN_TYPES = {
    "response_id": _INTEGER,
    "company_id": _INTEGER,
    "survey_year": _INTEGER,
    "quarter": _TEXT,
    "submitted_at": TimestampType(),
    "country": _TEXT,
    "region": _TEXT,
    "industry": _TEXT,
    "company_size": _TEXT,
    "num_employees": _INTEGER,
    "annual_revenue_usd_millions": _FLOAT,
    "founded_year": _INTEGER,
    "company_age": _INTEGER,
    "company_age_group": _TEXT,
    "ai_adoption_stage": _TEXT,
    "ai_adoption_rate": _FLOAT,
    "ai_maturity_score": _FLOAT,
    "years_using_ai": _INTEGER,
    "ai_primary_tool": _TEXT,
    "ai_use_case": _TEXT,
    "tools_used": _INTEGER,
    "active_projects": _INTEGER,
    "ai_training_hours": _FLOAT,
    "ai_budget_percentage": _FLOAT,
    "ai_investment_per_employee": _FLOAT,
    "data_privacy_level": _TEXT,
    "ai_ethics_committee": _TEXT,
    "project_failure_percent": _FLOAT,
    "remote_staff_percent": _FLOAT,
    "tasks_automated_percent": _FLOAT,
    "hours_saved_weekly": _FLOAT,
    "productivity_change_percent": _FLOAT,
    "revenue_growth_percent": _FLOAT,
    "cost_reduction_percent": _FLOAT,
    "jobs_displaced": _INTEGER,
    "jobs_created": _INTEGER,
    "staff_retrained": _INTEGER,
    "employee_satisfaction_score": _FLOAT,
    "customer_satisfaction": _FLOAT,
    "survey_source": _TEXT,
    "data_collection_method": _TEXT,
    "respondent_role": _TEXT,
    "remarks": _TEXT,
}

# Categorical columns, whose values come from a fixed set of levels.
CATEGORIES = [
    "country",
    "region",
    "industry",
    "company_size",
    "quarter",
    "ai_adoption_stage",
    "ai_primary_tool",
    "ai_use_case",
    "company_age_group",
    "data_privacy_level",
    "ai_ethics_committee",
    "survey_source",
    "data_collection_method",
]

RESPONSE_SCHEMA = mark_categories(
    StructType([StructField(*entry) for entry in _COLUMN_TYPES.items()]), CATEGORIES
)

RESPONSE_ID = "response_id"
STAGE = "ai_adoption_stage"
MATURITY = "ai_maturity_score"
PRODUCTIVITY = "productivity_change_percent"
REVENUE = "annual_revenue_usd_millions"
EMPLOYEES = "num_employees"
INVESTMENT = "ai_investment_per_employee"
REVENUE_PER_EMPLOYEE = "revenue_per_employee"
HIGH_ADOPTION = "high_adoption"

COMPANY_QUARTER = ["company_id", "survey_year", "quarter"]
PEER_GROUP = ["industry", "company_size"]
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]

# Display labels for the adoption stages, ordered from lowest to highest.
STAGE_LABELS = {
    "none": "No adoption",
    "pilot": "Pilot",
    "partial": "Partial rollout",
    "full": "Fully scaled",
}
HIGH_STAGES = ["partial", "full"]

# Display labels for the high-adoption flag.
ADOPTION_LABELS = {False: "Low/no adoption", True: "Partial/full adoption"}

NUMERIC_COLUMNS = numeric_columns(RESPONSE_SCHEMA)
FLOAT_COLUMNS = [
    name for name, data_type in _COLUMN_TYPES.items() if data_type == _FLOAT
]

# All measures in the clean table: numeric columns other than IDs and calendar years.
CLEAN_MEASURES = [
    *(
        name
        for name in NUMERIC_COLUMNS
        if name not in (RESPONSE_ID, "company_id", "survey_year", "founded_year")
    ),
    REVENUE_PER_EMPLOYEE,
]

# Candidate categorical predictors of high adoption. The stage is excluded because the flag is derived from it.
EXPLANATORY_CATEGORIES = [name for name in CATEGORIES if name != STAGE]

# Score columns whose missing values are imputed during cleaning.
SCORES = [MATURITY, "employee_satisfaction_score", "customer_satisfaction"]

# Right-skewed measures, which are checked for outliers.
SKEWED_MEASURES = [REVENUE, EMPLOYEES, INVESTMENT]

# Measures included in the descriptive summary.
SUMMARY_MEASURES = [
    "ai_adoption_rate",
    MATURITY,
    "employee_satisfaction_score",
    PRODUCTIVITY,
]

# Measures in the correlation matrix. Their order breaks ties between equally correlated pairs.
CORRELATED_MEASURES = [
    "ai_adoption_rate",
    MATURITY,
    "ai_training_hours",
    "ai_budget_percentage",
    PRODUCTIVITY,
    "employee_satisfaction_score",
    "revenue_growth_percent",
]

# Measures used to profile the adoption stages.
PROFILE_MEASURES = [
    MATURITY,
    "ai_training_hours",
    PRODUCTIVITY,
    "employee_satisfaction_score",
    "cost_reduction_percent",
]

# Measures shown on both axes of the pair plot.
PAIR_PLOT_MEASURES = [
    MATURITY,
    "ai_training_hours",
    PRODUCTIVITY,
    "employee_satisfaction_score",
]
