"""Row-level expressions shared by batch and streaming jobs. NaN must already be converted to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    get,
    isnull,
    lit,
    pmod,
    try_divide,
    try_multiply,
)

from tallyframe.functions.columns import any_of, null_to_false, map_lookup, is_in
from tallyframe.survey.schema import (
    EMPLOYEES,
    HIGH_ADOPTION,
    HIGH_STAGES,
    INVESTMENT,
    QUARTERS,
    REVENUE,
    REVENUE_PER_EMPLOYEE,
    SCORES,
    STAGE,
)

# Columns referenced by the validation rules.
RULE_COLUMNS = ["years_using_ai", "company_age", EMPLOYEES, REVENUE]

DOLLARS_PER_MILLION = 1e6
INVESTMENT_TOLERANCE_DOLLARS = 1.0


def validity_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Rules flag logically impossible values, not outliers."""
    return {
        "years_exceed_age": col("years_using_ai") > col("company_age"),
        "bad_employees": col(EMPLOYEES) <= 0,
        "bad_revenue": col(REVENUE) <= 0,
    }


def is_invalid() -> Column:
    """Return whether a response fails any validation rule; never null."""
    return any_of(list(validity_rules().values()))


def has_missing_score() -> Column:
    """Return whether any of the scores imputed during cleaning is null."""
    return any_of([isnull(score) for score in SCORES])


def revenue_per_employee() -> Column:
    """Return revenue per employee in dollars; null if headcount is zero or null."""
    return try_divide(col(REVENUE) * DOLLARS_PER_MILLION, col(EMPLOYEES))


def with_derived_columns(responses: DataFrame) -> DataFrame:
    """Add revenue per employee and the high-adoption flag, which is false for a null or unrecognised stage."""
    return responses.withColumns(
        {
            REVENUE_PER_EMPLOYEE: revenue_per_employee(),
            HIGH_ADOPTION: is_in(col(STAGE), HIGH_STAGES),
        }
    )


def _ai_budget() -> Column:
    return col(REVENUE) * DOLLARS_PER_MILLION * col("ai_budget_percentage") / 100


def recomputed_investment() -> Column:
    """Derive investment per employee from revenue, budget share and headcount; null if headcount is zero or null."""
    return try_divide(_ai_budget(), col(EMPLOYEES))


def has_investment_mismatch() -> Column:
    """Return whether reported and recomputed investment differ by more than the tolerance; never null.

    A non-zero budget with zero employees is treated as infinite per employee, so any reported amount is a mismatch.
    """
    reported = col(INVESTMENT)
    exceeds_tolerance = (
        F.abs(recomputed_investment() - reported) > INVESTMENT_TOLERANCE_DOLLARS
    )
    is_infinite = (col(EMPLOYEES) == 0) & (_ai_budget() != 0) & reported.isNotNull()
    return null_to_false(exceeds_tolerance | is_infinite)


def period_number() -> Column:
    """Return a sequential calendar quarter index; null if the year is missing or the quarter is not Q1 to Q4."""
    quarter_index = map_lookup(
        col("quarter"), {name: i for i, name in enumerate(QUARTERS)}
    )
    return try_multiply("survey_year", lit(len(QUARTERS))) + quarter_index


def period_label(period: Column) -> Column:
    """Format a period number as a label such as ``2024-Q3``."""
    quarter = get(lit(QUARTERS), pmod(period, len(QUARTERS)).cast("int"))
    return concat_ws("-", floor(period / len(QUARTERS)), quarter)
