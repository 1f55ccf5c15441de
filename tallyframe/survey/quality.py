"""Data quality reports on raw responses, for deciding what cleaning may remove. NaN must already be converted to null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyframe.functions.columns import column
from tallyframe.functions.hashing import row_fingerprint, row_hash
from tallyframe.operators.reshape import union_by_name
from tallyframe.operators.structure import numeric_columns
from tallyframe.operators.summary import SUMMARY_STAT_COLUMNS, compare_ranges, describe
from tallyframe.operators.validation import invalid_rows
from tallyframe.survey.rules import (
    has_investment_mismatch,
    has_missing_score,
    is_invalid,
    recomputed_investment,
    validity_rules,
)
from tallyframe.survey.schema import (
    EMPLOYEES,
    INVESTMENT,
    MATURITY,
    RESPONSE_ID,
    REVENUE,
    STAGE,
)

# Measures whose min and max are audited, and measures whose raw and clean ranges are compared.
RANGE_AUDIT_COLUMNS = [EMPLOYEES, REVENUE, "ai_adoption_rate", MATURITY]
RANGE_COMPARISON_COLUMNS = [EMPLOYEES, REVENUE, "ai_adoption_rate"]

# Columns needed for manual review of an invalid response.
REVIEW_COLUMNS = [
    "company_id",
    "company_age",
    "years_using_ai",
    "ai_adoption_rate",
    STAGE,
]


def _finding_struct(check_name: str, subject: Column | str, value: Column) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        lit(subject).alias("subject"),
        value.cast("double").alias("value"),
    )


def audit_responses(raw: DataFrame) -> DataFrame:
    """Return (check_name, subject, value) for nulls, duplicates, ranges, stages, validity and investment consistency.

    A single scan projects each row to the fields that the checks need, and all checks reuse the same shuffle output.
    """
    null_indices = concat_ws(
        ",",
        *(when(column(name).isNull(), str(i)) for i, name in enumerate(raw.columns)),
    )
    flags = is_invalid().alias("invalid_rows"), has_investment_mismatch().alias(
        "investment_mismatches"
    )
    row_keys = row_fingerprint(raw.columns).alias("row"), null_indices.alias("gaps")
    by_row = raw.groupBy(
        *row_keys, RESPONSE_ID, STAGE, *RANGE_AUDIT_COLUMNS, *flags
    ).count()

    row_count = zeroifnull(F.sum("count"))
    totals = array(
        _finding_struct("rows", "all", row_count),
        _finding_struct("duplicate_rows", "all", row_count - F.count("*")),
        *(
            _finding_struct(
                flag, "all", zeroifnull(F.sum(when(col(flag), col("count"))))
            )
            for flag in ("invalid_rows", "investment_mismatches")
        ),
        *(_finding_struct("min", name, F.min(name)) for name in RANGE_AUDIT_COLUMNS),
        *(_finding_struct("max", name, F.max(name)) for name in RANGE_AUDIT_COLUMNS),
    )
    by_id = by_row.groupBy(RESPONSE_ID).agg(row_count.alias("count"))

    def build_key(check_name: str, subject: Column) -> Column:
        return struct(lit(check_name).alias("check_name"), subject.alias("subject"))

    column_names = lit(raw.columns)
    null_checks = transform(
        split("gaps", ","),
        lambda i: build_key("missing", get(column_names, i.try_cast("int"))),
    )
    exploded = by_row.select(
        "count", inline(array_append(null_checks, build_key("stage_rows", col(STAGE))))
    )
    return union_by_name(
        by_row.agg(totals.alias("findings")).select(inline("findings")),
        by_id.agg(
            _finding_struct("duplicate_ids", "all", row_count - F.count("*")).alias(
                "finding"
            )
        ).select("finding.*"),
        exploded.filter(isnotnull("subject"))
        .groupBy("check_name", "subject")
        .agg(row_count.cast("double").alias("value")),
    )


def audit_groups(raw: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows, invalid rows, exact duplicates, duplicates ignoring the ID and rows with missing scores per group."""
    content_hash = row_fingerprint(
        [name for name in raw.columns if name != RESPONSE_ID]
    ).alias("answer")
    id_hash = row_hash([RESPONSE_ID], seed=0).alias("sent_as")
    counts = {
        "row_count": F.count("*"),
        "invalid_rows": count_if(is_invalid()),
        "score_gap_rows": count_if(has_missing_score()),
    }
    totals = [F.sum(name).alias(name) for name in counts]
    by_row = raw.groupBy(*by, content_hash, id_hash).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    by_content = by_row.groupBy(*by, "answer").agg(*totals, F.count("*").alias("ids"))
    by_group = by_content.groupBy(*by).agg(
        *totals, F.sum("ids").alias("distinct_rows"), F.count("*").alias("answers")
    )
    return by_group.select(
        *by,
        "row_count",
        "invalid_rows",
        (col("row_count") - col("distinct_rows")).alias("duplicate_rows"),
        (col("row_count") - col("answers")).alias("repeated_answers"),
        "score_gap_rows",
    )


def list_invalid_responses(raw: DataFrame) -> DataFrame:
    """List the responses that cleaning removes as invalid, with a flag for each rule."""
    rules = validity_rules()
    return invalid_rows(raw, rules).select(*REVIEW_COLUMNS, *rules)


def list_investment_mismatches(raw: DataFrame) -> DataFrame:
    """List the responses whose reported investment per employee does not match the recomputed value."""
    return raw.filter(has_investment_mismatch()).select(
        RESPONSE_ID,
        "company_id",
        col(INVESTMENT).alias("reported"),
        recomputed_investment().alias("recomputed"),
    )


def describe_numeric_columns(raw: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, range and exact quartiles of every numeric column."""
    return describe(raw, numeric_columns(raw.schema)).select(
        col("measure").alias("column_name"), *SUMMARY_STAT_COLUMNS
    )


def compare_raw_and_clean_ranges(raw: DataFrame) -> DataFrame:
    """Compare raw and clean ranges. Deduplication does not affect min or max, so one scan of the raw rows gives both."""
    return compare_ranges(raw, RANGE_COMPARISON_COLUMNS, kept=~is_invalid())
