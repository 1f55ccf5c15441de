"""End-to-end survey pipeline: ingest delivered files and write the tables, reports and a single-row findings summary.

The output directory contains four stores:

- ``intake``: the manifest, the failed deliveries and the rejected records;
- ``etl`` and ``elt``: the clean table produced by each load strategy, and the raw table;
- ``reports``: one table per report, and ``findings``.

Tables are overwritten atomically and never appended to, so an interrupted run can safely be restarted.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyframe.functions.columns import column
from tallyframe.operators.charts import pair_plot
from tallyframe.operators.correlation import correlation_grid, find_most_correlated_pair
from tallyframe.operators.ordering import first_rows
from tallyframe.operators.outliers import Fences, find_fences
from tallyframe.operators.reshape import as_matrix, combine_single_row_tables
from tallyframe.operators.structure import (
    describe_columns,
    rank_columns_by_missing_count,
)
from tallyframe.runtime import run_concurrently
from tallyframe.sources.deliveries import (
    LOADED_STATUSES,
    DeliveredFiles,
    read_delivery_folders,
)
from tallyframe.sources.store import Store
from tallyframe.survey import exploration, quality
from tallyframe.survey.cleaning import audit_cleaning
from tallyframe.survey.loading import (
    CLEAN_TABLE,
    CSV_NAME,
    MANIFEST_TABLE,
    RAW_TABLE,
    store_delivery_audit,
    load_etl_and_elt,
    parse_response_deliveries,
)
from tallyframe.survey.rules import RULE_COLUMNS
from tallyframe.survey.schema import (
    CORRELATED_MEASURES,
    HIGH_ADOPTION,
    PAIR_PLOT_MEASURES,
    PROFILE_MEASURES,
    RESPONSE_ID,
    RESPONSE_SCHEMA,
    SCORES,
    SKEWED_MEASURES,
    STAGE,
)

ReportBuilders = dict[str, Callable[[], DataFrame]]

# Columns the reports depend on. All others are optional when the schema comes from the file headers.
REQUIRED_COLUMNS = {
    *(RESPONSE_ID, "company_size", *quality.REVIEW_COLUMNS, *RULE_COLUMNS, *SCORES),
    *(*SKEWED_MEASURES, *CORRELATED_MEASURES, *PROFILE_MEASURES),
}


def run_study(
    spark: SparkSession,
    deliveries: str,
    output_dir: str | None,
    csv_name: str = CSV_NAME,
    own_layout: bool = False,
) -> DataFrame:
    """Run the study and return its findings.

    ``deliveries`` is either a directory containing a delivery, delivery subdirectories or both, or the path to a table
    of files, ending in ``.parquet``. Individual deliveries may fail, but if none has a readable ``csv_name``, the run
    aborts before overwriting any responses.

    Responses use the survey schema by default. With ``own_layout``, the columns come from the file headers instead:
    extra columns are stored, reported on and compared like any other, and are summarized in the findings.
    """
    output_store = Store(spark, output_dir)
    intake_store = output_store.section("intake")
    report_store = output_store.section("reports")
    is_table = deliveries.rstrip("/").endswith(".parquet")
    files = (
        DeliveredFiles(spark.read.parquet(deliveries))
        if is_table
        else read_delivery_folders(spark, deliveries)
    )

    parsed = parse_response_deliveries(files, csv_name)
    store_delivery_audit(parsed, intake_store)
    if (
        intake_store.read(MANIFEST_TABLE)
        .filter(col("status").isin(*LOADED_STATUSES))
        .isEmpty()
    ):
        raise FileNotFoundError(
            f"No folder in {deliveries} holds {csv_name}, either plain or archived."
        )
    accepted_df = parsed.in_own_layout() if own_layout else parsed.records().accepted()
    if missing := REQUIRED_COLUMNS.difference(accepted_df.columns):
        raise ValueError(
            f"The study needs the columns {sorted(missing)}, which no header in {deliveries} names."
        )

    load_etl_and_elt(accepted_df, output_store)
    raw_df = output_store.section("elt").read(RAW_TABLE)
    clean_df = output_store.section("etl").read(CLEAN_TABLE)
    findings_df = _extract_findings(write_reports(raw_df, clean_df, report_store))
    return report_store.replace(
        "findings",
        (
            _with_schema_findings(findings_df, raw_df, clean_df)
            if own_layout
            else findings_df
        ),
    )


def write_reports(
    raw_df: DataFrame, clean_df: DataFrame, store: Store
) -> dict[str, DataFrame]:
    """Write all reports for the stored raw and clean tables, and return the stored reports keyed by name."""
    fences, sample_df, crosstab_df = run_concurrently(
        store.spark,
        lambda: find_fences(clean_df, SKEWED_MEASURES),
        lambda: store.replace("plot_sample", exploration.draw_plot_sample(clean_df)),
        lambda: store.replace(
            "size_adoption_crosstab", exploration.size_crosstab(clean_df)
        ),
    )
    builders = {
        **_audit_reports(raw_df, clean_df),
        **_distribution_reports(raw_df, clean_df, fences),
        **_association_reports(clean_df, sample_df, crosstab_df),
    }
    reports = _store_reports(builders, store) | {
        "plot_sample": sample_df,
        "size_adoption_crosstab": crosstab_df,
    }
    return reports | _store_reports(_matrix_reports(reports), store)


def _store_reports(builders: ReportBuilders, store: Store) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return store.replace(name, builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(
                store.spark, *(partial(write_report, name) for name in builders)
            ),
        )
    )


def _matrix_reports(reports: Mapping[str, DataFrame]) -> ReportBuilders:
    """Return builders that pivot reports to wide format for readability."""
    pivot_correlations = partial(
        as_matrix,
        reports["correlation_matrix"],
        "measure_a",
        "measure_b",
        CORRELATED_MEASURES,
    )
    pivot_profile = partial(
        as_matrix, reports["stage_profile"], STAGE, "measure", PROFILE_MEASURES
    )
    pivot_crosstab = partial(
        as_matrix,
        reports["size_adoption_crosstab"],
        "company_size",
        HIGH_ADOPTION,
        [False, True],
    )
    return {
        "wide_correlations": partial(pivot_correlations, "r"),
        "wide_stage_means": partial(pivot_profile, "mean"),
        "wide_stage_scores": partial(pivot_profile, "z"),
        "wide_observed_counts": lambda: pivot_crosstab("observed").fillna(0),
        "wide_expected_counts": lambda: pivot_crosstab("expected").fillna(0),
    }


def _audit_reports(raw_df: DataFrame, clean_df: DataFrame) -> ReportBuilders:
    return {
        "raw_numeric_summary": lambda: quality.describe_numeric_columns(raw_df),
        "raw_quality_audit": lambda: quality.audit_responses(raw_df),
        "cleaning_audit": lambda: audit_cleaning(raw_df, clean_df),
        "preview_rows": lambda: first_rows(raw_df),
        "column_structure": lambda: describe_columns(raw_df),
        "missing_values": lambda: rank_columns_by_missing_count(raw_df),
        "range_comparison": lambda: quality.compare_raw_and_clean_ranges(raw_df),
    }


def _distribution_reports(
    raw_df: DataFrame, clean_df: DataFrame, fences: Mapping[str, Fences]
) -> ReportBuilders:
    return {
        "box_summaries": lambda: exploration.compute_box_plot_stats(clean_df),
        "descriptive_summary": lambda: exploration.summarise_measures(clean_df),
        "histograms_before_after": lambda: exploration.compare_histograms(
            raw_df, clean_df
        ),
        "high_adoption_shares": lambda: exploration.compute_adoption_shares(clean_df),
        "stage_counts": lambda: exploration.count_stages(raw_df, clean_df),
        "outlier_investigation": lambda: exploration.count_outliers(clean_df, fences),
        "sensitivity_capped_view": lambda: exploration.capped_view(clean_df, fences),
    }


def _association_reports(
    clean_df: DataFrame, sample_df: DataFrame, crosstab_df: DataFrame
) -> ReportBuilders:
    return {
        "high_adoption_by_size": lambda: exploration.adoption_by_size(clean_df),
        "correlation_matrix": lambda: correlation_grid(clean_df, CORRELATED_MEASURES),
        "strongest_correlation": lambda: find_most_correlated_pair(
            clean_df, CORRELATED_MEASURES
        ).drop("n"),
        "stage_profile": lambda: exploration.profile_stages(clean_df),
        "pair_grid": lambda: pair_plot(sample_df, PAIR_PLOT_MEASURES, HIGH_ADOPTION),
        "scatter_jitter_points": lambda: exploration.scatter_points(sample_df),
        "maturity_welch_test": lambda: exploration.run_maturity_difference_test(
            clean_df
        ),
        "size_chi_square_test": lambda: exploration.run_size_independence_test(
            crosstab_df
        ),
    }


def _extract_findings(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Extract the key metrics from the stored reports into a single row."""
    audit_totals = [
        F.max(when(col("check_name") == check, col("value"))).cast("long").alias(check)
        for check in ("rows", "duplicate_rows", "invalid_rows", "investment_mismatches")
    ]
    high_adoption_share = F.sum(when(col(HIGH_ADOPTION), col("share")).otherwise(0.0))
    metrics_df = combine_single_row_tables(
        reports["raw_quality_audit"].agg(*audit_totals),
        reports["high_adoption_shares"].agg(
            high_adoption_share.alias("high_adoption_share")
        ),
        reports["outlier_investigation"],
        reports["strongest_correlation"],
        reports["maturity_welch_test"].select(
            "t_statistic", col("reject_null").alias("maturity_differs")
        ),
        reports["size_chi_square_test"].select(
            "chi2", col("reject_null").alias("size_associated")
        ),
    )
    return metrics_df.select(
        col("rows").alias("raw_rows"),
        "clean_rows",
        "duplicate_rows",
        "invalid_rows",
        "investment_mismatches",
        "high_adoption_share",
        "any_flagged",
        "zscore_flagged",
        "measure_a",
        "measure_b",
        "r",
        "t_statistic",
        "maturity_differs",
        "chi2",
        "size_associated",
    )


def _with_schema_findings(
    findings_df: DataFrame, raw_df: DataFrame, clean_df: DataFrame
) -> DataFrame:
    """Add the raw and clean column counts, and the names, types and total non-null count of the extra columns."""
    extra_columns = set(raw_df.columns) - set(RESPONSE_SCHEMA.names)
    extra_dtypes = {
        name: dtype for name, dtype in sorted(clean_df.dtypes) if name in extra_columns
    }
    non_null_count = sum(
        (count(column(name)) for name in extra_dtypes), lit(0).cast("long")
    )
    return combine_single_row_tables(
        findings_df, clean_df.agg(non_null_count.alias("extra_values"))
    ).select(
        "raw_rows",
        lit(len(raw_df.columns)).alias("raw_columns"),
        "clean_rows",
        lit(len(clean_df.columns)).alias("clean_columns"),
        lit("|".join(f"{name}:{dtype}" for name, dtype in extra_dtypes.items())).alias(
            "extra_columns"
        ),
        "extra_values",
        *findings_df.drop("raw_rows", "clean_rows").columns,
    )
