"""Jobs that join the responses to the published country index and industry benchmark lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.joins import enrich, join_lookup, find_unmatched_keys
from tallyframe.operators.reshape import union_by_name
from tallyframe.operators.summary import compare_with_targets
from tallyframe.sources.store import Store
from tallyframe.survey.schema import MATURITY, PRODUCTIVITY
from tallyframe.survey.tables import (
    COUNTRY_INDEX,
    INDUSTRY_BENCHMARKS,
    read_clean,
    read_raw,
    read_table,
)

_LOOKUP_TABLE_BY_KEY = {"country": COUNTRY_INDEX, "industry": INDUSTRY_BENCHMARKS}
_BENCHMARK_COLUMN_BY_MEASURE = {
    "ai_adoption_rate": "benchmark_adoption_rate",
    MATURITY: "benchmark_maturity_score",
    PRODUCTIVITY: "benchmark_productivity_change",
}


def lookup_enriched_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the clean responses with country and industry lookup values and write the result."""
    enriched_df = read_clean(spark, data_dir)
    for join_key, table in _LOOKUP_TABLE_BY_KEY.items():
        enriched_df = enrich(enriched_df, read_table(spark, data_dir, table), join_key)
    match_flags = [f"{join_key}_matched" for join_key in _LOOKUP_TABLE_BY_KEY]
    reordered_df = enriched_df.select(
        *enriched_df.drop(*match_flags).columns, *match_flags
    )
    return (
        Store(spark, output_dir)
        .section("reports")
        .replace("enriched_responses", reordered_df)
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country and industry join keys that appear only in the responses or only in the lookup tables."""
    raw_df = read_raw(spark, data_dir)
    unmatched_df = union_by_name(
        *(
            find_unmatched_keys(raw_df, read_table(spark, data_dir, table), join_key)
            for join_key, table in _LOOKUP_TABLE_BY_KEY.items()
        )
    )
    status = when(col("in_lookup"), "no_responses").otherwise("not_in_lookup")
    return unmatched_df.select(
        "column_name", "key_value", status.alias("status"), "row_count"
    )


def industry_benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and the share of clean responses above the benchmark for each industry and measure."""
    clean_df = filter_complete_rows(
        read_clean(spark, data_dir, ["industry", *_BENCHMARK_COLUMN_BY_MEASURE]),
        ["industry"],
    )
    joined_df = join_lookup(
        clean_df, read_table(spark, data_dir, INDUSTRY_BENCHMARKS), ["industry"]
    )
    return compare_with_targets(
        joined_df, _BENCHMARK_COLUMN_BY_MEASURE, ["industry"]
    ).withColumnRenamed("target", "benchmark")
