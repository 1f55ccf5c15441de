from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from tallyframe.operators import ordering
from tallyframe.operators.frequencies import value_counts, with_share
from tallyframe.operators.joins import enrich, join_lookup
from tallyframe.operators.ordering import first_rows, mid_ranks, with_position
from tallyframe.operators.panel import summarise_coverage, count_transitions
from tallyframe.runtime import SMALL_TABLE_SETTING, create_local_df, materialize
from tests.support import assert_rows_equal, get_executed_plan


def test_enrich_does_not_drop_or_duplicate_rows(spark, either_size):
    df = create_local_df(spark, [("a",), ("a",), ("A",), ("b",), (None,)], "key string")
    lookup_df = create_local_df(
        spark, [("a", 1), ("b", None), ("unused", 2), (None, 3)], "key string, x long"
    )
    enriched_df = enrich(df, lookup_df, "key")
    assert_rows_equal(
        enriched_df,
        [
            ("a", 1, True),
            ("a", 1, True),
            ("A", None, False),
            ("b", None, True),
            (None, None, False),
        ],
    )
    assert ("_salt" in get_executed_plan(enriched_df)) == (either_size == "large")


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(SMALL_TABLE_SETTING, "1000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 40_000, 1, 40).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(40_000).select(
        col("id").cast("int").alias("key"), col("id").alias("x")
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"])
    partition_counts = (
        joined_df.filter("x = key")
        .groupBy(spark_partition_id().alias("task"))
        .count()
        .collect()
    )
    assert sum(row_count for _, row_count in partition_counts) == 40_000
    assert max(row_count for _, row_count in partition_counts) < 10_000


@pytest.mark.parametrize(
    ("how", "wanted"), [("left", 6003), ("inner", 4001), ("semi", 4001), ("anti", 2002)]
)
def test_join_lookup_handles_matched_unmatched_and_null_hot_keys(
    spark, either_size, how, wanted
):
    keys = ["listed", "unlisted", None] * 2000 + ["rare", "stray", "other"]
    lookup_df = create_local_df(spark, [("listed",), ("rare",), (None,)], "key string")
    assert (
        join_lookup(
            create_local_df(spark, zip(keys), "key string"), lookup_df, ["key"], how
        ).count()
        == wanted
    )


def test_positions_are_consecutive_across_range_partitions(
    spark, either_size, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300).select("id", when(col("id") >= 100, "big").alias("group"))
    expected_grouped = [
        (i, "big", 300 - i) if i >= 100 else (i, None, 100 - i) for i in range(300)
    ]
    assert_rows_equal(with_position(df, [desc("id")], ["group"]), expected_grouped)
    assert_rows_equal(
        with_position(df.drop("group"), ["id"]), [(i, i + 1) for i in range(300)]
    )


def test_shares_sum_to_one_overall_and_within_groups(spark, either_size):
    counts_df = create_local_df(
        spark, [("a", 1), ("a", 3), (None, 4)], "g string, n long"
    )
    assert_rows_equal(
        with_share(counts_df, "n"), [("a", 1, 0.125), ("a", 3, 0.375), (None, 4, 0.5)]
    )
    assert_rows_equal(
        with_share(counts_df, "n", ["g"]),
        [("a", 1, 0.25), ("a", 3, 0.75), (None, 4, 1.0)],
    )


def test_value_counts_reports_zero_for_filtered_out_levels(spark):
    df = create_local_df(
        spark, [("kept",), ("kept",), ("gone",), (None,)], "level string"
    )
    assert_rows_equal(
        value_counts(df.filter("level = 'kept'"), "level", levels_from=df),
        [("kept", 2), ("gone", 0)],
    )


def test_first_rows_breaks_ties_by_remaining_columns(spark):
    df = create_local_df(
        spark,
        [(2, "a"), (1, "b"), (1, "B"), (1, None), (1, "B"), (None, "z")],
        "id long, text string",
    )
    assert_rows_equal(
        first_rows(df, 4), [(1, None, "z"), (2, 1, None), (3, 1, "B"), (4, 1, "B")]
    )
    assert_rows_equal(first_rows(df, 1), [(1, None, "z")])


def test_panel_transitions_require_consecutive_periods(spark):
    early = datetime(2024, 1, 1, tzinfo=UTC)
    late = datetime(2024, 1, 2, tzinfo=UTC)
    consecutive_rows = [
        (1, "a", None),
        (1, "b", early),
        (2, "a", early),
        (2, "d", late),
        (2, "c", late),
    ]
    rows = [*consecutive_rows, (5, "a", None), (7, "a", None)]
    df = create_local_df(
        spark,
        [(1, *row) for row in rows],
        "unit long, period long, state string, at timestamp",
    )
    assert_rows_equal(
        count_transitions(df, "unit", "period", "state", "at"), [("b", "c", 1, 1.0)]
    )
    assert_rows_equal(summarise_coverage(df, "unit", "period"), [(1, 1, 7, 4, 3, 2, 3)])


def test_tied_values_share_mid_rank_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [None] * 30 + [7] * 90 + [i // 3 for i in range(80)]
    non_null = [value for value in values if value is not None]
    ranks = {
        value: sum(other < value for other in non_null)
        + (non_null.count(value) + 1) / 2
        for value in non_null
    }
    df = create_local_df(spark, enumerate(values), "id long, x long")
    assert_rows_equal(
        mid_ranks(df, ["id", "x"]),
        [(i + 1.0, ranks.get(value)) for i, value in enumerate(values)],
    )


@pytest.mark.parametrize("n", [1000, 4000])
def test_mid_ranks_partition_size_stays_bounded_as_input_grows(
    spark, configure, monkeypatch, n
):
    def get_max_partition_size(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(ordering, "VALUES_PER_RANGE", 250)
    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    skewed_df = spark.range(n).select(
        "id", greatest("id", lit(n // 2 - 1)).alias("hot")
    )
    ranks_df = materialize(mid_ranks(skewed_df, ["id", "hot"]))
    assert_rows_equal(
        ranks_df,
        [(i + 1.0, i + 1.0 if i >= n // 2 else (n // 2 + 1) / 2) for i in range(n)],
    )
    assert get_max_partition_size(materialized_dfs[-1]) < 500
    assert get_max_partition_size(ranks_df) < 250
