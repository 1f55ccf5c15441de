from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyframe.llm.sharding import (
    PLACEMENT_COLUMNS,
    Shard,
    assign_shards,
    compute_placement,
    build_uniform_tree,
    write_shards,
)
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree) -> Counter:
    shard_cols = [
        compute_placement(col("id"), tree)["shard"] for tree in (old_tree, new_tree)
    ]
    return Counter(
        {
            (old, new): count
            for old, new, count in spark.range(NUM_KEYS)
            .groupBy(*shard_cols)
            .count()
            .collect()
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(5, 0, 3, 4),
        Shard(5, 1, 4, 0),
    ]
    fractions = {
        old: count / NUM_KEYS
        for (old, new), count in count_shard_moves(spark, tree, tree[::-1]).items()
        if old == new
    }
    assert fractions == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 3: 0.4}, abs=0.01)


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    moved = {
        pair: n
        for pair, n in count_shard_moves(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        ).items()
        if len(set(pair)) > 1
    }
    assert {new for _, new in moved} == {8}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    tree = build_uniform_tree(8)
    reweighted_tree = [
        tree[0]._replace(weight=1.5),
        tree[1]._replace(weight=0.5),
        *tree[2:],
    ]
    assert {
        pair
        for pair in count_shard_moves(spark, tree, reweighted_tree)
        if len(set(pair)) > 1
    } == {(1, 0)}


def test_slots_are_unique_and_independent_of_partitioning(spark, tmp_path):
    rows = [*((i, "same") for i in range(300)), *make_edge_case_rows(1000)]
    sharded_df = assign_shards(documents(spark, rows), build_uniform_tree(8))
    actual = sharded_df.collect()
    assert sharded_df.columns[-4:] == list(PLACEMENT_COLUMNS) and len(
        set(sharded_df.columns)
    ) == len(sharded_df.columns)
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert {row.draw for row in actual} == {"extra"}
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    shard_sizes = Counter(row.shard for row in actual)
    assert {(row.shard, row.slot) for row in actual} == {
        (shard, i) for shard in range(8) for i in range(shard_sizes[shard])
    }
    assert sort_rows(actual) == sort_rows(
        assign_shards(documents(spark, rows[::-1], 7), build_uniform_tree(8)).collect()
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert pq.read_table(tmp_path / "shards/region=1/rack=0/shard=5")[
        "slot"
    ].to_pylist() == list(range(shard_sizes[5]))


def test_empty_input_returns_no_rows_and_invalid_trees_raise(spark):
    assert assign_shards(documents(spark, []), build_uniform_tree(8)).count() == 0
    for tree in (
        [],
        [Shard(0, 0, 0, 0)],
        [Shard(0, 0, 0, -1)],
        [Shard(0, 0, 0), Shard(1, 0, 0)],
    ):
        with pytest.raises(ValueError):
            compute_placement(lit(1), tree)
