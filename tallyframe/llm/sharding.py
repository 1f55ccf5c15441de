"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, a hash of the document id and child id gives every child an exponentially distributed score whose rate
is its weight, and the lowest score is selected. A child's score is independent of its siblings, so rows only move into
or out of a subtree whose weight changed. This is the straw selection of Weil et al., "CRUSH" (2006).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    get,
    inline,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallyframe.llm.numbering import with_offset
from tallyframe.llm.text import let

PLACEMENT_COLUMNS = ("region", "rack", "shard", "slot")


class Shard(NamedTuple):
    """A leaf of the placement tree. Rack ids are scoped to their region; shard ids are globally unique."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region moves rows into that
    region.
    """
    return [
        Shard(*divmod(shard // shards_per_rack, racks_per_region), shard)
        for shard in range(n_shards)
    ]


def _subtrees_literal(leaves: Sequence[Shard], level: int) -> Column:
    """Return the subtrees at ``level`` as an array literal of (number, weight, children) structs."""
    leaves_by_node: dict[int, list[Shard]] = {}
    for leaf in leaves:
        leaves_by_node.setdefault(leaf[level], []).append(leaf)
    nodes = []
    for node_id, node_leaves in sorted(leaves_by_node.items()):
        fields = [
            lit(node_id).alias("number"),
            lit(math.fsum(leaf.weight for leaf in node_leaves)).alias("weight"),
        ]
        nodes.append(
            struct(
                *fields,
                *(
                    [_subtrees_literal(node_leaves, level + 1).alias("children")]
                    if level < 2
                    else []
                )
            )
        )
    return array(*nodes)


def _select_child(children: Column, key_hash: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["number"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (-log(uniform) / child["weight"]).alias("wait"), index.alias("place")
        )

    return get(children, array_min(transform(children, score_child))["place"])


def compute_placement(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the (region, rack, shard) for a key. Null keys are assigned too; zero-weight shards receive no rows."""
    if len({leaf.shard for leaf in tree}) < len(tree) or not all(
        0 <= leaf.weight < math.inf for leaf in tree
    ):
        raise ValueError(
            "Shards need distinct numbers and finite weights of 0 or more."
        )
    leaves = [leaf for leaf in tree if leaf.weight > 0]
    if not leaves:
        raise ValueError("At least one shard needs a positive weight.")

    def descend(children: Column, path: list[Column]) -> Column:
        selected = _select_child(children, xxhash64(lit(seed), key, *path))
        if len(path) == 2:
            return struct(
                path[0].alias("region"),
                path[1].alias("rack"),
                selected["number"].alias("shard"),
            )
        return let(
            selected, lambda node: descend(node["children"], [*path, node["number"]])
        )

    return descend(_subtrees_literal(leaves, 0), [])


def assign_shards(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` to every row, replacing existing columns with those names.

    For a given seed, the shard depends only on ``doc_id`` and the tree, so null, empty and long texts need no special
    handling. ``slot`` is a contiguous 0-based index within each shard, in seeded random order. Rows with the same id,
    including null, share a shard and get distinct slots.
    """
    doc_id = col("doc_id").cast("long")
    sharded = docs.select(
        struct("*").alias("row"),
        inline(array(compute_placement(doc_id, tree, seed))),
        xxhash64(doc_id, lit(seed)).alias("draw"),
    )
    indexed = with_offset(
        sharded, "shard", "draw", [xxhash64(col("row").cast("string"))], lit(1)
    )
    input_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in PLACEMENT_COLUMNS
    ]
    return indexed.select(
        *input_columns, "region", "rack", "shard", col("offset").alias("slot")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by region, rack and shard. Each file holds a sorted slot range."""
    sorted_df = sharded.repartitionByRange(*PLACEMENT_COLUMNS).sortWithinPartitions(
        *PLACEMENT_COLUMNS
    )
    sorted_df.write.partitionBy("region", "rack", "shard").parquet(output_dir)
