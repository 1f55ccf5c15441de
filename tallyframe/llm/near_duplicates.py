"""Cluster near-duplicate documents with HyperMinHash LSH, verifying every edge by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. Documents that share a band key form a bucket, and each is compared with the bucket's leader (its lowest id). This
   resolves a large cluster of duplicates in linear time.
3. If a bucket still spans several components, its remaining cross-component pairs are compared, so none is missed.

Comparisons run in tiles of bounded size. Each tile is first screened on sketches, and full shingle sets are loaded only
for the documents that pass. A tile emits just enough edges to connect its components, never all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyframe.llm.batches import (
    to_list_array,
    counts_to_offsets,
    chunk_batches,
    positions_within_groups,
)
from tallyframe.llm.components import connected_components
from tallyframe.llm.hyperminhash import (
    BUCKETS,
    compute_band_keys,
    estimate_jaccard,
    compute_registers,
    build_shingle_sets,
)
from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import register_module_by_value, materialize_to_parquet

register_module_by_value(__name__)

# Probability that a pair exactly at the threshold shares no LSH band. It drops sharply for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-5
# Screening rejects a pair only if its Jaccard estimate is this many standard errors below the threshold.
SCREEN_STD_ERRORS = 5
# Approximate maximum number of documents per block (one side of a tile).
BLOCK_DOCUMENTS = 512


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles have at least one word, and the overlap lies above 0 and up to 100 percent."
            )

    @property
    def band_rows(self) -> int:
        """The largest number of registers per band that meets ``FALSE_NEGATIVE_RATE``, minimising false positives."""
        threshold = self.percent / 100
        return max(
            (
                rows
                for rows in range(1, 33)
                if (1 - threshold**rows) ** (BUCKETS // rows) <= FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @property
    def lowest_estimate(self) -> float:
        """The minimum Jaccard estimate that qualifies a pair for exact verification."""
        threshold = self.percent / 100
        return (
            threshold
            - SCREEN_STD_ERRORS * math.sqrt(threshold * (1 - threshold) / BUCKETS)
            - 1 / BUCKETS
        )


def _compute_sketches(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = build_shingle_sets(chunk["text"], rule.shingle_words)
            registers = compute_registers(shingle_sets)
            bands = compute_band_keys(registers, rule.band_rows)
            hashes_per_doc = np.split(
                shingle_sets.hashes, counts_to_offsets(shingle_sets.sizes)[1:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": [
                        blake2b(hashes, digest_size=16).digest()
                        for hashes in hashes_per_doc
                    ],
                    "registers": [row.tobytes() for row in registers],
                    "bands": to_list_array(
                        bands.ravel(), np.full(len(bands), bands.shape[1])
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, registers binary, bands array<long>",
    )


def _compute_shingles(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = build_shingle_sets(chunk["text"], rule.shingle_words)
            packed_sets = [
                hashes.tobytes()
                for hashes in np.split(
                    shingle_sets.hashes, counts_to_offsets(shingle_sets.sizes)[1:-1]
                )
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": packed_sets})

    return docs.mapInArrow(shingle_batches, "doc_id long, shingles binary")


def _screen_candidates(tile: pa.Table, rule: SimilarityRule) -> np.ndarray:
    """Return a mask of documents in candidate pairs. Pairs sharing an earlier band are left to that band's tile."""
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(len(tile), BUCKETS)
    earlier_bands = (
        tile["bands"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)[:, : tile["band"][0].as_py()]
    )
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    compared = np.zeros(len(tile), bool)
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        compared[probe] = True
        passes_size_filter = 100 * np.minimum(
            sizes, sizes[probe]
        ) >= rule.percent * np.maximum(sizes, sizes[probe])
        candidates = np.flatnonzero(
            passes_size_filter & ~compared & (components != components[probe])
        )
        estimates = estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= rule.lowest_estimate]
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[probe]).all(axis=1)
        ]
        is_candidate[candidates] = True
        is_candidate[probe] |= len(candidates) > 0
    return is_candidate


def _verify_candidates(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Compare each probe with documents in other components by exact Jaccard, and return edges that merge matches."""
    packed_sets = tile["shingles"].to_pylist()
    sizes = np.array([len(packed_set) // 8 for packed_set in packed_sets])
    offsets = counts_to_offsets(sizes)
    encoded = pa.array(
        np.frombuffer(b"".join(packed_sets), np.int64)
    ).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    in_probe = np.zeros(len(encoded.dictionary), bool)
    components = tile["component"].to_numpy()
    roots, compared = components.copy(), sizes == 0
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        compared[probe] = True
        candidates = np.flatnonzero(~compared & (roots != roots[probe]))
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        candidate_sizes = sizes[candidates]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingles[
                np.repeat(offsets[candidates], candidate_sizes)
                + positions_within_groups(candidate_sizes)
            ]
        ]
        in_probe[probe_shingles] = False
        n_shared = np.diff(
            counts_to_offsets(is_shared)[counts_to_offsets(candidate_sizes)]
        )
        matched_roots = roots[
            [
                probe,
                *candidates[
                    100 * n_shared
                    >= rule.percent * (len(probe_shingles) + candidate_sizes - n_shared)
                ],
            ]
        ]
        roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return pa.table(
        {"node": components[components != roots], "root": roots[components != roots]}
    )


def _find_edges(
    tiles: DataFrame, sketches: DataFrame, docs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find edges between components within each tile. ``tiles`` has (tile, band, doc_id, component, probe)."""
    candidate_schema = StructType.fromDDL(
        "tile long, doc_id long, component long, probe boolean"
    )
    candidates = materialize_to_parquet(
        tiles.join(sketches.drop("digest"), "doc_id")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: tile.select(candidate_schema.names).filter(
                _screen_candidates(tile, rule)
            ),
            candidate_schema,
        )
    )
    candidate_docs = join_lookup(
        docs,
        materialize_to_parquet(candidates.select("doc_id").distinct()),
        ["doc_id"],
        "semi",
    )
    with_shingles = candidates.hint("shuffle_hash").join(
        _compute_shingles(candidate_docs, rule), "doc_id"
    )
    return with_shingles.groupBy("tile").applyInArrow(
        lambda tile: _verify_candidates(tile, rule), "node long, root long"
    )


def _get_bucket_members(distinct_sketches: DataFrame, block_shingles: int) -> DataFrame:
    """Return (bucket, band, doc_id, load, leader) for multi-document buckets. ``load`` is a fraction of a block."""
    load = least(
        greatest(col("n_shingles") / block_shingles, lit(1 / BLOCK_DOCUMENTS)), lit(1.0)
    )
    entries = distinct_sketches.select(
        "doc_id",
        load.cast("decimal(7, 6)").alias("load"),
        posexplode("bands").alias("band", "bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    return materialize_to_parquet(
        join_lookup(
            entries,
            materialize_to_parquet(buckets.filter("members > 1").drop("members")),
            ["bucket"],
            "inner",
        )
    )


def _block_id(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per leader and block of documents sharing a bucket with it, using the leader as the probe."""
    followers = (
        members.filter("doc_id != leader").select("leader", "doc_id", "load").distinct()
    )
    leaders = materialize_to_parquet(
        followers.groupBy("leader").agg(
            ceil(F.sum("load")).cast("long").alias("blocks")
        )
    )
    block_assignments = join_lookup(followers, leaders, ["leader"]).select(
        "leader", "doc_id", _block_id("blocks").alias("block")
    )
    probes = leaders.selectExpr(
        "leader", "leader AS doc_id", "explode(sequence(0L, blocks - 1)) AS block"
    )
    return block_assignments.unionByName(probes).selectExpr(
        "xxhash64(leader, block) AS tile",
        "0 AS band",
        "doc_id",
        "doc_id AS component",
        "doc_id = leader AS probe",
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair the blocks outside each bucket's largest component with each other and with the blocks inside it."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        max_by("component", struct("load", "component")).alias("largest"),
        ceil(F.max("load")).cast("long").alias("inside"),
        ceil(F.sum("load") - F.max("load")).cast("long").alias("outside"),
    )
    is_outside = col("component") != col("largest")
    block = when(is_outside, _block_id("outside")).otherwise(
        col("outside") + _block_id("inside")
    )
    n_partners = col("outside") + when(is_outside, col("inside")).otherwise(0)
    return (
        join_lookup(
            members,
            materialize_to_parquet(bucket_stats.filter("outside > 0")),
            ["bucket"],
            "inner",
        )
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn(
            "tile",
            xxhash64("bucket", least("block", "partner"), greatest("block", "partner")),
        )
        .selectExpr("tile", "band", "doc_id", "component", "block <= partner AS probe")
    )


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = join_lookup(
        df, roots.select(col("node").alias(node_col), "root"), [node_col]
    )
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) per row, labelling each connected component by its lowest id.

    Text is split on whitespace and ASCII letters are lowercased. Rows with a null id or with null, empty or blank text
    never match and are kept. Long texts are not truncated, and the threshold is inclusive. Rows with the same id count
    as one document and share a component. ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize_to_parquet(_compute_sketches(docs, rule))
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    digest_groups = (
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    canonical_ids = materialize_to_parquet(digest_groups.filter("n > 1").drop("n"))
    with_canonical_id = join_lookup(sketches, canonical_ids, ["digest"]).withColumn(
        "original", coalesce(when(is_matchable, col("first")), "doc_id")
    )
    distinct_sketches = with_canonical_id.filter(
        is_matchable & (col("doc_id") == col("original"))
    ).select(sketches.columns)

    members = _get_bucket_members(distinct_sketches, block_shingles)
    candidates = materialize_to_parquet(
        join_lookup(
            sketches,
            materialize_to_parquet(members.select("doc_id").distinct()),
            ["doc_id"],
            "semi",
        )
    )
    roots = connected_components(
        _find_edges(_build_leader_tiles(members), candidates, docs, rule)
    )
    remaining_tiles = _build_remaining_tiles(
        _with_root(members, roots, "doc_id", "component")
    )
    roots = connected_components(
        roots.unionByName(_find_edges(remaining_tiles, candidates, docs, rule))
    )
    return _with_root(with_canonical_id, roots, "original", "component_id").select(
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )
