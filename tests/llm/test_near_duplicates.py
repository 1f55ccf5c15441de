import itertools
import random

import numpy as np
import pytest

from tallyframe.llm.components import connected_components
from tallyframe.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    compute_band_keys,
    estimate_jaccard,
    compute_registers,
)
from tallyframe.llm.near_duplicates import SimilarityRule, find_near_duplicates
from tallyframe.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    ascii_lower,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows, rule):
    def extract_shingles(text):
        words = ascii_lower(text).split()
        starts = range(max(len(words) - rule.shingle_words + 1, bool(words)))
        return {tuple(words[start : start + rule.shingle_words]) for start in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = itertools.combinations(candidates, 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= rule.percent * len(a | b)
    ]
    roots = reference_component_roots([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def test_duplicate_groups_match_brute_force_reference(spark, either_size):
    rng = random.Random(3)
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: apply_random_edits(text, 2, rng),
            initial=generate_text(1, 120),
        )
    )
    variants = [
        apply_random_edits(generate_text(2, 100), rng.randint(0, 7), rng)
        for _ in range(90)
    ]
    boundary_cases = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "Solo",
        "solo ",
        "ÉTÉ",
        "été",
    ]
    texts = [
        *edit_chain,
        *variants,
        *boundary_cases,
        *(f"{generate_text(3, 60)} {generate_text(i, 12)}" for i in range(10, 40)),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -20),
        *make_edge_case_rows(1000),
        (2000, apply_random_edits(make_edge_case_rows(1000)[6][1], 200, rng)),
    ]
    rule, block_shingles = (
        (SimilarityRule(5), 1 << 19)
        if either_size == "small"
        else (SimilarityRule(2), 900)
    )

    actual = find_near_duplicates(
        documents(spark, rows), rule, block_shingles
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_duplicate_groups(rows, rule))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
        (500, 100),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def make_overlapping_sketches(size, n_shared, n_pairs):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (n_pairs, 2, size), np.uint64
    )
    hashes[:, 1, :n_shared] = hashes[:, 0, :n_shared]
    return compute_registers(
        ShingleSets(hashes.ravel(), np.full(2 * n_pairs, size))
    ).reshape(n_pairs, 2, BUCKETS)


@pytest.mark.parametrize("size", [9, 90, 900, 9000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(size):
    sketches = make_overlapping_sketches(size, size * 8 // 9, 200)
    rule = SimilarityRule()
    estimates = np.concatenate(
        [
            estimate_jaccard(pair[0], size, pair[1:], np.array([size]))
            for pair in sketches
        ]
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.min() >= rule.lowest_estimate
    assert (
        (
            compute_band_keys(sketches[:, 0], rule.band_rows)
            == compute_band_keys(sketches[:, 1], rule.band_rows)
        )
        .any(axis=1)
        .all()
    )


def test_collision_correction_removes_bias_for_disjoint_sets():
    sketches = make_overlapping_sketches(3000, 0, 200).reshape(-1, BUCKETS)
    comparisons = [
        (sketch, sketches[i + 1 :]) for i, sketch in enumerate(sketches[:-1])
    ]
    collision_rate = np.concatenate(
        [(others == sketch).mean(axis=1) for sketch, others in comparisons]
    ).mean()
    corrected = np.concatenate(
        [
            estimate_jaccard(sketch, 3000, others, np.full(len(others), 3000))
            for sketch, others in comparisons
        ]
    )
    assert collision_rate > 1e-4 and abs(corrected.mean()) < collision_rate / 10
