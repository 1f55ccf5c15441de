from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm import mixing
from tallyframe.llm.jobs import cycling_weights
from tallyframe.llm.mixing import allocate_capped_targets, plan_mix, sainte_lague
from tests.llm.corpus import (
    documents,
    ascii_lower,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


@given(
    st.lists(st.integers(0, 45), min_size=1, max_size=8).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert sainte_lague(np.array(votes, float), seats).tolist() == expected


def test_sainte_lague_is_exact_for_large_totals():
    assert sainte_lague(np.array([1.0, 2.0, 3.0]), 6 * 10**11 + 1).tolist() == [
        10**11,
        2 * 10**11,
        3 * 10**11 + 1,
    ]


def test_redistributes_allocation_above_cap():
    assert allocate_capped_targets(
        np.array([1.0, 2, 3]), np.array([900, 300, 30]), 600
    ).tolist() == [270, 300, 30]
    assert allocate_capped_targets(
        np.array([1.0, 0]), np.array([10, 900]), 600
    ).tolist() == [10, 0]


def test_mix_meets_source_targets_with_full_blocks(spark, either_size):
    rows = [
        (i, generate_text(i, 5 + i % 90), None, "B" if i % 5 == 0 else "a")
        for i in range(150)
    ]
    rows += [
        (200, generate_text(200, 10), None, "é"),
        (201, None, None, "ü"),
        *make_edge_case_rows(300),
    ]
    mix = plan_mix(documents(spark, rows), cycling_weights, block_words=16, shards=3)
    actual = mix.documents.collect()
    segments = mix.blocks().collect()
    assert sort_rows((row.doc_id, row.size) for row in actual) == sort_rows(
        (r[0], len(ascii_lower(r[1]).split())) for r in rows
    )
    assert all(0 <= row.taken <= 3 * row.size for row in actual)

    sizes = Counter()
    sampled_words = Counter()
    words_by_block = Counter()
    words_by_doc = Counter()
    for row in actual:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        words_by_doc[row.doc_id] += row.taken
    targets = {"B": 3 * sizes["B"], "a": 3 * sizes["a"], "é": 30, "ü": 0}
    targets[None] = sizes.total() - sum(targets.values())
    assert {row.source: (row.source_size, row.target) for row in actual} == {
        s: (sizes[s], targets[s]) for s in targets
    }
    assert all(
        abs(sampled_words[source] - target) <= 16 for source, target in targets.items()
    )

    for segment in segments:
        words_by_block[segment.source, segment.shard, segment.block] += segment.n_words
        words_by_doc[segment.doc_id] -= segment.n_words
    assert not any(words_by_doc.values())
    assert {
        n_words
        for (source, *_), n_words in words_by_block.items()
        if source in ("a", None)
    } == {16}
    quotas = Counter(
        {(row.source, row.shard): row.blocks for row in mix.quotas().collect()}
    )
    assert quotas == Counter(key[:2] for key in words_by_block)
    assert all(
        abs(n_blocks - targets[source] / 16 / 3) <= 2
        for (source, _), n_blocks in quotas.items()
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [(i, generate_text(i, 32), None, "ab"[i % 2]) for i in range(60)]

    def collect_mix(num_partitions, seed):
        return sort_rows(
            plan_mix(
                documents(spark, rows, num_partitions), {"a": 1, "b": 3}, seed=seed
            ).documents.collect()
        )

    assert collect_mix(1, seed=0) == collect_mix(5, seed=0) != collect_mix(5, seed=1)


def test_apply_upsamples_and_drops_whole_rows(spark):
    rows = [
        (1, "a b", None, "x"),
        (2, "c d", None, "y"),
        (2, "c d", None, "y"),
        (None, "e f", None, "y"),
    ]
    docs_df = documents(spark, [*rows, (3, None, None, "y")])
    mixed_df = plan_mix(docs_df, {"y": 1}, budget_share=1.5, block_words=1).apply(
        docs_df
    )
    assert mixed_df.columns == docs_df.columns
    assert sort_rows(row[:4] for row in mixed_df.collect()) == sort_rows(2 * rows[1:])


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    empty_df = documents(spark, [])
    assert plan_mix(empty_df, cycling_weights).apply(empty_df).count() == 0
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources"):
        plan_mix(
            documents(spark, [(1, "a", None, "x"), (2, "b", None, "y")]),
            cycling_weights,
        )
