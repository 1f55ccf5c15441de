import math
import re
from collections import Counter

import pytest

from tallyframe.llm.cross_entropy import (
    BIGRAM_PRIOR,
    UNIGRAM_PRIOR,
    cross_entropy_difference,
)
from tallyframe.runtime import create_local_df
from tests.llm.corpus import documents, ascii_lower, make_edge_case_rows, generate_text


def make_ids_df(spark, doc_ids):
    return create_local_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def reference_entropies(rows, target_ids):
    """Compute each document's leave-one-out cross-entropy under the target and full-corpus bigram models."""
    tokens = [re.findall(rb"[0-9a-z\x80-\xff]+", ascii_lower(text)) for _, text in rows]
    bigrams = [
        list(zip([None, *doc_tokens], [*doc_tokens, None])) if doc_tokens else []
        for doc_tokens in tokens
    ]
    vocab_size = len({word for doc_bigrams in bigrams for _, word in doc_bigrams})
    training_sets = [
        [i for i, row in enumerate(rows) if row[0] in target_ids],
        range(len(rows)),
    ]
    training_sizes = [
        sum(len(bigrams[i]) for i in indices) for indices in training_sets
    ]
    totals = {doc_id: [0, 0.0, 0.0] for doc_id, _ in rows}
    for i, (doc_id, _) in enumerate(rows):
        totals[doc_id][0] += len(bigrams[i])
        for model_index, indices in enumerate(training_sets):
            scale = training_sizes[0] / training_sizes[model_index]
            bigram_counts = Counter(
                bigram for j in indices if j != i for bigram in bigrams[j]
            )
            unigram_counts = Counter(word for _, word in bigram_counts.elements())
            n_tokens = unigram_counts.total()
            for context, word in bigrams[i]:
                unigram_prob = (scale * unigram_counts[word] + UNIGRAM_PRIOR) / (
                    scale * n_tokens + UNIGRAM_PRIOR * vocab_size
                )
                smoothed_count = (
                    scale * bigram_counts[context, word] + BIGRAM_PRIOR * unigram_prob
                )
                totals[doc_id][1 + model_index] -= math.log2(
                    smoothed_count / (scale * unigram_counts[context] + BIGRAM_PRIOR)
                )
    return {
        doc_id: (n, *(loss / n if n else None for loss in losses))
        for doc_id, (n, *losses) in totals.items()
    }


@pytest.mark.parametrize("frequent", [0, 25, 100_000])
def test_entropies_match_reference_regardless_of_broadcast_size(spark, frequent):
    rows = [
        (i, generate_text(i % 17, 20 + 3 * i, ("a", "B", "c,"))) for i in range(20)
    ] + make_edge_case_rows(100)
    target_ids = {0, 3, 4, 9, 17, 100, 107, 999}
    actual = cross_entropy_difference(
        documents(spark, rows), make_ids_df(spark, [*target_ids, 3, None]), frequent
    ).collect()
    expected = reference_entropies(rows, target_ids)
    assert len(actual) == len(expected)
    for row in actual:
        assert row[1:4] == pytest.approx(expected[row.doc_id], abs=1e-4)


def test_unseen_in_domain_documents_score_lowest(spark):
    rows = [
        (i, generate_text(i, 150, ("ab", "eb") if i % 2 else ("ko", "ku")))
        for i in range(40)
    ]
    scored_df = cross_entropy_difference(
        documents(spark, rows), make_ids_df(spark, range(1, 20, 2))
    ).filter("doc_id >= 20")
    assert all((row.score < 0) == (row.doc_id % 2 == 1) for row in scored_df.collect())


def test_handles_empty_target_and_empty_corpus(spark):
    assert (
        cross_entropy_difference(
            documents(spark, [(1, "a b"), (2, "a")]), make_ids_df(spark, [])
        )
        .first()
        .score
        == 0
    )
    assert (
        cross_entropy_difference(documents(spark, []), make_ids_df(spark, [1])).count()
        == 0
    )
