import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm.batches import LETTERS_AND_DIGITS, split_words
from tallyframe.llm.decontamination import find_contamination, choose_kgram_size, winnow
from tallyframe.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    ascii_lower,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def reference_tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", ascii_lower(text)))


def reference_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids - {None})
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids)
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def test_contamination_matches_brute_force_reference(spark, either_size):
    rng = random.Random(5)
    items = [
        (i, generate_text(i, length))
        for i, length in enumerate([40, 13, 14, 12, 5, 2, 30, 30, 30, 30, 30, 30])
    ]
    items += [
        (20, "Lonely!"),
        (21, "ha " * 30),
        (22, None),
        (23, "?!"),
        (None, generate_text(24, 20)),
    ]
    items += [items[0], (25, items[1][1])]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, rng.randint(0, 10)])
        return (
            rng.choice([" ", ", ", "-\n"])
            .join(words[start : start + rng.choice([4, 12, 13, 14, 40])])
            .title()
        )

    rows = [
        (
            i,
            f"{sample_excerpt()} {generate_text(100 + i, rng.choice([0, 3, 400]))} {sample_excerpt()}",
        )
        for i in range(120)
    ]
    item_words = items[1][1].split()
    rows += [
        (200, " ".join(item_words[:6])),
        (201, " ".join(item_words[6:])),
        *make_edge_case_rows(300),
    ]
    rows += [(202, items[1][1] + " q" * 247), (203, items[1][1] + " q" * 248)]

    actual = (
        find_contamination(documents(spark, rows, 1), benchmark(spark, items))
        .drop("spans")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(reference_contamination(rows, items))


def test_spans_cover_matched_word_positions(spark):
    item = generate_text(1, 20)
    result_df = find_contamination(
        documents(spark, [(1, f"x y {item} z {item} {item}")]),
        benchmark(spark, [(7, item)]),
    )
    assert result_df.first().spans == [(2, 22), (23, 63)]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")])).count()
        == 0
    )
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).first() == (1, 2, 0, [], [], False)


@given(st.lists(st.sampled_from("abc"), min_size=13, max_size=60), st.integers(1, 13))
def test_document_fingerprints_include_every_window_fingerprint(words, window_size):
    def get_fingerprints(tokens):
        return list(
            zip(
                *winnow(
                    split_words(pa.array([" ".join(tokens)]), LETTERS_AND_DIGITS),
                    window_size,
                )
            )
        )

    doc_fingerprints = get_fingerprints(words)
    for start in range(len(words) - window_size + 1):
        [(offset, fingerprint)] = get_fingerprints(words[start : start + window_size])
        assert (start + offset, fingerprint) in doc_fingerprints


def test_winnowing_has_expected_fingerprint_density():
    positions, _ = winnow(
        split_words(pa.array([generate_text(1, 20_000)]), LETTERS_AND_DIGITS), 13
    )
    assert len(positions) / 20_000 == pytest.approx(
        2 / (13 - choose_kgram_size(13) + 2), abs=0.02
    )
