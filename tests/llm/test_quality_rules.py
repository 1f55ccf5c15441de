import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyframe.llm.quality_rules import (
    jensen_shannon_distance,
    apply_quality_rules,
    build_language_references,
)
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(doc_id, text, *_):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def reference_jensen_shannon_distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob) for count, prob in zip(counts, reference_probs)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / sum(pair)) for pair in pairs for x in pair if x) / 2
    )


def generate_sentence(seed, n_words, stopwords=("the", "of", "and", "to")):
    rng = random.Random(seed)
    words = generate_text(
        seed, n_words, [a + b for a in "bdklmnprs" for b in "aeiou"]
    ).split()
    return (
        " ".join(
            rng.choice(stopwords) if rng.random() < 0.4 else word for word in words
        ).capitalize()
        + "."
    )


def run_quality_rules(spark, rows):
    docs = documents(spark, rows)
    return apply_quality_rules(docs, build_language_references(docs))


def test_quality_counts_match_reference(spark, either_size):
    rng = random.Random(6)
    fragments = [
        "a",
        "b",
        "a b a",
        "É<>",
        "#1",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "x y",
        "😀|",
    ]
    rows = [
        (
            i,
            " ".join(rng.choices(fragments, k=rng.randint(1, 80))),
            rng.choice(["en", None]),
        )
        for i in range(80)
    ]
    rows += [
        (90, "w " * 6),
        (91, "w " * 5),
        (92, "a b c d e x a b c d e " + generate_text(1, 39)),
        *make_edge_case_rows(100),
    ]
    actual = run_quality_rules(spark, rows).collect()
    assert sort_rows(row[: len(BASE_COLUMNS)] for row in actual) == sort_rows(
        reference_quality_counts(*row) for row in rows
    )
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in actual
    )


def test_rejects_texts_that_diverge_from_language_distribution(spark):
    rows = [(i, generate_sentence(i, 12 + 5 * i), "en") for i in range(80)]
    rows += [
        (100 + i, generate_sentence(i, 150, ("der", "die", "und")), "de")
        for i in range(30)
    ]
    # Synthetic test data: deliberately corrupted texts.
    corrupted = {
        200: generate_sentence(200, 200).upper(),
        201: generate_sentence(201, 200).replace(" ", "### "),
        202: generate_sentence(
            202, 300, [f"term{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
        ),
        203: generate_sentence(203, 200, ("der", "die", "und")),
    }
    exempt_rows = [
        (300, "A B C D E F G H I J K", "en"),
        (301, corrupted[203], None),
        (302, corrupted[200], "rare"),
    ]
    actual = run_quality_rules(
        spark,
        [*rows, *((i, text, "en") for i, text in corrupted.items()), *exempt_rows],
    ).collect()
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == set(corrupted)


def test_language_references_and_word_distance_match_hand_computed_values(spark):
    docs = documents(
        spark,
        [
            (1, "a " * 1500 + "b " * 500, "x"),
            (2, "a c c d " * 25, "x"),
            (3, "c " * 450, "x"),
        ],
    )
    references = build_language_references(docs, common_words=2)
    word_probs = [1525 / 2550, 500 / 2550, 525 / 2550]
    assert references.first()[:4] == ("x", 2550, ["a", "b"], pytest.approx(word_probs))
    assert references.first().class_shares == [0.5, 0.5, 0, 0, 0, 0, 0, 0]
    row = apply_quality_rules(docs, references).filter("doc_id = 2").first()
    assert (row.class_distance, row.word_distance) == (
        0,
        pytest.approx(reference_jensen_shannon_distance([25, 0, 75], word_probs)),
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    cases = [([2, 2], [0.5, 0.5]), ([3, 0], [0.0, 1.0]), ([0, 0], [0.5, 0.5])]
    assert spark.range(1).select(
        *(jensen_shannon_distance(lit(a), lit(b)) for a, b in cases)
    ).first() == (0, 1, None)


def test_empty_input_returns_no_rows(spark):
    assert run_quality_rules(spark, []).count() == 0
