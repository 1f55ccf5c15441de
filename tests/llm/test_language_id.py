from dataclasses import astuple

import numpy as np
import pytest

from tallyframe.llm.byte_gru import PADDING, ByteGru
from tallyframe.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

# Synthetic languages. The first two have identical character frequencies and differ only in character order.
SYLLABLES = {"up": ("abc", "de"), "down": ("cba", "ed"), "greek": ("αβ", "γο", "δι")}


@pytest.fixture
def network():
    return ByteGru(
        *(
            param.astype(float)
            for param in astuple(ByteGru.random(3, 4, 2, np.random.default_rng(0)))
        )
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 5, (3, 7), np.uint8)
    labels = np.array([2, 0, 1])
    windows[1, 4:] = PADDING

    def compute_loss():
        return -np.log(network.label(windows)[:, labels, np.arange(3)])[
            windows.T != PADDING
        ].mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        step = (
            1e-6
            * rng.normal(size=weights.shape)
            * (network.wiring if weights is network.gates else 1)
        )
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
        weights += step


def test_byte_predictions_use_bidirectional_context(network):
    middle_byte_probs = network.label(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]], np.uint8)
    )[1, 0]
    assert len(set(middle_byte_probs)) == 3


def test_classifies_unseen_texts_and_handles_edge_cases(spark):
    languages = list(SYLLABLES) * 40
    rows = [
        (i, generate_text(i, 8 + i, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (200, "123", "digits"),
        (201, None, "silent"),
        *make_edge_case_rows(1000),
    ]
    model = fit_language_model(documents(spark, rows[::2] + edge_case_rows), steps=80)
    assert model.languages == ("down", "greek", "up")

    mixed_language_row = (
        300,
        f"{generate_text(1, 2000, SYLLABLES['up'])} {generate_text(2, 6000, SYLLABLES['down'])}",
        "up",
    )
    test_rows = [*rows[1::2], mixed_language_row, *edge_case_rows]
    predictions = identify_languages(documents(spark, test_rows), model).collect()
    assert sort_rows([row.doc_id] for row in predictions) == sort_rows(
        row[:1] for row in test_rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert [
        predictions_by_id[doc_id].lang_pred for doc_id, *_ in rows[1::2]
    ] == languages[1::2]
    assert predictions_by_id[300].lang_pred == "down"
    assert predictions_by_id[300].byte_shares == pytest.approx(
        {"up": 0.25, "down": 0.75, "greek": 0}, abs=0.03
    )
    assert {
        predictions_by_id[doc_id][1:] for doc_id in (200, 201, 1000, 1001, 1002)
    } == {("und", 0, None)}


@pytest.mark.parametrize("lang, result", [(None, ("und", 0)), ("only", ("only", 1))])
def test_handles_fewer_than_two_training_languages(spark, lang, result):
    docs_df = documents(spark, [(1, "some words", lang)])
    assert (
        identify_languages(docs_df, fit_language_model(docs_df)).first()[1:3] == result
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert identify_languages(docs_df, fit_language_model(docs_df)).count() == 0
