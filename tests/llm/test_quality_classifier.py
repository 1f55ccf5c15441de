import numpy as np
import pytest

from tallyframe.llm.quality_classifier import (
    OrdinalModel,
    fit_quality_model,
    grade_documents,
    compute_loss_gradients,
)
from tallyframe.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_ratings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, grade int")
    )


def generate_graded_text(doc_id):
    """Return a synthetic text and its grade: 1 (invented insult), 3 (all caps with exclamation marks) or 5 (clean)."""
    text = generate_text(doc_id, 20 + doc_id % 150)
    return [
        (f"{text} grumbleguts", 1),
        (text.upper().replace(" ", "!! "), 3),
        (text, 5),
    ][doc_id % 3]


def test_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.arange(12) % 4
    params = np.concatenate([rng.normal(size=12), [-1, 0.2, 1.5]])

    def loss(x):
        return -np.log(
            OrdinalModel(np.arange(4), x[12:], [], []).probabilities(x[:12])[
                np.arange(12), labels
            ]
        ).sum()

    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(15)
    ]
    assert np.concatenate(
        compute_loss_gradients(params[:12], labels, params[12:])
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def test_grades_unseen_documents_and_handles_edge_cases(spark):
    rows = [
        *((i, generate_graded_text(i)[0]) for i in range(450)),
        *make_edge_case_rows(1000),
    ]
    ratings = [
        *((i, generate_graded_text(i)[1]) for i in range(300)),
        (0, 5),
        (1, None),
        (None, 1),
        (1000, 1),
        (9999, 2),
    ]
    docs = documents(spark, rows)
    model = fit_quality_model(docs, make_ratings_df(spark, ratings), max_examples=280)
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )

    actual = grade_documents(docs, model, min_grade=4).collect()
    assert sort_rows([row.doc_id] for row in actual) == sort_rows(
        row[:1] for row in rows
    )
    by_id = {row.doc_id: row for row in actual}
    for doc_id in range(300, 450):
        assert by_id[doc_id].expected_grade == pytest.approx(
            generate_graded_text(doc_id)[1], abs=0.5
        )
        assert (
            by_id[doc_id].kept
            == (by_id[doc_id].tail_probability >= 0.5)
            == (generate_graded_text(doc_id)[1] == 5)
        )
    assert [by_id[doc_id][1:] for doc_id in (1000, 1001, 1002)] == [
        (None, None, None, False)
    ] * 3
    assert by_id[1006].kept

    refitted_model = fit_quality_model(
        documents(spark, rows[::-1], 5),
        make_ratings_df(spark, ratings[::-1]),
        max_examples=280,
    )
    assert np.array_equal(refitted_model.weights, model.weights)


@pytest.mark.parametrize(
    "rated, result",
    [([], (None, None, True)), ([(1, 0)], (0, 0, False)), ([(1, 2)], (2, 1, True))],
)
def test_handles_fewer_than_two_training_grades(spark, rated, result):
    docs = documents(spark, [(1, "some words")])
    assert (
        grade_documents(
            docs, fit_quality_model(docs, make_ratings_df(spark, rated)), min_grade=2
        ).first()[2:]
        == result
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        grade_documents(
            docs, fit_quality_model(docs, make_ratings_df(spark, [(1, 1)])), min_grade=1
        ).count()
        == 0
    )
