"""Test ordinal regression for toxicity on synthetic texts that use nonsense words as placeholder insults."""

import random

import numpy as np
import pytest

from paxwatch.llm.toxicity import (
    fit_cumulative_link,
    fit_severity,
    grade_toxicity,
    sample_graded_examples,
)
from tests.builders import table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

GRADE_SCHEMA = "doc_id bigint, grade int"
INSULTS = {0: [], 1: ["blerg", "snork"], 2: ["grott", "fläm"], 4: ["zarkon", "vrex"]}


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 3)) < 0.3
    weights = [2.0, -1.0, 0.0]
    thresholds = [-0.5, 1.0, 2.5]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows, columns = np.nonzero(features)
    fitted = fit_cumulative_link(
        rows, columns, np.ones(len(rows)), levels, 3, penalty=0.1
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.1)


def test_predicts_held_out_grades_and_marks_edge_cases_non_toxic(spark):
    rng = random.Random(1)
    grades = [rng.choice([0, 0, 0, 1, 2, 4]) for _ in range(900)]
    texts = [
        f"{random_text(rng, rng.randrange(20, 200))} {', '.join(INSULTS[grade]).upper()}!"
        for grade in grades
    ]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows()])
    )
    training_labels = [
        *enumerate(grades[:700]),
        (None, 4),
        (9000, None),
        (9007, 0),
        (9007, 0),
    ]
    model = fit_severity(docs, table(spark, training_labels, GRADE_SCHEMA))
    assert model.grades == (0, 1, 2, 4) and list(model.thresholds) == sorted(
        model.thresholds
    )

    result = collect_rows(
        grade_toxicity(docs, model).select(
            "doc_id", "grade", "toxic", "expected_severity"
        )
    )
    expected = [*enumerate(grades), *((row[0], 0) for row in edge_case_rows())]
    assert [row[:3] for row in result] == [
        (n, grade, grade > 0) for n, grade in expected
    ]
    assert np.mean([abs(row[3] - row[1]) for row in result[700:900]]) < 0.2


@pytest.mark.parametrize(("known", "grade"), [([], 0), ([(0, 2), (1, 2)], 2)])
def test_prediction_is_constant_with_fewer_than_two_distinct_grades(
    spark, known, grade
):
    docs = documents(spark, enumerate(["a b", None]))
    model = fit_severity(docs, table(spark, known, GRADE_SCHEMA))
    assert (
        collect_rows(grade_toxicity(docs, model).select("grade", "expected_severity"))
        == [(grade, float(grade))] * 2
    )
    assert grade_toxicity(documents(spark, []), model).isEmpty()


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n, "a") for n in range(500)])
    grades = table(spark, [(n, n % 2) for n in range(500)], GRADE_SCHEMA)
    sample = sample_graded_examples(docs, grades, 40)
    assert sample.count() == 40
    assert_same_rows(
        sample, sample_graded_examples(docs.repartition(3), grades.repartition(5), 40)
    )
