"""Test the toxicity classifier on held-out documents. "zork" is a placeholder toxic word."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_test_data_path,
    generate_text,
)
from tests.support import create_df
from tillstream.llm.optimize import minimize
from tillstream.llm.queries import document_toxicity
from tillstream.llm.tables import read_table
from tillstream.llm.toxicity import hash_ngrams, score_toxicity, train_toxicity_model

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_optimizer_solves_least_squares():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 8)) * np.arange(1, 9)
    target = rng.normal(size=40)

    def objective(weights):
        residuals = matrix @ weights - target
        return residuals @ residuals, 2 * matrix.T @ residuals

    solution = np.linalg.lstsq(matrix, target)[0]
    assert minimize(objective, 8, tolerance=1e-12) == pytest.approx(solution, abs=1e-5)


def test_held_out_recall_and_false_positive_rate(spark):
    labels_df = read_table(spark, get_test_data_path("sf0.1"), "labels")
    scored_df = document_toxicity(spark, get_test_data_path("sf0.1")).where("held_out")
    predictions = scored_df.join(labels_df, "doc_id").toPandas()
    assert predictions[predictions.toxic == 1].predicted.mean() > 0.9
    assert predictions[predictions.toxic == 0].predicted.mean() < 0.01


def test_model_trained_on_capped_sample_detects_toxic_word(spark):
    rng = Random(2)
    training_docs = [
        (n, generate_text(rng, 40) + " zork" * (n % 5 == 0)) for n in range(500)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(502)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    training_docs += [(500, None), (501, ""), training_docs[7]]
    model = train_toxicity_model(
        documents(spark, training_docs),
        create_df(spark, LABEL_SCHEMA, labels),
        max_examples=100,
    )
    assert set(*hash_ngrams("zork")) <= set(model.features.hashes)

    toxic_docs = [
        (20, "ZORK!"),
        (20, "ZORK!"),
        (None, generate_text(rng, 20_000) + " zork" * 200),
    ]
    predictions = score_toxicity(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *toxic_docs]), model
    ).collect()
    assert [row.predicted for row in predictions] == [0] * len(EDGE_CASE_TEXTS) + [
        1
    ] * len(toxic_docs)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_single_class_or_empty_labels_produce_constant_model(spark, labels, predicted):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = train_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        predicted
    ] * 2
