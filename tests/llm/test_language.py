"""Test language identification: profile vector arithmetic and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_test_data_path,
    with_conflicting_columns,
)
from tests.support import create_df
from tillstream.llm.language import (
    identify_languages,
    generate_letter_vectors,
    compute_text_profiles,
    train_language_model,
)
from tillstream.llm.queries import document_languages
from tillstream.llm.tables import read_table


def train_model(spark, data):
    labelled_df = create_df(spark, "lang string, text string", data)
    return train_language_model(with_conflicting_columns(labelled_df))


def test_profile_sums_products_of_rotated_letter_vectors():
    def encode_trigram(trigram: str) -> np.ndarray:
        first, second, third = generate_letter_vectors(
            np.array([ord(c) for c in trigram]), 64
        )
        return np.roll(first, 2) * np.roll(second, 1) * third

    expected = (
        2 * encode_trigram("\0я\0")
        + encode_trigram("я\0a")
        + encode_trigram("\0ab")
        + encode_trigram("ab\0")
    )
    expected = expected + 1.75 * encode_trigram("я\0я")
    assert (
        compute_text_profiles(["other", "Я я, я 12 я Ab!"], 64)[1].tolist()
        == expected.tolist()
    )


def test_identifies_language_of_held_out_documents(spark):
    labelled_df = read_table(spark, get_test_data_path(), "documents")
    predictions = (
        document_languages(spark, get_test_data_path())
        .join(labelled_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labelled_df.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_handles_edge_case_rows(spark):
    invalid_rows = [(None, "zzz"), ("x", None), ("y", "1")]
    model = train_model(
        spark, [("b", "abab"), ("a", "abab"), ("zh", "中文 中文"), *invalid_rows]
    )
    assert model.languages == ("a", "b", "zh")

    data = [*enumerate(EDGE_CASE_TEXTS), (None, "中文"), (20, "ABAB"), (20, "ABAB")]
    predictions = identify_languages(documents(spark, data), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in data]
    assert [row.doc_id for row in predictions if row.lang_pred == "und"] == [0, 1, 2, 4]
    assert [row.lang_pred for row in predictions[-3:]] == ["zh", "a", "a"]
    assert all(0 <= row.score <= 1 for row in predictions) and predictions[
        -1
    ].score == pytest.approx(1)


def test_predicts_undetermined_without_training_data(spark):
    model = train_model(spark, [])
    assert identify_languages(documents(spark, [(1, "word")]), model).collect() == [
        (1, "und", 0)
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()
