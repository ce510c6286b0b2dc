"""Tests for mixed-language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, index_by_doc_id, random_text
from trapcast.llm import queries
from trapcast.llm.language import LanguageConfig, fit_language_model, infer_mixtures
from trapcast.llm.tables import read_documents

ALPHABETS = {"aa": "aeikmnst", "bb": "aoulrvzs", "cc": "абвгдежи"}
DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def random_text_in_language(language: str, n_words: int, seed: int = -1) -> str:
    return random_text(seed, n_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def examples(table):
    rows = [
        (i, random_text_in_language(lang, 500, i + 2), lang)
        for lang in ALPHABETS
        for i in range(30)
    ]
    return table([*rows, (0, None, "xx"), (0, "unlabelled", None)], DOCS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_recovers_languages_and_proportions(model, documents):
    mixtures = [{"aa": 1.0}, {"aa": 0.3, "bb": 0.7}, {"aa": 0.2, "bb": 0.3, "cc": 0.5}]
    texts = [
        " ".join(
            random_text_in_language(lang, int(900 * fraction))
            for lang, fraction in mixture.items()
        )
        for mixture in mixtures
    ]
    rows = index_by_doc_id(
        model.identify(
            documents([*texts, random_text_in_language("aa", 300) + " vozul"])
        )
    )
    for doc_id, mixture in enumerate([*mixtures, {"aa": 1.0}]):
        assert rows[doc_id].languages == pytest.approx(mixture, abs=0.03)
        assert rows[doc_id].lang_pred == max(mixture, key=mixture.get)
        assert rows[doc_id].score == max(rows[doc_id].languages.values())


def test_only_texts_without_letters_are_undetermined(model, documents):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ½ 😀"]
    rows = index_by_doc_id(model.identify(documents(texts)))
    assert model.languages == ("aa", "bb", "cc")
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert rows[doc_id].lang_pred in ALPHABETS and 0 < rows[doc_id].score <= 1
        else:
            assert (
                rows[doc_id].lang_pred,
                rows[doc_id].score,
                rows[doc_id].languages,
            ) == ("und", 0, {})


def test_ties_are_broken_alphabetically(table):
    docs = table([(0, "the same text", "zz"), (1, "the same text", "mm")], DOCS_SCHEMA)
    assert {
        row.lang_pred for row in fit_language_model(docs).identify(docs).collect()
    } == {"mm"}


def test_predicts_undetermined_without_training_labels(table):
    docs = table([(0, "some text", None)], DOCS_SCHEMA)
    assert fit_language_model(docs).identify(docs).first().lang_pred == "und"


def test_distinguishes_many_languages(table):
    alphabets = [
        "".join(chr(0x4E00 + 8 * i + offset) for offset in range(8)) for i in range(19)
    ]
    train_rows = [
        (i, random_text(i, 200, alphabet), f"l'{i}")
        for i, alphabet in enumerate(alphabets)
    ]
    test_rows = [
        (i, random_text(-1, 40, alphabet), f"l'{i}")
        for i, alphabet in enumerate(alphabets)
    ]
    predictions_df = fit_language_model(table(train_rows, DOCS_SCHEMA)).identify(
        table(test_rows, DOCS_SCHEMA)
    )
    assert predictions_df.filter("lang_pred = lang").count() == len(alphabets)


def test_fit_raises_when_max_languages_is_exceeded(examples):
    with pytest.raises(ValueError, match="over 2 languages"):
        fit_language_model(examples, LanguageConfig(max_languages=2))


def test_proportions_match_grid_search():
    log_likelihoods = np.random.default_rng(0).normal(0, 4, (2, 300)) + [[1.5], [0]]
    grid = np.linspace(0, 1, 2001)
    grid_scores = np.log(
        np.column_stack([grid, 1 - grid]) @ np.exp(log_likelihoods)
    ).sum(axis=1)
    inferred = infer_mixtures(log_likelihoods, np.array([300]), language_cost=1)
    assert inferred[0, 0] == pytest.approx(grid[grid_scores.argmax()], abs=0.002)
    sparse_mixture = infer_mixtures(log_likelihoods, np.array([300]), language_cost=1e4)
    assert sparse_mixture.tolist() == [[1], [0]]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions_df = queries.language_predictions(spark, corpus_dir).filter("held_out")
    joined_df = predictions_df.join(read_documents(spark, corpus_dir), "doc_id")
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
