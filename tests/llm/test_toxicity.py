"""Tests for the toxicity classifier, evaluated on held-out texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, index_by_doc_id, random_text
from trapcast.llm import queries
from trapcast.llm.ngrams import hashed_ngrams
from trapcast.llm.tables import read_labels
from trapcast.llm.toxicity import ToxicityConfig, fit_toxicity_model
from trapcast.operators import joins

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Every fifth text contains a synthetic insult.
TEXTS = [
    random_text(i, 30) + " You ZWAXPY fool." * (i % 5 == 0) + " You fool."
    for i in range(400)
]
TRAINING_LABELS = [(i, int(i % 5 == 0)) for i in range(300)]


@pytest.mark.parametrize("setting", [ToxicityConfig(), ToxicityConfig(max_examples=50)])
def test_learns_synthetic_toxic_word_and_keeps_edge_case_texts(
    documents, table, setting
):
    docs = documents([*TEXTS, *EDGE_CASE_TEXTS])
    labels = table(
        [*TRAINING_LABELS, (0, 0), (None, 1), (301, None), (9999, 1)], LABELS_SCHEMA
    )
    clean_docs = index_by_doc_id(
        fit_toxicity_model(docs, labels, setting).drop_toxic(docs)
    )
    assert sorted(clean_docs) == [
        i for i in range(400 + len(EDGE_CASE_TEXTS)) if i % 5 or i >= 400
    ]


def test_broadcast_and_salted_joins_fit_same_model_with_skewed_id(table, monkeypatch):
    rows = [
        *enumerate(TEXTS),
        *((1, random_text(seed, 30)) for seed in range(1000, 1200)),
    ]
    docs = table(rows, "doc_id bigint, text string")
    labels = table(TRAINING_LABELS, LABELS_SCHEMA)
    expected = fit_toxicity_model(docs, labels)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "_SAMPLE_RATE", 0.5)
    salted = fit_toxicity_model(docs, labels)
    assert len(expected.weights) > 10
    np.testing.assert_array_equal(salted.features.buckets, expected.features.buckets)
    np.testing.assert_allclose(salted.weights, expected.weights)


def test_log_count_ratios_match_reference(documents, table):
    config = ToxicityConfig(max_examples=50)
    features = fit_toxicity_model(
        documents(TEXTS), table(TRAINING_LABELS, LABELS_SCHEMA), config
    ).features
    ngrams_by_label = [[], []]
    for doc_id, label in TRAINING_LABELS:
        ngrams, _ = hashed_ngrams(
            pa.array([TEXTS[doc_id]]), config.orders, config.hash_bits
        )
        ngrams_by_label[label].extend(np.unique(ngrams))
    total = len(ngrams_by_label[0]) + len(ngrams_by_label[1])
    clean_freqs, toxic_freqs = (
        np.bincount(ngrams, minlength=2**22)[features.buckets] / len(ngrams) + 2 / total
        for ngrams in ngrams_by_label
    )
    assert len(features.buckets) > 10
    np.testing.assert_allclose(features.ratios, np.log(toxic_freqs / clean_freqs))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([(0, 0)], 1 / 4), ([(0, 1), (1, 1)], 3 / 5)]
)
def test_score_is_constant_when_a_class_is_missing(documents, table, labels, score):
    docs = documents(["one", "two", None])
    scored = fit_toxicity_model(docs, table(labels, LABELS_SCHEMA)).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 3)


def test_uninformative_labels_drop_no_documents(documents, table):
    docs = documents(["same"] * 4)
    model = fit_toxicity_model(docs, table([(0, 1), (1, 0), (2, 0)], LABELS_SCHEMA))
    assert model.drop_toxic(docs).count() == 4


def test_held_out_corpus_has_high_recall_and_low_false_positive_rate(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir)
    held_out_df = scores.filter("held_out").join(read_labels(spark, data_dir), "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_duplicate_toxic_documents_do_not_dominate_training(documents, table):
    # The duplicated text and its insult are synthetic.
    docs = documents(TEXTS + [random_text(999, 300) + " You ZWAXPY fool."] * 1000)
    labels = table(TRAINING_LABELS + [(i, 1) for i in range(400, 1400)], LABELS_SCHEMA)
    model = fit_toxicity_model(docs, labels)
    baseline = fit_toxicity_model(docs, labels.filter("doc_id <= 400"))
    clean_docs = index_by_doc_id(
        model.drop_toxic(docs.filter("doc_id BETWEEN 300 AND 399"))
    )
    assert sorted(clean_docs) == [i for i in range(300, 400) if i % 5]
    np.testing.assert_array_equal(model.features.buckets, baseline.features.buckets)
    np.testing.assert_allclose(model.weights, baseline.weights)


def test_detects_toxic_passage_at_any_offset_in_long_text(documents, table):
    model = fit_toxicity_model(documents(TEXTS), table(TRAINING_LABELS, LABELS_SCHEMA))
    passage = " ".join(TEXTS[300:325:5])
    clean_text = random_text(999, 20_000)
    offsets = (0, 3_700, 65_000, len(clean_text))
    texts = [
        clean_text,
        passage,
        *(
            f"{clean_text[:offset]} {passage} {clean_text[offset:]}"
            for offset in offsets
        ),
    ]
    assert list(index_by_doc_id(model.drop_toxic(documents(texts)))) == [0]
