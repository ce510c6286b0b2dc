"""Tests for line-level rules, document quality filtering and word statistics."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, index_by_doc_id, random_text
from trapcast.llm import queries
from trapcast.llm.quality import assess_quality, clean_documents
from trapcast.llm.tables import read_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str) -> list:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    ]


def test_statistics_match_reference_on_edge_case_texts(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a b\nc a b c d",
        "x\n\nx\n \n \nx\r\nx",
        "a a a a #<>",
    ]
    rows = index_by_doc_id(assess_quality(documents(texts).coalesce(1)))
    for doc_id, text in enumerate(texts):
        assert [rows[doc_id][name] for name in STATISTICS] == reference_statistics(
            text or ""
        )
        assert not rows[doc_id].kept


@pytest.mark.parametrize(
    ("rule", "lines"),
    [
        ("punctuation", ["A heading without an end", "Buy!! Now!! Cheap$$$ today***."]),
        (
            "navigation",
            ["Home | About us | Contact.", "News > World > Europe.", "Read more..."],
        ),
        (
            "boilerplate",
            ["All rights reserved.", "This site uses cookies.", "© 2020 Someone."],
        ),
    ],
)
def test_removes_failing_lines_and_keeps_prose(documents, rule, lines):
    first = random_text(1)
    second = random_text(2) + " and an unfinished tail"
    [row] = assess_quality(
        documents(["\n".join([first, *lines, "", second])])
    ).collect()
    assert row[f"n_{rule}_lines"] == len(lines)
    assert row.lost_chars == sum(len(line.replace(" ", "")) for line in lines)
    assert (row.clean_text, row.kept) == (f"{first}\n\n{second}", True)


def test_rejects_document_when_too_much_text_is_removed(documents):
    nav_line = random_text(3).replace(" ", " | ")
    docs = documents(
        [f"{random_text(1, 60)}\n{nav_line}", f"{random_text(1, 600)}\n{nav_line}"]
    )
    [cleaned_row] = clean_documents(docs).collect()
    assert cleaned_row == (1, random_text(1, 600), "en", "web", None)


def test_corpus_quality_matches_reference_and_labels(spark, corpus_dir, corpus_texts):
    rows = index_by_doc_id(queries.quality_verdicts(spark, corpus_dir))
    for doc_id, text in corpus_texts.items():
        assert [rows[doc_id][name] for name in STATISTICS] == reference_statistics(text)
    all_labels = read_labels(spark, corpus_dir).collect()
    labels = [row for row in all_labels if not rows[row.doc_id].base_failed]
    assert sum(rows[row.doc_id].kept != row.quality for row in labels) <= 0.01 * len(
        labels
    )
