"""Tests that I-Match signatures depend only on terms within the IDF range."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, index_by_doc_id
from trapcast.llm.fingerprints import IMatchConfig, Lexicon, fingerprint_similarity

SETTING = IMatchConfig(min_idf=1.0, max_idf=4.5)
TEXTS = [
    f"The once{i}, "
    + " ".join(f"wörd{n}" for n in random.Random(i).sample(range(800), 60))
    for i in range(200)
]


@pytest.fixture(scope="module")
def lexicon(documents) -> Lexicon:
    return Lexicon.of(documents(TEXTS), SETTING)


def extract_terms(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


def similarity_to_first(lexicon: Lexicon, docs) -> list[float]:
    df = lexicon.fingerprint(docs).orderBy("doc_id")
    reference = F.lit(df.first().fingerprint)
    return [
        score
        for (score,) in df.select(
            fingerprint_similarity(reference, df.fingerprint)
        ).collect()
    ][1:]


def test_lexicon_matches_idf_range_and_subset_fractions(lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    bitmasks = dict(lexicon.terms.collect())
    assert bitmasks.keys() == {
        term for term, n in doc_freqs.items() if 1 <= math.log(200 / n) <= 4.5
    }
    for bit, fraction in enumerate(SETTING.subset_shares):
        subset_size = sum(mask >> bit & 1 for mask in bitmasks.values())
        assert subset_size == pytest.approx(
            fraction * len(bitmasks), abs=4 * math.sqrt(fraction * len(bitmasks))
        )


def test_signatures_match_iff_lexicon_terms_match(lexicon, documents):
    bitmasks = dict(lexicon.terms.collect())
    rows = index_by_doc_id(lexicon.fingerprint(documents(TEXTS)))
    pairs = set()
    for doc_id, text in enumerate(TEXTS):
        terms = extract_terms(text) & bitmasks.keys()
        subsets = [
            terms,
            *({t for t in terms if bitmasks[t] >> bit & 1} for bit in range(31)),
        ]
        pairs.update(
            zip(
                map(frozenset, subsets),
                rows[doc_id].fingerprint.split("-"),
                strict=True,
            )
        )
    assert (frozenset(), "") in pairs
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})


def test_similarity_decreases_as_more_terms_change(lexicon, documents):
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    variants = [
        " ".join(reversed(words)).upper() + " the typoo " + words[5],
        " ".join(words[:-2]),
        " ".join(words[:32] + other_words[32:]),
        TEXTS[1],
    ]
    reference = F.lit(lexicon.fingerprint(documents(TEXTS[:1])).first().fingerprint)
    variants_df = lexicon.fingerprint(documents(variants)).orderBy("doc_id")
    scores = variants_df.select(
        fingerprint_similarity(reference, variants_df.fingerprint)
    ).collect()
    same, near, half, unrelated = (score for (score,) in scores)
    assert 1 == same > near > 0.5 > half > unrelated >= 0


def test_texts_with_too_few_terms_match_only_exact_duplicates(lexicon, documents):
    texts = [*EDGE_CASE_TEXTS, "wörd1 alpha", "wörd1 beta"]
    rows = index_by_doc_id(lexicon.fingerprint(documents(texts * 2)))
    pairs = {
        (text or "", rows[doc_id].fingerprint) for doc_id, text in enumerate(texts * 2)
    }
    assert (
        len(pairs) == len({fingerprint for _, fingerprint in pairs}) == len(texts) - 1
    )


def test_exact_duplicates_do_not_change_lexicon(lexicon, documents):
    lexicon_with_duplicates = Lexicon.of(documents(TEXTS + TEXTS[:1] * 400), SETTING)
    assert dict(lexicon_with_duplicates.terms.collect()) == dict(
        lexicon.terms.collect()
    )


@pytest.mark.parametrize("members", [100, 1800], ids=["a third", "nine tenths"])
def test_near_duplicates_stay_similar_regardless_of_cluster_size(documents, members):
    shared_text = " ".join(f"shared{i}" for i in range(400))
    # Cluster members alternate between one and six extra words.
    cluster = [
        " ".join(
            [shared_text, *(f"wörd{(7 * i + n) % 800}" for n in range(1 + i % 2 * 5))]
        )
        for i in range(members)
    ]
    lexicon_with_cluster = Lexicon.of(documents(TEXTS + cluster))
    *near, unrelated = similarity_to_first(
        lexicon_with_cluster, documents([*cluster[:10], TEXTS[0]])
    )
    assert min(near) > 0.5 and unrelated < 0.1


def test_near_duplicates_without_lexicon_terms_are_similar(lexicon, documents):
    words = [f"rare{i}" for i in range(120)]
    texts = [" ".join(part) for part in (words[:60], words[:59], words[60:])]
    near, unrelated = similarity_to_first(lexicon, documents(texts))
    assert 1 > near > 0.5 and unrelated == 0
