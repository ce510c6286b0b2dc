"""Tests that the trigram-indexed secret scan matches a full scan. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, index_by_doc_id
from trapcast.llm import queries
from trapcast.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from trapcast.llm.trigram_index import (
    MATCH_ALL,
    Query,
    find_candidates,
    build_postings,
    trigram_query,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
EXAMPLES = [
    f"😀é ToKeN' = \"{HEX}\" and {ACCESS}{'1' * 24}",
    "token: token: abcdefgh, secret=short, ſecret=abcdefgh, toKen=abcdefgh, apikey=abcdef",
    f"{ACCESS[:-1]} {HEX[:23]} {HEX.upper()}",
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY----- ftp://me:madeup@host",
    f"ghp_{'x' * 36} xoxb-{'x' * 10} AIza{'x' * 35} sk_live_{'x' * 24} eyJ{'x' * 8}.eyJ{'x' * 8}.x",
    f"é{HEX} " * 20_000,
]


def reference_scan(text: str | None, rules=DEFAULT_RULES) -> list[tuple[str, int, int]]:
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def satisfies(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return {"AND": all, "OR": any}[query.operator](
        satisfies(part, text) for part in query.parts
    )


def test_spans_match_reference_scan(documents):
    rng = random.Random(2)
    parts = [
        "token",
        "PASSWD",
        "api_key",
        *' =:"',
        "AKIA",
        "ABCD1234",
        HEX[:13],
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EXAMPLES,
        *("".join(rng.choices(parts, k=40)) for _ in range(500)),
    ]
    rows = index_by_doc_id(find_secrets(documents(texts)))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].secrets == reference_scan(text)
    kinds = {span.kind for row in rows.values() for span in row.secrets}
    assert kinds == {rule.kind for rule in DEFAULT_RULES}


def test_rejected_match_still_consumes_input(documents):
    [row] = find_secrets(
        documents(["token: token: abcdefgh 😀 secret=abcdef"])
    ).collect()
    assert row.secrets == [("assign", 25, 38)]


def test_only_rules_without_required_trigrams_need_full_scan():
    unindexed = [
        rule.kind for rule in DEFAULT_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed == ["hex"]
    assert trigram_query("AKIA[A-Z]+").trigrams == {"aki", "kia"}
    assert trigram_query("api_?key").trigrams == {
        "api",
        "pik",
        "ike",
        "key",
        "pi_",
        "i_k",
        "_ke",
    }
    assert trigram_query("secret|.") == trigram_query("(secret)*") == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "é"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,2}?"])
    ),
    max_leaves=6,
)


@settings(max_examples=150, deadline=None)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert satisfies(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_stored_index_prunes_candidates_without_changing_results(
    spark, documents, tmp_path
):
    docs = documents([ACCESS, "kia before aki", "only aki", "nothing", None])
    build_postings(docs).distinct().write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert find_candidates(index, [trigram_query("AKIA")]).count() == 2
    rows = index_by_doc_id(find_secrets(docs, index=index))
    assert [rows[doc_id].secrets for doc_id in range(5)] == [
        [("access", 0, 20)],
        [],
        [],
        [],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(documents):
    texts = [
        f"é😀 token={HEX} \ufeff{ACCESS}\ufeff.",
        HEX,
        EXAMPLES[-1],
        *EDGE_CASE_TEXTS,
    ]
    expected = ["é😀 # \ufeff#\ufeff.", "#", "é# " * 20_000, *EDGE_CASE_TEXTS]
    rows = index_by_doc_id(redact_secrets(documents(texts), mask="#"))
    assert [rows[doc_id].text for doc_id in sorted(rows)] == expected


def test_rule_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="empty"):
        Rule("anything", "x*")


def test_secret_spans_query_matches_reference_on_corpus(
    spark, corpus_dir, corpus_texts
):
    def format_spans(spans) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    rows = index_by_doc_id(queries.secret_spans(spark, corpus_dir))
    assert any(row.n_assign for row in rows.values())
    for doc_id, text in corpus_texts.items():
        base_spans = reference_scan(text, BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        assert rows[doc_id] == (
            doc_id,
            *counts,
            digest,
            format_spans(reference_scan(text)),
        )
