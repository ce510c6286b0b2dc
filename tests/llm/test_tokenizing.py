"""Test BPE encoding, decoding and token counting against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.samples import EDGE_CASE_TEXTS, index_by_doc_id
from trapcast.llm import queries
from trapcast.llm.bpe import BpeCodec
from trapcast.llm.token_automaton import TokenAutomaton
from trapcast.llm.token_counts import BatchBpeMerger, count_tokens
from trapcast.llm.vocabulary import Vocabulary, resolve_tokenizer_path


def random_mixed_texts() -> list[str]:
    rng = random.Random(5)
    fragments = [
        *" \n\t'sSat.,1Яé\u0301\u00a0\u2028\u1680Σ😀",
        " ",
        " ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    code_points = [
        code_point for code_point in range(0x30000) if not 0xD800 <= code_point < 0xE000
    ]
    mixed_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    unicode_texts = [
        "".join(chr(rng.choice(code_points)) + rng.choice(fragments) for _ in range(30))
        for _ in range(200)
    ]
    return mixed_texts + unicode_texts


def long_word_texts() -> list[str]:
    """Generate one 20,000-character word each in Latin, Cyrillic, Thai and Han script."""
    rng = random.Random(6)
    alphabets = [
        range(0x61, 0x7B),
        range(0x430, 0x450),
        range(0xE01, 0xE2F),
        range(0x4E00, 0x9FA6),
    ]
    return [
        "".join(map(chr, rng.choices(code_points, k=20_000)))
        for code_points in alphabets
    ]


TEXTS = [*EDGE_CASE_TEXTS, *random_mixed_texts(), *long_word_texts()]


@pytest.fixture(scope="module")
def codec(spark) -> BpeCodec:
    return BpeCodec(spark, resolve_tokenizer_path(queries.ENCODING_TOKENIZER))


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@st.composite
def toy_vocabularies(draw) -> tuple[list[bytes], list[tuple[int, int, int]]]:
    token_bytes = [bytes([byte]) for byte in range(256)]
    merges = []
    for _ in range(draw(st.integers(1, 25))):
        left, right = (
            draw(st.sampled_from([*b"abc", *range(256, len(token_bytes))]))
            for _ in range(2)
        )
        if (
            merged := token_bytes[left] + token_bytes[right]
        ) not in token_bytes and len(merged) <= 8:
            merges.append((left, right, len(token_bytes)))
            token_bytes.append(merged)
    return token_bytes, merges


def reference_bpe_merge(merges: list[tuple[int, int, int]], word: str) -> list[int]:
    tokens = list(word.encode())
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@settings(max_examples=200, deadline=None)
@given(
    toy_vocabularies(), st.lists(st.text("abc", min_size=1, max_size=30), max_size=20)
)
def test_automaton_and_batch_merger_match_reference_bpe(vocabulary, words):
    token_bytes, merges = vocabulary
    tokens = [*"abc", *(token.decode() for token in token_bytes[256:])]
    words = [*words, *(left + right for left in tokens for right in tokens)]
    expected = [reference_bpe_merge(merges, word) for word in words]
    automaton = TokenAutomaton.compile(token_bytes, range(256), merges)
    assert automaton.encode(pa.array(words)).to_pylist() == expected
    counts = BatchBpeMerger(np.array([range(256)] * 2), np.array(merges)).count(
        pa.array(words)
    )
    assert counts.tolist() == list(map(len, expected))


def test_edge_case_encoding_matches_library_and_round_trips(codec, documents):
    rows = index_by_doc_id(codec.decode(codec.encode(documents(TEXTS))))
    for doc_id, ids in enumerate(
        reference_token_ids(queries.ENCODING_TOKENIZER, TEXTS)
    ):
        assert rows[doc_id].token_ids == ids
        assert rows[doc_id].decoded_text == (TEXTS[doc_id] or "")


def test_decoding_arbitrary_ids_matches_library(codec, table):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(limit), k=9) for limit in (256, 50_400) for _ in range(99)
    ]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, -7, 64, 50256])]
    decoded = index_by_doc_id(
        codec.decode(table(rows, "doc_id bigint, token_ids array<int>"))
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    for doc_id, ids in enumerate(sequences):
        assert decoded[doc_id].decoded_text == tokenizer.decode(
            ids, skip_special_tokens=False
        )
    assert (decoded[-1].decoded_text, decoded[-2].decoded_text) == (
        "",
        "a<|endoftext|>",
    )


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER]
)
def test_edge_case_token_counts_match_library(documents, name):
    rows = index_by_doc_id(count_tokens(documents(TEXTS), resolve_tokenizer_path(name)))
    assert [rows[doc_id].n_tokens for doc_id in sorted(rows)] == list(
        map(len, reference_token_ids(name, TEXTS))
    )


def test_corpus_queries_match_library(spark, corpus_dir, corpus_texts):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = index_by_doc_id(queries.bpe_round_trip(spark, corpus_dir))
    token_lengths = index_by_doc_id(queries.token_lengths(spark, corpus_dir))
    encoding_ids = reference_token_ids(
        queries.ENCODING_TOKENIZER, corpus_texts.values()
    )
    counting_ids = reference_token_ids(
        queries.COUNTING_TOKENIZER, corpus_texts.values()
    )
    for (doc_id, text), ids, counted_ids in zip(
        corpus_texts.items(), encoding_ids, counting_ids, strict=True
    ):
        assert encoded[doc_id] == (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        assert token_lengths[doc_id] == (
            doc_id,
            len(text.encode()),
            len(counted_ids),
            len(counted_ids) > 2048,
        )


def test_codec_rejects_vocabulary_that_drops_whitespace(spark):
    with pytest.raises(ValueError, match="cannot be decoded"):
        BpeCodec(spark, resolve_tokenizer_path(queries.COUNTING_TOKENIZER))


def test_batch_of_null_and_empty_texts_has_no_tokens(codec, documents):
    docs = count_tokens(
        documents([None, ""]), resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    result_df = codec.encode(docs, decode_again=True).select(
        "n_tokens", "token_ids", "decoded_text"
    )
    assert result_df.collect() == [(0, [], "")] * 2


def test_vocabulary_applies_normalizer_and_rejects_unsupported_pre_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    path = f"{tmp_path}/changed.json"
    tokenizer.normalizer = normalizers.NFD()
    tokenizer.save(path)
    words = Vocabulary.read(path).splitter.split(pa.array(["café noir"])).words
    assert words.to_pylist() == ["cafe", "\u0301", " noir"]

    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    with pytest.raises(ValueError, match="do not end before"):
        Vocabulary.read(path)
