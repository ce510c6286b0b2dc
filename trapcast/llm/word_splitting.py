"""Batch pre-tokenization: split texts into words for BPE, processing each distinct chunk once.

Texts are first split into chunks at boundaries that never fall inside a word. The ``tokenizers``
library then normalises and splits each distinct chunk, because those steps depend on its Unicode
tables. Most chunks are a single plain word and take a vectorized fast path.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from trapcast.llm.batches import texts_from_utf8_bytes, offsets, utf8_bytes

# Tokenization cost scales with distinct chunks, so larger batches than usual are more efficient.
TOKENIZER_BATCH_BYTES = 5 * 2**20

# Printable bytes map to themselves. The rest map to consecutive symbols starting at U+0100.
_REMAPPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet()))), 256)
)
BYTE_SYMBOLS = sorted(
    ByteLevel.alphabet(), key=lambda symbol: symbol.translate(_REMAPPED_BYTES)
)

_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"


def symbols_to_bytes(symbols: str) -> bytes:
    """Decode a string of :data:`BYTE_SYMBOLS` to raw bytes, one byte per symbol."""
    return symbols.translate(_REMAPPED_BYTES).encode("latin-1")


class SplitTexts(NamedTuple):
    """Dictionary-encoded texts: ``chunks`` holds ids of distinct chunks, each a sequence of words.

    A special token is a one-byte placeholder in ``words``; ``special_ids`` has its id by position.
    """

    words: pa.Array
    special_ids: dict[int, int]
    chunk_bounds: np.ndarray
    chunks: np.ndarray
    text_bounds: np.ndarray


class WordSplitter:
    """Applies a tokenizer's rules for special tokens, normalisation and word boundaries."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        added_tokens = tokenizer.get_added_tokens_decoder()
        for token in added_tokens.values():
            has_options = (
                token.single_word or token.lstrip or token.rstrip or token.normalized
            )
            if (
                has_options
                or len(_split_into_chunks(pa.array([f"a{token.content}"]))[0]) > 1
            ):
                raise ValueError(f"the added token {token.content!r} is not supported")
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        special_regex = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({special_regex or '(?!)'})")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        sample_chunks = ["One", ",", " two", "  three", ".x"]
        chunked_words = [word for chunk in sample_chunks for word in self._words(chunk)]
        if chunked_words != list(self._words("".join(sample_chunks))):
            raise ValueError(
                "the tokenizer's words do not end before spaces and punctuation"
            )
        self._plain_rule = self._find_plain_rule()

    def split(self, texts: pa.Array) -> SplitTexts:
        """Split texts into words. The input must not contain nulls."""
        chunks, text_bounds = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct_chunks = encoded.dictionary
        is_plain = pc.match_substring_regex(distinct_chunks, f"^ ?{_PLAIN_LETTER}+$")
        is_plain = is_plain.to_numpy(zero_copy_only=False) & (
            self._plain_rule is not None
        )
        plain_words = (self._plain_rule or _identity)(distinct_chunks.filter(is_plain))

        words, special_ids, chunk_ends = [], {}, []
        for chunk in distinct_chunks.filter(~is_plain).to_numpy(zero_copy_only=False):
            for word in self._words(chunk):
                if isinstance(word, int):
                    special_ids[len(plain_words) + len(words)], word = word, b"?"
                words.append(word)
            chunk_ends.append(len(plain_words) + len(words))

        # Plain chunks get the lowest ids because their words are stored first.
        ids = np.where(
            is_plain, offsets(is_plain)[:-1], len(plain_words) + offsets(~is_plain)[:-1]
        )
        return SplitTexts(
            pa.concat_arrays([plain_words, pa.array(words, plain_words.type)]),
            special_ids,
            np.append(np.arange(len(plain_words) + 1), np.array(chunk_ends, np.int64)),
            ids[encoded.indices.to_numpy()],
            text_bounds,
        )

    def _words(self, text: str) -> Iterator[bytes | int]:
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                yield self.special_ids[part]
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for symbols, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                yield symbols_to_bytes(symbols)

    def _find_plain_rule(self) -> Callable[[pa.Array], pa.Array] | None:
        """Return the vectorized rule, if any, that matches the library on plain-letter words."""
        letters = "".join(re.findall(_PLAIN_LETTER, "".join(map(chr, range(0x500)))))
        samples = [letters, f" {letters[::-1]}"]
        expected = [list(self._words(sample)) for sample in samples]
        for rule in (_identity, _ltrim_and_lowercase):
            if [
                [word.encode()] for word in rule(pa.array(samples)).to_pylist()
            ] == expected:
                return rule
        return None


def _identity(words: pa.Array) -> pa.Array:
    return words


def _ltrim_and_lowercase(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_ltrim_whitespace(words))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where a space follows a non-whitespace character, or a comma or period follows a-z.

    Returns the chunks and each text's offset into them.
    """
    data, bounds = utf8_bytes(texts)
    delimiters = np.flatnonzero(
        (data == ord(" ")) | (data == ord(",")) | (data == ord("."))
    )
    prev1, prev2, prev3 = (
        data.take(delimiters - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    may_be_multibyte_space = (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    may_follow_space = (prev1 <= ord(" ")) | may_be_multibyte_space
    follows_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiters] = (
        follows_letter | (data[delimiters] == ord(" ")) & ~may_follow_space
    )
    is_boundary[bounds] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return texts_from_utf8_bytes(data, chunk_offsets), chunk_offsets.searchsorted(
        bounds
    )
