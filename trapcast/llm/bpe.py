"""BPE encoding and decoding with a tokenization automaton. Requires no shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.llm.batches import (
    offsets,
    chunk_slices,
    sanitized_text,
    with_kernel_columns,
)
from trapcast.llm.token_automaton import TokenAutomaton
from trapcast.llm.vocabulary import Vocabulary
from trapcast.llm.word_splitting import TOKENIZER_BATCH_BYTES, SplitTexts


class BpeCodec:
    """A byte-level BPE codec, compiled once and broadcast. Its size depends only on the vocabulary.

    Output matches the ``tokenizers`` library without added tokens, padding or truncation.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        vocabulary = Vocabulary.read(tokenizer_path)
        if vocabulary.word_end:
            raise ValueError(
                "a vocabulary with word ends drops white space and cannot be decoded"
            )
        token_bytes = vocabulary.token_bytes()
        byte_ids = vocabulary.byte_ids()[0].tolist()
        automaton = TokenAutomaton.compile(
            token_bytes, byte_ids, vocabulary.merges.tolist()
        )
        self._splitter = vocabulary.splitter
        self._tables = spark.sparkContext.broadcast(tuple(automaton))
        self._labels = spark.sparkContext.broadcast(pa.array([*token_bytes, b""]))

    def encode(self, docs: DataFrame, *, decode_again: bool = False) -> DataFrame:
        """Add a ``token_ids`` column; null or empty text yields an empty array.

        Special token strings in the text are encoded as those tokens. ``decode_again`` also adds
        the output of :meth:`decode` in the same pass, to verify a lossless round trip.

        Returns one row per input row regardless of id or length, overwriting conflicting columns.
        """
        splitter = self._splitter
        tables = self._tables
        token_bytes = self._labels

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = _encode(TokenAutomaton(*tables.value), splitter.split(texts))
            return [ids, _decode(token_bytes.value, ids)] if decode_again else [ids]

        schema = "token_ids array<int>" + (
            ", decoded_text string" if decode_again else ""
        )
        return with_kernel_columns(
            docs, sanitized_text(), lambda: encode_batch, schema, TOKENIZER_BATCH_BYTES
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a ``decoded_text`` column by concatenating the bytes of each token in ``token_ids``.

        Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8
        becomes U+FFFD. Returns one row per input row, overwriting any existing ``decoded_text``.
        """
        token_bytes = self._labels

        def decode_batch(ids: pa.Array) -> list[pa.Array]:
            return [_decode(token_bytes.value, ids)]

        ids = F.expr("coalesce(token_ids, array())")
        return with_kernel_columns(df, ids, lambda: decode_batch, "decoded_text string")


def _encode(automaton: TokenAutomaton, texts: SplitTexts) -> pa.Array:
    batches = [
        automaton.encode(texts.words[word_slice])
        for word_slice in chunk_slices(texts.words)
    ]
    ids_by_word = pa.chunked_array(batches, pa.list_(pa.int32())).combine_chunks()
    ids = ids_by_word.values.to_numpy().copy()
    word_bounds = ids_by_word.offsets.to_numpy()
    ids[word_bounds[list(texts.special_ids)]] = list(texts.special_ids.values())
    ids_by_chunk = pa.ListArray.from_arrays(word_bounds[texts.chunk_bounds], ids).take(
        texts.chunks
    )
    return pa.ListArray.from_arrays(
        ids_by_chunk.offsets.take(texts.text_bounds), ids_by_chunk.values
    )


def _decode(token_bytes: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode id lists to strings. Out-of-range ids map to ``token_bytes``' empty last entry."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    empty_id = len(token_bytes) - 1
    tokens = token_bytes.take(
        np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
    )
    tokens_by_row = pa.ListArray.from_arrays(
        offsets(ids.value_lengths().to_numpy()), tokens
    )
    byte_strings = pc.binary_join(tokens_by_row, b"").to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )
