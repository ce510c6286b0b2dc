"""Count tokens with vectorized BPE merges over a ragged array of words. Requires no shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from trapcast.llm.batches import (
    Kernel,
    offsets,
    parent_indices,
    chunk_slices,
    run_sums,
    utf8_bytes,
    sanitized_text,
    with_kernel_columns,
)
from trapcast.llm.vocabulary import Vocabulary
from trapcast.llm.word_splitting import TOKENIZER_BATCH_BYTES


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for a byte-level BPE file.

    No BOS or EOS tokens are added, and a special token in the text counts as one token. Null or
    empty text has zero tokens. Each input row produces one output row, regardless of its ID or
    length. An existing ``n_tokens`` column is overwritten.
    """
    vocabulary = Vocabulary.read(tokenizer_path)
    splitter = vocabulary.splitter
    tables = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.byte_ids(), vocabulary.merges)
    )

    def create_kernel() -> Kernel:
        merger = BatchBpeMerger(*tables.value)

        def kernel(texts: pa.Array) -> list[np.ndarray]:
            words, _, chunk_offsets, chunk_ids, text_offsets = splitter.split(texts)
            tokens_per_word = np.empty(len(words), np.int64)
            for word_slice in chunk_slices(words):
                tokens_per_word[word_slice] = merger.count(words[word_slice])
            return [
                run_sums(
                    run_sums(tokens_per_word, chunk_offsets)[chunk_ids], text_offsets
                )
            ]

        return kernel

    return with_kernel_columns(
        docs, sanitized_text(), create_kernel, "n_tokens bigint", TOKENIZER_BATCH_BYTES
    )


class BatchBpeMerger:
    """Applies vectorized BPE merges to a batch of words."""

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray) -> None:
        left, right, self._merged = merges.T
        self._inner_ids, self._final_ids = byte_ids
        self._pairs = pd.Index(left << 32 | right)
        self._no_rank = len(merges)
        self._is_seam = _unmergeable_byte_pairs(byte_ids, merges)

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each non-empty word.

        Words are first split at unmergeable byte pairs, which saves most iterations on long words.
        """
        data, word_offsets = utf8_bytes(words)
        symbols = self._inner_ids[data]
        last_positions = word_offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_seam[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        splits = np.flatnonzero(is_boundary)
        return run_sums(
            self._survivors(symbols, np.diff(splits)), splits.searchsorted(word_offsets)
        )

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's length after all merges, given its initial length in ``lengths``.

        In each iteration, every sequence merges all occurrences of its lowest-ranked pair, and
        sequences with no mergeable pair leave the active set. ``ranks`` holds the merge rank of
        each symbol paired with its successor.
        """
        ranks = self._rank(symbols, np.roll(symbols, -1))
        active = np.arange(len(lengths))
        while len(active):
            seq_offsets = offsets(lengths[active])
            seq_ids = parent_indices(seq_offsets)
            ranks[seq_offsets[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, seq_offsets[:-1])
            can_merge = min_ranks < self._no_rank
            keep = can_merge[seq_ids]
            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(keep & (ranks == min_ranks[seq_ids]))
            )
            lengths[active] -= np.bincount(seq_ids[to_merge], minlength=len(active))

            symbols[to_merge] = self._merged[ranks[to_merge]]
            ranks[to_merge] = -1
            keep[to_merge + 1] = False
            keep_indices = np.flatnonzero(keep)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            active = active[can_merge]
            merged_indices = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged_indices - 1, merged_indices])
            ranks[stale] = self._rank(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
        return lengths

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_rank, ranks)


def _unmergeable_byte_pairs(byte_ids: np.ndarray, merges: np.ndarray) -> np.ndarray:
    """Return a 256x256 mask of the adjacent byte pairs that no merge joins."""
    tokens = np.arange(max(byte_ids.max(), merges.max(initial=0)) + 1)
    token_to_byte = np.zeros_like(tokens)
    token_to_byte[byte_ids] = np.arange(256)
    left, right, merged = merges.T

    def resolve_edge_bytes(children: np.ndarray) -> np.ndarray:
        edge_tokens = tokens.copy()
        edge_tokens[merged] = children
        while not np.array_equal(next_tokens := edge_tokens[edge_tokens], edge_tokens):
            edge_tokens = next_tokens
        return token_to_byte[edge_tokens]

    is_unmergeable = np.ones((256, 256), bool)
    is_unmergeable[resolve_edge_bytes(right)[left], resolve_edge_bytes(left)[right]] = (
        False
    )
    return is_unmergeable


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), from the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
    )
    return starts[(starts - run_start) % 2 == 0]
