"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). Transitions are labelled with tokens, and all transitions with the same label lead to
the same state.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trapcast.llm.batches import utf8_bytes

_NO_TOKEN = -1

# The trie branches on nibbles to keep its dense table small. Node 0 is the dead state.
_BRANCHES = 16
_ROOT = 1


class TokenAutomaton(NamedTuple):
    """A DFA transition table, plus a trie for finding the labels that match at each position.

    The table has a row per state and a ``column`` per token. ``row_after`` holds the row offset of
    each token's target state. Nearly every cell has a transition, so only the ``gaps`` are stored:
    the sorted start and end offsets of the runs of empty cells. ``is_seam`` marks the byte pairs
    that no merge joins, where the automaton effectively resets to its start state.
    """

    column: np.ndarray
    row_after: np.ndarray
    gaps: np.ndarray
    label_length: np.ndarray
    trie: np.ndarray
    longest_label: np.ndarray
    shorter_label: np.ndarray
    is_seam: np.ndarray

    @classmethod
    def compile(
        cls,
        labels: Sequence[bytes],
        symbols: Sequence[int],
        merges: Sequence[Sequence[int]],
    ) -> TokenAutomaton:
        """Build the DFA, starting from a single state with a self-loop for each one-byte symbol.

        Each merge ``left right -> merged`` adds a ``merged`` transition alongside every
        ``left right`` path, then redirects ``left`` to a copy of its target state that has no
        ``right`` transition.
        """
        token_columns, removed_ranges = _assign_token_columns(symbols, merges)
        targets: dict[int, tuple[int, ...]] = dict.fromkeys(symbols, ())
        for (left, right, merged), removed_range in zip(
            merges, removed_ranges, strict=True
        ):
            reachable = left in targets and right in targets
            if reachable and not bisect_right(targets[left], token_columns[right]) % 2:
                targets[merged] = targets[right]
                targets[left] = _with_gap(targets[left], *removed_range)

        # States are keyed by their gaps. An extra last entry maps _NO_TOKEN to the start state.
        tokens = range(len(labels) + 1)
        states = dict.fromkeys([(), *targets.values()])
        row_offsets = {state: index * len(tokens) for index, state in enumerate(states)}
        gaps = np.fromiter(chain.from_iterable(row_offsets), np.int64)
        is_unmergeable = np.ones((256, 256), bool)
        for left, right, _ in merges:
            is_unmergeable[labels[left][-1], labels[right][0]] = False
        return cls(
            np.array([token_columns.get(token, 0) for token in tokens]),
            np.array([row_offsets[targets.get(token, ())] for token in tokens]),
            gaps + np.repeat(list(row_offsets.values()), list(map(len, row_offsets))),
            np.array([*map(len, labels), 0]),
            *_build_label_trie({token: labels[token] for token in targets}),
            is_unmergeable,
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each non-empty word as the token IDs along its unique path through the DFA.

        All words advance in lockstep, trying the longest match first and backtracking at dead
        ends. No two paths produce the same prefix, so each position is entered at most once and
        the running time is linear. Long words are split at unmergeable byte pairs, and their
        segments are processed together.
        """
        data, word_offsets = utf8_bytes(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_seam[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        matches = self._longest_labels(data, is_boundary)
        incoming = np.full(len(data), _NO_TOKEN)

        positions = np.flatnonzero(is_boundary[:-1])
        while len(positions):
            token = matches[positions]
            prev_token = incoming[positions]
            is_dead_end = token == _NO_TOKEN
            cell = self.row_after[prev_token] + self.column[token]
            has_transition = ~is_dead_end & (
                self.gaps.searchsorted(cell, "right") & 1 == 0
            )

            retries = (positions - is_dead_end * self.label_length[prev_token])[
                ~has_transition
            ]
            matches[retries] = self.shorter_label[matches[retries]]
            next_positions = positions + self.label_length[token]
            can_advance = has_transition & ~is_boundary[next_positions]
            incoming[next_positions[can_advance]] = token[can_advance]
            positions = np.concatenate([next_positions[can_advance], retries])

        starts = np.flatnonzero(
            (is_boundary[:-1] | (incoming != _NO_TOKEN)) & (matches != _NO_TOKEN)
        )
        token_ids = matches[starts].astype(np.int32)
        return pa.ListArray.from_arrays(starts.searchsorted(word_offsets), token_ids)

    def _longest_labels(self, data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Find the longest label starting at each position that does not cross a boundary."""
        deepest_nodes = np.empty(len(data), np.intp)
        starts = np.arange(len(data))
        node = _ROOT
        depth = 0
        while len(starts):
            byte = data[depth:].take(starts)
            for nibble in (byte >> 4, byte & 15):
                node = self.trie.take(node * _BRANCHES + nibble)
            matched = np.flatnonzero(node > 0)
            starts = starts.take(matched)
            node = node.take(matched)
            depth = depth + 1
            deepest_nodes[starts] = node
            in_bounds = np.flatnonzero(~is_boundary[depth:].take(starts))
            starts = starts.take(in_bounds)
            node = node.take(in_bounds)
        return self.longest_label.take(deepest_nodes)


def _assign_token_columns(
    symbols: Iterable[int], merges: Sequence[Sequence[int]]
) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """Assign each token a column so that every merge removes one contiguous range of columns.

    A state with no transition for a token never gains one for the tokens that later merges derive
    from it. Each token is therefore followed by its descendants, most recent merge first.
    """
    known_tokens = set(symbols)
    stack = sorted(known_tokens)
    children = defaultdict(list)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must join two earlier tokens into a new one")
        known_tokens.add(merged)
        children[left].append(merged)
    token_columns: dict[int, int] = {}
    while stack:
        token = stack.pop()
        token_columns[token] = len(token_columns)
        stack += children[token]

    subtree_sizes = dict.fromkeys(known_tokens, 1)
    removed_ranges = []
    for left, right, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
        removed_ranges.append(
            (token_columns[right], token_columns[right] + subtree_sizes[right])
        )
    return token_columns, removed_ranges[::-1]


def _with_gap(gaps: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    new_start = () if lo % 2 else (start,)
    new_end = () if hi % 2 else (end,)
    return gaps[:lo] + new_start + new_end + gaps[hi:]


def _build_label_trie(
    labels: dict[int, bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the label trie, each node's longest match, and each label's next shorter match."""
    children: dict[int, int] = {}
    longest = [_NO_TOKEN] * (_ROOT + 1)
    shorter = np.full(max(labels) + 1, _NO_TOKEN)
    for token in sorted(labels, key=lambda token: len(labels[token])):
        node = _ROOT
        for byte in labels[token]:
            for nibble in divmod(byte, _BRANCHES):
                parent = node
                node = children.setdefault(node * _BRANCHES + nibble, len(longest))
                if node == len(longest):
                    longest.append(longest[parent])
        shorter[token], longest[node] = longest[node], token
    trie = np.zeros(len(longest) * _BRANCHES, np.int32)
    trie[list(children)] = list(children.values())
    return trie, np.array(longest), shorter
