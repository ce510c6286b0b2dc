"""A byte-level BPE vocabulary loaded from a tokenizer file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer

from trapcast.llm.word_splitting import BYTE_SYMBOLS, WordSplitter, symbols_to_bytes

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping and the BPE merges, as (left, right, merged) id rows in rank order."""

    ids: dict[str, int]
    merges: np.ndarray
    word_end: str
    splitter: WordSplitter

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        tokenizer = Tokenizer.from_file(path)
        model = json.loads(tokenizer.to_str())["model"]
        if model["type"] != "BPE" or any(
            model[option] for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(f"{path} is not a plain BPE model")
        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        if not all(
            symbol in ids and symbol + word_suffix in ids for symbol in BYTE_SYMBOLS
        ):
            raise ValueError(f"{path} lacks a token for some bytes")
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in model["merges"]
        ]
        merges_by_rank = np.array(merges, np.int64).reshape(-1, 3)
        return cls(ids, merges_by_rank, word_suffix, WordSplitter(tokenizer))

    def byte_ids(self) -> np.ndarray:
        """Return the token id of each byte within a word (row 0) and at its end (row 1)."""
        suffixes = ("", self.word_end)
        return np.array(
            [[self.ids[sym + suffix] for sym in BYTE_SYMBOLS] for suffix in suffixes]
        )

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Unused ids map to empty bytes."""
        special = {
            id_: text.encode() for text, id_ in self.splitter.special_ids.items()
        }
        bytes_by_id = special | {
            id_: symbols_to_bytes(text)
            for text, id_ in self.ids.items()
            if id_ not in special
        }
        return [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]
