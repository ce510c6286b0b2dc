"""Vectorised character n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trapcast.llm.batches import offsets

# The odd number nearest to 2**32 divided by the golden ratio, as in Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B9)


def hashed_ngrams(
    texts: pa.Array, orders: Collection[int], hash_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hash bucket at every position for each order, and the text offsets.

    Texts are lower-cased, control characters are replaced with spaces, and both ends are padded
    with spaces, so no n-gram spans two texts and even an empty text has a position.
    """
    pad_width = max(*orders, 2) - 1
    lowered = pc.utf8_lower(texts).to_pylist()
    padded = (" " * pad_width).join(["", *lowered, ""])
    code_points = np.maximum(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32), ord(" ")
    )
    state = np.zeros(len(code_points) - pad_width, np.uint32)
    buckets = []
    for order in range(1, max(orders) + 1):
        state += code_points[order - 1 : order - 1 + len(state)]
        state *= _MULTIPLIER
        if order in orders:
            buckets.append(state >> (32 - hash_bits))
        state ^= state >> 15
    return buckets, offsets([pad_width + len(text) for text in lowered])
