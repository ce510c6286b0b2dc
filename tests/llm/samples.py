"""Synthetic text samples and test helpers."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Row

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "two words",
    "It's we'LL they've  two  spaces\n\n new\r\nline  ",
    "ΟΔΟΣ İstanbul STRAẞE ǅ e\u0301 \u0301x",
    "no\u00a0 break\u2003 \u3000 wide\u0085 next \x1c \x00 nul",
    "\ufeff😀😀 𝔘nicode 漢字かな 12345 ½ \ufffd",
    "<|endoftext|>a\n\n <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "aaaaaaa ======== ......... 000000000 hahahahaha",
    "x" * 30_000,
    "long text, with words. " * 30_000,
]


def random_text(seed: int, n_words: int = 120, alphabet: str = "abdeiklmnorstu") -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    return " ".join(" ".join(words[i : i + 10]) + "." for i in range(0, n_words, 10))


def index_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
