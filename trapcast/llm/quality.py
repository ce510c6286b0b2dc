"""Line-level cleaning and heuristic quality filtering on word statistics, without a shuffle.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.llm.batches import (
    offsets,
    parent_indices,
    run_sums,
    utf8_bytes,
    sanitized_text,
    with_kernel_columns,
)

# Characters that are frequent in markup and rare in prose.
SYMBOLS = b"#*$%&|<>"

# Terminal punctuation with any closing quotes and brackets, and menu item separators. These
# patterns, like the phrases below, use RE2 syntax.
_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»」)\]]*"""
_MENU_SEPARATOR = r"\||\s[>»›•·/]\s"

# Navigation link text, matched against the whole line.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "(next|previous)( page)?",
    "back to top",
    "skip to (main )?content",
    "(read|learn|show) more",
    "(sign|log) ?(in|out|up)",
    "click here",
    "share this",
)

# Notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    r"(copyright|©) *(©|\(c\))? *\d{4}",
    "(licensed|released) under",
    "(privacy|cookie) policy",
    "terms (of use|of service|and conditions)",
    "(uses?|accept|use of) cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_ASSESSMENT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_punctuation_lines bigint, n_navigation_lines bigint, n_boilerplate_lines bigint,
    lost_chars bigint, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and patterns for removing lines and rejecting documents.

    - Punctuation: a short line must end with terminal punctuation, and a longer one must contain
      it. Beyond an allowance of three, a line may have at most ``max_marks_per_word`` symbols and
      runs of repeated ``!`` or ``?`` per word.
    - Navigation: the line is one link, or a menu with at most ``max_item_words`` words per item.
    - Boilerplate: the line is short and contains a boilerplate phrase.
    """

    short_line_words: int = 20
    max_marks_per_word: float = 0.3
    max_item_words: int = 4
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics for the original text, and pass/fail flags.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any word trigram that occurs more than once in the text;
    - ``n_punctuation_lines``, ``n_navigation_lines``, ``n_boilerplate_lines``: lines that fail
      each rule. ``clean_text`` omits them, and ``lost_chars`` counts their words' code points;
    - ``base_failed``: the text is too short (including null or empty) or too repetitive;
    - ``kept``: the text passes the base checks, and cleaning removed at most ``max_lost_percent``.

    Blank lines never fail a rule, which preserves paragraph breaks. Returns one row per input row
    regardless of id or text length, and overwrites existing columns with the same names.
    """
    kernel = partial(_assess, rules)
    base_failed = (
        f"n_words < {rules.min_words}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    passed = f"NOT ({base_failed}) AND 100 * lost_chars <= {rules.max_lost_percent} * word_chars"
    assessed = with_kernel_columns(
        docs, sanitized_text(), lambda: kernel, _ASSESSMENT_SCHEMA
    )
    return assessed.withColumns(
        {"base_failed": F.expr(base_failed), "kept": F.expr(passed)}
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, changing only their ``text``."""
    passed = assess_quality(
        docs.selectExpr("struct(*) AS document", "text"), rules
    ).where("kept")
    cleaned = F.col("document").withField("text", F.col("clean_text"))
    return passed.select(cleaned.alias("document")).select("document.*")


def _assess(rules: QualityRules, texts: pa.Array) -> list[np.ndarray | pa.Array]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_bounds = offsets(lines_by_text.value_lengths())
    tokens_by_line = pc.ascii_split_whitespace(lines)
    tokens = tokens_by_line.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    line_bounds = offsets(is_word)[offsets(tokens_by_line.value_lengths())]
    encoded = tokens.dictionary_encode()
    word_ids = encoded.indices.to_numpy()[is_word]

    n_words = np.diff(line_bounds)
    n_chars = run_sums(
        pc.utf8_length(encoded.dictionary).to_numpy()[word_ids], line_bounds
    )
    n_symbols = _count_symbols(lines)
    line_ids = lines.dictionary_encode().indices.to_numpy() + parent_indices(
        text_bounds
    ) * len(lines)
    is_duplicate = pd.Index(line_ids).duplicated() & (n_words > 0)

    failures = [
        mask & (n_words > 0)
        for mask in _check_line_rules(rules, lines, n_words, n_symbols)
    ]
    removed = np.logical_or.reduce(failures)
    remaining = pa.ListArray.from_arrays(
        offsets(~removed)[text_bounds], lines.filter(~removed)
    )
    sum_per_text = partial(run_sums, bounds=text_bounds)
    return [
        *map(sum_per_text, (n_words, n_chars, n_symbols, is_duplicate)),
        _count_repeated_words(word_ids, line_bounds[text_bounds]),
        *map(sum_per_text, (*failures, n_chars * removed)),
        pc.binary_join(remaining, pa.scalar("\n", lines.type)),
    ]


def _check_line_rules(
    rules: QualityRules, lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the lines that fail the punctuation, navigation and boilerplate rules."""

    def has(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    def has_phrase(template: str, phrases: tuple[str, ...]) -> np.ndarray:
        return has(template.format("|".join(phrases))) & bool(phrases)

    is_short = n_words <= rules.short_line_words
    is_prose = np.where(
        is_short, has(rf"{_SENTENCE_END}\s*$"), has(rf"{_SENTENCE_END}(\s|$)")
    )
    is_noisy = (
        n_symbols + count_matches("[!?]{2,}") > 3 + rules.max_marks_per_word * n_words
    )
    n_seps = count_matches(_MENU_SEPARATOR)
    is_menu = (n_seps >= 2) & (n_words - n_seps <= rules.max_item_words * (n_seps + 1))
    is_link = has_phrase(r"(?i)^[^\pL\pN]*({})[^\pL\pN]*$", rules.navigation_phrases)
    is_boilerplate = is_short & has_phrase("(?i){}", rules.boilerplate_phrases)
    return ~is_prose | is_noisy, is_menu | is_link, is_boilerplate


def _count_symbols(lines: pa.Array) -> np.ndarray:
    data, bounds = utf8_bytes(lines)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.flatnonzero(is_symbol.take(data)).searchsorted(bounds))


def _count_repeated_words(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated trigrams, using collision-free ids built word by word."""
    text_idx = parent_indices(bounds)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    ngram_ids = text_idx[starts]
    for offset in range(3):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(word_ids) + word_ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return run_sums(is_repeated, bounds)
