"""Language identification that models each text as a mixture of languages.

Each text is split into short segments that are assumed to be monolingual. Character n-grams give
every segment's likelihood under every language. Expectation-maximisation (EM) then estimates the
language proportions, and a language is selected only if its likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.llm.batches import (
    map_batches,
    offsets,
    parent_indices,
    chunk_slices,
    sanitized_text,
    with_kernel_columns,
)
from trapcast.llm.ngrams import hashed_ngrams
from trapcast.runtime import materialize

UNDETERMINED = "und"

# Interpolation weight of the pooled n-gram distribution, to allow for names and loan words.
_SMOOTHING_WEIGHT = 0.02

# EM has converged when no proportion changes by more than this in one iteration.
_TOLERANCE = 1e-4

# Counts in row form take several times the model's memory, so collect a few languages at a time.
_LANGUAGES_PER_FETCH = 8


@dataclass(frozen=True)
class LanguageConfig:
    """Hyperparameters for language identification.

    The model stores ``2**hash_bits`` floats per language, for up to ``max_languages`` languages.
    Each language selected for a text incurs a log-likelihood penalty of ``language_cost`` plus
    half the log of the text's segment count.
    """

    orders: tuple[int, ...] = (2, 3, 5)
    hash_bits: int = 18
    max_languages: int = 256
    segment_length: int = 24
    language_cost: float = 8.0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The log-probability of each n-gram bucket in each language. Languages are sorted by name."""

    setting: LanguageConfig
    languages: tuple[str, ...]
    log_chances: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add a ``languages`` map of language proportions, predicted from the text alone.

        ``lang_pred`` is the language with the largest proportion, with ties broken by name, and
        ``score`` is that proportion. Null texts and texts without letters get ``und``, a score of
        0 and an empty map, as do all texts if the model has no languages. No shuffle is needed.

        Returns one row per input row regardless of id or text length, and overwrites existing
        columns with the same names.
        """
        setting, languages = self.setting, self.languages
        log_probs = docs.sparkSession.sparkContext.broadcast(self.log_chances)

        def kernel(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            # Row 0 is "undetermined", so argmax selects it only when all proportions are 0.
            labels = pa.array([UNDETERMINED, *languages])
            weights = np.zeros((len(labels), len(texts)))
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            if languages and has_letter.any():
                segments = _segment_likelihoods(
                    setting, log_probs.value, texts.filter(has_letter)
                )
                weights[1:, has_letter] = infer_mixtures(
                    *segments, setting.language_cost
                )
            text, lang = np.nonzero(weights.T)
            bounds = offsets(np.bincount(text, minlength=len(texts)))
            mixtures = pa.MapArray.from_arrays(
                bounds, labels.take(lang), weights[lang, text]
            )
            return [labels.take(weights.argmax(axis=0)), weights.max(axis=0), mixtures]

        schema = "lang_pred string, score double, languages map<string, double>"
        return with_kernel_columns(docs, sanitized_text(), lambda: kernel, schema)


def fit_language_model(
    docs: DataFrame, setting: LanguageConfig = LanguageConfig()
) -> LanguageModel:
    """Fit an n-gram model on the documents with a non-null ``lang`` and non-empty text.

    Counts are pre-aggregated per task, so a dominant language causes no partition skew. Because
    every task holds one table per language, exceeding ``max_languages`` raises ``ValueError``
    before any n-grams are counted. Duplicate rows are counted each time, and empty input yields a
    model with no languages.
    """
    labelled = docs.filter("lang IS NOT NULL")
    if labelled.select("lang").distinct().count() > setting.max_languages:
        raise ValueError(f"the documents have over {setting.max_languages} languages")

    counts = map_batches(
        labelled.select("lang", sanitized_text().alias("text")).filter("text <> ''"),
        partial(_count_ngrams, setting),
        "lang string, bucket bigint, n bigint",
    )
    counts = materialize(counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    languages = tuple(
        sorted(row.lang for row in counts.select("lang").distinct().collect())
    )
    probs = np.zeros((len(languages), 2**setting.hash_bits), np.float32)
    for start in range(0, len(languages), _LANGUAGES_PER_FETCH):
        batch = F.lit(list(languages[start : start + _LANGUAGES_PER_FETCH]))
        cells = counts.select(
            F.array_position(batch, counts.lang).alias("place"), "bucket", "n"
        )
        pos, bucket, n = (
            col.to_numpy() for col in cells.filter("place > 0").toArrow().columns
        )
        probs[start + pos - 1, bucket] = n
    probs /= probs.sum(axis=1, keepdims=True)
    pooled = (probs.sum(axis=0) + 2.0**-setting.hash_bits) / (len(languages) + 1)
    smoothed = (1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * pooled
    return LanguageModel(setting, languages, np.log(smoothed))


def infer_mixtures(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, language_cost: float
) -> np.ndarray:
    """Estimate (language, text) proportions from (language, segment) log-likelihoods.

    Languages are ranked by fitting a mixture of all of them, then added greedily in rank order
    while the text's penalised likelihood improves. Unselected languages have proportion 0.
    """
    likelihoods = np.exp((log_likelihoods - log_likelihoods.max(axis=0)).clip(min=-500))
    allowed = np.ones((len(likelihoods), len(segment_counts)), bool)
    proportions, _ = _maximise_likelihood(likelihoods, segment_counts, allowed)
    rank = np.argsort(np.argsort(-proportions, axis=0, kind="stable"), axis=0)

    penalties = language_cost + np.log(segment_counts) / 2
    best_scores = np.full(len(segment_counts), -np.inf)
    active = np.ones(len(segment_counts), bool)
    for n_languages in range(1, len(likelihoods) + 1):
        text_idx = np.flatnonzero(active)
        if not len(text_idx):
            break
        candidate, loglik = _maximise_likelihood(
            likelihoods[:, active.repeat(segment_counts)],
            segment_counts[text_idx],
            rank[:, text_idx] < n_languages,
        )
        penalised = loglik - n_languages * penalties[text_idx]
        active[text_idx] = improved = penalised > best_scores[text_idx]
        proportions[:, active], best_scores[active] = (
            candidate[:, improved],
            penalised[improved],
        )
    return proportions


def _maximise_likelihood(
    likelihoods: np.ndarray, counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return the proportions and log-likelihoods.

    Convergence is checked per text, so a result does not depend on the rest of the batch.
    """
    proportions = allowed / allowed.sum(axis=0)
    loglik = np.zeros(len(counts))
    active = np.arange(len(counts))
    while len(active):
        starts = offsets(counts)[:-1]
        joint = likelihoods * proportions[:, active].repeat(counts, axis=1)
        marginal = joint.sum(axis=0)
        updated = np.add.reduceat(joint / marginal, starts, axis=1) / counts
        unconverged = np.abs(updated - proportions[:, active]).max(axis=0) > _TOLERANCE
        proportions[:, active], loglik[active] = updated, np.add.reduceat(
            np.log(marginal), starts
        )
        likelihoods = likelihoods[:, unconverged.repeat(counts)]
        active = active[unconverged]
        counts = counts[unconverged]
    return proportions, loglik


def _segment_likelihoods(
    setting: LanguageConfig, log_probs: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (language, segment) log-likelihoods and each text's count of equal-sized segments."""
    ngrams, bounds = hashed_ngrams(texts, setting.orders, setting.hash_bits)
    lengths = np.diff(bounds)
    counts = -(-lengths // setting.segment_length)
    seg_bounds = offsets(counts)
    doc = parent_indices(seg_bounds)
    starts = (
        bounds[doc]
        + (np.arange(len(doc)) - seg_bounds[doc]) * lengths[doc] // counts[doc]
    )
    buckets = np.array(ngrams, np.intp)
    sums = [np.add.reduceat(row.take(buckets).sum(axis=0), starts) for row in log_probs]
    # Each character appears in sum(orders) n-grams, so normalise to count its evidence only once.
    return np.array(sums, np.float64) / sum(setting.orders), counts


def _count_ngrams(
    setting: LanguageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(
        partial(np.zeros, 2**setting.hash_bits, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(texts):
                ngrams, _ = hashed_ngrams(
                    texts[chunk], setting.orders, setting.hash_bits
                )
                np.add.at(
                    totals[language.as_py()], np.concatenate(ngrams, dtype=np.intp), 1
                )
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(language, len(seen)),
            "bucket": seen,
            "n": counts[seen],
        }
        yield pa.record_batch(columns)
