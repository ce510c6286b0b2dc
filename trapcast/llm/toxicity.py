"""A linear toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and Bigrams" (2012). The ratios are computed from
all distinct labelled texts; the linear weights are then fitted on a sample of bounded size.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.llm.batches import (
    CHUNK_SIZE,
    Kernel,
    map_batches,
    offsets,
    parent_indices,
    chunk_slices,
    release_memory,
    sanitized_text,
    with_kernel_columns,
)
from trapcast.llm.copies import distinct_rows
from trapcast.llm.ngrams import hashed_ngrams
from trapcast.models.newton import sigmoid
from trapcast.operators.joins import measured_join
from trapcast.runtime import materialize

# Sentinel bucket that counts every text, giving the size of each class.
_TOTALS_BUCKET = -1

# Added to a text's length so that one n-gram in a very short text gets no inflated frequency.
_LENGTH_PRIOR = 200

_INTERCEPT_PENALTY = 1e-3
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityConfig:
    """Feature settings and training limits for the toxicity classifier.

    Up to ``max_features`` n-grams are selected: those most strongly associated with toxic texts,
    each with a G statistic of at least ``min_evidence``. Training minimises half the squared L2
    norm of the weights plus ``loss_factor`` times the class-balanced log loss. It uses at most
    ``max_examples`` texts, or fewer if the feature matrix would exceed about ``max_entries``
    entries. ``min_window`` is the smallest scoring window, in characters.
    """

    orders: tuple[int, ...] = (4, 5, 6)
    hash_bits: int = 22
    smoothing: float = 2.0
    min_evidence: float = 13.0
    max_features: int = 100_000
    loss_factor: float = 50.0
    max_examples: int = 40_000
    max_entries: int = 3_000_000
    min_window: int = 2048

    def __post_init__(self) -> None:
        if self.min_window < 1:
            raise ValueError("a window must hold at least one character")


class _CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class _NgramMatches(NamedTuple):
    """The row, position and feature column of each matched n-gram, plus each row's text length."""

    rows: np.ndarray
    places: np.ndarray
    columns: np.ndarray
    lengths: np.ndarray

    def windows(self, size: int) -> Iterator[tuple[np.ndarray, _NgramMatches]]:
        """Yield source row indices and per-window matches for rows longer than the window size.

        The window size starts at ``size`` and doubles on each pass. Windows overlap by half, so any
        passage up to half the window size fits entirely in one. A window that extends beyond its
        row keeps the full length, so that a short fragment is not overweighted.
        """
        while (is_long := self.lengths > size).any():
            mask = is_long[self.rows]
            rows = self.rows[mask]
            positions = self.places[mask]
            columns = self.columns[mask]
            for shift in (0, size // 2):
                bounds = offsets(is_long * ((self.lengths + shift - 1) // size + 1))
                window, position = np.divmod(positions + shift, size)
                lengths = np.full(bounds[-1], size)
                yield parent_indices(bounds), _NgramMatches(
                    bounds[rows] + window, position, columns, lengths
                )
            size *= 2


@dataclass(frozen=True, eq=False)
class NgramFeatures:
    """The selected n-grams. Each feature is sqrt(frequency) times the n-gram's log-count ratio."""

    setting: ToxicityConfig
    buckets: np.ndarray
    ratios: np.ndarray

    def finder(self) -> Callable[[pa.Array], _NgramMatches]:
        """Return an n-gram matching function. It holds a large lookup table, so build it once."""
        column_map = np.full(2**self.setting.hash_bits, -1, np.int32)
        column_map[self.buckets] = np.arange(len(self.buckets))
        is_selected = column_map >= 0

        def find_matches(texts: pa.Array) -> _NgramMatches:
            ngrams, bounds = hashed_ngrams(
                texts, self.setting.orders, self.setting.hash_bits
            )
            hits = [np.flatnonzero(is_selected.take(buckets)) for buckets in ngrams]
            columns = np.concatenate(
                [column_map[buckets[idx]] for buckets, idx in zip(ngrams, hits)]
            )
            positions = np.concatenate(hits)
            rows = bounds[1:].searchsorted(positions, "right")
            return _NgramMatches(
                rows, positions - bounds[rows], columns, np.diff(bounds)
            )

        return find_matches

    def matrix(self, matches: _NgramMatches) -> _CooMatrix:
        """Build a sparse feature matrix with one row per text or window."""
        cells, counts = np.unique(
            matches.rows << 32 | matches.columns, return_counts=True
        )
        rows, columns = np.divmod(cells, 2**32)
        frequencies = counts / (matches.lengths[rows] + _LENGTH_PRIOR)
        values = np.sqrt(frequencies) * self.ratios[columns]
        return _CooMatrix(
            rows, columns, values, (len(matches.lengths), len(self.buckets))
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted toxicity classifier. Its size is bounded by ``ToxicityConfig.max_features``."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` between 0 and 1, computed from the text alone.

        The score is the maximum over the whole text and its sliding windows, so a toxic passage is
        not diluted by a long, otherwise clean text.

        Null or empty text is scored by the intercept alone. Each input row produces one output row,
        regardless of its ID or length. An existing ``score`` column is overwritten.
        """

        def create_kernel() -> Kernel:
            find_matches = self.features.finder()
            return lambda texts: [self._highest_scores(find_matches(texts))]

        return with_kernel_columns(
            docs, sanitized_text(), create_kernel, "score double"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below the threshold, with their columns unchanged."""
        scored = self.score(docs.selectExpr("struct(*) AS document", "text"))
        return scored.filter(F.col("score") < threshold).select("document.*")

    def _highest_scores(self, matches: _NgramMatches) -> np.ndarray:
        margins = self.features.matrix(matches).times(self.weights)
        for text_indices, windows in matches.windows(self.features.setting.min_window):
            np.maximum.at(
                margins, text_indices, self.features.matrix(windows).times(self.weights)
            )
        return sigmoid(margins + self.intercept)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, setting: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null IDs and null labels are ignored. A document with conflicting labels is treated as toxic,
    and examples are deduplicated by text and label. If no n-gram separates the classes, such as
    when one class is missing, the model predicts a constant: the fraction of toxic examples,
    smoothed with pseudocounts of one toxic and two clean examples.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = materialize(doc_labels.agg(F.expr("max(int(toxic)) AS toxic")))
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    labelled = measured_join(texts, doc_labels, ["doc_id"], "inner", salt_by="text")
    examples = distinct_rows(labelled.select("text", "toxic"))

    counts = map_batches(
        examples,
        partial(_count_ngrams, setting),
        "bucket bigint, clean int, toxic int",
    )
    counts = materialize(
        counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    totals = counts.selectExpr(
        *(
            f"coalesce(sum({label}) FILTER (WHERE bucket {operator} {_TOTALS_BUCKET}), 0)"
            for operator in ("=", "<>")
            for label in ("clean", "toxic")
        )
    )
    class_sizes, ngram_totals = np.reshape(totals.first(), (2, 2))
    shares = ngram_totals.clip(min=1) / ngram_totals.clip(min=1).sum()
    buckets, *counts_by_class = _select_ngram_features(counts, shares, setting)
    clean, toxic = (
        counts_by_class[label] / shares[label] + setting.smoothing for label in (0, 1)
    )
    features = NgramFeatures(setting, buckets, np.log(toxic / clean))
    if not class_sizes.all() or not len(buckets):
        prior_odds = (class_sizes[1] + 1) / (class_sizes[0] + 2)
        return ToxicityModel(
            features, np.zeros(len(buckets)), float(np.log(prior_odds))
        )

    num_entries = np.sum(counts_by_class, axis=1).clip(min=1)
    fractions = (
        np.minimum(
            setting.max_examples / class_sizes, setting.max_entries / num_entries
        )
        / 2
    )
    coefs = _minimise_log_loss(
        *_sample_features(examples, features, fractions), setting.loss_factor
    )
    release_memory()
    return ToxicityModel(features, coefs[:-1], float(coefs[-1]))


def _count_ngrams(
    setting: ToxicityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram bucket's clean and toxic document frequencies within a partition."""
    bits = setting.hash_bits
    doc_freqs = np.zeros((2, 2**bits), np.int32)
    class_sizes = np.zeros((2, 1), np.int32)
    for batch in batches:
        labels = batch["toxic"].to_numpy().astype(np.int64)
        class_sizes[:, 0] += np.bincount(labels, minlength=2)
        for text_slice in chunk_slices(batch["text"]):
            ngrams, bounds = hashed_ngrams(
                batch["text"][text_slice], setting.orders, bits
            )
            text_indices = parent_indices(bounds)
            prefix = (text_indices << 1 | labels[text_slice][text_indices]) << bits
            keys = np.sort(np.concatenate([prefix | buckets for buckets in ngrams]))
            distinct_keys = keys[np.diff(keys, prepend=-1) > 0]
            np.add.at(
                doc_freqs.reshape(-1), distinct_keys & (doc_freqs.size - 1), np.int32(1)
            )
    column_names = ["bucket", "clean", "toxic"]
    yield pa.record_batch([[_TOTALS_BUCKET], *class_sizes], column_names)
    for start in range(0, 2**bits, CHUNK_SIZE):
        used_buckets = start + np.flatnonzero(
            doc_freqs[:, start : start + CHUNK_SIZE].any(axis=0)
        )
        yield pa.record_batch(
            [used_buckets, *doc_freqs.take(used_buckets, axis=1)], column_names
        )


def _select_ngram_features(
    counts: DataFrame, class_shares: np.ndarray, setting: ToxicityConfig
) -> list[np.ndarray]:
    """Select feature buckets by G statistic and return them with their clean and toxic counts."""
    expected_counts = [f"((clean + toxic) * {share}D)" for share in class_shares]
    g_statistic = (
        f"2 * clean * ln(greatest(clean, 1) / {expected_counts[0]})"
        f" + 2 * toxic * ln(toxic / {expected_counts[1]})"
    )
    selected = (
        counts.filter(f"bucket <> {_TOTALS_BUCKET} AND toxic > {expected_counts[1]}")
        .filter(f"{g_statistic} >= {setting.min_evidence}")
        .orderBy(F.expr(g_statistic).desc(), "bucket")
        .limit(setting.max_features)
    )
    return [column.to_numpy() for column in selected.toArrow().columns]


def _sample_features(
    examples: DataFrame, features: NgramFeatures, fractions: np.ndarray
) -> tuple[_CooMatrix, np.ndarray]:
    """Collect the feature matrix and labels of a hash-based sample, stratified by class."""

    def create_kernel() -> Kernel:
        find_matches = features.finder()

        def kernel(texts: pa.Array) -> list[pa.Array]:
            rows, columns, values, _ = features.matrix(find_matches(texts))
            bounds = offsets(np.bincount(rows, minlength=len(texts)))
            return [
                pa.ListArray.from_arrays(bounds, array) for array in (columns, values)
            ]

        return kernel

    uniform_hash_sql = "xxhash64(text, toxic) / pow(2, 64) + 0.5 AS draw"
    sampled_df = examples.selectExpr("text", "toxic", uniform_hash_sql)
    sampled_df = sampled_df.filter(
        f"draw <= if(toxic = 1, {fractions[1]}D, {fractions[0]}D)"
    )
    schema = "slots array<int>, values array<float>"
    sample = (
        with_kernel_columns(sampled_df, F.col("text"), create_kernel, schema)
        .select("draw", "toxic", "slots", "values")
        .orderBy("draw", "values")
        .limit(features.setting.max_examples)
        .toArrow()
    )
    feature_indices, values = (
        sample[name].combine_chunks() for name in ("slots", "values")
    )
    matrix = _CooMatrix(
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
        (len(sample), len(features.buckets)),
    )
    return matrix, sample["toxic"].to_numpy()


def _minimise_log_loss(
    matrix: _CooMatrix, labels: np.ndarray, loss_factor: float
) -> np.ndarray:
    """Fit with Hessian-free Newton-CG and return the weights followed by the intercept."""
    row_weights = loss_factor * len(labels) / 2 / np.bincount(labels)[labels]
    penalty = np.append(np.ones(matrix.shape[1]), _INTERCEPT_PENALTY)

    def compute_margins(coefs: np.ndarray) -> np.ndarray:
        return matrix.times(coefs[:-1]) + coefs[-1]

    def apply_transpose(row_values: np.ndarray) -> np.ndarray:
        return np.append(matrix.transposed_times(row_values), row_values.sum())

    def apply_hessian(curvature: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return apply_transpose(curvature * compute_margins(vector)) + penalty * vector

    def compute_loss(coefs: np.ndarray) -> float:
        losses = np.logaddexp(0, (1 - 2 * labels) * compute_margins(coefs))
        return row_weights @ losses + penalty @ coefs**2 / 2

    coefs = np.zeros(len(penalty))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(compute_margins(coefs))
        current_loss = compute_loss(coefs)
        gradient = apply_transpose(row_weights * (probs - labels)) + penalty * coefs
        step = _solve_conjugate_gradient(
            partial(apply_hessian, row_weights * probs * (1 - probs)), -gradient
        )
        if -gradient @ step <= 1e-5 * current_loss:
            return coefs
        while compute_loss(coefs + step) > current_loss:
            step /= 2
        coefs += step
    warnings.warn(
        "the toxicity fit stopped before it converged", RuntimeWarning, stacklevel=3
    )
    return coefs


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, to a relative residual norm of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
