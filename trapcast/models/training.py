"""Labelled training data, cached or materialized once for iterative algorithms."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.models.bundles import BundledMatrix, Bundles
from trapcast.models.summary import Summary
from trapcast.runtime import materialize

# Fold ids produced by a boolean holdout condition (false and true, respectively).
TRAIN, HOLDOUT = 0, 1

# Target feature values per batch, small enough for the matrix to fit in the CPU cache.
_VALUES_PER_BATCH = 2**18

# Dictionary-encode a batch's doubles if each value occurs at least this often on average.
_MIN_REPEATS_FOR_DICTIONARY = 4

# The task count of a pass scales with the number of values, capped at a few tasks per core.
_VALUES_WORTH_A_TASK = 2**21
_TASKS_PER_CORE = 4

# Partial sums are merged on the driver, without a shuffle, up to this many values across all tasks.
_MAX_VALUES_WITHOUT_SHUFFLE = 2**23

# A deterministic layout cannot depend on the cluster, so its partition count is derived from these.
_BYTES_PER_SORT = 2**27
_MIN_ROWS_PER_TASK = 16_384
_MIN_TASKS = 48


class Batch(NamedTuple):
    """A task-local batch from one fold; see :meth:`TrainingSet.carrying` for ``carried``."""

    fold: int
    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    matrix: BundledMatrix
    carried: np.ndarray | None = None

    @property
    def features(self) -> np.ndarray:
        """The dense feature matrix, with NaN for null."""
        return self.matrix.rows(slice(None))


def to_training_examples(
    df: DataFrame,
    id_col: str,
    label_col: str,
    fold: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Project labelled rows to the schema expected by the training functions.

    ``fold`` is a low-cardinality integer or boolean, such as a year, used to select the rows for
    each fit. Weights default to 1, and features are read from the array column ``features``.
    """
    return df.select(
        fold.cast("bigint").alias("fold"),
        F.col(id_col).cast("bigint").alias("row_id"),
        F.col(label_col).cast("int").alias("label"),
        (F.lit(1) if weight is None else weight).cast("double").alias("weight"),
        "features",
    )


def feature_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert equal-length feature arrays to a matrix, with NaN for null."""
    return _to_numpy(features.flatten()).reshape(len(features), -1)


class TrainingSet:
    """Examples or bundles prepared for repeated scans, with per-fold statistics.

    Examples follow the schema of :func:`to_training_examples`. A cached copy stores one compressed
    Arrow batch per row, which tasks read without conversion.
    """

    def __init__(
        self, df: DataFrame, num_features: int, own_indices: Sequence[int] = ()
    ) -> None:
        self.spark = df.sparkSession
        self.width = num_features
        self._rows = df
        self._places = np.array(
            [*own_indices, *np.setdiff1d(range(num_features), own_indices)], int
        )
        vectors = _combine_by_key(df, self._places, _summarise, _merge_summaries)
        self._summaries = {
            fold: Summary.from_vector(vector) for fold, vector in vectors.items()
        }

    @classmethod
    def stored(cls, data: DataFrame | Bundles, num_features: int) -> TrainingSet:
        """Materialize the data to shared storage so that scores can be read after fitting."""
        if isinstance(data, Bundles):
            return cls(
                materialize(_compress_batches(data.table)),
                num_features,
                data.own_places,
            )
        return cls(materialize(data), num_features)

    @classmethod
    @contextmanager
    def cached(
        cls, data: DataFrame | Bundles, num_features: int
    ) -> Iterator[TrainingSet]:
        """Cache the data once for all folds and passes, and unpersist it on exit."""
        df, own_indices = data if isinstance(data, Bundles) else (data, ())
        cached_df = _compress_batches(df).persist()
        try:
            yield cls(cached_df, num_features, own_indices)
        finally:
            cached_df.unpersist()

    @classmethod
    def in_fixed_order(
        cls, data: DataFrame | Bundles, num_features: int, row_count: int
    ) -> AbstractContextManager[TrainingSet]:
        """Cache the data in a deterministic, id-based order so that rounding is reproducible."""
        num_partitions = max(
            math.ceil(8 * num_features * row_count / _BYTES_PER_SORT),
            min(row_count // _MIN_ROWS_PER_TASK + 1, _MIN_TASKS),
        )

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            return df.repartition(num_partitions, "row_id").sortWithinPartitions(
                "fold", "row_id"
            )

        if not isinstance(data, Bundles):
            return cls.cached(repartition_and_sort(data), num_features)
        ordering_cols = {
            "members": F.sort_array("members"),
            "row_id": F.array_min("members.row_id"),
        }
        return cls.cached(
            data._replace(
                table=repartition_and_sort(data.table.withColumns(ordering_cols))
            ),
            num_features,
        )

    @contextmanager
    def carrying(
        self, compute_fn: Callable[[Batch], np.ndarray]
    ) -> Iterator[TrainingSet]:
        """Yield a cached copy with each batch's ``compute_fn`` result stored as ``carried``.

        The result is a float32 matrix with one column per example.
        """
        feature_indices = self._places

        def precompute_partition(
            records: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record in records:
                for row_index, batch in enumerate(
                    _iter_batches([record], feature_indices)
                ):
                    precomputed = pa.array(
                        [compute_fn(batch).astype(np.float32).tobytes()]
                    )
                    yield record.slice(row_index, 1).append_column(
                        "carried", precomputed
                    )

        batches_df = (
            self._rows
            if "batch" in self._rows.columns
            else _compress_batches(self._rows)
        )
        extended = copy.copy(self)
        schema = "fold bigint, batch binary, carried binary"
        extended._rows = (
            self._in_few_tasks(batches_df)
            .mapInArrow(precompute_partition, schema)
            .persist()
        )
        try:
            yield extended
        finally:
            extended._rows.unpersist()

    @property
    def folds(self) -> list[int]:
        """The non-empty folds, in ascending order."""
        return sorted(self._summaries)

    def summary(self, folds: Collection[int]) -> Summary:
        """Merge the precomputed statistics of the given folds without rescanning the data."""
        summaries = [
            self._summaries[fold] for fold in sorted(folds) if fold in self._summaries
        ]
        return reduce(Summary.merged, summaries, Summary.empty(self.width))

    def rows(self, folds: Collection[int]) -> DataFrame:
        """Return the given folds in their stored format: examples or compressed batches."""
        return self._rows.where(f"fold IN ({', '.join(map(str, folds)) or 'NULL'})")

    def sample(self, folds: Collection[int], sample_size: int) -> np.ndarray:
        """Collect features for about ``sample_size`` rows of the folds, sampled by id hash."""
        feature_indices = self._places
        fraction = sample_size / self.summary(folds).rows

        def sample_partition(
            records: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _iter_batches(records, feature_indices):
                sampled = batch.matrix.rows(hash_array(batch.ids) / 2.0**64 <= fraction)
                yield pa.record_batch({"features": [sampled.tobytes()]})

        sample_df = self._in_few_tasks(self.rows(folds)).mapInArrow(
            sample_partition, "features binary"
        )
        return np.frombuffer(b"".join(sample_df.toArrow()[0].to_pylist())).reshape(
            -1, self.width
        )

    def sum_by_key(
        self,
        folds: Collection[int],
        map_fn: Callable[[Batch], Iterable[tuple[int, np.ndarray]]],
        result_size: float = math.inf,
    ) -> dict[int, np.ndarray]:
        """Sum the vectors that ``map_fn`` emits per batch by a low-cardinality key, in one pass.

        ``result_size`` is the total length of the sums across all keys. Small results skip the
        shuffle and take one stage instead of two.
        """
        shuffle = result_size * self._task_count() > _MAX_VALUES_WITHOUT_SHUFFLE
        df = self._in_few_tasks(self.rows(folds))
        return _combine_by_key(df, self._places, map_fn, np.add, shuffle=shuffle)

    def score(
        self,
        folds: Collection[int],
        score_fn: Callable[[Batch], Iterable[tuple[int, np.ndarray | None]]],
    ) -> DataFrame:
        """Score the examples, replacing their features with ``model_no`` and ``score``.

        ``score_fn`` yields the model number and scores for each model that applies to a batch;
        None in place of the scores produces nulls.
        """
        feature_indices = self._places

        def score_partition(
            records: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _iter_batches(records, feature_indices):
                num_rows = len(batch.ids)
                for model_no, scores in score_fn(batch):
                    yield pa.record_batch(
                        {
                            "model_no": np.full(num_rows, model_no),
                            "fold": np.full(num_rows, batch.fold),
                            "row_id": batch.ids,
                            "label": batch.labels,
                            "weight": batch.weights,
                            "score": (
                                pa.nulls(num_rows, pa.float64())
                                if scores is None
                                else scores
                            ),
                        }
                    )

        return self.rows(folds).mapInArrow(
            score_partition,
            "model_no bigint, fold bigint, row_id bigint, label int, weight double, score double",
        )

    def _in_few_tasks(self, df: DataFrame) -> DataFrame:
        return df.coalesce(self._task_count())

    def _task_count(self) -> int:
        target_tasks = (
            self.summary(self.folds).rows * self.width // _VALUES_WORTH_A_TASK + 1
        )
        return min(
            target_tasks, _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )


def _combine_by_key(
    df: DataFrame,
    feature_indices: np.ndarray,
    map_fn: Callable[[Batch], Iterable[tuple[int, np.ndarray]]],
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    *,
    shuffle: bool = True,
) -> dict[int, np.ndarray]:
    """Combine vectors by key within each partition, then across partitions."""

    def reduce_by_key(
        vectors: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for key, vector in vectors:
            totals[key] = combine_fn(totals[key], vector) if key in totals else vector
        for key, total in totals.items():
            yield pa.record_batch(
                {"key": [key], "total": [total.astype(float).tobytes()]}
            )

    def aggregate_partition(
        records: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_by_key(
            pair
            for batch in _iter_batches(records, feature_indices)
            for pair in map_fn(batch)
        )

    def decode_vectors(
        records: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for record in records:
            for key, total in zip(record["key"].to_pylist(), record["total"]):
                yield key, np.frombuffer(total.as_py())

    schema = "key bigint, total binary"
    partials_df = df.mapInArrow(aggregate_partition, schema)
    if not shuffle:
        return dict(
            decode_vectors(
                reduce_by_key(decode_vectors(partials_df.toArrow().to_batches()))
            )
        )
    shuffled_df = partials_df.repartition("key")
    totals_df = shuffled_df.mapInArrow(
        lambda records: reduce_by_key(decode_vectors(records)), schema
    )
    return dict(decode_vectors(totals_df.toArrow().to_batches()))


def _summarise(batch: Batch) -> Iterator[tuple[int, np.ndarray]]:
    yield batch.fold, np.concatenate(
        Summary.of(batch.labels, batch.weights, batch.matrix)
    )


def _merge_summaries(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.concatenate(Summary.from_vector(one).merged(Summary.from_vector(other)))


def _compress_batches(df: DataFrame) -> DataFrame:
    """Serialize examples or bundles to rows of ``fold`` and a compressed Arrow ``batch``."""

    def compress_partition(
        records: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for record in records:
            for fold, chunk in _split_by_fold(record):
                encoded = pa.record_batch(
                    list(map(_dictionary_encode, chunk.columns)), chunk.column_names
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
                    writer.write_batch(encoded)
                yield pa.record_batch(
                    {"fold": [fold], "batch": [sink.getvalue().to_pybytes()]}
                )

    required_cols = (
        ["fold", "members", "shared"] if "members" in df.columns else df.columns
    )
    return df.select(*required_cols).mapInArrow(
        compress_partition, "fold bigint, batch binary"
    )


def _dictionary_encode(values: pa.Array) -> pa.Array:
    """Dictionary-encode low-cardinality doubles, recursing into lists and structs."""
    if pa.types.is_list(values.type):
        return pa.ListArray.from_arrays(
            values.offsets, _dictionary_encode(values.values)
        )
    if pa.types.is_struct(values.type):
        return pa.StructArray.from_arrays(
            list(map(_dictionary_encode, values.flatten())), values.type.names
        )
    if pa.types.is_float64(values.type):
        encoded = values.dictionary_encode(null_encoding="encode")
        if (
            cardinality := len(encoded.dictionary)
        ) * _MIN_REPEATS_FOR_DICTIONARY <= len(values):
            codes = encoded.indices.to_numpy().astype(np.min_scalar_type(cardinality))
            return pa.DictionaryArray.from_arrays(codes, encoded.dictionary)
    return values


def _to_numpy(values: pa.Array) -> np.ndarray:
    if pa.types.is_dictionary(values.type):
        return _to_numpy(values.dictionary).take(values.indices.to_numpy())
    return values.to_numpy(zero_copy_only=False)


def _split_by_fold(record: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split examples or bundles into single-fold chunks with a bounded number of values."""

    def get_lengths(name: str) -> np.ndarray:
        return record[name].value_lengths().to_numpy().astype(int)

    if "members" in record.column_names:
        num_fields = record["members"].type.value_type.num_fields
        values_per_row = get_lengths("shared") + num_fields * get_lengths("members")
    else:
        values_per_row = get_lengths("features")
    folds = record["fold"].to_numpy()
    for fold in np.unique(folds).tolist():
        row_indices = np.flatnonzero(folds == fold)
        end_offsets = np.cumsum(values_per_row[row_indices])
        chunk_ids = (
            (end_offsets - 1)
            * math.ceil(end_offsets[-1] / _VALUES_PER_BATCH)
            // end_offsets[-1]
        )
        for chunk_rows in np.split(row_indices, 1 + np.flatnonzero(np.diff(chunk_ids))):
            yield fold, record.take(chunk_rows)


def _iter_batches(
    records: Iterable[pa.RecordBatch], feature_indices: np.ndarray
) -> Iterator[Batch]:
    open_stream = partial(
        pa.ipc.open_stream, options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    for record in records:
        if "batch" not in record.column_names:
            yield from (
                _as_batch(fold, chunk, feature_indices)
                for fold, chunk in _split_by_fold(record)
            )
            continue
        for row_index, fold in enumerate(record["fold"].to_pylist()):
            chunk = open_stream(
                record["batch"][row_index].as_buffer()
            ).read_next_batch()
            batch = _as_batch(fold, chunk, feature_indices)
            if "carried" in record.column_names:
                precomputed = np.frombuffer(
                    record["carried"][row_index].as_py(), np.float32
                )
                batch = batch._replace(carried=precomputed.reshape(-1, len(batch.ids)))
            yield batch


def _as_batch(fold: int, chunk: pa.RecordBatch, feature_indices: np.ndarray) -> Batch:
    if "members" not in chunk.column_names:
        columns = [_to_numpy(chunk[name]) for name in ("row_id", "label", "weight")]
        return Batch(
            fold, *columns, BundledMatrix.plain(feature_matrix(chunk["features"]))
        )
    ids, labels, weights, *own_features = map(
        _to_numpy, chunk["members"].flatten().flatten()
    )
    bundle_sizes = chunk["members"].value_lengths().to_numpy().astype(int)
    matrix = BundledMatrix(
        np.array(own_features).T,
        feature_matrix(chunk["shared"]),
        bundle_sizes,
        feature_indices,
    )
    return Batch(fold, ids, labels, weights, matrix)
