"""Helpers for applying vectorized Arrow kernels to a column in small chunks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]

# Small enough for a kernel's working arrays to fit in the CPU cache.
CHUNK_SIZE = 2**18

# By default Spark allows Arrow batches of up to 64 MB, and each task holds several copies
# off-heap. This smaller limit applies unless the session already sets one.
_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.expr("make_valid_utf8(coalesce(text, ''))")


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel_factory: Callable[[], Kernel],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying a kernel to chunks of ``input_col``.

    ``kernel_factory`` runs once per task. Only the input column leaves the JVM, and a task's
    working memory scales with the chunk size or the longest single value, whichever is larger.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_size):
                columns = pa.StructArray.from_arrays(
                    kernel(batch[chunk]), names=output_schema.names
                )
                yield columns.cast(arrow_type)
        release_memory()

    _limit_batch_bytes(df)
    # Use the inline generator so that a downstream filter on these columns does not rerun the UDF.
    return df.drop(*output_schema.names).select(
        "*", F.inline(F.array(apply_kernel(input_col)))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over small batches, releasing unused worker memory after each task."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    _limit_batch_bytes(df)
    return df.mapInArrow(run_task, schema)


def release_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not hold it in later stages."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def _limit_batch_bytes(df: DataFrame) -> None:
    conf_key, max_bytes = _BATCH_BYTES_CONF
    if df.sparkSession.conf.get(conf_key, None) is None:
        df.sparkSession.conf.set(conf_key, max_bytes)


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of up to ``chunk_size`` bytes or list items; an oversized value gets its own."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    bounds = offsets(length_func(values).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(bounds.searchsorted(bounds[start] + chunk_size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def offsets(lengths: np.typing.ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each element, given the runs' :func:`offsets`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each run; an empty run sums to 0."""
    return np.diff(offsets(values)[bounds])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their :func:`offsets`."""
    texts = texts.cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def texts_from_utf8_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Invert :func:`utf8_bytes`. Accepts any offsets that fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
