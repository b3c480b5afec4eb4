"""Conversions between Spark's Arrow batches and NumPy arrays inside tasks."""

from __future__ import annotations

import gc
import io
from collections.abc import Callable, Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Above the number of objects a task leaves behind, but far below the number from importing NumPy, pandas and Arrow.
_MODULE_OBJECT_THRESHOLD = 20_000
# Just below the largest allocation that glibc malloc will serve from its heap (the maximum mmap threshold).
_HEAP_ARRAY_BYTES = 31 * 2**20
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"


def freeze_modules() -> None:
    """Exempt a worker's imported modules from garbage collection.

    Spark's workers run the GC after every task, and traversing those modules takes ten times as long as a short pass.
    """
    if len(gc.get_objects()) > _MODULE_OBJECT_THRESHOLD:
        gc.collect()
        gc.freeze()


def reuse_freed_memory() -> None:
    """Allocate and free one large array so that the worker reuses freed memory for later temporary arrays.

    Until it has freed one large array, glibc malloc returns that memory to the OS immediately. The resulting page
    faults take longer than the computation in a short pass. This has no effect with other allocators.
    """
    np.empty(_HEAP_ARRAY_BYTES, np.uint8)


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def serialize_arrays(arrays: Iterable[np.ndarray], compressed: bool = False) -> bytes:
    """Serialize arrays consecutively in .npy format, so that Spark can move them without per-element overhead."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return (
        pa.compress(buffer.getvalue(), "zstd", asbytes=True)
        if compressed
        else buffer.getvalue()
    )


def deserialize_arrays(payload: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of `serialize_arrays`. Reads in chunks, so the arrays are the only full copy made."""
    buffer, arrays = pa.py_buffer(payload), []
    codec = "zstd" if buffer[: len(_ZSTD_MAGIC)].to_pybytes() == _ZSTD_MAGIC else None
    with io.BufferedReader(pa.input_stream(buffer, codec)) as stream:
        # Expose only `read`, because NumPy would treat a BufferedReader as a file on disk.
        reader = SimpleNamespace(read=stream.read)
        while stream.peek(1):
            arrays.append(np.lib.format.read_array(reader, allow_pickle=False))
    return arrays


def arrays_to_record_batch(
    arrays: Iterable[np.ndarray], compressed: bool = False, **keys: int
) -> pa.RecordBatch:
    """Build a single-row batch with the keys as `long` columns, followed by the binary column `arrays`."""
    columns = {name: pa.array([int(key)], pa.int64()) for name, key in keys.items()}
    payload = pa.py_buffer(serialize_arrays(arrays, compressed))
    _, offsets = pa.array([0, payload.size], pa.int32()).buffers()
    return pa.record_batch(
        {
            **columns,
            "arrays": pa.Array.from_buffers(pa.binary(), 1, [None, offsets, payload]),
        }
    )


def iter_row_arrays(batch: pa.RecordBatch | pa.Table) -> Iterator[list[np.ndarray]]:
    """Yield the deserialized `arrays` value of each row."""
    return (deserialize_arrays(scalar.as_buffer()) for scalar in batch["arrays"])


def map_features(func: Callable[..., np.ndarray], *extra_cols: Column) -> Column:
    """Return an array column computed by applying `func` to each batch's `features` matrix and extra numeric columns."""

    def transform_batch(features: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        result = func(
            to_matrix(features),
            *(column.to_numpy(zero_copy_only=False) for column in extra_arrays),
        )
        return from_matrix(result.astype(np.float64))

    return F.arrow_udf(transform_batch, "array<double>")("features", *extra_cols)


def encode_features(encode: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Encode each row's `features` into a binary column, which is far smaller to shuffle than an array column."""

    def encode_batch(features: pa.Array) -> pa.Array:
        codes = encode(to_matrix(features))
        encoded = pa.Array.from_buffers(
            pa.binary(codes[0].nbytes), len(codes), [None, pa.py_buffer(codes.ravel())]
        )
        return encoded.cast(pa.binary())

    return F.arrow_udf(encode_batch, "binary")("features")


def to_code_matrix(encoded: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Convert a non-empty column produced by `encode_features` to a matrix."""
    return np.frombuffer(
        b"".join(encoded.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(encoded), -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices.

    Uses a single matrix product, which is fast but only accurate relative to the row norms.
    """
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", right, right)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    return np.maximum(distances, 0, out=distances)


def softmax(margins: np.ndarray, axis: int) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis, keepdims=True))
    return exp_margins / exp_margins.sum(axis, keepdims=True)


def mix_seeds(seeds: np.ndarray | int, salt: np.ndarray | int) -> np.ndarray:
    """Derive new 64-bit seeds from seeds and salts using the SplitMix64 finalizer."""
    seeds, salt = (
        np.atleast_1d(value).astype(np.uint64, copy=False) for value in (seeds, salt)
    )
    state = seeds + (salt + 1) * 0x9E3779B97F4A7C15
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return state ^ state >> 31


def uniform(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> 11) * 2.0**-53
