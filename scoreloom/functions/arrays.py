"""Array column helpers: literals, and executor-side conversions between Arrow arrays and NumPy matrices."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr


def int_array_literal(values: Iterable[int], element_type: str = "bigint") -> Column:
    """Build an array literal with a single JVM call, whereas ``F.lit`` makes one call per element."""
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<{element_type}>)")


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. Lists must be non-null and of length ``width``."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * width, pa.int32()), matrix.ravel()
    )


def matrix_to_byte_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to bytes, so that Spark transfers it as a single value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def byte_rows_to_matrix(rows: pa.Array, width: int, dtype: np.dtype) -> np.ndarray:
    """Deserialize the output of :func:`matrix_to_byte_rows`. Rows must be non-null."""
    n_bytes = width * np.dtype(dtype).itemsize
    fixed_rows = rows.cast(pa.binary(n_bytes))
    return np.frombuffer(
        fixed_rows.buffers()[1], dtype, len(rows) * width, fixed_rows.offset * n_bytes
    ).reshape(-1, width)
