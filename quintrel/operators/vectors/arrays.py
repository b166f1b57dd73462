"""Vectorized conversions between Arrow batches and NumPy matrices."""

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column to a matrix, which callers must treat as read-only.

    The column holds either equal-length lists or structs with a `width` field and the `pack_sparse` fields.
    """
    if pa.types.is_struct(column.type):
        batch = pa.RecordBatch.from_struct_array(_combine_chunks(column))
        return unpack_sparse(batch, batch["width"][0].as_py() if batch.num_rows else 0)
    values = _combine_chunks(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` into one array."""
    indices = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    indices += np.arange(len(indices))
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def pack_sparse(matrix: np.ndarray) -> dict[str, pa.Array]:
    """Encode matrix rows as two binary columns: a bitmask of the non-zero entries (`mask`) and their `values`.

    Padded and hashed features are mostly zeros, so this encoding shuffles several times faster than a dense array.
    """
    is_nonzero = matrix != 0
    mask = np.packbits(is_nonzero, axis=1)
    values = matrix[is_nonzero].astype(np.float32)
    return {
        "mask": _to_binary_array(mask, np.full(len(mask), mask.shape[1])),
        "values": _to_binary_array(values, is_nonzero.sum(axis=1) * values.itemsize),
    }


def unpack_sparse(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    mask = _binary_to_numpy(table["mask"]).reshape(table.num_rows, (width + 7) // 8)
    matrix = np.zeros((table.num_rows, width), np.float32)
    matrix[np.unpackbits(mask, axis=1, count=width).view(bool)] = _binary_to_numpy(
        table["values"]
    ).view(np.float32)
    return matrix


def serialise_block(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize rows to a single Arrow IPC blob that Spark can store and shuffle without per-row overhead."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_py()).read_all()


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays of any shape to a single LZ4-compressed Arrow IPC blob."""
    columns = [
        column
        for array in arrays
        for column in (pa.array([array.shape]), from_matrix(array.reshape(1, -1)))
    ]
    batch = pa.record_batch(columns, [""] * len(columns))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(data: bytes | pa.Buffer) -> list[np.ndarray]:
    columns = (
        pa.ipc.open_stream(data, options=pa.ipc.IpcReadOptions(use_threads=False))
        .read_next_batch()
        .columns
    )
    return [
        flat.values.to_numpy().reshape(shape[0].as_py())
        for shape, flat in zip(columns[::2], columns[1::2])
    ]


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())],
    )


def _binary_to_numpy(column: ArrowColumn) -> np.ndarray:
    array = _combine_chunks(column).cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)
    return np.frombuffer(data or b"", np.uint8)[
        offsets[array.offset] : offsets[array.offset + len(array)]
    ]
