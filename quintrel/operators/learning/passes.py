"""Shared helpers for iterative training: distributed sums of model-sized arrays, and convergence warnings."""

import warnings
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_ITERATIONS = 100
SUMS_PER_TASK = 32


class ConvergenceWarning(UserWarning):
    """Issued when a fit reaches its iteration limit before converging."""


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        warnings.warn(
            f"{model_name} had not settled after {max_iterations} iterations",
            ConvergenceWarning,
            stacklevel=2,
        )


def sum_over(
    table: DataFrame,
    tasks: int,
    measure: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    precision: type = np.float32,
) -> np.ndarray:
    """Apply `measure` to each partition and return the flattened element-wise sum of the resulting arrays.

    Uses tree aggregation when there are many partial sums.
    """

    def sum_partitions(
        df: DataFrame,
        to_arrays: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    ) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _sum_arrays(to_arrays(batches), precision), "total binary"
        )

    def deserialize_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(buffer, precision)
            for batch in batches
            for buffer in batch["total"].to_pylist()
        )

    partial_sums = sum_partitions(table, measure)
    while tasks > SUMS_PER_TASK:
        tasks = tasks // SUMS_PER_TASK + 1
        partial_sums = sum_partitions(partial_sums.repartition(tasks), deserialize_sums)
    return np.sum(
        list(deserialize_sums(partial_sums.toArrow().to_batches())), axis=0, dtype=float
    )


def _sum_arrays(
    arrays: Iterable[np.ndarray], precision: type
) -> Iterator[pa.RecordBatch]:
    total = None
    for array in arrays:
        total = array.astype(float) if total is None else total + array
    if total is not None:
        yield pa.record_batch({"total": [total.astype(precision).tobytes()]})
