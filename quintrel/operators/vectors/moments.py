"""Per-feature mean and variance for a small number of groups."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quintrel.operators.vectors.arrays import to_matrix
from quintrel.runtime.sizing import collect_bounded

_MOMENTS_SCHEMA = (
    "key array<bigint>, count bigint, mean array<double>, variance array<double>"
)


@dataclass(frozen=True)
class Moments:
    """Row count and per-feature mean and population variance for a group of rows."""

    count: int
    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        shifted = matrix - matrix[0].astype(float)
        return cls(len(matrix), matrix[0] + shifted.mean(axis=0), shifted.var(axis=0))

    @classmethod
    def pooled(cls, parts: Sequence["Moments"]) -> "Moments":
        count = sum(part.count for part in parts)
        shift = parts[0].mean
        mean = shift + sum(part.count * (part.mean - shift) for part in parts) / count
        return cls(
            count,
            mean,
            sum(
                part.count * (part.variance + (part.mean - mean) ** 2) for part in parts
            )
            / count,
        )


def group_moments(
    df: DataFrame, keys: Sequence[str], limit: int, description: str
) -> dict[tuple[int, ...], Moments]:
    """Return the moments of `features` grouped and sorted by integer `keys`. Raise if there are over `limit` groups."""

    def compute_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Moments]]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            indexed = batch.append_column("row", pa.array(np.arange(len(batch))))
            groups = (
                pa.table(indexed)
                .group_by(keys, use_threads=False)
                .aggregate([("row", "list")])
            )
            for row_indices, *key in zip(
                groups["row_list"], *(groups[name].to_pylist() for name in keys)
            ):
                yield tuple(key), Moments.of(matrix[row_indices.values.to_numpy()])

    def parse_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Moments]]:
        return _parse_moment_rows(
            row.values() for batch in batches for row in batch.to_pylist()
        )

    partials = df.select(*keys, "features").mapInArrow(
        lambda batches: _merge_moments(compute_partials(batches)), _MOMENTS_SCHEMA
    )
    merged = partials.repartition("key").mapInArrow(
        lambda batches: _merge_moments(parse_partials(batches)), _MOMENTS_SCHEMA
    )
    return dict(_parse_moment_rows(sorted(collect_bounded(merged, limit, description))))


def _parse_moment_rows(rows: Iterable[Iterable]) -> Iterator[tuple[tuple, Moments]]:
    return (
        (tuple(key), Moments(count, np.array(mean), np.array(variance)))
        for key, count, mean, variance in rows
    )


def _merge_moments(parts: Iterable[tuple[tuple, Moments]]) -> Iterator[pa.RecordBatch]:
    groups = {}
    for key, part in parts:
        groups[key] = Moments.pooled([groups[key], part]) if key in groups else part
    for key, stats in groups.items():
        key_array = pa.array([key], pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "key": key_array,
                "count": [stats.count],
                "mean": [stats.mean],
                "variance": [stats.variance],
            }
        )
