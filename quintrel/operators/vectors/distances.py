"""Euclidean distances between the two sides of a tile. Pairs live only in a task's memory and never become rows."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quintrel.operators.tiling import TILE_SIZE

BLOCK_ROWS = 256


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(float, copy=False)
    right = right.astype(float, copy=False)
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * (left @ right.T),
        0,
    )


def paired_distances(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Exact distances of chosen pairs. Terms are added in sorted order, so pairs with equal terms tie exactly."""
    distances = np.empty(len(rows))
    for start in range(0, len(rows), TILE_SIZE):
        part = slice(start, start + TILE_SIZE)
        terms = (left[rows[part]].astype(float) - right[columns[part]]) ** 2
        distances[part] = np.sqrt(np.sort(terms, axis=1).sum(axis=1))
    return distances


class DistanceBlock(NamedTuple):
    """Squared distances from some `rows` of the left matrix to all of the right, each wrong by at most `error`."""

    rows: np.ndarray
    squares: np.ndarray
    error: np.ndarray


def iter_distance_blocks(
    left: np.ndarray, right: np.ndarray, precise: bool = False
) -> Iterator[DistanceBlock]:
    """All squared distances as matrix products, a cache-sized strip at a time, in single precision unless `precise`.

    The norms ride along as two extra columns. Rows are taken in order of length, so that a strip skips its padding.
    """
    left_norms, right_norms = (
        (side.astype(float) ** 2).sum(axis=1) for side in (left, right)
    )
    fits_single = 1e-20 < left_norms.max() + right_norms.max() < 1e30
    dtype = np.float32 if fits_single and not precise else np.float64
    first = np.column_stack([left_norms, np.ones(len(left)), left]).astype(dtype)
    second = np.column_stack(
        [np.ones(len(right)), right_norms, -2 * right.astype(dtype)]
    ).astype(dtype)
    lengths = first.shape[1] - np.argmax(first[:, ::-1] != 0, axis=1)
    order = np.argsort(lengths, kind="stable")
    for start in range(0, len(left), BLOCK_ROWS):
        rows = order[start : start + BLOCK_ROWS]
        used = lengths[rows[-1]]
        error = (
            (used + 2) * np.finfo(dtype).eps * (left_norms[rows] + right_norms.max())
        )
        yield DistanceBlock(rows, first[rows, :used] @ second[:, :used].T, error)


def within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Which pairs lie at `radius` or less. The few that rounding leaves in doubt are measured exactly."""
    close = np.empty((len(left), len(right)), bool)
    for rows, squares, error in iter_distance_blocks(left, right):
        margin = 2 * float(error.max())
        surely = squares <= radius**2 - margin
        possibly = squares <= radius**2 + margin
        row, column = np.divmod(np.flatnonzero(surely != possibly), len(right))
        surely[row, column] = paired_distances(left, right, rows[row], column) <= radius
        close[rows] = surely
    return close
