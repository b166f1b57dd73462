"""Tests for k-means on tables too large to cache separately for each restart."""

import numpy as np
import pytest

from quintrel.operators.vectors import kmeans
from tests.support import assert_same_rows

POINT_SCHEMA = "id bigint, features array<float>"


@pytest.fixture(autouse=True)
def too_large_to_cache(monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_CACHED_VALUES", 0, raising=False)
    monkeypatch.setattr(
        kmeans.KMeans,
        "fit",
        lambda *_: pytest.fail("a start cached its own copy of the points"),
    )


def test_shared_seeding_finds_both_clusters_and_outlier(table):
    rng = np.random.default_rng(0)
    clusters = [
        rng.integers(3, size=(200, 3)),
        rng.integers(50, 53, size=(100, 3)),
        np.full((1, 3), 10_000),
    ]
    points_df = table(
        enumerate(np.vstack(clusters).astype(float).tolist()), POINT_SCHEMA
    )
    centres_by_k = kmeans.fit_centres(points_df, [2, 3], starts=3)
    assert_same_rows(
        centres_by_k[3].tolist(),
        [cluster.mean(axis=0).tolist() for cluster in clusters],
    )
    assert_same_rows(
        centres_by_k[2].tolist(),
        [np.vstack(clusters[:2]).mean(axis=0).tolist(), [10_000.0] * 3],
    )


def test_shared_seeding_is_independent_of_partitioning(table):
    points_df = table(
        enumerate(np.random.default_rng(1).normal(size=(60, 5)).tolist()), POINT_SCHEMA
    )
    first, second = (
        kmeans.fit_centres(points_df.repartition(num_partitions), [4], 1, tolerance=10)[
            4
        ]
        for num_partitions in (1, 3)
    )
    np.testing.assert_allclose(first, second)


def test_shared_seeding_assigns_identical_points_to_one_cluster(table):
    duplicates_df = table(
        [(point_id, [1.0, 2.0]) for point_id in range(4)], POINT_SCHEMA
    )
    assert_same_rows(
        kmeans.assign_clusters(duplicates_df, 2, starts=2),
        [(point_id, 0, 0.0) for point_id in range(4)],
    )
