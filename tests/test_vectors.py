"""Tests for embedding, neighbour search and clustering. Small tiles force every search to span many tiles."""

import re

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quintrel.operators.vectors import kmeans
from quintrel.operators.vectors.cells import CellIndex
from quintrel.operators.vectors.embedding import concatenate_vectors, encode_text
from quintrel.runtime.sizing import checkpoint_for_fit
from tests.support import assert_same_rows, to_tuples

POINT_SCHEMA = "id bigint, features array<float>"


@pytest.fixture(scope="module")
def points():
    """Return Gaussian blobs, a lattice with many tied distances, an outlier and duplicates (a third of all points)."""
    rng = np.random.default_rng(0)
    blobs = rng.normal(size=(120, 4)) + 6 * rng.integers(2, size=(120, 1))
    point_groups = [
        blobs,
        rng.integers(-9, -5, size=(60, 4)),
        np.full((1, 4), 1e4),
        np.zeros((90, 4)),
    ]
    return rng.permutation(np.vstack(point_groups).astype(np.float32)).astype(float)


@pytest.fixture(scope="module")
def index(table, points):
    return CellIndex.build(
        table(enumerate(points.tolist()), POINT_SCHEMA), tile_side=40, cell_scale=1.5
    )


def test_kmeans_assigns_identical_points_to_one_cluster(table):
    identical_points = table(
        [(point_id, [1.0, 2.0]) for point_id in range(4)], POINT_SCHEMA
    )
    assert_same_rows(
        kmeans.assign_clusters(identical_points, 2, starts=1),
        [(point_id, 0, 0.0) for point_id in range(4)],
    )


@pytest.mark.parametrize("max_broadcast_values", [100, 2])
def test_token_vectors_are_concatenated(table, max_broadcast_values):
    sentences = table(
        [(1, ["ab", "zz", "cd"]), (2, []), (3, ["cd"] * 5), (4, None)],
        "id int, tokens array<string>",
    )
    vectors = table(
        [("ab", [1.0, 2.0]), ("cd", [3.0, 4.0])], "token string, vector array<float>"
    )
    embedded = concatenate_vectors(
        sentences, "id", F.col("tokens"), vectors, 2, 4, max_broadcast_values
    )
    expected = [
        (1, (1, 2, 0, 0, 3, 4, 0, 0)),
        (2, (0,) * 8),
        (3, (3, 4) * 4),
        (4, (0,) * 8),
    ]
    assert sorted(to_tuples(embedded.drop("tokens"))) == expected


def test_encode_text_accepts_custom_encoder(table):
    def load_encoder():
        return lambda texts: np.array(
            [[len(text), text.count("a")] for text in texts], np.float32
        )

    texts = table([("banana",), ("",)], "text string")
    assert to_tuples(texts.select(encode_text(F.col("text"), load_encoder))) == [
        ((6, 3),),
        ((0, 0),),
    ]


def encode_protobuf(*fields):
    """Encode `(field_number, value)` pairs as protobuf. Values must be small integers or short byte strings."""
    return b"".join(
        (
            bytes([field_number << 3, value])
            if isinstance(value, int)
            else bytes([field_number << 3 | 2, len(value)]) + value
        )
        for field_number, value in fields
    )


def test_kmeans_restarts_share_data_passes_and_match_mllib(table, points, monkeypatch):
    points_df = table(enumerate(points.tolist()), POINT_SCHEMA)
    passes = []
    original_sum_over = kmeans.sum_over
    monkeypatch.setattr(
        kmeans, "sum_over", lambda *args: passes.append(1) or original_sum_over(*args)
    )
    centres_by_k = kmeans.fit_centres(points_df, [6], starts=3, tolerance=1e-9)
    training_df = checkpoint_for_fit(
        points_df.withColumn("features", array_to_vector("features")), points.size
    )
    models = [
        KMeans(k=6, seed=seed, maxIter=kmeans.MAX_ITERATIONS, tol=1e-6).fit(training_df)
        for seed in range(3)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assert_same_rows(
        centres_by_k[6].tolist(),
        [centre.tolist() for centre in best_model.clusterCenters()],
    )
    assert len(passes) == max(model.summary.numIter for model in models)
