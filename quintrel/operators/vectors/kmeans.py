"""K-means with multiple initializations, trained together in shared passes over the data.

MLlib caches a separate copy of the dataset for each initialization. For large datasets, the runs instead share
their initialization passes too, and no such copy is cached.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.sampling import deterministic_uniform
from quintrel.operators.learning.passes import warn_if_not_converged, sum_over
from quintrel.operators.vectors.arrays import (
    serialize_arrays,
    deserialize_arrays,
    to_matrix,
)
from quintrel.operators.vectors.distances import squared_distances
from quintrel.operators.vectors.moments import group_moments
from quintrel.operators.vectors.packed import with_plain_features
from quintrel.runtime.concurrency import (
    MAX_CONCURRENT_ACTIONS,
    max_concurrent_fits,
    map_concurrently,
)
from quintrel.runtime.sizing import checkpoint_for_fit, create_local_dataframe
from quintrel.runtime.workspace import materialize, release

MAX_ITERATIONS = 300
# A run converges once no centre moves by more than this fraction of the overall standard deviation.
TOLERANCE = 1e-3
MAX_CACHED_VALUES = 2**24
_ROWS_PER_BATCH = 2048
_CANDIDATE_SCHEMA = "seed bigint, wait double, point array<double>"


def fit_centres(
    points: DataFrame,
    k_values: Sequence[int],
    starts: int,
    tolerance: float = TOLERANCE,
) -> dict[int, np.ndarray]:
    """Return the lowest-cost centres of `starts` seeded runs for each k, or an empty dict if there are no points."""
    moments = group_moments(
        points.withColumn("all", F.lit(0)), ["all"], 1, "group"
    ).get((0,))
    if moments is None:
        return {}
    runs = [(k, seed) for k in k_values if k > 1 for seed in range(starts)]
    shift_tol = tolerance * float(np.sqrt(moments.variance.sum()))
    width = len(moments.mean)
    num_values = moments.count * width
    initial_centres = (
        _init_kmeans_parallel(points, num_values, runs)
        if num_values <= MAX_CACHED_VALUES
        else _init_kmeans_plus_plus(points, width, runs)
    )
    fitted = _run_lloyd_iterations(points, width, initial_centres, shift_tol)
    runs_by_cost_desc = sorted(zip(runs, *fitted), key=lambda run: -run[1])
    best_centres = {1: moments.mean[None]} | {
        k: centres for (k, _), _, centres in runs_by_cost_desc
    }
    return {k: best_centres[k] for k in k_values}


def _init_kmeans_parallel(
    points: DataFrame, values: int, runs: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Sample initial centres from all points with k-means|| for each `(k, seed)` run."""
    vectors = with_plain_features(points).select(
        "id", array_to_vector("features").alias("features")
    )
    vectors = checkpoint_for_fit(vectors, values, MAX_CONCURRENT_ACTIONS)

    def init_centres(run: tuple[int, int]) -> np.ndarray:
        return np.array(
            KMeans(k=run[0], seed=run[1], maxIter=0).fit(vectors).clusterCenters()
        )

    initial_centres = map_concurrently(
        points.sparkSession, init_centres, runs, max_concurrent_fits(vectors)
    )
    release(vectors)
    return initial_centres


def _init_kmeans_plus_plus(
    points: DataFrame, width: int, runs: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Sample initial centres with k-means++ (Arthur and Vassilvitskii 2007). Each pass adds one centre per seed."""
    drawn = {seed: np.zeros((0, width)) for _, seed in runs}
    for step in range(max((k for k, _ in runs), default=0)):
        draws = F.array(
            *[deterministic_uniform("id", F.lit(step), seed=seed) for seed in drawn]
        ).alias("draws")
        candidates = points.select("features", draws).mapInArrow(
            partial(_sample_centre_candidates, dict(drawn)), _CANDIDATE_SCHEMA
        )
        for seed, point in (
            candidates.groupBy("seed")
            .agg(F.min_by("point", F.struct("wait", "point")))
            .collect()
        ):
            drawn[seed] = np.vstack([drawn[seed], point])
    return [drawn[seed][:k] for k, seed in runs]


def _sample_centre_candidates(
    drawn: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample a candidate per batch and seed, weighted by squared distance to the seed's nearest existing centre.

    Each weight is the rate of an exponential waiting time, so the global minimum is a weighted sample across batches.
    """
    for batch in batches:
        matrix = to_matrix(batch["features"]).astype(float)
        exp_draws = -np.log1p(-to_matrix(batch["draws"]))
        if not np.isfinite(matrix).all():
            raise ValueError("k-means needs finite features")
        for (seed, centres), seed_draws in zip(drawn.items(), exp_draws.T):
            rates = (
                squared_distances(matrix, centres).min(axis=1)
                if len(centres)
                else np.ones(len(matrix))
            )
            if rates.any():
                waits = np.divide(
                    seed_draws,
                    rates,
                    out=np.full(len(seed_draws), np.inf),
                    where=rates > 0,
                )
                yield pa.record_batch(
                    {
                        "seed": [seed],
                        "wait": [waits.min()],
                        "point": [matrix[waits.argmin()]],
                    }
                )


def _run_lloyd_iterations(
    points: DataFrame,
    width: int,
    initial_centres: Sequence[np.ndarray],
    shift_tol: float,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run Lloyd's algorithm and return each run's cost and centres. Converged runs are skipped in later passes."""

    def to_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                matrix = to_matrix(batch["features"].slice(start, _ROWS_PER_BATCH))
                yield pa.record_batch({"matrix": [serialize_arrays(matrix)]})

    matrices = materialize(
        points.select("features").mapInArrow(to_matrices, "matrix binary")
    )
    centres = list(initial_centres)
    costs = np.zeros(len(initial_centres))
    num_tasks = matrices.rdd.getNumPartitions()
    active, iterations = list(range(len(initial_centres))), 0
    while active and iterations < MAX_ITERATIONS:
        prev_centres = {run: centres[run] for run in active}
        totals = sum_over(
            matrices,
            num_tasks,
            partial(_cluster_totals, list(prev_centres.values())),
            np.float64,
        )
        offsets = np.cumsum([len(run_centres) for run_centres in prev_centres.values()])
        for run, run_totals in zip(
            active, np.split(totals.reshape(-1, width + 2), offsets)
        ):
            sums = run_totals[:, :width]
            sizes = run_totals[:, [width]]
            squared_norms = run_totals[:, -1]
            costs[run] = (
                squared_norms.sum()
                + ((sizes * prev_centres[run] - 2 * sums) * prev_centres[run]).sum()
            )
            centres[run] = np.where(
                sizes > 0, sums / np.maximum(sizes, 1), prev_centres[run]
            )
        active = [
            run
            for run in active
            if np.linalg.norm(centres[run] - prev_centres[run], axis=1).max()
            > shift_tol
        ]
        iterations += 1
    warn_if_not_converged("k-means", iterations, MAX_ITERATIONS)
    release(matrices)
    return costs, centres


def _cluster_totals(
    runs: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield partial totals with a row per run and centre: the sum, count and summed squared norms of its points."""
    centres = np.vstack(runs)
    offsets = np.cumsum([len(run) for run in runs])[:-1]
    coefficients = np.column_stack([-2 * centres, (centres**2).sum(axis=1)])
    for batch in batches:
        for serialized in batch["matrix"]:
            (matrix,) = deserialize_arrays(serialized.as_buffer())
            augmented = np.ones((len(matrix), matrix.shape[1] + 2))
            augmented[:, :-2] = matrix
            augmented[:, -1] = np.einsum(
                "ij,ij->i", augmented[:, :-2], augmented[:, :-2]
            )
            assignments = coefficients @ augmented[:, :-1].T
            for scores in np.split(assignments, offsets):
                _one_hot_argmin(scores)
            yield assignments @ augmented


def _one_hot_argmin(scores: np.ndarray) -> None:
    """One-hot encode each column's argmin in place. Ties go to the first row."""
    column_min = scores.min(axis=0)
    for row in scores:
        row[:] = is_min = row == column_min
        np.putmask(column_min, is_min, np.nan)


def nearest_centre(features: Column, centres: np.ndarray) -> Column:
    """Return `struct<centre, squared_distance>` for the centre nearest to `features`."""

    @F.arrow_udf("centre int, squared_distance double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        nearest = squared_distances(matrix, centres).argmin(axis=1).astype(np.int32)
        min_squared_distances = ((matrix - centres[nearest]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [nearest, min_squared_distances], ["centre", "squared_distance"]
        )

    return find_nearest(features)


def assign_clusters(points: DataFrame, count: int, starts: int) -> DataFrame:
    """Return `(id, cluster, distance)`. Clusters are numbered by their lowest id; distance is to the cluster mean."""
    spark = points.sparkSession
    centres = fit_centres(points, [count], starts)
    if not centres:
        return create_local_dataframe(
            spark, [], "id bigint, cluster int, distance double"
        )
    assigned = materialize(
        points.withColumn(
            "centre", nearest_centre(F.col("features"), centres[count])["centre"]
        )
    )
    min_ids = dict(assigned.groupBy("centre").agg(F.min("id")).collect())
    labels = np.zeros(count, np.int32)
    means = np.zeros(centres[count].shape)
    labels[sorted(min_ids, key=min_ids.get)] = np.arange(len(min_ids))
    for (centre,), moments in group_moments(
        assigned, ["centre"], count, "clusters"
    ).items():
        means[centre] = moments.mean

    @F.arrow_udf("cluster int, distance double")
    def label_points(features: pa.Array, centre: pa.Array) -> pa.Array:
        centre_indices = centre.to_numpy()
        distances = np.linalg.norm(to_matrix(features) - means[centre_indices], axis=1)
        return pa.StructArray.from_arrays(
            [labels[centre_indices], distances], ["cluster", "distance"]
        )

    return assigned.withColumn("place", label_points("features", "centre")).select(
        "id", "place.*"
    )


def elbow_curve(points: DataFrame, centres_by_k: Mapping[int, np.ndarray]) -> DataFrame:
    """Compute `(k, points, wcss, sizes)` for each set of centres in a single pass over the points."""
    if not centres_by_k:
        return create_local_dataframe(
            points.sparkSession,
            [],
            "k int, points bigint, wcss double, sizes array<bigint>",
        )
    assignments = [
        F.struct(
            F.lit(k).alias("k"), nearest_centre(F.col("features"), centres).alias("fit")
        )
        for k, centres in centres_by_k.items()
    ]
    return (
        points.select(F.array(*assignments).alias("fits"))
        .select(F.inline("fits"))
        .groupBy("k", "fit.centre")
        .agg(F.count("*").alias("size"), F.sum("fit.squared_distance").alias("wcss"))
        .groupBy("k")
        .agg(
            F.sum("size").alias("points"),
            F.sum("wcss").alias("wcss"),
            F.sort_array(F.collect_list("size"), asc=False).alias("sizes"),
        )
    )
