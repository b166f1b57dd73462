"""Reference implementations for the domain name models, using an in-memory feature matrix and pairwise distances."""

import hashlib
from collections import Counter
from functools import cache, cached_property, partial

import numpy as np
import pytest

from quintrel.plans import load_sql
from tests.support import assert_same_rows, to_tuples, run_sql

# Accuracy thresholds only apply to models trained on more than this many rows.
MIN_ROWS_TO_LEARN = 4000
BENCHMARK_MODELS = "svm knn naive_bayes decision_tree random_forest perceptron gradient_boosting adaboost".split()


def pairwise_distances(points):
    """Return the Euclidean distance matrix, rounded so that floating-point summation order does not break ties."""
    return np.round(
        [np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points], 11
    )


def reference_dbscan(distances, eps, min_samples):
    within_eps = distances <= eps
    is_core = within_eps.sum(axis=1) >= min_samples
    clusters = np.full(len(within_eps), -1)
    for seed_idx in np.flatnonzero(is_core):
        frontier = [seed_idx] if clusters[seed_idx] < 0 else []
        cluster_id = clusters.max() + 1
        while len(frontier):
            reachable = within_eps[frontier].any(axis=0) & (clusters < 0)
            clusters[reachable] = cluster_id
            frontier = np.flatnonzero(reachable & is_core)
    return clusters, np.where(
        is_core, "core", np.where(clusters < 0, "noise", "border")
    )


def silhouette_components(distances, clusters):
    """Return each point's mean intra-cluster distance, mean nearest-cluster distance and silhouette score."""
    sizes, components = Counter(clusters), []
    distance_sums = {
        label: distances[:, clusters == label].sum(axis=1) for label in sizes
    }
    for idx, label in enumerate(clusters):
        intra_dist = (
            distance_sums[label][idx] / (sizes[label] - 1) if sizes[label] > 1 else None
        )
        inter_dist = min(
            (
                distance_sums[other][idx] / sizes[other]
                for other in sizes
                if other != label
            ),
            default=None,
        )
        score = (
            None
            if inter_dist is None
            else (
                0.0
                if intra_dist in (None, inter_dist)
                else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            )
        )
        components.append((intra_dist, inter_dist, score))
    return components


def homogeneity_completeness_v_measure(classes, clusters):
    def entropy(values):
        probabilities = np.array(list(Counter(values).values())) / len(classes)
        return -(probabilities * np.log(probabilities)).sum()

    mutual_info = entropy(classes) + entropy(clusters) - entropy(zip(classes, clusters))
    homogeneity, completeness = (
        mutual_info / entropy(labels) if entropy(labels) else 1.0
        for labels in (classes, clusters)
    )
    return (
        homogeneity,
        completeness,
        (
            2 * homogeneity * completeness / (homogeneity + completeness)
            if homogeneity + completeness
            else 0.0
        ),
    )


def best_kmeans_cost(points, k, starts=10):
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids):
        return np.maximum(
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ centroids.T
            + (centroids**2).sum(axis=1),
            0,
        )

    for _ in range(starts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1) + 1e-12
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        assignments = None
        while not np.array_equal(
            assignments, assignments := squared_distances(centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [
                    points[assignments == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def is_held_out(row_id):
    return hashlib.md5(f"30:{row_id}".encode()).hexdigest() < "199a"


class DomainDataset:
    def __init__(self, folder):
        table = run_sql(load_sql("domains", "embed_domains"), folder).sort_by("line_id")
        self.ids = table["line_id"].to_pylist()
        self.families = np.array(table["family"].to_pylist(), object)
        self.features = np.array(table["features"].to_pylist())
        self.classes = sorted(
            set(self.families), key=lambda label: (label != "legit", label)
        )
        self.held_out = np.array(list(map(is_held_out, self.ids)))
        self.folds = np.full(len(self.ids), -1)
        for family in self.classes:
            for fold, indices in enumerate(
                np.array_split(
                    np.flatnonzero(~self.held_out & (self.families == family)), 5
                )
            ):
                self.folds[indices] = fold
        self.can_learn = (~self.held_out).sum() > MIN_ROWS_TO_LEARN

    @cached_property
    def distances(self):
        return pairwise_distances(self.features)

    @cached_property
    def neighbours(self):
        masked_distances = np.where(
            np.eye(len(self.ids), dtype=bool), np.inf, self.distances
        )
        return np.argsort(masked_distances, axis=1, kind="stable")[
            :, : min(5, len(self.ids) - 1)
        ]

    @cached_property
    def curve_and_knee(self):
        curve = np.percentile(
            np.take_along_axis(self.distances, self.neighbours[:, :1], axis=1),
            range(101),
        )
        difference_curve = np.arange(101) / 100 - (curve - curve[0]) / (
            curve[-1] - curve[0]
        )
        for percentile in range(100, -1, -1):
            if (
                difference_curve[percentile]
                < difference_curve[percentile:].max() - 0.01
            ):
                return curve, 100 - int(difference_curve[percentile:][::-1].argmax())
        return curve, None

    def naive_bayes(self, train_mask, test_mask):
        smoothing = 1e-9 * self.features[train_mask].var(axis=0).max()
        scores = {}
        for family in self.classes:
            if len(
                class_features := self.features[train_mask & (self.families == family)]
            ):
                variance = class_features.var(axis=0) + smoothing
                terms = (
                    np.log(variance)
                    + (self.features[test_mask] - class_features.mean(axis=0)) ** 2
                    / variance
                )
                scores[family] = np.log(len(class_features)) - terms.sum(axis=1) / 2
        return np.array(list(scores), object)[np.argmax(list(scores.values()), axis=0)]


load_domain_dataset = cache(DomainDataset)


def check_train_bigram_vectors(result, folder):
    dotless_domains = run_sql(load_sql("domains", "labelled_names"), folder)[
        "no_dots"
    ].to_pylist()
    sentences = [
        [domain[i : i + 2] for i in range(len(domain) - 1)]
        for domain in dotless_domains
    ]
    counts = Counter(token for sentence in sentences for token in sentence)
    assert_same_rows(
        result.select(["token", "occurrences"]),
        [entry for entry in counts.items() if entry[1] >= 5],
    )
    unit_vectors = {
        token: np.divide(vector, np.linalg.norm(vector))
        for token, _, vector in to_tuples(result)
    }
    assert all(
        vector.shape == (3,) and np.isfinite(vector).all()
        for vector in unit_vectors.values()
    )
    cooccurrences = Counter(
        pair
        for tokens in sentences
        for offset in range(1, 6)
        for pair in zip(tokens, tokens[offset:])
    )
    in_vocab_pairs = {
        pair: count
        for pair, count in cooccurrences.items()
        if set(pair) <= unit_vectors.keys()
    }
    context_similarity = np.average(
        [unit_vectors[a] @ unit_vectors[b] for a, b in in_vocab_pairs],
        weights=list(in_vocab_pairs.values()),
    )
    mean_vector = np.average(
        list(unit_vectors.values()),
        weights=[counts[token] for token in unit_vectors],
        axis=0,
    )
    assert context_similarity > mean_vector @ mean_vector


def check_encode_domain_text(result, folder):
    assert sorted(result["line_id"].to_pylist()) == load_domain_dataset(folder).ids
    vectors = (
        result["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(result.num_rows, 1024)
    )
    pairs = set(zip(result["no_dots"].to_pylist(), map(bytes, vectors)))
    assert len(pairs) == len(dict(pairs))
    assert len({vector for _, vector in pairs}) > 0.95 * len(pairs)


def check_classify_knn(result, folder):
    dataset = load_domain_dataset(folder)
    expected = []
    train_indices = np.flatnonzero(~dataset.held_out)
    for idx in np.flatnonzero(dataset.held_out):
        votes = Counter(
            dataset.families[
                train_indices[
                    np.argsort(dataset.distances[idx, train_indices], kind="stable")[:5]
                ]
            ]
        )
        prediction = max(dataset.classes, key=votes.__getitem__)
        expected.append(
            (dataset.ids[idx], dataset.families[idx], prediction, votes[prediction])
        )
    assert_same_rows(result, expected)


def check_classify_naive_bayes(result, folder):
    dataset = load_domain_dataset(folder)
    predictions = zip(
        np.flatnonzero(dataset.held_out),
        dataset.naive_bayes(~dataset.held_out, dataset.held_out),
    )
    assert_same_rows(
        result,
        [
            (dataset.ids[idx], dataset.families[idx], family)
            for idx, family in predictions
        ],
    )


def check_cross_validate_naive_bayes(result, folder):
    dataset = load_domain_dataset(folder)
    fold_metrics = []
    for fold in sorted(set(dataset.folds.tolist()) - {-1}):
        test_mask = dataset.folds == fold
        is_correct = (
            dataset.naive_bayes(~test_mask & ~dataset.held_out, test_mask)
            == dataset.families[test_mask]
        )
        fold_metrics.append(
            (fold, len(is_correct), int(is_correct.sum()), is_correct.mean())
        )
    accuracies = [accuracy for *_, accuracy in fold_metrics]
    assert_same_rows(
        result,
        [(*row, np.mean(accuracies), np.std(accuracies)) for row in fold_metrics],
    )


def _check_held_out_predictions(result, folder, least_accuracy):
    dataset = load_domain_dataset(folder)
    sorted_result = result.sort_by("line_id")
    test_indices = np.flatnonzero(dataset.held_out)
    assert to_tuples(sorted_result.select(["line_id", "family"])) == [
        (dataset.ids[idx], dataset.families[idx]) for idx in test_indices
    ]
    predictions = sorted_result["prediction"].to_pylist()
    assert set(predictions) <= set(dataset.families[~dataset.held_out])
    feature_prediction_pairs = set(
        zip(map(bytes, dataset.features[test_indices]), predictions)
    )
    assert len(feature_prediction_pairs) == len(dict(feature_prediction_pairs))
    accuracy = np.mean(dataset.families[test_indices] == predictions)
    assert accuracy > max(Counter(dataset.families[test_indices]).values()) / len(
        test_indices
    )
    assert accuracy >= least_accuracy or not dataset.can_learn


check_classify_svm = partial(_check_held_out_predictions, least_accuracy=0.75)
check_classify_adaboost = partial(_check_held_out_predictions, least_accuracy=0.65)
check_classify_gradient_boosting = partial(
    _check_held_out_predictions, least_accuracy=0.78
)
check_classify_decision_tree = partial(_check_held_out_predictions, least_accuracy=0.7)
check_classify_random_forest = partial(_check_held_out_predictions, least_accuracy=0.78)
check_classify_perceptron = partial(_check_held_out_predictions, least_accuracy=0.7)


def check_score_domain_stream(result, folder):
    assert sorted(result["line_id"].to_pylist()) == load_domain_dataset(folder).ids
    check_classify_random_forest(result.filter(result["held_out"]), folder)


def _check_benchmark(result, folder, models, class_counts, get_confusion_matrix):
    dataset = load_domain_dataset(folder)
    assert sorted(result["model"].to_pylist()) == sorted(models)
    for row in result.to_pylist():
        confusion_matrix = np.array(get_confusion_matrix(row))
        fold_accuracies = row["fold_accuracies"]
        assert (row["train_rows"], row["test_rows"]) == (
            (~dataset.held_out).sum(),
            dataset.held_out.sum(),
        )
        assert confusion_matrix.sum(axis=1).tolist() == class_counts
        assert row["accuracy"] == pytest.approx(
            np.trace(confusion_matrix) / row["test_rows"]
        )
        assert (len(fold_accuracies), row["cv_mean"], row["cv_std"]) == pytest.approx(
            (5, np.mean(fold_accuracies), np.std(fold_accuracies))
        )


def check_benchmark_binary_classifiers(result, folder, models=BENCHMARK_MODELS):
    dataset = load_domain_dataset(folder)
    class_counts = np.bincount(
        dataset.families[dataset.held_out] != "legit", minlength=2
    ).tolist()
    _check_benchmark(
        result,
        folder,
        models,
        class_counts,
        lambda row: [[row["tn"], row["fp"]], [row["fn"], row["tp"]]],
    )
    assert all(0.5 < auc <= 1 for auc in result["auc"].to_pylist())
    if dataset.can_learn:
        accuracies = sorted(result["accuracy"].to_pylist(), reverse=True)
        assert accuracies[0] >= 0.85 and accuracies[4] >= 0.75


def check_benchmark_family_classifiers(result, folder, models=BENCHMARK_MODELS):
    dataset = load_domain_dataset(folder)
    class_counts = [
        np.sum(dataset.families[dataset.held_out] == family)
        for family in dataset.classes
    ]
    _check_benchmark(result, folder, models, class_counts, lambda row: row["confusion"])
    for row in result.to_pylist():
        if dataset.can_learn and row["model"] not in ("naive_bayes", "adaboost"):
            assert min(row["accuracy"], row["cv_mean"]) >= 0.7


def _check_grid_search(result, folder, candidates, least_accuracy):
    rows = result.to_pylist()
    (best_score,) = [row["cv_mean"] for row in rows if row["is_best"]]
    assert len(rows) == candidates and best_score == max(row["cv_mean"] for row in rows)
    assert len({row["untuned_cv_mean"] for row in rows}) == 1
    for row in rows:
        assert len(row["fold_accuracies"]) == 5 and row["cv_mean"] == pytest.approx(
            np.mean(row["fold_accuracies"])
        )
    assert best_score >= least_accuracy or not load_domain_dataset(folder).can_learn


check_tune_decision_tree = partial(
    _check_grid_search, candidates=216, least_accuracy=0.65
)
check_tune_perceptron = partial(_check_grid_search, candidates=4, least_accuracy=0.8)
check_tune_adaboost = partial(_check_grid_search, candidates=12, least_accuracy=0.65)


def check_kmeans_domain_clusters(result, folder):
    dataset = load_domain_dataset(folder)
    sorted_result = result.sort_by("line_id")
    assert to_tuples(sorted_result.select(["line_id", "family"])) == list(
        zip(dataset.ids, dataset.families)
    )
    clusters = sorted_result["cluster"].to_numpy()
    assert clusters[0] == 0 and set(clusters) == {0, 1}
    centroids = np.array(
        [dataset.features[clusters == cluster_id].mean(axis=0) for cluster_id in (0, 1)]
    )
    assigned_dist, other_dist = (
        np.linalg.norm(dataset.features - centroids[labels], axis=1)
        for labels in (clusters, 1 - clusters)
    )
    np.testing.assert_allclose(
        sorted_result["distance"].to_numpy(), assigned_dist, atol=1e-9
    )
    assert (assigned_dist <= other_dist).mean() >= 0.99
    assert (assigned_dist**2).sum() <= 1.05 * best_kmeans_cost(dataset.features, 2)


def check_kmeans_elbow(result, folder):
    points = load_domain_dataset(folder).features
    rows = sorted(to_tuples(result))
    assert [row[:2] for row in rows] == [(k, len(points)) for k in range(1, 11)]
    assert rows[0][2] == pytest.approx(
        ((points - points.mean(axis=0)) ** 2).sum(), rel=1e-9
    )
    for k, _, wcss, sizes in rows:
        assert wcss <= min(1.1 * best_kmeans_cost(points, k), rows[0][2])
        assert (
            len(sizes) <= k
            and sum(sizes) == len(points)
            and list(sizes) == sorted(sizes, reverse=True)
        )


def check_kmeans_silhouettes(result, folder):
    dataset = load_domain_dataset(folder)
    sorted_result = result.sort_by("line_id")
    assert sorted_result["line_id"].to_pylist() == dataset.ids
    expected = [
        score
        for *_, score in silhouette_components(
            dataset.distances, sorted_result["cluster"].to_numpy()
        )
    ]
    np.testing.assert_allclose(
        sorted_result["silhouette"].to_numpy(), expected, atol=0.03
    )


def check_nearest_neighbors(result, folder):
    dataset = load_domain_dataset(folder)
    expected = [
        (
            dataset.ids[idx],
            rank,
            dataset.ids[neighbor_idx],
            dataset.distances[idx, neighbor_idx],
        )
        for idx, neighbor_indices in enumerate(dataset.neighbours)
        for rank, neighbor_idx in enumerate(neighbor_indices, 1)
    ]
    assert_same_rows(result, expected)


def check_nearest_neighbors_approx(result, folder):
    dataset = load_domain_dataset(folder)
    sorted_result = result.sort_by([("line_id", "ascending"), ("rank", "ascending")])
    neighbor_indices = np.searchsorted(
        dataset.ids, sorted_result["neighbor_id"].to_numpy()
    ).reshape(dataset.neighbours.shape)
    assert all(
        len({idx, *row}) == len(row) + 1 for idx, row in enumerate(neighbor_indices)
    )
    approx_dist, exact_dist = (
        np.take_along_axis(dataset.distances, indices, axis=1)
        for indices in (neighbor_indices, dataset.neighbours)
    )
    np.testing.assert_allclose(
        sorted_result["distance"].to_numpy(), approx_dist.ravel(), atol=1e-9
    )
    assert (np.diff(approx_dist) >= 0).all() and (
        approx_dist <= exact_dist[:, -1:]
    ).mean() >= 0.9


def check_neighbor_distance_knee(result, folder):
    curve, knee = load_domain_dataset(folder).curve_and_knee
    assert_same_rows(
        result,
        [
            (percentile, value, percentile == knee)
            for percentile, value in enumerate(curve)
        ],
    )


def check_dbscan_clusters(result, folder):
    dataset = load_domain_dataset(folder)
    clusters, point_types = reference_dbscan(dataset.distances, eps=3, min_samples=106)
    assert_same_rows(result, zip(dataset.ids, clusters.tolist(), point_types.tolist()))


def check_dbscan_sweep(result, folder, min_samples_grid=(106, 159, 212)):
    dataset = load_domain_dataset(folder)
    curve, knee = dataset.curve_and_knee
    assert sorted(result["min_samples"].to_pylist()) == (
        [] if knee is None else list(min_samples_grid)
    )
    for (
        min_samples,
        eps,
        num_clusters,
        num_noise_points,
        silhouette,
        *scores,
    ) in to_tuples(result):
        clusters, _ = reference_dbscan(dataset.distances, curve[knee], min_samples)
        assert (eps, num_clusters, num_noise_points) == pytest.approx(
            (curve[knee], clusters.max() + 1, (clusters < 0).sum())
        )
        expected = [
            *homogeneity_completeness_v_measure(dataset.families == "legit", clusters),
            *homogeneity_completeness_v_measure(dataset.families, clusters),
        ]
        assert scores == pytest.approx(expected, abs=1e-9)
        exact_silhouettes = [
            score for *_, score in silhouette_components(dataset.distances, clusters)
        ]
        assert silhouette == (
            None
            if None in exact_silhouettes
            else pytest.approx(np.mean(exact_silhouettes), abs=0.02)
        )


def check_silhouette_samples(result, folder):
    dataset = load_domain_dataset(folder)
    rows = zip(
        dataset.ids,
        dataset.families,
        silhouette_components(dataset.distances, dataset.families),
    )
    assert_same_rows(
        result,
        [(line_id, family, *components) for line_id, family, components in rows],
        tolerance=1e-7,
    )


def check_silhouette_approx(result, folder):
    dataset = load_domain_dataset(folder)
    exact_silhouettes = np.array(
        [
            score
            for *_, score in silhouette_components(dataset.distances, dataset.families)
        ]
    )
    assert_same_rows(
        result.select(["family", "points"]), Counter(dataset.families).items()
    )
    for family, _, family_mean, overall_mean in to_tuples(result):
        assert family_mean == pytest.approx(
            exact_silhouettes[dataset.families == family].mean(), abs=0.03
        )
        assert overall_mean == pytest.approx(exact_silhouettes.mean(), abs=0.02)
