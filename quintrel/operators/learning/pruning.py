"""Evaluate all pruned variants of fitted decision trees in a single pass over the validation set."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.learning.forests import Forest, Lot, find_leaves
from quintrel.operators.learning.growing import Branch
from quintrel.operators.vectors.arrays import deserialize_table
from quintrel.runtime.workspace import release


def pruned_accuracies(
    forest: Forest,
    validation_df: DataFrame,
    pruning_grids: Sequence[Sequence[tuple[int, int]]],
) -> dict[tuple[int, int, int], float]:
    """Return the validation accuracy keyed by `(tree, max_depth, min_split)`.

    `pruning_grids` lists the `(max_depth, min_split)` pairs to evaluate for each tree.
    """

    def count_correct(batch: Lot, branches: Iterator[tuple[int, Branch]]) -> dict:
        labels = deserialize_table(batch.others)["label"].to_numpy()
        results = []
        for tree, branch in branches:
            row_indices, leaves = find_leaves(branch, batch.bins)
            for params in pruning_grids[tree]:
                results.append(
                    (
                        tree,
                        *params,
                        (
                            _predict_node_labels(branch, *params)[leaves]
                            == labels[row_indices]
                        ).sum(),
                        len(row_indices),
                    )
                )
        return dict(zip(columns, np.array(results).T))

    columns = "tree", "max_depth", "min_split", "correct", "cases"
    batches = forest.lots(validation_df.select("label", "features"))
    counts_df, bundles = forest.visit(
        batches, count_correct, ", ".join(f"{name} bigint" for name in columns)
    )
    rows = (
        counts_df.groupBy(*columns[:3]).agg(F.sum("correct") / F.sum("cases")).collect()
    )
    release(batches, bundles)
    return {tuple(row[:3]): row[3] for row in rows}


def _predict_node_labels(branch: Branch, max_depth: int, min_split: int) -> np.ndarray:
    """Return the predicted label for each node after pruning by `max_depth` and `min_split`."""
    is_terminal = (branch.paths >= 2**max_depth) | (
        branch.counts.sum(axis=1) < min_split
    )
    parents = np.searchsorted(branch.paths, branch.paths // 2)
    effective_nodes = np.where(is_terminal[parents], parents, np.arange(len(parents)))
    while (effective_nodes[effective_nodes] != effective_nodes).any():
        effective_nodes = effective_nodes[effective_nodes]
    return branch.counts.argmax(axis=1)[effective_nodes]


def predict_with_saved_tree(df: DataFrame, path: str) -> DataFrame:
    """Add a `prediction` column using the tree saved at `path`. `features` must contain MLlib vectors."""
    scored = Forest.load(path, df.sparkSession).transform(
        df.withColumn("_kept", vector_to_array("features"))
    )
    restored = scored.withColumn("features", array_to_vector("_kept"))
    return restored.select(*df.columns, F.col("prediction").cast("int"))
