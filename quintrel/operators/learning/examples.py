"""Labelled examples and cross-validation fold assignment."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.functions.sampling import deterministic_uniform
from quintrel.operators.joins import lookup_join
from quintrel.operators.ordering import with_row_number
from quintrel.operators.vectors.arrays import to_matrix
from quintrel.operators.vectors.moments import Moments, group_moments
from quintrel.operators.vectors.packed import with_packed_features, with_plain_features
from quintrel.runtime.workspace import materialize

FOLDS = (0, 1, 2, 3, 4)
# Fold ID of the test set, which is never used for training.
HOLDOUT_FOLD = -1
MAX_CLASSES = 1000
PREDICTION_SCHEMA = "id bigint, fold int, label int, prediction int, score double"


def with_stratified_fold(
    df: DataFrame,
    stratum_col: str,
    order_col: str,
    output_col: str,
    num_folds: int = len(FOLDS),
) -> DataFrame:
    """Split each stratum, sorted by `order_col`, into contiguous folds.

    As with `ntile`, fold sizes differ by at most one and larger folds come first, but a stratum can span many tasks.
    Rows flagged as `held_out` get a null fold.
    """
    keys = [stratum_col, "held_out"]
    ranked = lookup_join(
        with_row_number(df, keys, [order_col], "_rank"),
        df.groupBy(*keys).agg(F.count("*").alias("_rows")),
        keys,
    )
    base_size = f"(_rows DIV {num_folds})"
    remainder = f"(_rows % {num_folds})"
    fold = F.expr(
        f"greatest((_rank - 1) DIV ({base_size} + 1), (_rank - 1 - {remainder}) DIV greatest({base_size}, 1))"
    )
    return ranked.select(
        *df.columns, F.when(~F.col("held_out"), fold.cast("int")).alias(output_col)
    )


@dataclass(frozen=True)
class Examples:
    """A labelled dataset with feature moments for each fold and label.

    `stored` is a materialized `(id, features, label, fold)` DataFrame with zero-based labels and packed features.
    `table` exposes the same rows with the features unpacked into arrays.
    """

    stored: DataFrame
    moments: dict[tuple[int, int], Moments]

    @classmethod
    def of(cls, df: DataFrame) -> "Examples":
        packed_df = materialize(
            with_packed_features(df.select("id", "features", "label", "fold"))
        )
        return cls(
            packed_df,
            group_moments(
                packed_df,
                ["fold", "label"],
                MAX_CLASSES * (len(FOLDS) + 1),
                "folds and labels",
            ),
        )

    @property
    def table(self) -> DataFrame:
        return with_plain_features(self.stored)

    @property
    def rows(self) -> int:
        return sum(stats.count for stats in self.moments.values())

    @property
    def width(self) -> int:
        return max((len(stats.mean) for stats in self.moments.values()), default=0)

    @property
    def classes(self) -> int:
        """The number of output classes a model needs. It is at least two and does not depend on the holdout rows."""
        return max([1, *self.class_moments(HOLDOUT_FOLD)]) + 1

    def fold_rows(self, fold: int) -> int:
        return sum(
            stats.count
            for (group_fold, _), stats in self.moments.items()
            if group_fold == fold
        )

    def class_moments(self, fold: int) -> dict[int, Moments]:
        """Return the per-class moments of the training set for `fold`, sorted by label."""
        groups = [
            (label, stats)
            for (group_fold, label), stats in self.moments.items()
            if group_fold not in (fold, HOLDOUT_FOLD)
        ]
        return {
            label: Moments.pooled(
                [stats for group_label, stats in groups if group_label == label]
            )
            for label in sorted(dict(groups))
        }

    def training_moments(self, fold: int) -> Moments:
        return Moments.pooled(list(self.class_moments(fold).values()))

    def training_sample(self, fold: int, size: int) -> DataFrame:
        """Sample about `size` rows from the training set for `fold`."""
        return get_training_rows(self.table, fold).filter(
            deterministic_uniform("id") * self.training_moments(fold).count < size
        )

    def predict_with(
        self,
        folds: Sequence[int],
        compute_margins: Callable[[np.ndarray, int], np.ndarray],
    ) -> DataFrame:
        """Predict labels using `compute_margins(features, fold)`, which returns a `(rows, classes)` matrix.

        Ties resolve to the lowest label.
        """

        @F.arrow_udf("prediction int, score double")
        def predict_batch(features: pa.Array, fold_column: pa.Array) -> pa.Array:
            matrix = to_matrix(features)
            fold_ids = fold_column.to_numpy()
            prediction = np.zeros(len(fold_ids), np.int32)
            score = np.zeros(len(fold_ids))
            for fold in np.unique(fold_ids).tolist():
                margins = compute_margins(matrix[fold_ids == fold], fold)
                prediction[fold_ids == fold] = margins.argmax(axis=1)
                score[fold_ids == fold] = margins[:, 1:].max(axis=1) - margins[:, 0]
            return pa.StructArray.from_arrays(
                [prediction, score], ["prediction", "score"]
            )

        eval_df = self.stored.filter(F.col("fold").isin(*folds))
        return eval_df.withColumn("decided", predict_batch("features", "fold")).select(
            "id", "fold", "label", "decided.*"
        )


Classifier = Callable[[Examples, Sequence[int]], DataFrame]


def get_training_rows(df: DataFrame, fold: int) -> DataFrame:
    return df.filter(~F.col("fold").isin(fold, HOLDOUT_FOLD))


def get_trainable_folds(examples: Examples, folds: Sequence[int]) -> list[int]:
    """Return the folds with non-empty evaluation and training sets. Classifiers are only called with these folds."""
    return [
        fold
        for fold in folds
        if examples.fold_rows(fold) and examples.class_moments(fold)
    ]
