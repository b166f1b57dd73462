"""Domain family classification and DGA detection tasks, with their evaluation reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.operators import metrics
from quintrel.operators.learning.examples import HOLDOUT_FOLD, Classifier, Examples
from quintrel.operators.learning.validation import (
    CLASSIFIERS,
    compare,
    fold_accuracies,
    predict,
    summarise_folds,
)
from quintrel.operators.vectors.embedding import EncoderLoader
from quintrel.operators.vectors.encoders import hashed_ngram_encoder
from quintrel.plans.domains.dataset import (
    LEGITIMATE_LABEL,
    DGA_LABEL,
    class_code,
    class_name,
    families,
    with_split,
)
from quintrel.plans.domains.features import (
    max_bigram_count,
    with_embedding,
    with_encoding,
)
from quintrel.runtime.sizing import create_local_dataframe
from quintrel.runtime.workspace import materialize
from quintrel.sources.tables import write_table, write_tables


class ClassificationTask(NamedTuple):
    examples: Examples
    classes: list[str]


def _with_fold(domains: DataFrame, stratify_col: str | None) -> DataFrame:
    if stratify_col is None:
        return with_split(domains).withColumn(
            "fold", F.when(F.col("held_out"), HOLDOUT_FOLD).otherwise(0)
        )
    return materialize(
        with_split(domains, stratify_col).withColumn(
            "fold", F.coalesce(f"{stratify_col}_fold", F.lit(HOLDOUT_FOLD))
        )
    )


def build_family_task(
    domains: DataFrame, vectors: DataFrame, folds: bool = True
) -> ClassificationTask:
    """Build the multiclass task that predicts a domain's family from its bigram embedding.

    If `folds` is False, all training rows are assigned to a single fold.
    """
    classes = families(domains)
    embedded = with_embedding(
        _with_fold(domains, "family" if folds else None),
        vectors,
        max(max_bigram_count(domains), 1),
    )
    return ClassificationTask(
        Examples.of(
            embedded.withColumns({"id": F.col("line_id"), "label": class_code(classes)})
        ),
        classes,
    )


def build_detection_task(
    domains: DataFrame, load_encoder: EncoderLoader = hashed_ngram_encoder
) -> ClassificationTask:
    """Build the binary task that classifies domains as DGA or legitimate from text encoder features."""
    encoded = with_encoding(_with_fold(domains, "label"), load_encoder)
    return ClassificationTask(
        Examples.of(encoded.withColumnRenamed("line_id", "id")),
        [LEGITIMATE_LABEL, DGA_LABEL],
    )


def predict_families(
    domains: DataFrame, vectors: DataFrame, classifier: Classifier
) -> DataFrame:
    """Return `(line_id, family, prediction)` for the holdout set, plus any classifier-specific columns."""
    examples, classes = build_family_task(domains, vectors, folds=False)
    return (
        predict(classifier, examples, [HOLDOUT_FOLD])
        .withColumns(
            {
                code_col: class_name(code_col, classes)
                for code_col in ("label", "prediction")
            }
        )
        .withColumnsRenamed({"id": "line_id", "label": "family"})
        .drop("fold", "score")
    )


def write_comparison(
    task: ClassificationTask, models: Sequence[str], output: str
) -> DataFrame:
    """Test and cross-validate the named `CLASSIFIERS`, write the reports, and return one summary row per model.

    `confusion` holds one array of counts per actual class. ROC curves treat the first class as negative and all
    others as positive.
    """
    examples, classes = task
    predictions = compare({model: CLASSIFIERS[model] for model in models}, examples)
    holdout_predictions = predictions.filter(F.col("fold") == HOLDOUT_FOLD)
    decoded_predictions = holdout_predictions.select(
        "model",
        F.col("id").alias("line_id"),
        class_name("label", classes).alias("actual"),
        class_name("prediction", classes).alias("predicted"),
        "score",
    )
    score_counts = materialize(
        metrics.score_counts(
            holdout_predictions, F.col("label") != 0, F.col("score"), ["model"]
        )
    )
    predictions_by_model = (
        holdout_predictions.groupBy("id")
        .pivot("model", list(models))
        .agg(F.max("prediction"))
    )
    reports = {
        "predictions": decoded_predictions,
        "confusion_matrices": metrics.confusion_matrix(decoded_predictions, ["model"]),
        "class_reports": metrics.class_report(decoded_predictions, ["model"]),
        "roc_points": metrics.roc_curve(score_counts, ["model"]),
        "model_correlations": metrics.prediction_agreement(
            predictions_by_model, list(models)
        ),
    }
    write_tables(reports, output)

    holdout_metrics = (
        holdout_predictions.groupBy("model", "label", "prediction")
        .count()
        .groupBy("model")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.array("label", "prediction"), "count"))
            ).alias("cells"),
            F.expr("sum(if(label = prediction, count, 0)) / sum(count) AS accuracy"),
        )
    )
    test_rows = examples.fold_rows(HOLDOUT_FOLD)
    split_sizes = [(model, examples.rows - test_rows, test_rows) for model in models]
    summary = (
        create_local_dataframe(
            decoded_predictions.sparkSession,
            split_sizes,
            "model string, train_rows bigint, test_rows bigint",
        )
        .join(holdout_metrics, "model", "left")
        .withColumn("cells", _to_confusion_matrix(F.col("cells"), len(classes)))
        .withColumnRenamed("cells", "confusion")
        .join(
            metrics.roc_area(score_counts, ["model"]).select("model", "auc"),
            "model",
            "left",
        )
        .join(
            summarise_folds(fold_accuracies(predictions, ["model"]), ["model"]),
            "model",
            "left",
        )
    )
    return write_table(summary, f"{output}/summary")


def _to_confusion_matrix(cell_counts: Column, num_classes: int) -> Column:
    class_codes = F.sequence(F.lit(0), F.lit(num_classes - 1))

    def build_row(actual: Column) -> Column:
        return F.transform(
            class_codes,
            lambda predicted: F.coalesce(
                cell_counts[F.array(actual, predicted)], F.lit(0)
            ),
        )

    return F.transform(class_codes, build_row)
