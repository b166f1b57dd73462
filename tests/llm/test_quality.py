import numpy as np
import pytest

from quintrel.llm.calibration import Calibration, calibrate, sigmoid
from quintrel.llm.quality import assess_quality, filter_by_quality, train_quality_model
from quintrel.llm.queries import quality_verdicts
from quintrel.llm.statements import BASE_QUALITY_RULES_SQL
from quintrel.sources.tables import read_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    get_query_plan,
    sample_folder,
    save_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_counts_and_base_rules_match_sql(spark, tmp_path):
    texts = [
        row["text"] for row in load_rows(sample_folder("sf0.001"), "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "a b c a b c a",
        "x\n\nx\n x\n \n \nx",
        "<#> & 5% | $*",
        generate_text(0, 49),
        generate_text(0, 50),
    ]
    texts += [
        " ".join([generate_text(1, 50), *["again"] * repeats]) for repeats in (50, 51)
    ]
    save_rows(
        tmp_path / "documents.parquet",
        [*enumerate(texts), (None, "a"), (None, "a")],
        f"{DOCUMENTS_SCHEMA}, kept int",
    )
    save_rows(
        tmp_path / "labels.parquet",
        [(0, 1), (1, None), (None, 0), (10**9, 0)],
        LABELS_SCHEMA,
    )
    verdicts = quality_verdicts(spark, str(tmp_path)).toArrow()
    assert_matches_sql(
        verdicts.drop_columns(["kept", "score", "tier"]),
        BASE_QUALITY_RULES_SQL,
        str(tmp_path),
    )
    # The usable labels cover a single class, so no classifier is trained and only the base rules apply.
    assert all(row["kept"] != row["base_failed"] for row in verdicts.to_pylist())


def test_classifier_is_accurate_and_calibrated_on_holdout_set(spark):
    docs_df, labels_df = (
        read_table(spark, sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.where("doc_id % 4 != 0"), max_documents=2000
    )
    holdout_df = assess_quality(docs_df.where("doc_id % 4 = 0"), model).where(
        "NOT base_failed"
    )
    predictions = holdout_df.join(labels_df, "doc_id").toPandas()
    keep_rates = predictions.groupby("quality")["kept"].mean()
    assert keep_rates[1] >= 0.995 and keep_rates[0] <= 0.05
    assert np.mean((predictions["score"] - predictions["quality"]) ** 2) < 0.005


def test_filter_preserves_input_columns_and_scores_each_text_once(table):
    # Synthetic low-quality text.
    def generate_noisy_text(seed):
        return generate_text(seed).replace(" ", " ~~ ")

    train_df = table(
        [
            (seed, generate_noisy_text(seed) if seed % 2 else generate_text(seed))
            for seed in range(60)
        ],
        DOCUMENTS_SCHEMA,
    )
    model = train_quality_model(
        train_df, table([(seed, 1 - seed % 2) for seed in range(60)] * 2, LABELS_SCHEMA)
    )
    good_rows = [
        (1, generate_text(100), "a", None),
        (1, generate_text(100), "a", None),
        (None, generate_text(101, 30_000), None, 2),
    ]
    bad_rows = [
        (2, generate_noisy_text(102), "b", 3),
        (3, None, "c", 4),
        (4, generate_text(103, 10), "d", 5),
    ]
    filtered_df = filter_by_quality(
        table(good_rows + bad_rows, f"{DOCUMENTS_SCHEMA}, kept string, score int"),
        model,
    )
    assert get_query_plan(filtered_df).count(
        "measure("
    ) == 1 and "Join" not in get_query_plan(filtered_df)
    assert_same_rows(filtered_df, good_rows)


def test_training_examples_are_deduplicated_by_doc_id(table):
    rows = [(seed, generate_text(seed)) for seed in range(20)]
    labels_df = table([(seed, seed % 2) for seed in range(20)], LABELS_SCHEMA)
    rows_with_duplicates = rows + [
        (3, f"zz {generate_text(seed)}") for seed in range(100, 150)
    ]
    baseline_model, duplicates_model = (
        train_quality_model(table(data, DOCUMENTS_SCHEMA), labels_df)
        for data in (rows, rows_with_duplicates)
    )
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, duplicates_model.weights
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 10, 20_000)
    calibration = calibrate(scores, rng.random(len(scores)) < sigmoid(0.2 * scores - 1))
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.2, -1), rel=0.05
    )
    assert calibrate([-5, 5], [0, 1])([-5, 5]) == pytest.approx(
        [1 / 3, 2 / 3], abs=1e-4
    )
    assert calibrate([], []) == calibrate([1, 2], [1, 1]) == Calibration()
