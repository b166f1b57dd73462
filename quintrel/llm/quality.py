"""Document quality filtering: length and repetition heuristics, then a calibrated classifier on hashed n-grams."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.functions.sampling import deterministic_uniform
from quintrel.llm.calibration import Calibration, calibrate, sigmoid
from quintrel.llm.documents import pack_row, sanitise_text
from quintrel.llm.hashing import ngram_hashes, word_hashes
from quintrel.runtime.sizing import num_shuffle_partitions, repartition_if_small
from quintrel.runtime.workspace import materialize_with_aggregates, release

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Minimum calibrated probability of good quality to keep a document and to assign it the 'high' tier, respectively.
KEEP_THRESHOLD = 0.5
HIGH_THRESHOLD = 0.9

HASH_BITS = 18
WORD_NGRAMS = (1, 2)
CHAR_NGRAMS = (2, 3, 4)
TRAINING_DOCUMENTS = 16_384
CALIBRATION_FRACTION = 0.25

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_NUM_FEATURES = 2**HASH_BITS + 1
_INTERCEPT_VALUE = 0.25
_SHARD_DOCUMENTS = 1024
_SGD_STEPS = 8 * _SHARD_DOCUMENTS
_INITIAL_LEARNING_RATE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """Linear model over hashed features, with a calibration that maps its margin to the probability of good quality."""

    weights: np.ndarray
    calibration: Calibration = Calibration()

    def margin(self, text: str) -> float:
        indices, values = ngram_features(text)
        return float(self.weights[indices] @ values)


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse `(indices, values)` of hashed word and character n-grams, using L2-normalised square-root counts.

    The last feature is constant across texts and serves as the intercept.
    """
    words = word_hashes(text.encode().split())
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    # Consecutive duplicate words signal repetition regardless of the word, so all such bigrams also share a feature.
    hashes = [np.zeros(np.count_nonzero(words[1:] == words[:-1]), np.uint64)]
    hashes += [ngram_hashes(words, n) for n in WORD_NGRAMS]
    hashes += [ngram_hashes(chars, n) for n in CHAR_NGRAMS]
    indices, counts = np.unique(
        (np.concatenate(hashes) >> 64 - HASH_BITS).astype(np.int32), return_counts=True
    )
    values = np.sqrt(counts / max(counts.sum(), 1))
    return np.append(indices, np.int32(_NUM_FEATURES - 1)), np.append(
        values, _INTERCEPT_VALUE
    ).astype(np.float32)


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines, and words in repeated trigrams."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = (
        [start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
        if len(trigram_counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, _WHITE_SPACE)),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> QualityModel:
    """Train and calibrate a logistic regression on `labels` `(doc_id, quality)`, where 1 is good and 0 is bad.

    At most `max_documents` labelled documents are sampled by id hash. A quarter are held out for calibration, split
    by text hash so that duplicates stay in the same split. Null labels are ignored. An id with multiple labels uses
    the lowest, and an id with multiple texts uses the first in sort order, so the limit holds even with duplicate
    ids. If the training split lacks either class, no model is fitted: every text scores 0.5 and only the heuristic
    rules reject documents.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(deterministic_uniform("doc_id")).limit(
        max_documents
    )
    sample = docs.select("doc_id", sanitise_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample, train_stats = materialize_with_aggregates(
        sample.select(
            "text",
            "label",
            (deterministic_uniform("text") >= CALIBRATION_FRACTION).alias("fitted"),
        ).distinct(),
        examples=F.count_if("fitted"),
        classes=F.collect_set(F.when(F.col("fitted"), F.col("label"))),
    )
    model = QualityModel(np.zeros(_NUM_FEATURES, np.float32))
    if len(train_stats["classes"]) == 2:
        model = QualityModel(_fit(sample.filter("fitted"), train_stats["examples"]))
        held_out = repartition_if_small(sample.filter("NOT fitted")).select(
            _compute_quality_metrics(docs.sparkSession, model)["margin"], "label"
        )
        model = QualityModel(
            model.weights,
            calibrate(*(column.to_numpy() for column in held_out.toArrow().columns)),
        )
    release(sample)
    return model


def _fit(examples: DataFrame, num_examples: int) -> np.ndarray:
    """Run SGD independently on each shard and average the weights (Zinkevich et al. 2010).

    This takes one Spark job, whereas a batch solver would exchange the full weight vector in each of dozens of jobs.
    """
    num_shards = math.ceil(num_examples / _SHARD_DOCUMENTS)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        features = [ngram_features(text.as_py()) for text in shard["text"]]
        labels = shard["label"].to_pylist()
        order = np.random.default_rng(0).permutation(
            np.arange(_SGD_STEPS) % len(labels)
        )
        weights = np.zeros(_NUM_FEATURES)
        for row, learning_rate in zip(
            order.tolist(), np.linspace(_INITIAL_LEARNING_RATE, 0, _SGD_STEPS)
        ):
            indices, values = features[row]
            weights[indices] += (
                learning_rate
                * (labels[row] - sigmoid(weights[indices] @ values))
                * values
            )
        return pa.table(
            {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("text"), F.lit(num_shards))
    )
    sharded = sharded.repartition(
        num_shuffle_partitions(examples.sparkSession), "shard"
    )
    weight_sums = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "slot bigint, weight double")
        .groupBy("slot")
        .sum("weight")
    )
    indices, weights = (column.to_numpy() for column in weight_sums.toArrow().columns)
    return np.bincount(indices, weights / num_shards, _NUM_FEATURES).astype(np.float32)


def _compute_quality_metrics(spark: SparkSession, model: QualityModel) -> Column:
    """Return a struct of count metrics and the model's `margin` and `score` for the `text` column."""
    broadcast_weights = spark.sparkContext.broadcast(model.weights)
    calibration = model.calibration

    @F.arrow_udf(
        ", ".join(
            [
                *(f"{name} bigint" for name in _COUNT_COLUMNS),
                "margin double",
                "score double",
            ]
        )
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        scorer = QualityModel(broadcast_weights.value)
        counts = np.zeros((len(_COUNT_COLUMNS), len(texts)), np.int64)
        margins = np.zeros(len(texts))
        for row, value in enumerate(texts):
            text = value.as_py()
            counts[:, row], margins[row] = text_counts(text), scorer.margin(text)
        return pa.StructArray.from_arrays(
            [*counts, margins, calibration(margins)],
            [*_COUNT_COLUMNS, "margin", "score"],
        )

    return compute_metrics(sanitise_text())


def _with_quality_verdicts(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    scored = repartition_if_small(docs).select(
        pack_row(),
        F.inline(F.array(_compute_quality_metrics(docs.sparkSession, model))),
    )
    num_words = F.col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words
    )
    quality_flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("score") >= threshold),
    }
    return scored.withColumns(quality_flags)


def assess_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, five count metrics, `base_failed`, `kept`, `score` and `tier` for each row of `docs`.

    Words are split on ASCII whitespace. A text fails the base rules if it has fewer than 50 words or more than half
    of its words are in repeated trigrams. Otherwise it is kept if its `score`, the probability of good quality, is at
    least `threshold`. `tier` is 'high' or 'medium' for kept documents and 'low' for the rest.

    Null text is treated as empty and fails. Duplicate rows are each scored, a null `doc_id` is preserved, other
    columns are ignored, and long text is never truncated.
    """
    tier = (
        F.when(~F.col("kept"), "low")
        .when(F.col("score") >= HIGH_THRESHOLD, "high")
        .otherwise("medium")
    )
    assessed = _with_quality_verdicts(docs.select("doc_id", "text"), model, threshold)
    return assessed.select(
        "row.doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "score",
        tier.alias("tier"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` marks as `kept`, preserving all columns without a join."""
    return _with_quality_verdicts(docs, model, threshold).filter("kept").select("row.*")
