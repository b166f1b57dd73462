"""Skip-gram with hierarchical softmax (Mikolov et al. 2013), trained on co-occurrence counts.

The loss sums over (token, context) pairs, so duplicate pairs reduce to one weighted term and the corpus is scanned
only to count them. Each epoch fits the vectors of the tree's inner nodes (`fork`) to all their terms, then the tokens'.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.vectors.arrays import (
    serialize_arrays,
    from_matrix,
    run_starts,
    deserialize_arrays,
    to_matrix,
)
from quintrel.runtime.sizing import create_local_dataframe, num_partitions_for_rows
from quintrel.runtime.workspace import checkpoint, materialize_with_count, release

PENALTY = 1.0
STEPS_PER_FIT = 3


def fit_vectors(
    sentences: DataFrame,
    vocabulary: pa.Table,
    dim: int,
    epochs: int,
    window: int,
    seed: int,
    num_tasks: int | None,
) -> np.ndarray:
    """Fit a vector per `(token, occurrences)` in `vocabulary`. Tokens without context keep their random initial one."""
    spark = sentences.sparkSession
    vocab_size = vocabulary.num_rows
    initial_vectors, node_vectors = (
        np.random.default_rng(seed).uniform(-0.5, 0.5, (2, vocab_size, dim)) / dim
    )
    codes = create_local_dataframe(
        spark,
        _huffman_paths(vocabulary["occurrences"].to_pylist()),
        "context int, fork int, turn int",
    )
    paths = pair_weights(sentences, vocabulary["token"].combine_chunks(), window).join(
        F.broadcast(codes), "context"
    )
    agg_exprs = F.expr(f"sum(weight) / {window} AS seen"), F.expr(
        f"sum(weight * turn) / {window} AS turned"
    )
    terms, num_terms = materialize_with_count(
        paths.groupBy("token", "fork").agg(*agg_exprs)
    )
    num_tasks = num_tasks or num_partitions_for_rows(spark, num_terms)
    vectors = initial_vectors
    by_token = _partition_terms(terms, "token", "fork", num_tasks)
    by_node = _partition_terms(terms, "fork", "token", num_tasks)
    for _ in range(epochs if num_terms else 0):
        node_vectors = _refit_vectors(by_node, node_vectors, vectors)
        vectors, node_vectors = _balance_factors(
            _refit_vectors(by_token, vectors, node_vectors), node_vectors
        )
    release(terms, by_token, by_node)
    return np.where(
        np.abs(vectors).max(axis=1, keepdims=True) > 1e-9, vectors, initial_vectors
    )


def pair_weights(sentences: DataFrame, tokens: pa.Array, window: int) -> DataFrame:
    """Return `(token, context, weight)` using indices into `tokens`. A pair counts once per window size spanning it."""
    vocab_bc = sentences.sparkSession.sparkContext.broadcast(tokens)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = (
                pc.index_in(batch["tokens"].flatten(), vocab_bc.value)
                .fill_null(-1)
                .to_numpy()
            )
            row_ids = np.repeat(
                np.arange(batch.num_rows),
                batch["tokens"].value_lengths().fill_null(0).to_numpy(),
            )
            row_ids = row_ids[token_ids >= 0]
            token_ids = token_ids[token_ids >= 0]
            tables = []
            for offset in range(1, window + 1):
                idx = np.flatnonzero(row_ids[offset:] == row_ids[:-offset])
                pair_ids = (token_ids[idx], token_ids[idx + offset])
                weight = np.full(len(idx), window + 1 - offset)
                tables.append(
                    pa.table(
                        {
                            "low": np.minimum(*pair_ids),
                            "high": np.maximum(*pair_ids),
                            "weight": weight,
                        }
                    )
                )
            sums = (
                pa.concat_tables(tables)
                .group_by(["low", "high"], use_threads=False)
                .aggregate([("weight", "sum")])
            )
            yield from sums.select(["low", "high", "weight_sum"]).to_batches()

    partial_sums = sentences.select("tokens").mapInArrow(
        count_pairs, "low int, high int, weight_sum bigint"
    )
    pairs = partial_sums.groupBy("low", "high").agg(F.sum("weight_sum").alias("weight"))
    directed_pairs = "array(struct(low AS token, high AS context), struct(high AS token, low AS context))"
    return pairs.selectExpr(
        f"inline(array_distinct({directed_pairs}))",
        "if(low = high, 2, 1) * weight AS weight",
    )


def _huffman_paths(occurrences: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield `(token, node, bit)` for each inner node on each token's path through the Huffman tree."""
    heap = sorted((count, [token]) for token, count in enumerate(occurrences))
    for node in range(len(occurrences) - 1):
        counts, subtrees = zip(heapq.heappop(heap), heapq.heappop(heap))
        yield from (
            (token, node, bit)
            for bit, subtree in enumerate(subtrees)
            for token in subtree
        )
        heapq.heappush(heap, (sum(counts), subtrees[0] + subtrees[1]))


def _partition_terms(
    terms: DataFrame, key_col: str, fixed_col: str, num_tasks: int
) -> DataFrame:
    def serialize_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([(key_col, "ascending"), (fixed_col, "ascending")])
        return pa.table(
            {
                "terms": [
                    serialize_arrays(
                        *(
                            table[name].to_numpy()
                            for name in (key_col, fixed_col, "seen", "turned")
                        )
                    )
                ]
            }
        )

    partitioned = terms.withColumn("part", F.col(key_col) % num_tasks).repartitionById(
        num_tasks, "part"
    )
    return checkpoint(
        partitioned.groupBy("part").applyInArrow(serialize_partition, "terms binary")
    )


def _refit_vectors(
    terms: DataFrame, vectors: np.ndarray, fixed: np.ndarray
) -> np.ndarray:
    """Refit each vector by logistic regression on `fixed`. No step increases the loss (Jaakkola and Jordan 2000)."""
    model_bc = terms.sparkSession.sparkContext.broadcast((vectors, fixed))
    l2_penalty = PENALTY * np.eye(vectors.shape[1])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized in (
            serialized for batch in batches for serialized in batch["terms"]
        ):
            vector_ids, fixed_ids, weights, positive_weights = deserialize_arrays(
                serialized.as_buffer()
            )
            offsets = run_starts(vector_ids)
            fitted = model_bc.value[0][vector_ids[offsets]]
            for vector, (start, end) in zip(
                fitted, pairwise([*offsets, len(vector_ids)])
            ):
                inputs = model_bc.value[1][fixed_ids[start:end]]
                sample_weights = weights[start:end]
                rhs = (positive_weights[start:end] - sample_weights / 2) @ inputs
                for _ in range(STEPS_PER_FIT):
                    margins = np.maximum(np.abs(inputs @ vector), 1e-9)
                    curvature = sample_weights * np.tanh(margins / 2) / (2 * margins)
                    vector[:] = np.linalg.solve(
                        inputs.T * curvature @ inputs + l2_penalty, rhs
                    )
            yield pa.record_batch(
                {"place": vector_ids[offsets], "vector": from_matrix(fitted)}
            )

    updates = terms.mapInArrow(fit, "place int, vector array<double>").toArrow()
    result = np.zeros_like(vectors)
    model_bc.destroy()
    result[updates["place"].to_numpy()] = to_matrix(updates["vector"])
    return result


def _balance_factors(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return the minimum-norm pair of factors whose product equals `left @ right.T`."""
    (q_left, r_left), (q_right, r_right) = np.linalg.qr(left), np.linalg.qr(right)
    u, singular_values, vt = np.linalg.svd(r_left @ r_right.T)
    padding = (0, 0), (0, left.shape[1] - len(singular_values))
    return [
        np.pad(factor * np.sqrt(singular_values), padding)
        for factor in (q_left @ u, q_right @ vt.T)
    ]
