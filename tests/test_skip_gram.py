"""Tests for skip-gram embeddings trained on aggregated token pair counts."""

import numpy as np
import pyarrow as pa

from quintrel.operators.vectors.embedding import train_skip_gram
from quintrel.operators.vectors.skip_gram import pair_weights
from tests.support import assert_same_rows, to_tuples


def test_token_pairs_are_weighted_by_distance(table):
    sentences = table(
        [(["a", "rare", "b", "c", "a"],)] * 3 + [(None,), (["b", "b"],)],
        "tokens array<string>",
    )
    forward_pairs = [(0, 1, 9), (0, 2, 9), (1, 2, 6)]
    expected = [
        (1, 1, 4),
        *forward_pairs,
        *[(context, token, weight) for token, context, weight in forward_pairs],
    ]
    assert_same_rows(
        pair_weights(sentences, pa.array(["a", "b", "c"]), window=2), expected
    )


def test_embeddings_cluster_by_topic_regardless_of_partition_count(spark):
    tokens_expr = "transform(sequence(0, 5), place -> concat(id % 3, pmod(hash(id, place), 4))) AS tokens"
    sentences = spark.range(600).selectExpr(tokens_expr)
    single_partition_rows, multi_partition_rows = (
        sorted(to_tuples(train_skip_gram(sentences, 3, epochs=6, partitions=n)))
        for n in (1, 3)
    )
    assert_same_rows(single_partition_rows, multi_partition_rows, 1e-5)
    vectors = np.array([vector for *_, vector in single_partition_rows])
    nearest = ((vectors[:, None] - vectors) ** 2).sum(axis=2).argsort(axis=1)[:, :4]
    assert (nearest // 4 == np.arange(12)[:, None] // 4).all()
