import numpy as np
import pytest

from quintrel.llm.hnsw import Graph
from quintrel.llm.queries import embedding_neighbours
from quintrel.llm.vector_search import IndexSettings, build_index, search_index
from tests.support import (
    assert_same_rows,
    load_rows,
    to_tuples,
    sample_folder,
    save_rows,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbors(vectors, query_ids, k=20):
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-sum(vectors[query_id] * vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_hnsw_has_high_recall_with_small_beam_width(spread_of_lengths):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(
        0, spread_of_lengths, size=(3000, 1)
    )
    queries = rng.normal(size=(100, 32))
    graph = Graph.build(vectors, degree=8, beam=48)
    assert [len(layer) for layer in graph.layers] == [3000, 375, 46, 5]
    candidates = Graph.from_flat(vectors, *graph.flat()).search(queries, 100)
    exact_top_k = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert np.mean(list(map(np.isin, exact_top_k, candidates))) >= 0.9


def test_recall_and_exact_scores_on_sample_data(spark):
    folder = sample_folder("sf0.1")
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in load_rows(folder, "embeddings")
    }
    actual = sorted(to_tuples(embedding_neighbours(spark, folder)))
    expected = brute_force_neighbors(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-14)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.98 * len(expected)


def test_ties_are_broken_by_id_across_shards_and_query_blocks(table):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: rng.integers(1, 4, size=6) * 1.0 if vec_id % 3 else np.full(6, 3.0)
        for vec_id in range(600)
    }
    embeddings_df = table(
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
        EMBEDDINGS_SCHEMA,
    )
    index = build_index(embeddings_df, IndexSettings(shard_rows=100))
    assert sorted(
        vec_id for ids, in to_tuples(index.select("ids")) for vec_id in ids
    ) == list(vectors)
    assert_same_rows(
        search_index(index, embeddings_df.filter("vec_id < 12"), block_rows=5),
        brute_force_neighbors(vectors, range(12)),
    )


def test_skewed_id_is_spread_across_shards_and_deduplicated_by_max_score(table):
    rng = np.random.default_rng(2)
    vectors = {vec_id: rng.integers(1, 9, size=6) * 1.0 for vec_id in range(200)} | {
        999: np.full(6, 9.0)
    }
    embeddings = [
        *vectors.items(),
        *[(999, rng.integers(1, 9, size=6) * 1.0) for _ in range(200)],
    ]
    embeddings = table(
        [
            (vec_id, vector.tolist())
            for vec_id, vector in embeddings + embeddings[:1] * 200
        ],
        EMBEDDINGS_SCHEMA,
    )
    index = build_index(embeddings, IndexSettings(shard_rows=100))
    assert max(len(ids) for ids, in to_tuples(index.select("ids"))) <= 100
    assert_same_rows(
        search_index(index, embeddings.filter("vec_id < 5")),
        brute_force_neighbors(vectors, range(5)),
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    large_value = 2.0**120
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 2.0]),
        (1, [-1.0, 2.0]),
        (2, [large_value, large_value]),
        (-20, [-2.0]),
        (-20, [-2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = (
        valid_rows
        + [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
        + [(None, [1.0, 1.0])]
    )
    save_rows(
        tmp_path / "embeddings.parquet",
        rows,
        f"{EMBEDDINGS_SCHEMA}, shard int, score string",
    )
    vectors = {vec_id: np.array([*vector, 0.0][:2]) for vec_id, vector in valid_rows}
    assert_same_rows(
        embedding_neighbours(spark, str(tmp_path)),
        brute_force_neighbors(vectors, [0, -20]),
    )
