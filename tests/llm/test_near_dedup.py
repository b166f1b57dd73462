from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quintrel.llm.linking import TileSize, cluster_by_similarity
from quintrel.llm.near_dedup import (
    SimilarityConfig,
    boilerplate_splitter,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from quintrel.llm.probminhash import (
    probability_jaccard,
    compute_signature,
    weighted_shingles,
)
from quintrel.llm.queries import near_duplicates
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows, load_rows, sample_folder


def shingle_counts(text, width=5):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def reference_probability_jaccard(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            other_count * max(a / x_weight, b / y_weight)
            for (a, b), other_count in weights.items()
        )
        for (x_weight, y_weight), count in weights.items()
        if x_weight and y_weight
    )


def expected_clusters(texts):
    ids = sorted(texts)
    shingles = [shingle_counts(texts[doc_id]) for doc_id in ids]
    roots = brute_force_components(
        shingles,
        lambda x, y: not x.keys().isdisjoint(y)
        and reference_probability_jaccard(x, y) >= 0.8 - 1e-9,
    )
    return [
        (ids[node], ids[root], roots.count(root), node == root)
        for node, root in enumerate(roots)
    ]


@settings(deadline=None)
@given(st.text("ab ", max_size=30), st.text("ab ", max_size=30))
def test_probability_jaccard_matches_reference(first, second):
    actual = probability_jaccard(
        weighted_shingles(first, 1), weighted_shingles(second, 1)
    )
    assert actual == pytest.approx(
        reference_probability_jaccard(
            shingle_counts(first, 1), shingle_counts(second, 1)
        )
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ("a a a a a a b c", "a b b b c"),
        (generate_text(0, 3000), generate_text(0, 2000)),
        ("a", "a"),
        ("a b", "c d"),
    ],
    ids=["same words in other weights", "long", "one shingle", "disjoint"],
)
def test_signature_collision_rate_approximates_similarity(first, second):
    x = weighted_shingles(first, 1)
    y = weighted_shingles(second, 1)
    assert np.mean(
        compute_signature(x, 4096) == compute_signature(y, 4096)
    ) == pytest.approx(probability_jaccard(x, y), abs=0.025)


def test_clusters_near_threshold_match_brute_force_with_small_tiles(table, as_if_large):
    texts = [
        replace_random_words(generate_text(0, 150), 1 + seed % 5, seed)
        for seed in range(60)
    ]
    texts += (
        [generate_text(1, 104 - num_dropped) for num_dropped in (0, 20, 36, 51)]
        + [generate_text(2)] * 40
        + [generate_text(2).upper()]
    )
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 40)}" for seed in range(10, 30)
    ] + EDGE_CASE_TEXTS
    expected = expected_clusters(dict(enumerate(texts)))
    assert [cluster_id for _, cluster_id, *_ in expected[60:64]] == [60, 60, 60, 63]
    clusters_df = cluster_near_duplicates(
        table(enumerate(texts), DOCUMENTS_SCHEMA), size=TileSize(rows=8)
    )
    assert_same_rows(clusters_df, expected)


def test_report_matches_brute_force_on_the_sample(spark):
    folder = sample_folder("sf0.001")
    texts = {row["doc_id"]: row["text"] for row in load_rows(folder, "documents")}
    assert_same_rows(near_duplicates(spark, folder), expected_clusters(texts))


def test_keeps_one_row_per_cluster_and_preserves_columns(table):
    rows = [
        (5, generate_text(0), "a"),
        (5, generate_text(0), "a"),
        (None, generate_text(0), "b"),
        (None, generate_text(1), None),
        (5, generate_text(2), "c"),
    ]
    deduped_df = drop_near_duplicates(table(rows, f"{DOCUMENTS_SCHEMA}, doc string"))
    assert_same_rows(deduped_df, [rows[0], *rows[3:]])


def test_large_group_of_similar_items_clusters_at_linear_cost_in_bounded_tiles(spark):
    comparisons, rows_processed = (spark.sparkContext.accumulator(0) for _ in range(2))

    def build_matcher(payloads):
        if len(payloads) > 300:
            raise MemoryError("the tile is too large")
        rows_processed.add(len(payloads))

        def is_similar(position, candidates):
            comparisons.add(len(candidates))
            return np.array([payloads[position] == payloads[i] for i in candidates])

        return is_similar

    members_df = spark.range(5000).selectExpr(
        "0L AS group", "id AS node", "string(id IN (7, 4000)) AS payload"
    )
    clusters_df = cluster_by_similarity(members_df, build_matcher, TileSize(rows=100))
    assert_same_rows(clusters_df.groupBy("root").count(), [(0, 4998), (7, 2)])
    assert comparisons.value < 10 * 5000 and rows_processed.value < 3 * 5000


def test_boilerplate_bucket_clusters_at_linear_cost_without_missing_matches(
    spark, table
):
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    comparisons = spark.sparkContext.accumulator(0)
    max_mismatches = int(config.registers - config.least_agreement)
    doc_registers = rng.integers(2**16, size=(2000, config.registers))
    boilerplate_registers = rng.integers(2**16, size=config.registers)
    registers = np.where(
        rng.random(doc_registers.shape) < 0.4, boilerplate_registers, doc_registers
    )
    # Three borderline matches: on rare values only, on boilerplate only, and on boilerplate plus one rare value.
    registers[:2], registers[2:6] = doc_registers[0], boilerplate_registers
    registers[1:6, :max_mismatches] = doc_registers[1:6, :max_mismatches]
    registers[4:6, -1] = doc_registers[4, -1]

    def build_matcher(payloads):
        signatures = np.array(
            [np.frombuffer(payload, np.uint16) for payload in payloads]
        )

        def is_similar(position, candidates):
            comparisons.add(len(candidates))
            return (signatures[candidates] != signatures[position]).sum(
                axis=1
            ) <= max_mismatches

        return is_similar

    rows = [
        (0, node, signature.astype(">u2").tobytes())
        for node, signature in enumerate(registers)
    ]
    members_df = table(rows, "group bigint, node bigint, payload binary")
    clusters_df = cluster_by_similarity(
        members_df, build_matcher, TileSize(rows=100), boilerplate_splitter(config)
    )
    assert_same_rows(clusters_df, [(node, node - node % 2) for node in range(6)])
    assert comparisons.value < 3 * len(rows)
