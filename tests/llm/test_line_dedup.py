import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quintrel.llm.line_dedup import (
    dedup_lines,
    cluster_by_edit_distance,
    template_splitter,
    is_within_edit_distance,
)
from quintrel.llm.linking import TileSize, cluster_by_similarity
from quintrel.llm.queries import line_dedup
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    generate_text,
)
from tests.support import assert_same_rows, load_rows, sample_folder


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def apply_random_edits(line, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", "x", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1500, deadline=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 7))
def test_banded_edit_distance_matches_full_matrix(source, target, max_distance):
    assert is_within_edit_distance(source, target, max_distance) == (
        edit_distance(source, target) <= max_distance
    )


def test_edit_distance_clusters_match_brute_force_with_small_tiles(table):
    rng = random.Random(0)
    lines = sorted(
        {
            apply_random_edits(generate_text(seed % 8, 4), rng.randint(0, 5), rng)
            for seed in range(200)
        }
    )
    roots = brute_force_components(lines, lambda a, b: edit_distance(a, b) <= 3)
    expected = [
        (node, root) for node, root in enumerate(roots) if roots.count(root) > 1
    ]
    assert 50 < len(expected) < len(lines)
    assert_same_rows(
        cluster_by_edit_distance(
            table(enumerate(lines), "node bigint, line string"), 3, TileSize(rows=4)
        ),
        expected,
    )


def test_similar_lines_share_a_group_regardless_of_split_points(table):
    rng = random.Random(1)
    lines = sorted(
        {
            apply_random_edits(generate_text(seed % 4, 4), rng.randint(0, 3), rng)
            for seed in range(200)
        }
    )
    similar_pairs = [
        pair
        for pair in combinations(range(len(lines)), 2)
        if edit_distance(*(lines[n] for n in pair)) <= 2
    ]
    plans = [[0, 1, 2], [0, 0, 9], [0, 7, 8], [0, 15, 19], [0, 5, 500]]
    rows = [
        (case, 1000 * case + n, line, plan)
        for case, plan in enumerate(plans)
        for n, line in enumerate(lines)
    ]
    members_df = template_splitter(2).regroup(
        table(rows, "group bigint, node bigint, payload string, plan array<int>")
    )
    groups_by_node = dict(
        members_df.groupBy("node").agg(F.collect_set("group")).collect()
    )
    assert len(similar_pairs) > 300
    for offset in range(0, 1000 * len(plans), 1000):
        assert all(
            set(groups_by_node[offset + i]) & set(groups_by_node[offset + j])
            for i, j in similar_pairs
        )


def test_templated_lines_cluster_with_linear_comparison_count(spark, table):
    rng = random.Random(2)
    comparisons = spark.sparkContext.accumulator(0)
    codes = [rng.randbytes(9).hex() for _ in range(3000)]
    codes += [apply_random_edits(code, 2, rng) for code in codes[:50]]
    lines = [
        f"Order {code[:9]} has left our warehouse and will arrive as parcel {code[9:]}"
        for code in codes
    ]
    expected = [
        (node, node - 3000)
        for node in range(3000, 3050)
        if is_within_edit_distance(lines[node], lines[node - 3000], 2)
    ]

    def build_matcher(payloads):
        def is_similar(position, candidates):
            comparisons.add(len(candidates))
            return np.array(
                [
                    is_within_edit_distance(payloads[position], payloads[i], 2)
                    for i in candidates
                ]
            )

        return is_similar

    members_df = table(
        [(0, *row) for row in enumerate(lines)],
        "group bigint, node bigint, payload string",
    )
    clusters_df = cluster_by_similarity(
        members_df, build_matcher, TileSize(rows=100), template_splitter(2)
    )
    assert_same_rows(clusters_df.filter("node != root"), expected)
    assert len(expected) > 20 and comparisons.value < 3 * len(lines)


def test_keeps_first_line_per_cluster_and_handles_edge_cases(table):
    footer = "All rights reserved, 2021."
    direct_match = "All rights reserved, 2034."
    transitive_match = "All rights reserved 2034"
    rows = [
        (2, f"Yes.\n\n{direct_match}\nNo.\n \nNo.", "a", 1),
        (1, f"{footer}\nYes.\n", "b", None),
        (3, transitive_match, None, 3),
        (4, "All rights reversed, 1999.", "d", 4),
        (4, "All rights reversed, 1999.", "d", 4),
        (None, "Only here.\nNo.", "e", 5),
    ]
    expected = [
        (2, "\nNo.\n ", "a", 4, 3),
        (1, f"{footer}\nYes.\n", "b", 2, 0),
        (3, "", None, 1, 1),
        (4, "All rights reversed, 1999.", "d", 1, 0),
        (4, "All rights reversed, 1999.", "d", 1, 0),
        (None, "Only here.", "e", 2, 1),
    ]
    for doc_id, (text, num_lines) in enumerate(
        zip(EDGE_CASE_TEXTS, [0, 0, 0, 1, 1, 2, 1, 1]), 10
    ):
        rows.append((doc_id, text, None, None))
        expected.append((doc_id, text, None, num_lines, 0))
    assert_same_rows(
        dedup_lines(table(rows, f"{DOCUMENTS_SCHEMA}, lines string, n_lines int")),
        expected,
    )


def test_report_matches_brute_force_on_the_sample(spark):
    folder = sample_folder("sf0.001")
    docs = sorted(
        (row["doc_id"], row["text"].split("\n"))
        for row in load_rows(folder, "documents")
    )
    lines = list(dict.fromkeys(line for _, doc_lines in docs for line in doc_lines))

    def is_near_duplicate(a, b):
        return (
            min(len(a), len(b)) >= 20
            and abs(len(a) - len(b)) <= 2
            and is_within_edit_distance(a, b, 2)
        )

    unseen, expected = {
        lines[root] for root in brute_force_components(lines, is_near_duplicate)
    }, []
    for doc_id, doc_lines in docs:
        deduped_lines = [line for line in dict.fromkeys(doc_lines) if line in unseen]
        unseen -= set(deduped_lines)
        expected.append(
            (
                doc_id,
                "\n".join(deduped_lines),
                len(doc_lines),
                len(doc_lines) - len(deduped_lines),
            )
        )
    assert_same_rows(line_dedup(spark, folder), expected)
