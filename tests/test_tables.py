"""Tests for joins, ordering, sessionization and nested updates, using Spark built-ins on skewed data as a reference."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from quintrel.operators.joins import containment_join, lookup_join, bloom_prefilter
from quintrel.operators.nested import append_entries, replace_entries, update_field
from quintrel.operators.ordering import (
    with_running_aggregates,
    with_preceding_values,
    with_row_number,
)
from quintrel.operators.sessions import activity_spans, merge_spans
from quintrel.operators.tiling import TILE_COLUMNS, assign_tiles
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture(scope="module")
def facts(table):
    rng = random.Random(0)
    keys = ["hot"] * 12 + ["a", "b", "c", None]
    rows = [
        (rng.choice(keys), row_id, rng.choice([None] * 30 + [1, 2]))
        for row_id in range(400)
    ]
    return table(rows, "key string, id bigint, value bigint")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(facts, table, either_size, how):
    lookup = table(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_large_lookup_join_spreads_hot_key_across_partitions(facts, table, as_if_large):
    joined = lookup_join(
        facts, table([("hot", 1)], "key string, found int"), "key", "inner"
    )
    assert joined.select(F.spark_partition_id()).distinct().count() > 1
    assert "SortMergeJoin" in get_query_plan(joined)


def test_large_lookup_join_evaluates_facts_once(spark, facts, table, as_if_large):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    lookup_join(
        facts.mapInArrow(count_rows, facts.schema),
        table([("hot", 1)], "key string, found int"),
        "key",
    ).collect()
    assert rows_processed.value == 400


@pytest.mark.parametrize("words, most", [(2**20, 40), (1, 400)])
def test_bloom_prefilter_has_no_false_negatives(facts, table, words, most):
    retained_ids = {
        row["id"]
        for row in bloom_prefilter(
            facts, table(zip(range(0, 400, 10)), "id int"), "id", words
        ).collect()
    }
    assert retained_ids >= set(range(0, 400, 10)) and len(retained_ids) <= most


def test_containment_join_matches_literally_and_compares_full_substrings(table):
    texts = ["a.b", "aab", "ababab", "x" * 40 + "y", "x" * 45, "😀é", "", None]
    substrings = [".", "ab", "%", "x" * 35 + "y", "x" * 35, "é", "", None]
    join_args = (
        table(zip(texts), "text string"),
        "text",
        table(zip(substrings), "part string"),
        "part",
    )
    expected = [
        (text, substring)
        for text in texts[:-1]
        for substring in substrings[:-1]
        if substring in text
    ]
    assert_same_rows(containment_join(*join_args), expected)


def test_each_matching_pair_shares_exactly_one_bounded_tile(facts):
    left, right, num_tiles = assign_tiles(
        facts, facts.filter("id < 50"), "key", "id", side=20
    )
    joined_pairs = left.join(
        right.withColumnRenamed("id", "other"), ["key", *TILE_COLUMNS]
    ).select("id", "other")
    untiled_right = facts.filter("id < 50").withColumnRenamed("id", "other")
    assert_same_rows(
        joined_pairs, facts.join(untiled_right, "key").select("id", "other")
    )
    tile_sizes = [
        row["count"] for row in left.groupBy("key", *TILE_COLUMNS).count().collect()
    ]
    assert len(tile_sizes) == num_tiles and max(tile_sizes) < 40


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_row_number_matches_window_function(facts, either_size, keys):
    order_by = [F.desc_nulls_last("value"), "id"]
    expected = facts.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_same_rows(with_row_number(facts, keys, order_by), expected)


def test_running_aggregates_carry_across_chunks(facts, either_size):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_column = F.when(F.col("id") < 10, F.col("id"))
    running_total = F.zeroifnull(F.sum("value").over(preceding_window))
    latest_columns = {"recent": F.col("value"), "rare": sparse_column}
    expected = facts.select(
        "*",
        running_total,
        *[
            F.last(column, True).over(preceding_window)
            for column in latest_columns.values()
        ]
    )
    assert_same_rows(
        with_running_aggregates(
            facts,
            ["key"],
            ["id"],
            sums={"total": F.col("value")},
            latest=latest_columns,
        ),
        expected,
    )


def test_with_row_number_is_correct_after_task_retries(facts, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the task is lost after it has produced its rows")

    ranked = with_row_number(
        facts.mapInArrow(fail_first_attempt, facts.schema), [], ["id"]
    )
    assert_same_rows(ranked, facts.withColumn("rank", F.col("id") + 1))


def test_preceding_values_cross_block_boundaries(facts):
    window = Window.partitionBy("key").orderBy("id")
    numbered = facts.withColumn("place", F.row_number().over(window))
    expected = numbered.withColumn(
        "before", F.collect_list("id").over(window.rowsBetween(-3, -1))
    )
    assert_same_rows(
        with_preceding_values(
            numbered, ["key"], "place", F.col("id"), 3, "before", block_rows=7
        ),
        expected,
    )


def test_session_gap_is_inclusive(table):
    start = datetime(2023, 7, 1, 0, 59)
    gap = timedelta(hours=1)
    after_timeout = start + 2 * gap + timedelta(microseconds=1)
    events = table(
        [("a", start), ("a", start + gap), ("a", after_timeout), ("b", after_timeout)],
        "key string, ts timestamp_ntz",
    )
    sessions = merge_spans(
        activity_spans(events, "key", gap, {"events": F.lit(True)}),
        "key",
        gap,
        ["events"],
    )
    assert_same_rows(
        sessions,
        [
            ("a", start, start + gap, 2),
            ("a", after_timeout, after_timeout, 1),
            ("b", after_timeout, after_timeout, 1),
        ],
    )


def test_array_entries_are_appended_or_replaced_in_order(table):
    documents = table(
        [("a", [9]), ("b", None), ("c", None), ("d", [])],
        "oid string, items array<int>",
    )
    entries = table(
        [("a", 2, 1), ("a", 1, 5), ("b", 1, 7), ("unknown", 1, 0)],
        "oid string, place int, item int",
    )
    args = documents, "items", entries, "oid", "item", ["place"]
    assert_same_rows(
        append_entries(*args),
        [("a", [9, 5, 1], 2), ("b", [7], 1), ("c", None, 0), ("d", [], 0)],
    )
    expected_replaced = [
        ("a", [5, 1], True, 1),
        ("b", [7], True, 0),
        ("c", None, False, 0),
        ("d", [], False, 0),
    ]
    assert_same_rows(replace_entries(*args), expected_replaced)


def test_update_field_modifies_only_first_document_per_key(table):
    documents = table(
        [("b", "1", 5), ("a", "1", None), ("c", None, 6)],
        "oid string, key string, seats int",
    )
    updates = table([("1", 20), (None, 30), ("404", 40)], "key string, seats int")
    expected = [("a", "1", 20, True), ("b", "1", 5, False), ("c", None, 6, False)]
    assert_same_rows(update_field(documents, "seats", updates, "key", "oid"), expected)
