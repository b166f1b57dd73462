"""Edge-case tests for the graph operators: hubs, long chains, dense subgraphs and tiny graphs."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from quintrel.operators.graph.components import find_connected_components
from quintrel.operators.graph.projection import project_bipartite
from quintrel.operators.graph.traversal import sum_in_batches, trace_paths
from quintrel.plans.network.graph import MembershipNetwork
from quintrel.sources.tables import read_table
from tests.support import assert_same_rows, to_tuples


def load_network(spark, folder, **options):
    return MembershipNetwork(read_table(spark, folder, "memberships"), **options)


def test_connected_components_on_long_shuffled_chain(table, as_if_large):
    chain = random.Random(0).sample(range(200), 200)
    edges_df = table(
        [*itertools.pairwise(chain), (501, 500), (500, 501), (502, 502)],
        "a bigint, b bigint",
    )
    components_df = find_connected_components(edges_df, edges_at_once=10)
    assert_same_rows(
        components_df, [(node, 0) for node in range(1, 200)] + [(501, 500)]
    )


def test_bipartite_projection_generates_all_hub_pairs_across_tiles(table):
    edges_df = table(
        [(node, "hub") for node in range(30)] + [(0, "other"), (1, "other")],
        "node int, via string",
    )
    assert_same_rows(
        project_bipartite(edges_df, "node", "via", tile_side=4),
        itertools.combinations(range(30), 2),
    )


def test_paths_through_hub_are_distributed_across_tasks(spark, table, as_if_large):
    start_df = table(
        [(0, 0, ["hub"])], "source bigint, node bigint, path array<string>"
    )
    columns = (
        "0L AS source",
        "id AS node",
        "1 AS depth",
        "0L AS parent",
        "array(string(id)) AS labels",
    )
    paths_df = trace_paths(
        start_df, spark.range(1, 601).selectExpr(*columns), depth=1
    ).filter("node > 0")
    assert paths_df.count() == 600
    assert (
        max(
            spark.read.parquet(part_file).count() for part_file in paths_df.inputFiles()
        )
        < 400
    )


def test_sum_in_batches_enables_shuffle_cleanup_and_restores_conf(spark, table):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    sources_df = table([(1,), (2,)], "node bigint")

    def summarise(batch_df):
        return (
            batch_df.select(F.lit(spark.conf.get(conf_key)).alias("freed"), "node"),
            [],
        )

    assert (
        to_tuples(sum_in_batches(sources_df, 1, summarise)) == [("true", 3)]
        and spark.conf.get(conf_key) == original_value
    )
