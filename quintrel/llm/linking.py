"""Cluster similar items within candidate groups without enumerating all pairs.

Work is divided into tiles, each a bounded subset of one group. A task traverses the tile's similarity graph,
comparing each item only with unvisited items, and emits one edge per visited item.

A group too large for one tile is partitioned into blocks, and a few sampled members (leaders) are replicated to
every block. If the group consists of duplicates, nearly all members connect to a leader in linear time. Only the
members outside the largest cluster (stragglers) are then compared with the whole group, tile by tile, so no edge
that would merge two clusters is missed.

A large group may instead hold distinct items that only share boilerplate, all of which would be stragglers.
A `GroupSplitter` splits such a group into smaller ones such that every similar pair still shares a group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.sampling import deterministic_uniform
from quintrel.operators.graph.components import find_connected_components
from quintrel.operators.joins import lookup_join, union_all
from quintrel.runtime.sizing import num_shuffle_partitions
from quintrel.runtime.workspace import materialize, materialize_with_aggregates, release

# Takes a tile's payloads and returns a predicate mapping (index, candidate indices) to a boolean similarity mask.
Matcher = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]

# Within a block, any two members can be compared. In a straggler tile, only members on different sides are compared.
_LEADER, _MEMBER, _STRAGGLER = range(3)
_NUM_LEADERS = 8
_EDGES_PER_BATCH = 50_000


@dataclass(frozen=True)
class TileSize:
    """Upper bounds on the average block size. A tile consists of one or two blocks."""

    rows: int = 1024
    bytes: int = 2 * 2**20

    def blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks a group needs."""
        return F.least(
            F.ceil(F.greatest(F.count("*") / self.rows, F.sum("bytes") / self.bytes)),
            F.count("*"),
        )


@dataclass(frozen=True)
class GroupSplitter:
    """Strategy for splitting a large group. A plan affects only search cost and must preserve every similar pair.

    `plan` takes one block's payloads and the group's block count, and returns a split plan, or None to skip splitting.
    `regroup` maps `(group, node, payload, plan)` rows to distinct new `(group, node)` rows. Groups are split
    recursively up to `levels` times, and any that remain large are searched in tiles.
    """

    plan: Callable[[list, int], list[int] | None]
    regroup: Callable[[DataFrame], DataFrame]
    levels: int = 1


def cluster_by_similarity(
    members: DataFrame,
    matcher: Matcher,
    tile_size: TileSize = TileSize(),
    splitter: GroupSplitter | None = None,
) -> DataFrame:
    """Return `(node, root)` for each node that is similar to another in the same group; `root` is the cluster ID.

    `members` has distinct `(group, node, payload)` rows: two longs and the string or binary passed to `matcher`.
    A node may belong to multiple groups. Clusters are the connected components of the similarity graph, and `root`
    is the smallest node in each.
    """
    edge_dfs, materialized_dfs = [], []
    for levels_left in range(splitter.levels if splitter else 0, -1, -1):
        members = materialize(
            members.select(
                "group", "node", "payload", F.octet_length("payload").alias("bytes")
            )
        )
        group_sizes = members.groupBy("group").agg(
            tile_size.blocks().alias("blocks"), F.count("*").alias("size")
        )
        large_groups, stats = materialize_with_aggregates(
            group_sizes.filter(F.col("blocks") > 1), rows=F.zeroifnull(F.max("size"))
        )
        materialized_dfs += [members, large_groups]
        if not levels_left or stats["rows"] <= tile_size.rows:
            break
        plans = materialize(
            _build_split_plans(
                members,
                large_groups.filter(F.col("size") > tile_size.rows),
                splitter.plan,
            )
        )
        materialized_dfs.append(plans)
        if plans.isEmpty():
            break
        edge_dfs.append(
            _find_similarity_edges(
                lookup_join(members, plans, "group", "left_anti"),
                large_groups,
                matcher,
                tile_size,
            )
        )
        members_to_split = lookup_join(members, plans, "group", "inner")
        members = splitter.regroup(members_to_split).join(
            members_to_split.select("node", "payload").dropDuplicates(["node"]), "node"
        )
    edge_dfs.append(_find_similarity_edges(members, large_groups, matcher, tile_size))
    components = find_connected_components(
        union_all(edge_dfs)
        .filter(F.col("node") != F.col("root"))
        .select("node", "root")
    )
    release(*materialized_dfs, *edge_dfs)
    return components.unionByName(
        components.select(F.col("root").alias("node"), "root").distinct()
    )


def _build_split_plans(
    members: DataFrame,
    large_groups: DataFrame,
    plan_fn: Callable[[list, int], list[int] | None],
) -> DataFrame:
    """Return `(group, plan)` for the large groups worth splitting, based on a sample of about one block each."""

    def plan_group(block: pa.Table) -> pa.Table:
        plan = plan_fn(
            block.sort_by("draw")["payload"].to_pylist(), block["blocks"][0].as_py()
        )
        return pa.table(
            {
                "group": block["group"][:1],
                "plan": pa.array([plan], pa.list_(pa.int32())),
            }
        )

    with_random = lookup_join(members, large_groups, "group", "inner").withColumn(
        "draw", deterministic_uniform("group", "node")
    )
    sampled = with_random.filter(F.col("draw") * F.col("blocks") < 1)
    return (
        sampled.groupBy("group")
        .applyInArrow(plan_group, "group bigint, plan array<int>")
        .dropna()
    )


def _find_similarity_edges(
    members: DataFrame, large_groups: DataFrame, matcher: Matcher, tile_size: TileSize
) -> DataFrame:
    """Return materialized `(group, node, root)` edges that connect all similar nodes within each group."""
    with_sizes = lookup_join(members, large_groups, "group")
    is_leader = deterministic_uniform("group", "node") * F.col("size") < _NUM_LEADERS
    block_ids = F.when(is_leader, _all_block_ids("blocks")).otherwise(
        F.array(_hash_block_id("blocks"))
    )
    tiles = _assign_tiles(
        with_sizes,
        F.lit(0),
        F.explode(block_ids),
        F.when(is_leader, _LEADER).otherwise(_MEMBER),
    )
    edges = block_edges = materialize(_search_tiles(tiles, matcher, across=False))

    if not large_groups.isEmpty():
        stragglers = _exclude_largest_cluster(
            lookup_join(block_edges, large_groups, "group", "left_semi")
        )
        stragglers = materialize(
            with_sizes.filter(F.col("blocks") > 1).join(
                stragglers, ["group", "node"], "left_semi"
            )
        )
        if not stragglers.isEmpty():
            edges = materialize(
                block_edges.unionByName(
                    _find_remaining_edges(stragglers, with_sizes, matcher, tile_size)
                )
            )
            release(block_edges)
        release(stragglers)
    return edges


def _exclude_largest_cluster(edges: DataFrame) -> DataFrame:
    largest_clusters = (
        edges.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max_by("root", "count").alias("largest"))
    )
    joined = lookup_join(edges, materialize(largest_clusters), "group")
    return joined.filter(F.col("root") != F.col("largest")).select("group", "node")


def _find_remaining_edges(
    stragglers: DataFrame, members: DataFrame, matcher: Matcher, tile_size: TileSize
) -> DataFrame:
    """Compare stragglers with their whole group on a tile grid of straggler blocks (rows) by member blocks (columns)."""
    block_counts = materialize(
        stragglers.groupBy("group").agg(tile_size.blocks().alias("rows"))
    )
    stragglers, members = (
        lookup_join(df, block_counts, "group", "inner") for df in (stragglers, members)
    )
    tiles = _assign_tiles(
        stragglers,
        _hash_block_id("rows"),
        F.explode(_all_block_ids("blocks")),
        F.lit(_STRAGGLER),
    ).unionByName(
        _assign_tiles(
            members,
            F.explode(_all_block_ids("rows")),
            _hash_block_id("blocks"),
            F.lit(_MEMBER),
        )
    )
    return _search_tiles(tiles, matcher, across=True)


def _hash_block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), F.coalesce(num_blocks_col, F.lit(1)))


def _all_block_ids(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_blocks_col) - 1)


def _assign_tiles(
    members: DataFrame, row: Column, column: Column, side: Column
) -> DataFrame:
    return members.select(
        "group",
        row.alias("row"),
        column.alias("column"),
        side.alias("side"),
        "node",
        "payload",
    )


def _search_tiles(tiles: DataFrame, matcher: Matcher, across: bool) -> DataFrame:
    """Return `(group, node, root)`, where `root` is the first node of the component in its tile. Leaders sort first."""

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (group, _, _), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            *_, sides, nodes, payloads = zip(*tile_rows)
            labels = _label_components(
                matcher(payloads), np.array(sides) if across else np.arange(len(nodes))
            )
            for index, root_index in enumerate(labels.tolist()):
                if index != root_index or not across:
                    yield group, nodes[index], nodes[root_index]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), _EDGES_PER_BATCH):
            yield pa.record_batch(
                list(np.array(edges, np.int64).T), ["group", "node", "root"]
            )

    tile_keys = ["group", "row", "column"]
    partitioned = tiles.repartition(
        num_shuffle_partitions(tiles.sparkSession), *tile_keys
    ).sortWithinPartitions(*tile_keys, "side", "node")
    return partitioned.mapInArrow(
        search_partition, "group bigint, node bigint, root bigint"
    )


def _label_components(
    is_similar: Callable[[int, np.ndarray], np.ndarray], sides: np.ndarray
) -> np.ndarray:
    """Label each item with the smallest index in its component. Edges connect similar items on different sides."""
    labels = np.full(len(sides), -1)
    for start in range(len(sides)):
        if labels[start] >= 0:
            continue
        labels[start], stack = start, [start]
        while stack:
            index = stack.pop()
            candidates = np.flatnonzero((labels < 0) & (sides != sides[index]))
            if len(candidates):
                neighbours = candidates[is_similar(index, candidates)]
                labels[neighbours] = start
                stack += neighbours.tolist()
    return labels
