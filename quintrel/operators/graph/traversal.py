"""Multi-source breadth-first search (Then et al. 2014).

Each source is one bit in a bitset, so a single row propagates a block of up to 1,024 searches along an edge. Sums over
many sources are computed in batches to keep storage linear rather than quadratic in the size of the graph.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join, union_all
from quintrel.runtime.workspace import (
    checkpoint,
    materialize,
    materialize_with_count,
    release,
    short_lived_shuffles,
)

ARCS_PER_SHARD = 10_000
# The arcs are joined on every BFS iteration, and a broadcast would send them through the driver each time.
BROADCAST_ARCS = 2**16
WORD_BITS = 64
WORDS_PER_BLOCK = 16
SOURCES_PER_BATCH = 16_384

# Node columns that are carried through every step of a traversal.
NODE_COLUMNS = ("node", "shards", "leaves")

_WORD_INDEX_EXPR = f"lane DIV {WORD_BITS}"
_BIT_MASK_EXPR = f"shiftleft(1L, int(lane % {WORD_BITS}))"


def shard_count(degree: Column, arcs_per_shard: int = ARCS_PER_SHARD) -> Column:
    return F.greatest(F.ceil(degree / arcs_per_shard), F.lit(1)).cast("int")


@dataclass(frozen=True)
class Graph:
    """A connected bipartite graph whose leaf nodes may be collapsed into their only neighbour.

    `nodes` has the columns `NODE_COLUMNS`, where `leaves` counts the collapsed nodes. `size` is the total node count,
    including collapsed nodes. `arcs` contains both directions of every edge. The outgoing arcs of a high-degree node
    are split across its `shards` to avoid join skew. Arcs are never broadcast when `is_large` is set.
    """

    nodes: DataFrame
    arcs: DataFrame
    size: int
    is_large: bool = False

    @classmethod
    def build(cls, nodes: DataFrame, edges: DataFrame, size: int) -> "Graph":
        """Build a graph from `(src, dst)` edges in both directions. Each endpoint is a struct of `NODE_COLUMNS`."""
        arcs = edges.select(
            F.col("src.node").alias("src"),
            F.pmod(F.hash("dst.node"), F.col("src.shards")).alias("shard"),
            "dst.*",
        )
        materialized_arcs, num_arcs = materialize_with_count(arcs)
        return cls(nodes, materialized_arcs, size, num_arcs > BROADCAST_ARCS)

    def follow(self, df: DataFrame, *payload: str) -> DataFrame:
        """Send each row's `payload` expressions to its node's neighbours, returning their `NODE_COLUMNS` with it."""
        messages = df.selectExpr(
            "node AS src", "explode(sequence(0, shards - 1)) AS shard", *payload
        )
        arcs = self.arcs.hint("shuffle_hash") if self.is_large else self.arcs
        return arcs.join(messages, ["src", "shard"]).drop("src", "shard")

    def deliver(
        self, outgoing_df: DataFrame, retained_df: DataFrame, *payload: str
    ) -> DataFrame:
        """Propagate `outgoing_df` to neighbouring nodes and union the result with `retained_df`.

        Returns `NODE_COLUMNS`, `payload` and an `arrived` flag that is true for the propagated rows.
        """
        return self.follow(outgoing_df, *payload, "true AS arrived").union(
            retained_df.selectExpr(*NODE_COLUMNS, *payload, "false")
        )


def traverse_levels(
    start: DataFrame, step: Callable[[DataFrame, DataFrame], DataFrame]
) -> list[DataFrame]:
    """Return the BFS levels in order of distance. `step(frontier, previous_level)` computes the next level.

    The graph is bipartite, so a neighbour of the frontier is unvisited unless it is in the previous level.
    """
    levels = [start.limit(0), start]
    while not (level := checkpoint(step(levels[-1], levels[-2]))).isEmpty():
        levels.append(level)
    release(level)
    return levels[1:]


def sum_in_batches(
    sources: DataFrame,
    batch_size: int,
    process_batch: Callable[[DataFrame], tuple[DataFrame, Sequence[DataFrame]]],
) -> DataFrame:
    """Sum `(key, value)` rows by key over batches of about `batch_size` sources.

    `process_batch(batch)` returns these rows and the materialized DataFrames they depend on, which are released
    before the next batch.
    """
    num_batches = max(math.ceil(sources.count() / batch_size), 1)
    totals = []
    for batch_index in range(num_batches):
        with short_lived_shuffles(sources.sparkSession):
            batch_df, intermediates = process_batch(
                sources.filter(
                    F.pmod(F.xxhash64("node"), F.lit(num_batches)) == batch_index
                )
            )
            key, value = batch_df.columns
            running_totals = materialize(
                union_all([batch_df, *totals])
                .groupBy(key)
                .agg(F.sum(value).alias(value))
            )
        release(*intermediates, *totals)
        totals = [running_totals]
    return totals[0]


@dataclass(frozen=True)
class Search:
    """The result of a multi-source BFS.

    `reached` has the columns `(*NODE_COLUMNS, hops, word, bits)`, where `bits` marks the sources in that bitset word
    that are `hops` edges from the node. `sources` maps each source to its bitset index, `lane` (word * 64 + bit).
    `depth` is the maximum `hops`. `stored` lists the materialized DataFrames that `reached` and `sources` depend on.
    """

    graph: Graph
    sources: DataFrame
    reached: DataFrame
    depth: int
    stored: Sequence[DataFrame] = ()

    def by_source(self, df: DataFrame) -> DataFrame:
        """Explode the `word` and `bits` columns into one row per `source` whose bit is set."""
        lanes = (
            df.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1))))
            .filter(F.getbit("bits", "bit") == 1)
            .withColumn("lane", F.col("word") * WORD_BITS + F.col("bit"))
        )
        joined = lookup_join(
            lanes,
            self.sources.select("lane", F.col("node").alias("source")),
            "lane",
            "inner",
        )
        return joined.drop("lane", "word", "bits", "bit")

    def split_by(self, column: str, source_attributes: DataFrame) -> DataFrame:
        """Split the bitsets in `reached` by a `column` of `source_attributes`, which has one row per `source`."""
        lanes = source_attributes.join(
            self.sources.selectExpr(
                "node AS source", f"{_WORD_INDEX_EXPR} AS word", "lane"
            ),
            "source",
        )
        masks = lanes.groupBy("word", column).agg(
            F.expr(f"bit_or({_BIT_MASK_EXPR}) AS mask")
        )
        masked = lookup_join(self.reached, masks, "word", "inner").withColumn(
            "bits", F.expr("bits & mask")
        )
        return masked.filter("bits != 0").drop("mask")

    def only(self, source: int, max_hops: int) -> "Search":
        """Restrict the search to a single source and the nodes within `max_hops` edges of it."""
        source_df = self.sources.filter(F.col("node") == source)
        word, bit = divmod(source_df.first()["lane"], WORD_BITS)
        masked = self.reached.withColumn("bits", F.expr(f"bits & shiftleft(1L, {bit})"))
        reached = masked.filter(
            (F.col("word") == word) & (F.col("bits") != 0) & (F.col("hops") <= max_hops)
        )
        return Search(self.graph, source_df, materialize(reached), max_hops)

    def parents(self) -> DataFrame:
        """Return `(source, node, hops, parent)`, where `parent` is the shortest-path predecessor with the lowest ID."""
        candidates = self.graph.follow(
            self.reached,
            "word",
            "bits AS offered",
            "hops + 1 AS hops",
            "node AS parent",
        )
        # A high-degree node receives as many messages as it sends, so salt the candidates with the same shard count.
        salted = candidates.withColumn(
            "shard", F.pmod(F.hash("parent"), F.col("shards"))
        )
        targets = self.reached.selectExpr(
            "node", "explode(sequence(0, shards - 1)) AS shard", "word", "hops", "bits"
        )
        matches = salted.join(targets, ["node", "shard", "word", "hops"]).withColumn(
            "bits", F.expr("bits & offered")
        )
        grouped = self.by_source(matches.filter("bits != 0")).groupBy(
            "source", "node", "hops"
        )
        return grouped.agg(F.min("parent").alias("parent"))


def breadth_first_search(graph: Graph, sources: DataFrame) -> Search:
    """Run a BFS from every `(*NODE_COLUMNS, weight)` row of `sources`. Sources of equal weight get adjacent bits."""
    sorted_sources = sources.select(*NODE_COLUMNS, "weight").sortWithinPartitions(
        "weight", "node"
    )
    indexed_sources, num_sources = materialize_with_count(
        sorted_sources.withColumn("lane", F.monotonically_increasing_id())
    )
    width = min(num_sources // WORD_BITS + 1, WORDS_PER_BLOCK)
    initial_words = f"transform(sequence(0, {width - 1}), index -> if(index = {_WORD_INDEX_EXPR} % {width}, {_BIT_MASK_EXPR}, 0))"
    start = indexed_sources.selectExpr(
        *NODE_COLUMNS,
        f"{_WORD_INDEX_EXPR} DIV {width} AS block",
        "0 AS hops",
        f"{initial_words} AS words",
    )
    new_words = [
        f"bit_or(words[{index}]) & ~bit_or(if(arrived, 0, words[{index}]))"
        for index in range(width)
    ]
    aggregates = F.expr("max(hops) + 1 AS hops"), F.expr(
        f"array({', '.join(new_words)}) AS words"
    )

    def expand_frontier(frontier: DataFrame, previous_level: DataFrame) -> DataFrame:
        merged = (
            graph.deliver(frontier, previous_level, "block", "hops", "words")
            .groupBy(*NODE_COLUMNS, "block")
            .agg(*aggregates)
        )
        return merged.filter("exists(words, word -> word != 0)")

    levels = traverse_levels(start, expand_frontier)
    reached = (
        union_all(levels)
        .selectExpr("*", "posexplode(words) AS (index, bits)")
        .filter("bits != 0")
        .selectExpr(*NODE_COLUMNS, "hops", f"block * {width} + index AS word", "bits")
    )
    return Search(
        graph, indexed_sources, reached, len(levels) - 1, [indexed_sources, *levels]
    )


def trace_paths(roots: DataFrame, tree_edges: DataFrame, depth: int) -> DataFrame:
    """Build `(source, node, path)` for every node in a forest of shortest-path trees, one level at a time.

    `roots` has `(source, node, path)` for the sources. `tree_edges` has `(source, node, depth, parent, labels)`. A
    node's path is its parent's path followed by `labels`.
    """
    paths = [roots]
    for level in range(1, depth + 1):
        parent_paths = paths[-1].withColumnRenamed("node", "parent")
        extended = lookup_join(
            tree_edges.filter(F.col("depth") == level),
            parent_paths,
            ["source", "parent"],
            "inner",
        )
        paths.append(
            materialize(
                extended.selectExpr("source", "node", "concat(path, labels) AS path")
            )
        )
    return union_all(paths)
