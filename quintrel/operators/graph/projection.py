"""The one-mode projection of a bipartite graph."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join
from quintrel.operators.ordering import top_n_per_group
from quintrel.operators.tiling import TILE_COLUMNS, assign_tiles
from quintrel.runtime.workspace import materialize

TILE_SIZE = 1000
# Nodes with more neighbours than this rarely have identical neighbour sets, so they are not deduplicated.
MAX_DEDUP_NEIGHBOURS = 16


def project_bipartite(
    edges: DataFrame, node_col: str, group_col: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return the distinct node pairs `(a, b)`, with `a < b`, that share a `group_col` value. Edges must be distinct.

    The result needs every pair, so none are pruned. The self-join is tiled to spread a hub's pairs across many tasks.
    """
    pairs = edges.select(group_col, node_col)
    left, right, _ = assign_tiles(pairs, pairs, group_col, node_col, tile_side)
    joined = left.withColumnRenamed(node_col, "a").join(
        right.withColumnRenamed(node_col, "b"), [group_col, *TILE_COLUMNS]
    )
    return joined.filter(F.col("a") < F.col("b")).select("a", "b").distinct()


class CompactProjection(NamedTuple):
    """A projection in which nodes with identical neighbour sets (twins) are represented by their minimum node.

    Most nodes adjacent to a hub are twins, so this avoids generating their pairs.
    """

    twins: DataFrame
    """`(node, representative, size)` for every node, where `size` is the size of its equivalence class."""
    groups: DataFrame
    """`(group, node)`: the bipartite edges, restricted to representative nodes."""
    links: DataFrame
    """`(a, b)`: the projected edges between representatives."""

    @classmethod
    def of(cls, edges: DataFrame, node_col: str, group_col: str) -> "CompactProjection":
        """Build the projection from distinct edges. Every `group_col` value must have at least two nodes."""
        pairs = edges.select(group_col, node_col).toDF("group", "node")
        groups = F.sort_array(F.collect_list("group"))
        signature = F.struct(
            groups.alias("groups"),
            F.when(F.count("*") > MAX_DEDUP_NEIGHBOURS, F.col("node")).alias("own"),
        )
        first_groups = top_n_per_group(
            pairs, ["node"], ["group"], MAX_DEDUP_NEIGHBOURS + 1
        )
        node_signatures = first_groups.groupBy("node").agg(signature.alias("key"))
        classes = node_signatures.groupBy("key").agg(
            F.min("node").alias("representative"), F.count("*").alias("size")
        )
        node_mapping = materialize(
            lookup_join(node_signatures, classes, "key", "inner").drop("key")
        )
        deduped_edges = lookup_join(
            pairs,
            node_mapping.filter("node = representative").select("node"),
            "node",
            "left_semi",
        )
        return cls(
            node_mapping,
            deduped_edges,
            materialize(project_bipartite(deduped_edges, "node", "group")),
        )

    @property
    def sizes(self) -> DataFrame:
        """Return `(node, size)` for each representative."""
        return self.twins.filter("node = representative").select("node", "size")


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand a two-column table of undirected edges into `(src, dst)` rows in both directions."""
    a, b = (F.col(name) for name in edges.columns)
    return edges.select(
        F.inline(
            F.array(
                *[F.struct(x.alias("src"), y.alias("dst")) for x, y in ((a, b), (b, a))]
            )
        )
    )
