"""Connected components by alternating star operations (Kiveris et al. 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join
from quintrel.runtime.workspace import materialize, materialize_with_count, release

EDGES_PER_BATCH = 2_000_000


def find_connected_components(
    edges: DataFrame, edges_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return `(node, root)` for every non-root node of a two-column edge table. `root` is the component's minimum node.

    Each iteration contracts the edges within a task into stars, then redirects every edge to its root's parent
    (pointer jumping). Both steps preserve the components and never add edges, and the iteration count is logarithmic
    in the graph size. Contracting before the shuffle leaves a hub with at most one edge per input batch. Once at most
    `edges_at_once` edges remain, a final step contracts them in a single partition.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_at_once:
                yield _contract_to_stars(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield _contract_to_stars(buffer)

    def contract_edges(df: DataFrame) -> DataFrame:
        return df.mapInArrow(contract_partition, df.schema)

    current_edges, num_edges = materialize_with_count(
        contract_edges(edges.toDF("node", "root"))
    )
    while num_edges > edges_at_once:
        stars = materialize(
            contract_edges(
                current_edges.repartition("node").sortWithinPartitions("node")
            )
        )
        release(current_edges)
        if _is_star_forest(stars):
            return stars
        parents = materialize(
            stars.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("above"))
        )
        redirected = lookup_join(stars, parents, "root").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        current_edges, num_edges = materialize_with_count(contract_edges(redirected))
        release(stars, parents)
    stars = materialize(contract_edges(current_edges.coalesce(1)))
    release(current_edges)
    return stars


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not itself the root of another node."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return node_stats.filter((F.col("has_root") == 1) & (F.col("links") > 1)).isEmpty()


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each node to the minimum node of its connected component within the given edge batches."""
    endpoints = pa.chunked_array(
        [batch.column(side) for side in (0, 1) for batch in batches]
    )
    nodes = endpoints.unique().sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )
