"""Partition points into Voronoi cells by nearest pivot, so searches can prune distant cells (Lu et al. 2012)."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quintrel.functions.sampling import deterministic_uniform
from quintrel.operators.joins import lookup_join
from quintrel.operators.tiling import TILE_SIZE, compare_in_tiles
from quintrel.operators.vectors.arrays import (
    deserialize_table,
    from_matrix,
    pack_sparse,
    serialise_block,
    to_matrix,
    unpack_sparse,
)
from quintrel.operators.vectors.distances import squared_distances
from quintrel.operators.vectors.packed import feature_width, with_plain_features
from quintrel.runtime.sizing import checkpoint_for_fit
from quintrel.runtime.workspace import materialize

# The cell count is sqrt(rows / 80): 25 for 50,000 points, and only about 35,000 for 100 billion.
CELL_SCALE = 80
SAMPLE_PER_CELL = 32
KMEANS_ITERATIONS = 6
MAX_DISTANCES_PER_BATCH = 2**22

# Maps a batch of queries to a boolean mask of shape (queries, cells) marking the cells that each query probes.
CellPartitioner = Callable[[pa.Table | pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class CellIndex:
    """An index of points partitioned by nearest pivot.

    `points` holds the input columns plus the assigned `cell`, with `features` replaced by its sparse encoding.
    """

    points: DataFrame
    pivots: Broadcast
    width: int
    tile_side: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        tile_side: int = TILE_SIZE,
        cell_scale: float = CELL_SCALE,
    ) -> "CellIndex":
        """Choose pivots and assign each point to a cell. Skewed cells increase the tile count, not the tile size."""
        pivots = _choose_pivots(points, cell_scale)
        pivots_bc = points.sparkSession.sparkContext.broadcast(pivots)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, pivots_bc.value):
                features = to_matrix(batch["features"])
                passthrough = {
                    name: batch[name]
                    for name in batch.column_names
                    if name != "features"
                }
                yield pa.record_batch(
                    passthrough
                    | pack_sparse(features)
                    | {"cell": _nearest_pivot_indices(features, pivots_bc.value)}
                )

        schema = f"{points.drop('features').schema.toDDL()}, mask binary, values binary, cell int"
        return cls(
            materialize(points.mapInArrow(assign_cells, schema)),
            pivots_bc,
            pivots.shape[1],
            tile_side,
        )

    @classmethod
    def undivided(cls, points: DataFrame) -> "CellIndex":
        """Build a single-cell index for workloads that cannot prune cells, avoiding the superlinear cost of pivots."""
        return cls.build(points, cell_scale=math.inf)

    def to_nearest_cells(self, num_probes: int) -> CellPartitioner:
        """Return a partitioner routing each query (a row of `points`) to its `num_probes` nearest pivots' cells."""
        pivots_bc, width = self.pivots, self.width

        def route(queries: pa.Table | pa.RecordBatch) -> np.ndarray:
            ranked_cells = squared_distances(
                unpack_sparse(queries, width), pivots_bc.value
            ).argsort(axis=1)
            probe_mask = np.zeros(ranked_cells.shape, bool)
            np.put_along_axis(probe_mask, ranked_cells[:, :num_probes], True, axis=1)
            return probe_mask

        return route

    def to_own_cell(self) -> CellPartitioner:
        cells = np.arange(len(self.pivots.value))
        return lambda queries: queries["cell"].to_numpy()[:, None] == cells

    def to_cells_in_reach(self, include_own_cell: bool = True) -> CellPartitioner:
        """Return a partitioner routing each query to every cell that may contain a point within its radius.

        Queries are rows of `points` with an added `radius` column. The distance to any point in another cell is at
        least the distance to the bisecting hyperplane between that cell's pivot and the query's own pivot.
        """
        pivots_bc, width = self.pivots, self.width

        def route(queries: pa.Table | pa.RecordBatch) -> np.ndarray:
            query_cells = queries["cell"].to_numpy()
            radii = queries["radius"].to_numpy()
            own_cell_idx = (np.arange(len(query_cells)), query_cells)
            sq_dists = squared_distances(unpack_sparse(queries, width), pivots_bc.value)
            cells, inverse = np.unique(query_cells, return_inverse=True)
            pivot_dists = (
                np.sqrt(squared_distances(pivots_bc.value[cells], pivots_bc.value))[
                    inverse
                ]
                * (1 + 1e-6)
                + 1e-9
            )
            probe_mask = (
                sq_dists - sq_dists[own_cell_idx][:, None]
                <= 2 * pivot_dists * radii[:, None] + 1e-9 * sq_dists
            )
            probe_mask[own_cell_idx] = include_own_cell
            return probe_mask

        return route

    def blocks(self, base: DataFrame) -> DataFrame:
        """Materialize `base` as a `(cell, block)` table for `sweep`, with about `tile_side` rows per block.

        Within a cell, rows with the same id go to the same block.
        """

        def build_block(rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "cell": rows["cell"][:1].cast(pa.int64()),
                    "block": [serialise_block(rows.drop_columns("part"))],
                }
            )

        sizes = materialize(
            base.groupBy("cell").agg(
                F.ceil(F.count("*") / self.tile_side).alias("parts")
            )
        )
        salted_df = (
            lookup_join(base, sizes, "cell")
            .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
            .drop("parts")
        )
        groups = salted_df.repartitionByRange("cell", "part").groupBy("cell", "part")
        return materialize(
            groups.applyInArrow(build_block, "cell bigint, block binary")
        )

    def sweep(
        self,
        queries: DataFrame,
        blocks: DataFrame,
        partitioner: CellPartitioner,
        tile_fn: Callable[..., dict | pa.Table],
        schema: str,
        merge_fn: Callable[[pa.Table], pa.Table] | None = None,
        materialized_dfs: list[DataFrame] | None = None,
    ) -> DataFrame:
        """Compare each query with the `blocks` of every cell that `partitioner` routes it to.

        Use this instead of `compare` when queries probe many cells: shuffling a copy to each cell would use disk in
        proportion to the query-cell pairs. Here both sides are materialized once as blocks, and each task reads a
        partition of each. `merge_fn` reduces a task's results for one query block. The materialized queries are
        appended to `materialized_dfs` so the caller can release them after materializing the result.
        """
        width = self.width
        block_size = min(self.tile_side, _rows_per_batch(self.pivots.value))
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def build_query_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for indices in np.array_split(
                    np.arange(batch.num_rows), math.ceil(batch.num_rows / block_size)
                ):
                    query_rows = batch.take(indices)
                    cells = np.flatnonzero(partitioner(query_rows).any(axis=0))
                    yield pa.record_batch(
                        {
                            "cells": from_matrix(cells[None]),
                            "queries": [serialise_block(query_rows)],
                        }
                    )

        def compare_blocks(
            tiles: Iterator[tuple[pa.Scalar, ...]],
        ) -> Iterator[pa.Table]:
            query_rows = None
            for _, query_block, cell, base_block in tiles:
                if query_rows is None:
                    query_rows = deserialize_table(query_block)
                    left = unpack_sparse(query_rows, width)
                    probe_mask = partitioner(query_rows)
                base = deserialize_table(base_block)
                idx = np.flatnonzero(probe_mask[:, cell.as_py()])
                if len(idx):
                    yield pa.table(
                        tile_fn(
                            query_rows.take(idx),
                            base,
                            left[idx],
                            unpack_sparse(base, width),
                        )
                    ).cast(arrow_schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = (tile for batch in batches for tile in zip(*batch.columns))
            for _, query_block_tiles in groupby(tiles, lambda tile: tile[0].as_py()):
                results = compare_blocks(query_block_tiles)
                if merge_fn and (results := list(results)):
                    results = [merge_fn(pa.concat_tables(results))]
                yield from (batch for table in results for batch in table.to_batches())

        if "cell" in queries.columns:
            # Queries in the same cell probe mostly the same cells, so co-locating them maximizes block pruning.
            queries = queries.repartitionByRange("cell", "id").sortWithinPartitions(
                "cell"
            )
        serialized_df = queries.mapInArrow(
            build_query_blocks, "cells array<bigint>, queries binary"
        )
        query_blocks = materialize(
            serialized_df.withColumn("number", F.monotonically_increasing_id())
        )
        if materialized_dfs is not None:
            materialized_dfs.append(query_blocks)
        block_pairs = query_blocks.join(
            blocks.hint("shuffle_replicate_nl"),
            F.array_contains("cells", F.col("cell")),
        )
        return block_pairs.select("number", "queries", "cell", "block").mapInArrow(
            process_partition, schema
        )

    def inner_pivots(self, points: DataFrame, rows_per_pivot: int) -> DataFrame:
        """Compute second-level pivots, about one per `rows_per_pivot` points, in the same packed format as `points`.

        Each pivot is a k-means centroid fitted within one tile of one cell, so no process holds more than a tile.
        """
        width = self.width
        sample_fraction = min(SAMPLE_PER_CELL / rows_per_pivot, 1)

        def fit_pivots(rows: pa.Table) -> pa.Table:
            sample = unpack_sparse(rows.sort_by("draw"), width)
            pivots = sample[
                : math.ceil(len(sample) / (sample_fraction * rows_per_pivot))
            ]
            for _ in range(KMEANS_ITERATIONS):
                labels = _nearest_pivot_indices(sample, pivots)
                pivots = np.array(
                    [
                        sample[labels == label].mean(axis=0)
                        for label in np.unique(labels)
                    ]
                )
            key_columns = {
                "cell": rows["cell"][: len(pivots)],
                "id": rows["id"].sort()[: len(pivots)],
            }
            return pa.table(pack_sparse(pivots) | key_columns)

        # Always sample the row with the smallest `draw` in each cell, so every non-empty cell gets a pivot.
        draws_df = points.withColumn("draw", deterministic_uniform("id", seed=1))
        stats = draws_df.groupBy("cell").agg(
            F.count("*").alias("rows"), F.min("draw").alias("least")
        )
        sample_df = lookup_join(draws_df, stats, "cell").where(
            F.col("draw") <= F.greatest("least", F.lit(sample_fraction))
        )
        tiles = sample_df.groupBy(
            "cell", F.floor(F.col("draw") * F.col("rows") / self.tile_side)
        )
        return materialize(
            tiles.applyInArrow(
                fit_pivots, "mask binary, values binary, cell int, id bigint"
            )
        )

    def compare(
        self,
        queries: DataFrame,
        base: DataFrame,
        tile_fn: Callable[..., dict | pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `tile_fn(query_rows, base_rows, query_matrix, base_matrix)` to each tile of rows sharing a `cell`."""
        width = self.width

        def unpack_and_compare(left: pa.Table, right: pa.Table) -> dict:
            return tile_fn(
                left, right, unpack_sparse(left, width), unpack_sparse(right, width)
            )

        return compare_in_tiles(
            queries, base, "cell", unpack_and_compare, schema, self.tile_side
        )


def _rows_per_batch(pivots: np.ndarray) -> int:
    return MAX_DISTANCES_PER_BATCH // max(pivots.shape) + 1


def _slice_batches(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    batch_size = _rows_per_batch(pivots)
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, batch.num_rows, batch_size)
    )


def _nearest_pivot_indices(features: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(features, len(features) // _rows_per_batch(pivots) + 1)
    return np.concatenate(
        [squared_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    ).astype(np.int32)


def _choose_pivots(points: DataFrame, cell_scale: float) -> np.ndarray:
    """Return the centroids from a few distributed k-means iterations on a sample with a fixed size per cell."""
    num_rows, width = points.agg(
        F.count("*"), F.greatest(F.max(feature_width(points)), F.lit(1))
    ).first()
    num_cells = math.ceil(math.sqrt(num_rows / cell_scale))
    if num_cells <= 1:
        return np.zeros((1, width))
    sample_size = num_cells * SAMPLE_PER_CELL
    sample_df = with_plain_features(
        points.where(deterministic_uniform("id") * num_rows < sample_size)
    )
    training_df = sample_df.select("id", array_to_vector("features").alias("features"))
    kmeans = KMeans(k=num_cells, initMode="random", maxIter=KMEANS_ITERATIONS, seed=0)
    return np.array(
        kmeans.fit(
            checkpoint_for_fit(training_df, sample_size * width)
        ).clusterCenters()
    )
