"""Partition the all-pairs comparison of rows that share a join key into bounded-size tiles."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quintrel.operators.joins import lookup_join
from quintrel.runtime.sizing import num_shuffle_partitions
from quintrel.runtime.workspace import materialize_with_aggregates

TILE_COLUMNS = ("tile_row", "tile_column")
TILE_SIZE = 4096
TILES_PER_TASK = 8
MAX_TASKS = 200_000


def assign_tiles(
    left: DataFrame, right: DataFrame, key: str, id_col: str, side: int
) -> tuple[DataFrame, DataFrame, int]:
    """Add `TILE_COLUMNS` to both DataFrames and return them with the total tile count.

    A left and a right row with the same `key` share exactly one tile, and a tile holds at most about `side` rows from
    each input, so even a skewed key is split into bounded-size tasks. Rows with the same `id_col` value are co-located.
    """
    keys_df = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    n_rows, n_cols = F.col("_rows"), F.col("_columns")
    grids = (
        keys_df.dropna()
        .groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / side).alias("_rows"),
            F.ceil(F.count_if(~F.col("is_left")) / side).alias("_columns"),
        )
    )
    grids, metrics = materialize_with_aggregates(
        grids.where(n_rows * n_cols > 0), tiles=F.zeroifnull(F.sum(n_rows * n_cols))
    )

    def add_tile_columns(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        axis_sizes = {"tile_row": n_rows, "tile_column": n_cols}
        return (
            lookup_join(df, grids, key, "inner")
            .withColumn(
                hashed_axis, F.pmod(F.xxhash64(id_col), axis_sizes[hashed_axis])
            )
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), axis_sizes[replicated_axis] - 1)),
            )
            .drop("_rows", "_columns")
        )

    return (
        add_tile_columns(left, *TILE_COLUMNS),
        add_tile_columns(right, *reversed(TILE_COLUMNS)),
        metrics["tiles"],
    )


def compare_in_tiles(
    queries: DataFrame,
    base: DataFrame,
    key: str,
    tile_fn: Callable[[pa.Table, pa.Table], dict | pa.Table],
    schema: str,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Cogroup queries and base rows into tiles covering all pairs with the same `key`, and apply `tile_fn` to each."""
    left, right, num_tiles = assign_tiles(queries, base, key, "id", tile_side)
    num_tasks = min(
        max(num_tiles // TILES_PER_TASK, num_shuffle_partitions(queries.sparkSession)),
        MAX_TASKS,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_tile(query_rows: pa.Table, base_rows: pa.Table) -> pa.Table:
        if query_rows.num_rows == 0 or base_rows.num_rows == 0:
            return arrow_schema.empty_table()
        return pa.table(tile_fn(query_rows, base_rows)).cast(arrow_schema)

    # toDF assigns new expression IDs, which avoids ambiguous columns when both sides come from the same DataFrame.
    left, right = (
        df.toDF(*df.columns).repartition(num_tasks, key, *TILE_COLUMNS)
        for df in (left, right)
    )
    return (
        left.groupBy(key, *TILE_COLUMNS)
        .cogroup(right.groupBy(key, *TILE_COLUMNS))
        .applyInArrow(run_tile, schema)
    )
