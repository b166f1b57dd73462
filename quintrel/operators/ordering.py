"""Ranks, running sums and lagged values over groups of any size.

A window function sorts an entire group in one task. These operators range-partition the rows into chunks instead, so
a hot key, or the whole table, can span multiple tasks. Windows run within each chunk, and one summary row per chunk
carries the state across chunk boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join
from quintrel.runtime.sizing import create_local_dataframe
from quintrel.runtime.workspace import materialize

SortOrder = Sequence[str | Column]

BLOCK_ROWS = 100_000


def _sort_into_chunks(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition, sort and materialize the rows.

    `_chunk` and `_row` both increase with the sort order, and `_row` is consecutive within a chunk.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_chunk": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    `sums` defines running totals, which are 0 on the first row. `latest` defines columns holding the most recent
    non-null value. `order` must be unique within a group.
    """
    sums, latest = dict(sums or {}), dict(latest or {})
    chunks = _sort_into_chunks(df, [*keys, *order]).withColumns(
        {f"_own_{name}": expr for name, expr in (sums | latest).items()}
    )

    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = chunks.groupBy("_chunk", *keys).agg(
        F.max("_row").alias("_until"),
        *[F.sum(f"_own_{name}").alias(name) for name in sums],
        *[_last_non_null(f"_own_{name}").alias(name) for name in latest],
    )
    # Only the first group in a chunk can continue from an earlier chunk, so each chunk has at most one carry-over row.
    carryover = summaries.select(
        F.col("_chunk").alias("_into"),
        "_until",
        F.count("*").over(preceding_chunks).alias("_earlier"),
        *[
            F.sum(name).over(preceding_chunks).alias(f"_carried_{name}")
            for name in sums
        ],
        *[
            F.last(name, True).over(preceding_chunks).alias(f"_carried_{name}")
            for name in latest
        ],
    ).filter(F.col("_earlier") > 0)

    preceding_rows = (
        Window.partitionBy("_chunk", *keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggregates = chunks.withColumns(
        {name: F.sum(f"_own_{name}").over(preceding_rows) for name in sums}
        | {name: F.last(f"_own_{name}", True).over(preceding_rows) for name in latest}
    )
    join_condition = (F.col("_chunk") == F.col("_into")) & (
        F.col("_row") <= F.col("_until")
    )
    return local_aggregates.join(F.broadcast(carryover), join_condition, "left").select(
        *df.columns,
        *[
            (F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ],
        *[F.coalesce(name, f"_carried_{name}").alias(name) for name in latest],
    )


def _last_non_null(column: str) -> Column:
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_row")))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Number the rows of each group from 1. If `keys` is empty, the whole table is one group."""
    chunks = _sort_into_chunks(df, [*keys, *order])
    offsets = []
    rows_seen = 0
    for chunk, first_row, num_rows in sorted(
        chunks.groupBy("_chunk").agg(F.min("_row"), F.count("*")).collect()
    ):
        offsets.append((chunk, rows_seen + 1 - first_row))
        rows_seen += num_rows
    with_offsets = lookup_join(
        chunks,
        create_local_dataframe(df.sparkSession, offsets, "_chunk int, _shift bigint"),
        "_chunk",
    )
    numbered = with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )
    if not keys:
        return numbered
    # Wrap the keys in a struct for a null-safe join: unlike plain columns, null struct fields compare as equal.
    grouped = numbered.withColumn("_group", F.struct(*keys))
    with_group_start = lookup_join(
        grouped,
        grouped.groupBy("_group").agg(F.min(output_col).alias("_first")),
        "_group",
    )
    return with_group_start.select(
        *df.columns, (F.col(output_col) - F.col("_first") + 1).alias(output_col)
    )


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    window_size: int,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Add an array of the values of up to `window_size` preceding rows. `position_col` must have no gaps in a group.

    Groups are split into overlapping blocks, with the last rows of each block repeated at the start of the next. The
    blocks are distributed over `tasks` partitions, which defaults to the usual number of shuffle partitions.
    """
    block_size = max(block_rows, window_size)
    block = F.floor(F.col(position_col) / block_size)
    last_block = F.floor((F.col(position_col) + window_size) / block_size)
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(-window_size, -1)
    )
    blocks = df.withColumn("_block", F.explode(F.sequence(block, last_block)))
    partitioned = blocks.repartition(tasks, *keys, "_block") if tasks else blocks
    return (
        partitioned.withColumn(output_col, F.collect_list(value).over(preceding_rows))
        .filter(F.col("_block") == block)
        .drop("_block")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= n)
