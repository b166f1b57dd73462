"""Size checks for broadcasting and collecting DataFrames, and heuristics for partition counts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quintrel.runtime.workspace import checkpoint

SMALL_INPUT_BYTES = 128 * 2**20
# Min and max feature values per model fitting task: enough to amortize task overhead, but few enough to cache.
VALUES_PER_FIT_TASK = (2**17, 2**24)
ROWS_PER_TASK = 2**20
_SCAN_PLAN_NODES = {
    "LogicalRelation",
    "LogicalRDD",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a stored table and pessimistic after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is known to be under `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def is_scan(df: DataFrame) -> bool:
    """Return whether `df` has only scans and narrow transformations, so recomputing it requires no shuffle."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _SCAN_PLAN_NODES:
            return False
        children = node.children()
        stack += [children.apply(index) for index in range(children.size())]
    return True


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as class names. Raise rather than truncate if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy shuffle that AQE would otherwise coalesce for its small size."""
    return max(
        default_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def num_partitions_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for shuffling `num_rows` narrow rows, keeping the rows per task bounded."""
    return max(default_parallelism(spark), num_rows // ROWS_PER_TASK + 1)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores for heavy work. Skip large inputs and scans of many files."""
    parallelism = default_parallelism(df.sparkSession)
    if estimated_bytes(df) > SMALL_INPUT_BYTES or (
        is_scan(df) and len(df.inputFiles()) >= parallelism
    ):
        return df
    return df.repartition(parallelism, *keys)


def num_partitions_for_fit(
    spark: SparkSession, num_values: int, num_fits: int = 1
) -> int:
    """Return the partition count for `num_values` feature values when `num_fits` iterative fits share the cluster."""
    min_values, max_values = VALUES_PER_FIT_TASK
    return max(
        min(num_values // min_values, default_parallelism(spark) // num_fits),
        num_values // max_values + 1,
        2,
    )


def checkpoint_for_fit(
    examples: DataFrame, num_values: int, num_fits: int = 1
) -> DataFrame:
    """Checkpoint rows for MLlib, partitioned and sorted by `id` so a seeded fit does not depend on storage order."""
    num_partitions = num_partitions_for_fit(examples.sparkSession, num_values, num_fits)
    return checkpoint(
        examples.repartition(num_partitions, "id").sortWithinPartitions("id")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
