"""Intermediate results in the cluster's shared folder, `spark.checkpoint.dir`, where they outlive any executor.

A result that later steps join or scan in part is written as Parquet, which gives it a true size and prunable
columns. The state of a loop, which only the next iteration reads, is checkpointed, which costs less.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from quintrel.runtime import files

_FOLDER_LOCK = threading.Lock()
# The name is unique to this process, so the directory contains only files that this process wrote.
_PROCESS_FOLDER = f"quintrel-{uuid.uuid4().hex}"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_COLLECTORS: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "collectors", default=()
)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = threading.Lock()
_PREVIOUS_CLEANUP_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _FOLDER_LOCK:
        if not sc.getCheckpointDir():
            if (
                not configured_dir
                and sc.master != "local"
                and not sc.master.startswith("local[")
            ):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quintrel-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in this process's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Results that were not stored elsewhere become unreadable."""
    fs, scratch_dir = files.resolve_hadoop_path(
        spark, f"{shared_folder(spark)}/{_PROCESS_FOLDER}"
    )
    fs.delete(scratch_dir, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage."""
    shared_folder(df.sparkSession)
    table = df.checkpoint()
    return _register_materialized(
        table, table._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back, so it is computed only once."""
    path = scratch_path(df.sparkSession)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return _register_materialized(
        df.sparkSession.read.schema(df.schema).parquet(path), path
    )


def _register_materialized(table: DataFrame, path: str) -> DataFrame:
    _MATERIALIZED_PATHS[table] = path
    for collector in _COLLECTORS.get():
        collector.append(table)
    return table


@contextmanager
def temporary_tables() -> Iterator[list[DataFrame]]:
    """On exit, release the tables this thread materialized in the block, except those added to the yielded list."""
    materialized, retained = [], []
    token = _COLLECTORS.set((*_COLLECTORS.get(), materialized))
    try:
        yield retained
    finally:
        _COLLECTORS.reset(token)
        release(
            *(
                table
                for table in materialized
                if not any(table is retained_table for retained_table in retained)
            )
        )


def is_materialized(df: DataFrame) -> bool:
    return df in _MATERIALIZED_PATHS


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized or checkpointed tables that are no longer needed. Ignore other DataFrames."""
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action. Steps that materialize their results never reuse those files."""
    # Concurrent steps can finish in any order, and the last one to exit must restore the original setting.
    with _CLEANUP_LOCK:
        _PREVIOUS_CLEANUP_SETTINGS.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP, _PREVIOUS_CLEANUP_SETTINGS[spark].pop())


def compute_aggregates(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute global aggregates over `df` and return them keyed by name."""
    return dict(zip(aggregates, df.agg(*aggregates.values()).first()))


def materialize_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and run `compute_aggregates` on the result.

    An `Observation` would avoid the second scan, but in Spark 4.1 it makes the session unserializable, after which
    MLlib models that hold a training summary can no longer be applied.
    """
    table = materialize(df)
    return table, compute_aggregates(table, **aggregates)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    table = materialize(df)
    return table, table.count()
