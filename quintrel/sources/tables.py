"""Readers and writers for Parquet tables. The writers never overwrite existing data."""

import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quintrel.runtime import files
from quintrel.runtime.concurrency import map_concurrently


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source treats a plain path as a directory, so use a glob that matches only this file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back, so downstream steps do not recompute it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each to `folder/<name>`, and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written))


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table idempotently and read it back, skipping the write if an earlier attempt already created `path`.

    Files are staged in a hidden sibling directory that is then renamed to `path`, so an existing table is complete.
    """
    spark = df.sparkSession
    if not files.exists(spark, path):
        staging_path = posixpath.join(
            posixpath.dirname(path), f"_attempt-{uuid.uuid4().hex}"
        )
        df.write.partitionBy(*partition_by).parquet(staging_path)
        files.rename(spark, staging_path, path)
    return spark.read.schema(df.schema).parquet(path)
