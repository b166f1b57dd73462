"""Packed `features` columns, which Spark reads, shuffles and converts as blobs rather than element by element."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quintrel.operators.vectors.arrays import from_matrix, pack_sparse, to_matrix


def is_packed(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType, StructType)


def with_packed_features(df: DataFrame) -> DataFrame:
    """Pack float32 `features`, leaving other types unchanged to preserve precision. `to_matrix` reads either format."""

    @F.arrow_udf("width int, mask binary, values binary")
    def pack_features(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        widths = np.full(len(matrix), matrix.shape[1], np.int32)
        return pa.record_batch(
            {"width": widths, **pack_sparse(matrix)}
        ).to_struct_array()

    is_float32 = dict(df.dtypes)["features"] == "array<float>"
    return df.withColumn("features", pack_features("features")) if is_float32 else df


def with_plain_features(df: DataFrame) -> DataFrame:
    """Unpack `features` into an array column, reversing `with_packed_features`."""

    @F.arrow_udf("array<float>")
    def unpack_features(features: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(features))

    return (
        df.withColumn("features", unpack_features("features")) if is_packed(df) else df
    )


def feature_width(df: DataFrame) -> Column:
    return F.col("features.width") if is_packed(df) else F.size("features")


def non_zero_features(df: DataFrame) -> Column:
    """Count the non-zero features in each row."""
    return (
        F.expr("octet_length(features.values) DIV 4")
        if is_packed(df)
        else F.size(F.array_remove("features", 0))
    )
