"""Reader for JSON exports of document collections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType


def read_documents(
    spark: SparkSession,
    path: str,
    fields_ddl: str,
    json_lines: bool = False,
    mixed: Sequence[str] = (),
) -> DataFrame:
    """Read documents with the schema `fields_ddl`, extracting `_id.$oid` into a leading `oid` column.

    Each file holds one JSON array, or one document per line if `json_lines` is set; only the latter is splittable.
    A malformed file fails the job, because all of its documents would otherwise be read as a single row of nulls.
    `mixed` lists the string fields that often hold a JSON number. They are parsed as variants, since parsing them
    as strings would seek backward in the file for every number.
    """
    fields = StructType.fromDDL(f"_id struct<`$oid`: string>, {fields_ddl}")
    schema = StructType(
        [
            StructField(field.name, VariantType()) if field.name in mixed else field
            for field in fields
        ]
    )
    documents = spark.read.json(path, schema, multiLine=not json_lines, mode="FAILFAST")
    normalized = documents.withColumns(
        {name: F.col(name).cast("string") for name in mixed}
    )
    return normalized.select(F.col("_id")["$oid"].alias("oid"), *fields.names[1:])
