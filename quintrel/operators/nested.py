"""Batch updates of nested documents. Each update returns all documents, ready to be written as a new snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_new_entries(
    documents: DataFrame, entries: DataFrame, key: str, entry: str, order: Sequence[str]
) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_list(F.struct(*order, entry)))[entry]
    return documents.join(
        entries.groupBy(key).agg(sorted_entries.alias("_new")), key, "left"
    )


def append_entries(
    documents: DataFrame,
    field: str,
    entries: DataFrame,
    key: str,
    entry: str,
    order: Sequence[str],
) -> DataFrame:
    """Append the `entry` values of `entries`, sorted by `order`, to the array `field` of documents matching on `key`.

    A null array is initialized only if there are entries to append. The `added` column counts the new entries.
    """
    extended = F.coalesce(F.concat(field, "_new"), field, "_new")
    return (
        _with_new_entries(documents, entries, key, entry, order)
        .withColumns({field: extended, "added": F.zeroifnull(F.array_size("_new"))})
        .drop("_new")
    )


def replace_entries(
    documents: DataFrame,
    field: str,
    entries: DataFrame,
    key: str,
    entry: str,
    order: Sequence[str],
) -> DataFrame:
    """Replace the array `field` of each document that has matching rows in `entries`.

    Adds a `replaced` flag and a `dropped` column with the length of the overwritten array.
    """
    is_replaced = F.col("_new").isNotNull()
    num_dropped = F.zeroifnull(F.when(is_replaced, F.array_size(field)))
    return (
        _with_new_entries(documents, entries, key, entry, order)
        .withColumns({"replaced": is_replaced, "dropped": num_dropped})
        .withColumn(field, F.coalesce("_new", field))
        .drop("_new")
    )


def update_field(
    documents: DataFrame, field: str, updates: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Copy `field` from `updates`, which has one row per `key`, into the matching document with the lowest `id_col`.

    Unmatched updates are ignored, not inserted. The `updated` column flags the documents that received an update.
    """
    first_ids = documents.groupBy(key).agg(F.min(id_col).alias(id_col))
    matched_updates = updates.join(first_ids, key).select(
        id_col, F.struct(field).alias("_update")
    )
    is_updated = F.col("_update").isNotNull()
    return (
        documents.join(matched_updates, id_col, "left")
        .withColumns(
            {
                field: F.when(is_updated, F.col("_update")[field]).otherwise(
                    F.col(field)
                ),
                "updated": is_updated,
            }
        )
        .drop("_update")
    )
