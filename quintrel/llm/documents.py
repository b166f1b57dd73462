"""Shared helpers for document operators: text sanitisation, document keys, row packing and batching."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitise_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> Column:
    """Return a non-null document key that sorts by `doc_id`, nulls last.

    Rows with the same ID and text share a key. Rows with the same ID but different text are distinct documents.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Unpack the columns of `docs` from the `pack_row` struct, replacing or adding those in `overrides`."""
    columns = {name: F.col("row")[name] for name in docs.columns} | overrides
    return [column.alias(name) for name, column in columns.items()]


def iter_slices(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each about `target_size` bytes or list elements.

    Individual values are never split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // target_size, return_index=True)[
        1
    ].tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]
