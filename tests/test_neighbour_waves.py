"""Tests for the on-disk temporary tables used by exact nearest-neighbour search."""

import numpy as np
from quintrel.runtime.workspace import (
    checkpoint,
    is_materialized,
    materialize,
    temporary_tables,
)


def test_temporary_tables_are_released_unless_retained_or_preexisting(spark):
    existing_df = materialize(spark.range(3))
    with temporary_tables() as retained_dfs:
        intermediate_dfs = [materialize(existing_df), checkpoint(existing_df)]
        retained_dfs.append(materialize(intermediate_dfs[0].union(intermediate_dfs[1])))
    assert not any(map(is_materialized, intermediate_dfs)) and (
        existing_df.count(),
        retained_dfs[0].count(),
    ) == (3, 6)
