"""Tests for packed features, which Spark stores and shuffles as a single value per row."""

import numpy as np
import pytest

from quintrel.operators.learning.examples import Examples
from quintrel.plans.domains.dataset import labelled_names


@pytest.mark.parametrize(
    ("kind", "dtype", "stored"),
    [("float", np.float32, "struct"), ("double", float, "array")],
)
def test_feature_packing_is_lossless(table, kind, dtype, stored):
    rng = np.random.default_rng(0)
    features = (rng.normal(size=(60, 21)) * (rng.random((60, 21)) < 0.3)).astype(dtype)
    features[:, 0] = 0.1
    rows = [
        (row_id, vector, row_id % 2, row_id % 3)
        for row_id, vector in enumerate(features.tolist())
    ]
    examples = Examples.of(
        table(rows, f"id bigint, features array<{kind}>, label int, fold int")
    )
    assert examples.stored.schema["features"].dataType.typeName() == stored
    assert sorted(map(tuple, examples.table.collect())) == rows
    assert len(examples.moments) == 6 and examples.moments[2, 1].count == 10
    np.testing.assert_allclose(
        examples.moments[2, 1].mean, features[5::6].mean(axis=0, dtype=float)
    )
    np.testing.assert_allclose(
        examples.moments[2, 1].variance,
        [0, *features[5::6, 1:].var(axis=0, dtype=float)],
    )


@pytest.fixture(scope="module")
def names_and_vectors(table):
    lines = [
        (line_id, "legit/a" if line_id % 2 else "other/a", f"{line_id:b}")
        for line_id in range(200)
    ]
    vectors = zip(
        ["00", "01", "10", "11"], np.random.default_rng(0).normal(size=(4, 3)).tolist()
    )
    domains_df = labelled_names(
        table(lines, "line_id bigint, path string, value string")
    )
    return domains_df, table(vectors, "token string, vector array<float>")
