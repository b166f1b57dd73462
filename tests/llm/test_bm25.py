import pickle
from types import SimpleNamespace

import numpy as np

from quintrel.llm import bm25
from quintrel.runtime.workspace import materialize


def test_index_shard_is_broadcast_as_plain_data_with_builtin_numpy_dtypes(
    spark, table, monkeypatch
):
    pickled = []
    materialized = []
    searched_blocks = []
    broadcast = spark.sparkContext.broadcast
    best_hits = bm25.best_hits
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda x: pickled.append(pickle.dumps(x)) or broadcast(x),
    )
    monkeypatch.setattr(
        bm25,
        "materialize",
        lambda df: materialized.append(df.toArrow()) or materialize(df),
    )
    rows = [
        (key, np.arange(key, key + 5, dtype="<u2").tobytes(), key) for key in range(8)
    ]
    encoded_df = table(rows, "key bigint, ids binary, number bigint")
    bm25.find_nearest_neighbours(
        encoded_df, np.dtype("<u2"), bm25.Bm25(np.ones(20), mean_length=5), len(rows)
    )

    monkeypatch.setattr(
        bm25,
        "best_hits",
        lambda seeds, index: searched_blocks.extend(index) or best_hits(seeds, index),
    )
    hits = bm25._search(
        SimpleNamespace(value=pickle.loads(pickled[0])), materialized[0].to_batches()
    )
    assert sum(batch.num_rows for batch in hits) == len(rows)
    assert searched_blocks and all(
        block.weights.dtype is np.dtype(np.float32) for block in searched_blocks
    )
    assert b"quintrel" not in pickled[0]
