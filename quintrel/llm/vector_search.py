"""Approximate maximum inner product search using one HNSW graph per shard, with results merged across shards.

The index is a table with one row per shard, which can be persisted and reused. Build time is linear in the row count.
Queries are grouped into blocks and run against every shard, visiting a bounded number of nodes in each.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quintrel.llm.hnsw import Graph
from quintrel.operators.ordering import top_n_per_group
from quintrel.runtime.sizing import num_shuffle_partitions
from quintrel.runtime.workspace import materialize, compute_aggregates

# Node i represents the rows ids[id_starts[i]:id_starts[i + 1]], which all have the same vector.
INDEX_SCHEMA = (
    "shard int, ids array<bigint>, id_starts array<bigint>, vectors array<double>, "
    "layer_sizes array<int>, layer_widths array<int>, neighbours array<int>"
)
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. `shard_rows` bounds task memory, and `min_shards` lets small tables build in parallel."""

    shard_rows: int = 8192
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 96


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `(vec_id, embedding)` in double precision, dropping null ids and null, zero or non-finite vectors."""
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build an `INDEX_SCHEMA` table from all valid vectors. Shards stay balanced even if vectors or ids are skewed."""
    valid_vectors = filter_valid_vectors(vectors)
    num_shards = max(
        math.ceil(valid_vectors.count() / settings.shard_rows), settings.min_shards
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        unique_vectors, nodes = np.unique(
            _to_padded_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(key[0].as_py()).permutation(
            len(unique_vectors)
        )
        members = np.unique(
            np.column_stack(
                [np.argsort(permutation)[nodes], shard["vec_id"].to_numpy()]
            ),
            axis=0,
        )
        id_starts = np.searchsorted(members[:, 0], np.arange(len(unique_vectors) + 1))
        graph = Graph.build(
            unique_vectors[permutation], settings.degree, settings.build_beam
        )
        arrays = (
            members[:, 1],
            id_starts,
            unique_vectors[permutation].ravel(),
            *graph.flat(),
        )
        return pa.table(
            [[key[0].as_py()], *([np.ascontiguousarray(values)] for values in arrays)],
            arrow_schema,
        )

    num_partitions = min(num_shards, num_shuffle_partitions(vectors.sparkSession))
    sharded = _assign_partitions(valid_vectors, "shard", num_shards).repartitionById(
        num_partitions, "shard"
    )
    return materialize(sharded.groupBy("shard").applyInArrow(build_shard, INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    block_rows: int = 4096,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the top `k` matches found per query, excluding the query's own id.

    Scores are exact inner products in double precision, and ties go to the smaller `vec_id`. Queries are filtered by
    `filter_valid_vectors`, and shorter vectors are zero-padded. An id duplicated in the index or the queries counts
    once, with its best score. Other columns are ignored. A shard much smaller than `beam_width` is searched
    exhaustively, so a small table returns all its candidates and an empty table returns no rows.
    """
    query_df = filter_valid_vectors(queries)
    num_blocks = max(math.ceil(query_df.count() / block_rows), 1)
    num_shards = (
        compute_aggregates(index, last=F.zeroifnull(F.max("shard")))["last"] + 1
    )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = (
            _search_shard(shard, block, k, max(beam_width, k + 1))
            if shard.num_rows and block.num_rows
            else []
        )
        columns = zip(
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), *hits
        )
        return pa.table(
            list(map(np.concatenate, columns)), ["query_id", "vec_id", "score"]
        )

    index_side = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    query_side = _assign_partitions(query_df, "block", num_blocks).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    index_side, query_side = (
        side.repartition(
            num_shuffle_partitions(index.sparkSession), "shard", "block"
        ).groupBy("shard", "block")
        for side in (index_side, query_side)
    )
    hits = index_side.cogroup(query_side).applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score double"
    )
    merged = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_hits = top_n_per_group(merged, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(
    df: DataFrame, output_col: str, num_partitions: int
) -> DataFrame:
    """Add a hash partition id as `output_col`. Deduplicate first, since duplicates would hash to the same partition."""
    return df.distinct().withColumn(
        output_col,
        F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).cast("int"),
    )


def _to_padded_matrix(embeddings: pa.ChunkedArray, min_dim: int = 0) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix with at least `min_dim` columns."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> list[tuple[np.ndarray, ...]]:
    """Return each query's top `k` matches in one shard, rescoring all nodes in its beam with the original vectors."""
    index_columns = (
        "ids",
        "id_starts",
        "vectors",
        "layer_sizes",
        "layer_widths",
        "neighbours",
    )
    ids, id_starts, vectors, *layers = (
        shard[name][0].values.to_numpy() for name in index_columns
    )
    vectors = vectors.reshape(len(id_starts) - 1, -1)
    graph = Graph.from_flat(vectors, *layers)
    dim = vectors.shape[1]
    queries = _to_padded_matrix(block["embedding"], dim)[:, :dim]
    batches = np.split(
        queries, range(_QUERIES_PER_BATCH, len(queries), _QUERIES_PER_BATCH)
    )
    beams = np.vstack([graph.search(batch, beam_width) for batch in batches])

    hits = []
    for query_id, query, nodes in zip(block["vec_id"].to_numpy(), queries, beams):
        nodes = nodes[nodes >= 0]
        # All rows of a node have the same score, so only its smallest ids can reach the top k.
        sizes = np.minimum(id_starts[nodes + 1] - id_starts[nodes], k + 1)
        candidate_ids = ids[
            np.repeat(id_starts[nodes] - np.cumsum(sizes) + sizes, sizes)
            + np.arange(sizes.sum())
        ]
        scores = np.repeat(np.cumsum(vectors[nodes] * query, axis=1)[:, -1], sizes)
        order = np.lexsort((candidate_ids, -scores))
        order = order[np.sort(np.unique(candidate_ids[order], return_index=True)[1])]
        top_indices = order[candidate_ids[order] != query_id][:k]
        hits.append(
            (
                np.full(len(top_indices), query_id),
                candidate_ids[top_indices],
                scores[top_indices],
            )
        )
    return hits
