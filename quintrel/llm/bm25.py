"""Okapi BM25 over token ids, with exact nearest-neighbour search across a corpus.

Each document queries every index shard with all its distinct terms, and the hits are merged. A block is pruned only
when its upper bound rules out a better hit, so the cost is quadratic in corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.runtime.sizing import create_local_dataframe, default_parallelism
from quintrel.runtime.workspace import materialize, release

INDEX_TOKENS = 2**24
INDEX_DOCUMENTS = 2**16
BLOCK_DOCUMENTS = 1024
# Split the indexing of each shard across at least this many tasks to bound per-task memory.
BATCHES_PER_SHARD = 4

_BLOCK_DTYPES = {
    "keys": "<i8",
    "terms": "<i4",
    "sizes": "<i4",
    "holders": "<u2",
    "weights": "<f4",
    "peaks": "<f4",
}
_BLOCK_SCHEMA = "shard bigint, " + ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)
_HIT_SCHEMA = "key bigint, neighbour bigint, score float"
# Weights quantized to this step sum without rounding error, so scores do not depend on block assignment.
_WEIGHT_STEP = 2.0**-10
# For terms shared by more than this fraction of query-document pairs, a matrix product is cheaper than accumulating
# individual postings.
_DENSITY_THRESHOLD = 0.002
_TERMS_PER_BATCH = 1024


@dataclass(frozen=True)
class Bm25:
    """Corpus statistics and the standard Okapi BM25 parameters k1 (`saturation`) and b (`length_weight`)."""

    idf: np.ndarray
    mean_length: float
    saturation: float = 1.2
    length_weight: float = 0.75

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each term's contribution to a document's BM25 score."""
        norm = (
            1
            - self.length_weight
            + self.length_weight * counts.sum() / self.mean_length
        )
        return (
            self.idf[terms]
            * counts
            * (self.saturation + 1)
            / (counts + self.saturation * norm)
        ).astype(np.float32)

    def leading_term(self, terms: np.ndarray, counts: np.ndarray) -> int:
        """Return a document's dominant common term: the one with the highest TF-IDF after discounting rare terms."""
        return int(
            terms[np.argmax(self.idf[terms] * np.exp(-self.idf[terms]) * counts)]
        )


class PostingsBlock(NamedTuple):
    """Postings for a block of documents, grouped by term, with per-term counts (`sizes`) and max weights (`peaks`)."""

    keys: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    peaks: np.ndarray

    def postings(self, term_indices: np.ndarray) -> np.ndarray:
        """Return the indices of all postings for the terms at `term_indices`."""
        starts = (np.cumsum(self.sizes) - self.sizes)[term_indices]
        sizes = self.sizes[term_indices]
        return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )

    def matrix(self, term_indices: np.ndarray, values: np.ndarray | int) -> np.ndarray:
        """Build a dense term-document matrix of posting `values` for the terms at `term_indices`."""
        rows = np.full(len(self.terms), len(term_indices))
        rows[term_indices] = np.arange(len(term_indices))
        dense = np.zeros((len(term_indices) + 1, len(self.keys)), np.float32)
        dense.ravel()[
            np.repeat(rows * len(self.keys), self.sizes) + self.holders
        ] = values
        return dense[:-1]


def find_nearest_neighbours(
    encoded_df: DataFrame,
    id_dtype: np.dtype,
    bm25: Bm25,
    documents: int,
    index_tokens: int = INDEX_TOKENS,
) -> DataFrame:
    """Return each document's nearest neighbour as a materialized `(key, neighbour, score)` DataFrame.

    `encoded_df` has columns `(key, ids, number)`, and `documents` is its row count. The neighbour is the other key that
    scores highest for all the document's terms, with ties broken by lowest key. If there is no other key, the document
    is its own neighbour.

    Rows are range-partitioned by leading term and the unique `number`, then spread evenly over index shards of about
    `index_tokens` tokens, which are broadcast one at a time. Shard size affects performance but not the results.
    """
    spark = encoded_df.sparkSession
    num_shards = math.ceil(
        max(documents * bm25.mean_length / index_tokens, documents / INDEX_DOCUMENTS)
    )

    @F.arrow_udf("int")
    def leading_term_udf(docs: pa.Array) -> pa.Array:
        term_counts = (
            np.unique(np.frombuffer(data.as_buffer(), id_dtype), return_counts=True)
            for data in docs
        )
        return pa.array(
            [bm25.leading_term(terms, counts) for terms, counts in term_counts],
            pa.int32(),
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(data.as_buffer(), id_dtype) for data in batch["ids"]]
            block_size = math.ceil(len(ids) / math.ceil(len(ids) / BLOCK_DOCUMENTS))
            for block in build_index_blocks(
                batch["key"].to_numpy(), ids, bm25, block_size
            ):
                columns = {
                    name: [getattr(block, name).tobytes()] for name in _BLOCK_DTYPES
                }
                yield pa.record_batch({"shard": batch["shard"][:1], **columns})

    num_partitions = max(num_shards * BATCHES_PER_SHARD, default_parallelism(spark))
    sharded_df = encoded_df.select(
        "key", "ids", "number", leading_term_udf("ids").alias("lead")
    ).repartitionByRange(num_partitions, "lead", "number")
    sharded_df = sharded_df.select(
        "key", "ids", (F.spark_partition_id() % num_shards).cast("long").alias("shard")
    )
    blocks_df = materialize(sharded_df.mapInArrow(index_partition, _BLOCK_SCHEMA))
    best_df = create_local_dataframe(spark, [], _HIT_SCHEMA)
    best_neighbour = F.min_by(
        "neighbour", F.struct(-F.col("score"), "neighbour")
    ).alias("neighbour")
    for shard in range(num_shards):
        index = spark.sparkContext.broadcast(
            blocks_df.filter(F.col("shard") == shard).toArrow()
        )
        hits_df = blocks_df.mapInArrow(partial(_search, index), _HIT_SCHEMA).union(
            best_df
        )
        previous_df = best_df
        best_df = materialize(
            hits_df.groupBy("key").agg(best_neighbour, F.max("score").alias("score"))
        )
        index.destroy()
        release(previous_df)
    release(blocks_df)
    return best_df


def build_index_blocks(
    keys: np.ndarray,
    documents: list[np.ndarray],
    bm25: Bm25,
    size: int = BLOCK_DOCUMENTS,
) -> list[PostingsBlock]:
    """Build postings blocks for a batch of documents, grouping them by leading term to tighten the upper bounds."""
    terms, counts = zip(*(np.unique(ids, return_counts=True) for ids in documents))
    leading_terms = list(map(bm25.leading_term, terms, counts))
    blocks = []
    for rows in np.split(
        np.argsort(leading_terms, kind="stable"), range(size, len(keys), size)
    ):
        rows = rows[np.argsort(keys[rows])]
        posting_terms = np.concatenate([terms[row] for row in rows])
        order = np.argsort(posting_terms, kind="stable")
        unique_terms, starts, sizes = np.unique(
            posting_terms[order], return_index=True, return_counts=True
        )
        doc_indices = np.repeat(
            np.arange(len(rows)), [len(terms[row]) for row in rows]
        )[order]
        weights = np.concatenate(
            [bm25.weights(terms[row], counts[row]) for row in rows]
        )[order]
        weights = np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP
        fields = (
            keys[rows],
            unique_terms,
            sizes,
            doc_indices,
            weights,
            np.maximum.reduceat(weights, starts),
        )
        blocks.append(PostingsBlock(*map(np.asarray, fields, _BLOCK_DTYPES.values())))
    return blocks


def best_hits(
    seeds: PostingsBlock, index: list[PostingsBlock]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-scoring key in `index` and its score for each query in `seeds`, excluding self-matches.

    A query with no candidates gets its own key and a score of -1.
    """
    neighbours = seeds.keys.copy()
    best_scores = np.full(len(seeds.keys), -1, np.float32)
    bounds = _upper_bounds(seeds, index)
    for block_idx in np.argsort(-bounds.sum(axis=1)):
        block = index[block_idx]
        active = np.flatnonzero(bounds[block_idx] >= best_scores)
        if len(active):
            scores = _scores(seeds, active, block)
            for row in np.flatnonzero(np.isin(seeds.keys[active], block.keys)):
                scores[row, block.keys == seeds.keys[active[row]]] = -np.inf
            columns = scores.argmax(axis=1)
            hit_keys = block.keys[columns]
            hit_scores = scores[np.arange(len(active)), columns]
            improved = (hit_scores > best_scores[active]) | (
                (hit_scores == best_scores[active]) & (hit_keys < neighbours[active])
            )
            neighbours[active[improved]], best_scores[active[improved]] = (
                hit_keys[improved],
                hit_scores[improved],
            )
    return neighbours, best_scores


def _upper_bounds(seeds: PostingsBlock, index: list[PostingsBlock]) -> np.ndarray:
    """Compute an upper bound on document scores for each block (row) and query (column)."""
    max_weights = np.zeros((len(index), len(seeds.terms)), np.float32)
    for row, block in enumerate(index):
        _, query_term_idx, block_term_idx = np.intersect1d(
            seeds.terms, block.terms, assume_unique=True, return_indices=True
        )
        max_weights[row, query_term_idx] = block.peaks[block_term_idx]
    return sum(
        max_weights[:, batch] @ seeds.matrix(batch, 1)
        for batch in _split_into_batches(np.arange(len(seeds.terms)))
    )


def _scores(
    seeds: PostingsBlock, active: np.ndarray, block: PostingsBlock
) -> np.ndarray:
    """Score every document in `block` (columns) against the queries at the `active` indices of `seeds` (rows)."""
    _, query_term_idx, block_term_idx = np.intersect1d(
        seeds.terms, block.terms, assume_unique=True, return_indices=True
    )
    is_dense = (
        seeds.sizes[query_term_idx]
        / len(seeds.keys)
        * block.sizes[block_term_idx]
        / len(block.keys)
        > _DENSITY_THRESHOLD
    )
    scores = np.zeros((len(active), len(block.keys)), np.float32)
    for batch in _split_into_batches(np.flatnonzero(is_dense)):
        scores += seeds.matrix(query_term_idx[batch], 1).take(
            active, axis=1
        ).T @ block.matrix(block_term_idx[batch], block.weights)
    query_to_row = np.full(len(seeds.keys), -1)
    query_to_row[active] = np.arange(len(active))
    for batch in _split_into_batches(np.flatnonzero(~is_dense)):
        rows = query_to_row[seeds.holders[seeds.postings(query_term_idx[batch])]]
        term_indices = np.repeat(
            block_term_idx[batch], seeds.sizes[query_term_idx[batch]]
        )[rows >= 0]
        postings = block.postings(term_indices)
        flat_indices = (
            np.repeat(rows[rows >= 0] * len(block.keys), block.sizes[term_indices])
            + block.holders[postings]
        )
        np.add.at(scores.ravel(), flat_indices, block.weights[postings])
    return scores


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _TERMS_PER_BATCH]
        for start in range(0, len(indices), _TERMS_PER_BATCH)
    ]


def _search(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # The shard is broadcast as bytes: an unpickled array has its own dtype copy, which triggers `add.at`'s slow path.
    blocks = list(_read_blocks(index.value))
    for batch in batches:
        for queries in _read_blocks(batch):
            yield pa.record_batch(
                [queries.keys, *best_hits(queries, blocks)],
                ["key", "neighbour", "score"],
            )


def _read_blocks(rows: pa.Table | pa.RecordBatch) -> Iterator[PostingsBlock]:
    for row in range(rows.num_rows):
        yield PostingsBlock(
            *(
                np.frombuffer(rows[name][row].as_py(), dtype)
                for name, dtype in _BLOCK_DTYPES.items()
            )
        )
