"""Pack documents into training sequences so that related documents share a context window.

Documents are ordered so that each is close to its nearest BM25 neighbour in the corpus, then split into shards with a
fixed token budget. Each shard builds an inverted index over its token ids, weighted by corpus-wide statistics. Each
window starts with a seed document and is filled with the remaining documents in descending order of BM25 score
against that seed. A document that overflows the window is split, and its remainder seeds the next window. Only the
last sequence of a shard needs padding.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quintrel.llm.bm25 import Bm25, find_nearest_neighbours
from quintrel.llm.word_tokens import WordTokenizer
from quintrel.operators.joins import lookup_join
from quintrel.operators.ordering import with_running_aggregates
from quintrel.runtime.sizing import num_shuffle_partitions, repartition_if_small
from quintrel.runtime.workspace import (
    materialize,
    materialize_with_aggregates,
    release,
    short_lived_shuffles,
)

SEQUENCE_TOKENS = 2048
END_ID = 1
SHARD_TOKENS = 2**20
# Neighbour selection scans every document in a shard, so cap the count; very short documents yield smaller shards.
SHARD_DOCUMENTS = 2**15
ID_BYTES = 4

SEQUENCE_SCHEMA = (
    "sequence_id bigint, input_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class InvertedIndex:
    """BM25-weighted posting lists for one shard. A document's query consists of all its distinct terms."""

    def __init__(self, documents: list[np.ndarray], bm25: Bm25):
        terms, counts = zip(
            *(np.unique(token_ids, return_counts=True) for token_ids in documents)
        )
        weights = list(map(bm25.weights, terms, counts))
        self.queries = terms
        order = np.argsort(np.concatenate(terms), kind="stable")
        self.holders = np.repeat(np.arange(len(documents)), list(map(len, terms)))[
            order
        ]
        self.weights = np.concatenate(weights)[order]
        self.starts = np.searchsorted(
            np.concatenate(terms)[order], np.arange(len(bm25.idf) + 1)
        )

    def scores(self, seed_index: int) -> np.ndarray:
        """Return the BM25 score of every document, using the document at `seed_index` as the query."""
        query = self.queries[seed_index].astype(np.intp)
        starts = self.starts[query]
        sizes = self.starts[query + 1] - self.starts[query]
        postings = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )
        return np.bincount(
            self.holders[postings], self.weights[postings], len(self.queries)
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack `docs` into `SEQUENCE_SCHEMA` rows of unpadded little-endian 32-bit token ids and their document pieces.

    Each document is encoded as its token ids followed by `end_id`, and every token belongs to exactly one piece.
    `start` is a piece's token offset within its document, and `offset` is its token offset within its sequence.
    Score ties are broken by the lowest `doc_id`.

    Null or empty text encodes to just `end_id`, and long text spans as many sequences as needed. Duplicate rows are
    each packed, a null `doc_id` is preserved, other columns are ignored, and empty input returns no rows.
    """
    id_type = tokenizer.id_type
    encoded = repartition_if_small(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"),
        tokenizer.encode(F.col("text"), end_id).alias("ids"),
    )
    encoded = encoded.withColumns(
        {
            "bytes": F.octet_length("ids"),
            "key": F.xxhash64("doc_id", "ids"),
            "number": F.monotonically_increasing_id(),
        }
    )
    encoded, corpus_stats = materialize_with_aggregates(
        encoded, documents=F.count("*"), bytes=F.zeroifnull(F.sum("bytes"))
    )
    num_docs = corpus_stats["documents"]
    num_tokens = corpus_stats["bytes"] // id_type.itemsize
    doc_freqs = _document_frequencies(encoded, id_type, max(tokenizer.size, end_id + 1))
    bm25 = Bm25(
        np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        num_tokens / max(num_docs, 1),
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        doc_ids = shard["doc_id"].to_pylist()
        token_ids = [np.frombuffer(data, id_type) for data in shard["ids"].to_pylist()]
        windows = fill_windows(
            list(map(len, token_ids)), InvertedIndex(token_ids, bm25), sequence_tokens
        )
        sequences = []
        for window_index, window in enumerate(windows):
            input_ids = np.concatenate(
                [
                    token_ids[row][start : start + length]
                    for row, start, length, _ in window
                ]
            )
            pieces = [
                (doc_ids[row], start, length, len(token_ids[row]), offset)
                for row, start, length, offset in window
            ]
            sequences.append(
                (
                    key[0].as_py() << 32 | window_index,
                    input_ids.astype("<u4").tobytes(),
                    pieces,
                )
            )
        return pa.table(list(zip(*sequences)), arrow_schema)

    sharded = encoded.select("doc_id", "ids", F.lit(0).alias("shard"))
    if num_tokens > shard_tokens or num_docs > SHARD_DOCUMENTS:
        with short_lived_shuffles(docs.sparkSession):
            neighbours = find_nearest_neighbours(encoded, id_type, bm25, num_docs)
            sharded = _assign_shards(
                encoded, neighbours, shard_tokens * id_type.itemsize
            )
        release(neighbours)
    return (
        sharded.repartition(num_shuffle_partitions(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, SEQUENCE_SCHEMA)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output to one row per piece, with its `sequence_id` and its slice of token `ids`."""
    byte_offset, byte_length = (
        (F.col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    token_ids = F.substring("input_ids", byte_offset + 1, byte_length)
    return (
        sequences.select("sequence_id", "input_ids", F.inline("pieces"))
        .withColumn("ids", token_ids)
        .drop("input_ids")
    )


def fill_windows(
    doc_lengths: list[int], index: InvertedIndex, window_size: int
) -> Iterator[list[tuple[int, int, int, int]]]:
    """Greedily fill context windows, yielding each as a list of `(doc_index, start, length, offset)` pieces."""
    is_unused = np.ones(len(doc_lengths), bool)
    remaining = len(doc_lengths)
    doc_index, start = 0, 0
    while remaining:
        window, offset, scores = [], 0, None
        while offset < window_size and remaining:
            is_unused[doc_index] = False
            length = min(doc_lengths[doc_index] - start, window_size - offset)
            window.append((doc_index, start, length, offset))
            start, offset = start + length, offset + length
            if start == doc_lengths[doc_index]:
                scores = index.scores(window[0][0]) if scores is None else scores
                doc_index = int(np.where(is_unused, scores, -1).argmax())
                start = 0
                remaining = remaining - 1
        yield window


def _assign_shards(
    encoded: DataFrame, neighbours: DataFrame, shard_bytes: int
) -> DataFrame:
    """Order the nearest-neighbour trees depth first, split them by size, and return `(doc_id, ids, shard)`.

    A leaf document inherits its neighbour's ancestor path, so it sorts before the larger subtrees. A group that
    exceeds one shard, such as many duplicate texts or rows, spans consecutive shards.
    """
    ancestor_paths = _build_ancestor_paths(neighbours.select("key", "neighbour"))
    effective_size = F.greatest(
        "bytes", F.lit(math.ceil(shard_bytes / SHARD_DOCUMENTS))
    ).alias("size")
    rows = lookup_join(
        lookup_join(encoded.select("key", "number", effective_size), neighbours, "key"),
        ancestor_paths,
        "key",
    )
    rows = lookup_join(rows, ancestor_paths.toDF("neighbour", "inherited"), "neighbour")
    rows = rows.select(
        "key", "number", "size", F.coalesce("lineage", "inherited").alias("lineage")
    )
    with_offsets = with_running_aggregates(
        rows, [], ["lineage", "key", "number"], sums={"before": F.col("size")}
    )
    assignments = materialize(
        with_offsets.select(
            "number", F.floor(F.col("before") / shard_bytes).alias("shard")
        )
    )
    release(ancestor_paths)
    return lookup_join(encoded, assignments, "number").select("doc_id", "ids", "shard")


def _build_ancestor_paths(neighbours: DataFrame) -> DataFrame:
    """Return a materialized `(key, lineage)` table with the root-to-key path of every key used as a neighbour.

    Following neighbour links always ends in a cycle, whose smallest key is the root. Each iteration doubles the
    path length (pointer jumping).
    """
    internal_nodes = neighbours.join(
        neighbours.select(F.col("neighbour").alias("key")).distinct(),
        "key",
        "left_semi",
    )
    unfinished_count = F.count_if(~F.array_contains("walk", F.col("neighbour")))
    paths, stats = materialize_with_aggregates(
        internal_nodes.withColumn("walk", F.array("key")), unfinished=unfinished_count
    )
    while stats["unfinished"]:
        joined = lookup_join(
            paths, paths.toDF("neighbour", "beyond", "onward"), "neighbour"
        )
        path = F.array_distinct(F.concat("walk", "onward"))
        next_key = F.get(F.concat("walk", "onward", F.array("beyond")), F.size(path))
        previous_paths = paths
        extended_paths = joined.select(
            "key", next_key.alias("neighbour"), path.alias("walk")
        )
        paths, stats = materialize_with_aggregates(
            extended_paths, unfinished=unfinished_count
        )
        release(previous_paths)
    root = F.array_min(
        F.slice("walk", F.array_position("walk", F.col("neighbour")), F.size("walk"))
    )
    path_from_root = F.reverse(F.slice("walk", 1, F.array_position("walk", root)))
    ancestor_paths = materialize(paths.select("key", path_from_root.alias("lineage")))
    release(paths)
    return ancestor_paths


def _document_frequencies(
    encoded: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return the document frequency of each token id. Each task emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for data in batch["ids"]:
                # NumPy fancy indexing increments a repeated id only once.
                doc_freqs[np.frombuffer(data.as_buffer(), id_type)] += 1
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        encoded.select("ids")
        .mapInArrow(count_partition, "term bigint, holders bigint")
        .groupBy("term")
        .sum("holders")
    )
    terms, doc_freqs = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(terms, doc_freqs, vocab_size)
