"""Near-duplicate detection with ProbMinHash signatures, LSH banding, and exact verification.

1. Documents with identical weighted shingles collapse into one node, regardless of the number of copies.
2. Nodes that share an LSH bucket and match in enough signature registers form candidate clusters.
3. Each candidate cluster's texts are fetched once and clustered by exact probability Jaccard similarity.

No step materializes candidate pairs; see `linking` for how large buckets and clusters are split across tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.binding import let
from quintrel.llm.documents import document_key, pack_row, sanitise_text
from quintrel.llm.hashing import mix64
from quintrel.llm.linking import GroupSplitter, TileSize, cluster_by_similarity
from quintrel.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signature,
    weighted_shingles,
)
from quintrel.operators.joins import lookup_join, bloom_prefilter
from quintrel.runtime.sizing import repartition_if_small
from quintrel.runtime.workspace import materialize, release, short_lived_shuffles

# Registers are truncated to 16 bits; a collision only adds a false-positive candidate.
_REGISTER_DTYPE = np.dtype(">u2")
_EPSILON = 1e-9
_SHINGLES_PER_PRODUCT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, the false-negative rate is about 1 in 300,000 for a pair exactly at the threshold, and about
    1 in 100 million at similarity 0.85. A pair below the threshold is never linked directly.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """Minimum matching registers for a candidate: five standard deviations below the mean at the threshold."""
        expected = self.registers * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold)) - 2


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    size: TileSize = TileSize(),
) -> DataFrame:
    """Cluster near duplicates transitively and return `(doc_id, class_id, class_size, kept)` for each document.

    `class_id` is the smallest `doc_id` in the cluster, and that document is marked `kept`. Texts that are null or
    contain no words are duplicates of each other. Duplicate rows count as one document and produce one row. A null
    `doc_id` sorts last. Other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, similarity, size).select(
        "doc.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        _is_canonical().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to one row per `cluster_near_duplicates` cluster, preserving all columns."""
    canonical_docs = _cluster_documents(docs, similarity, TileSize()).filter(
        _is_canonical()
    )
    rows = docs.select(document_key().alias("doc"), pack_row()).dropDuplicates(["doc"])
    return rows.join(canonical_docs, "doc", "left_semi").select("row.*")


def _is_canonical() -> Column:
    return F.col("doc") == F.col("first")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, size: TileSize
) -> DataFrame:
    """Return `(doc, first, class_size)`, where `first` is the smallest document key in the cluster."""
    texts = docs.select(document_key().alias("doc"), sanitise_text().alias("text"))
    with short_lived_shuffles(docs.sparkSession):
        sketches = materialize(
            _compute_sketches(repartition_if_small(texts), similarity)
        )
        nodes = sketches.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), F.first("signature").alias("signature")
        )
        nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

        candidates = _find_candidate_clusters(nodes, similarity, size).join(
            nodes.select("node", "doc"), "node"
        )
        candidates = materialize(candidates.withColumnRenamed("root", "group"))
        payloads = (
            bloom_prefilter(texts, candidates, "doc")
            .toDF("doc", "payload")
            .dropDuplicates(["doc"])
        )
        matcher_factory = partial(_make_exact_matcher, similarity=similarity)
        verified_clusters = cluster_by_similarity(
            candidates.join(payloads, "doc"), matcher_factory, size
        )

        roots = nodes.join(verified_clusters, "node", "left").select(
            "fingerprint", F.coalesce("root", "node").alias("root")
        )
        assignments = lookup_join(
            sketches.select("doc", "fingerprint"), roots, "fingerprint"
        )
        assignments = materialize(assignments.select("doc", "root").distinct())
        release(sketches, nodes, candidates)
        cluster_stats = assignments.groupBy("root").agg(
            F.min("doc").alias("first"), F.count("*").alias("class_size")
        )
        return lookup_join(assignments, cluster_stats, "root")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `(doc, fingerprint, signature)`. Identical weighted shingles have the same 128-bit fingerprint."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        register_indices = np.arange(similarity.registers, dtype=np.uint64)
        for batch in batches:
            fingerprints, signatures = [], []
            for text in batch["text"]:
                shingles = weighted_shingles(text.as_py(), similarity.shingle_words)
                fingerprints.append(
                    xxhash.xxh3_128_digest(
                        shingles.hashes.tobytes() + shingles.weights.tobytes()
                    )
                )
                # One shingle can fill a whole band, so salt by register index to keep different bits in each.
                signatures.append(
                    mix64(
                        compute_signature(shingles, similarity.registers)
                        + register_indices
                    )
                    .astype(_REGISTER_DTYPE)
                    .tobytes()
                )
            columns = [
                batch["doc"],
                pa.array(fingerprints, pa.binary()),
                pa.array(signatures, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc", "fingerprint", "signature"])

    schema = (
        texts.select("doc")
        .schema.add("fingerprint", "binary")
        .add("signature", "binary")
    )
    return texts.mapInArrow(sketch_batches, schema)


def _find_candidate_clusters(
    nodes: DataFrame, similarity: SimilarityConfig, size: TileSize
) -> DataFrame:
    band_bytes = similarity.band_registers * _REGISTER_DTYPE.itemsize
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    buckets = nodes.withColumn("bands", F.array(*band_hashes)).select(
        "node", F.explode_outer("bands").alias("group")
    )
    colliding_buckets = _find_colliding_buckets(buckets)
    signatures = nodes.select("node", F.col("signature").alias("payload"))
    members = lookup_join(buckets, colliding_buckets, "group", "left_semi").join(
        signatures, "node"
    )
    matcher_factory = partial(_make_signature_matcher, similarity=similarity)
    candidate_clusters = cluster_by_similarity(
        members, matcher_factory, size, boilerplate_splitter(similarity)
    )
    release(colliding_buckets)
    return candidate_clusters


def boilerplate_splitter(similarity: SimilarityConfig) -> GroupSplitter:
    """Build a splitter for buckets of dissimilar documents that collide because shared boilerplate fills a band.

    The split plan holds each register's mode, which comes from the boilerplate. If two signatures differ in at most
    d registers, their first shared non-modal value is among the first d + 1 non-modal values of each (prefix
    filtering; Chaudhuri, Ganti and Kaushik 2006). If they share none, neither has more than d non-modal values, and
    all such signatures stay in the same bucket.
    """
    max_mismatches = math.floor(similarity.registers - similarity.least_agreement)

    def plan_split(signatures: list[bytes], num_blocks: int) -> list[int] | None:
        """Return the register modes if the outlier signatures would fill more than one block, otherwise None."""
        registers = _decode_signatures(signatures)
        modes = [int(np.bincount(values).argmax()) for values in registers.T]
        is_outlier = (registers != modes).sum(axis=1) > max_mismatches
        return modes if is_outlier.mean() * num_blocks > 1 else None

    def hash_non_modal_register(mode: Column, index: Column) -> Column:
        register_bytes = F.substring(
            "payload", index * _REGISTER_DTYPE.itemsize + 1, _REGISTER_DTYPE.itemsize
        )
        return F.when(
            F.conv(F.hex(register_bytes), 16, 10).cast("int") != mode,
            F.xxhash64("group", index, register_bytes),
        )

    def rebucket(members: DataFrame) -> DataFrame:
        bucket_keys = F.array_append(
            F.array_compact(F.transform("plan", hash_non_modal_register)),
            F.col("group"),
        )
        buckets = materialize(
            members.select(
                F.explode_outer(F.slice(bucket_keys, 1, max_mismatches + 1)).alias(
                    "group"
                ),
                "node",
            )
        )
        return lookup_join(
            buckets, _find_colliding_buckets(buckets), "group", "left_semi"
        )

    return GroupSplitter(plan_split, rebucket)


def _find_colliding_buckets(buckets: DataFrame) -> DataFrame:
    return materialize(
        buckets.groupBy("group").count().filter(F.col("count") > 1).select("group")
    )


def _decode_signatures(signatures: Sequence[bytes]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(signatures), _REGISTER_DTYPE)
        .astype(np.uint16)
        .reshape(len(signatures), -1)
    )


def _make_signature_matcher(
    signatures: Sequence[bytes], similarity: SimilarityConfig
) -> Callable[[int, np.ndarray], np.ndarray]:
    registers = _decode_signatures(signatures)
    min_matches = similarity.least_agreement
    return (
        lambda index, candidates: (registers[candidates] == registers[index]).sum(
            axis=1
        )
        >= min_matches
    )


def _make_exact_matcher(
    texts: Sequence[str], similarity: SimilarityConfig
) -> Callable[[int, np.ndarray], np.ndarray]:
    shingle_sets = [weighted_shingles(text, similarity.shingle_words) for text in texts]
    overlap = _compute_overlap_weights(shingle_sets)
    min_similarity = similarity.threshold - _EPSILON

    def match_candidates(index: int, candidates: np.ndarray) -> np.ndarray:
        # If the shared shingles have weight a in one text and b in the other, similarity is at most ab / (a + b - ab).
        weight_a = overlap[index, candidates]
        weight_b = overlap[candidates, index]
        is_match = (weight_a > 0) & (
            weight_a * weight_b
            >= min_similarity * (weight_a + weight_b - weight_a * weight_b)
        )
        is_match[is_match] = [
            probability_jaccard(shingle_sets[index], shingle_sets[candidate])
            >= min_similarity
            for candidate in candidates[is_match]
        ]
        return is_match

    return match_candidates


def _compute_overlap_weights(shingle_sets: Sequence[Shingles]) -> np.ndarray:
    """Return a matrix whose entry [i, j], for i != j, is the weight in text i of the shingles shared with text j."""
    doc_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    hashes, weights = map(np.concatenate, zip(*shingle_sets))
    _, shingle_ids, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    doc_indices = doc_indices[is_shared]
    weights = weights[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, np.count_nonzero(doc_freqs > 1), _SHINGLES_PER_PRODUCT):
        in_block = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        block = np.zeros((len(shingle_sets), _SHINGLES_PER_PRODUCT))
        block[doc_indices[in_block], columns[in_block] - start] = weights[in_block]
        overlap += block @ np.sign(block).T
    return overlap
