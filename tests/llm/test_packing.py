import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quintrel.llm.bm25 import best_hits, find_nearest_neighbours, build_index_blocks
from quintrel.llm.packing import (
    Bm25,
    InvertedIndex,
    fill_windows,
    pack_documents,
    explode_sequence_pieces,
)
from quintrel.llm.queries import WORD_TOKENIZER, retrieval_packing, get_tokenizer_path
from quintrel.llm.word_tokens import WordTokenizer
from quintrel.runtime.workspace import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import load_rows, to_tuples, sample_folder, save_rows


@pytest.fixture(scope="module")
def tokenizer(spark):
    return WordTokenizer(spark, get_tokenizer_path(WORD_TOKENIZER))


def assert_packs_exactly(pieces, texts):
    """Assert that the pieces cover every document and sequence without gaps or overlaps. Return sequence lengths."""
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    ids = {
        doc_id: reference.encode(text or "", add_special_tokens=False).ids + [1]
        for doc_id, text in texts.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (
            doc_offsets[doc_id],
            len(ids[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    for sequence_id, offset, length in sorted(
        (piece[5], piece[6], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def brute_force_bm25_scores(documents, bm25):
    """Return the BM25 score of each document (column), using the distinct terms of each seed (row) as the query."""
    term_freqs = np.array(
        [np.bincount(ids, minlength=len(bm25.idf)) for ids in documents]
    )
    length_norm = 1.2 * (
        0.25 + 0.75 * term_freqs.sum(axis=1, keepdims=True) / bm25.mean_length
    )
    return (term_freqs > 0) @ (
        bm25.idf * term_freqs * 2.2 / (term_freqs + length_norm)
    ).T


def test_every_token_is_packed_once_with_minimal_padding(spark, tmp_path):
    texts = dict(
        enumerate(
            [row["text"] for row in load_rows(sample_folder("sf0.001"), "documents")]
            + EDGE_CASE_TEXTS
        )
    )
    save_rows(
        tmp_path / "documents.parquet",
        texts.items(),
        f"{DOCUMENTS_SCHEMA}, ids string, shard int",
    )
    lengths = assert_packs_exactly(
        to_tuples(retrieval_packing(spark, str(tmp_path))), texts
    )
    assert max(lengths) == 2048 and sum(length < 2048 for length in lengths) <= 1


def test_windows_group_documents_by_topic(table, tokenizer):
    topics = [
        "cat dog horse sheep",
        "red green blue yellow",
        "iron gold silver copper",
        "rain snow wind fog",
    ]
    docs_df = table(
        [(doc_id, f"the {topics[doc_id % 4]} and the") for doc_id in range(32)],
        DOCUMENTS_SCHEMA,
    )
    sequences_df = pack_documents(docs_df, tokenizer, sequence_tokens=32).select(
        "pieces.doc_id"
    )
    assert [
        len({doc_id % 4 for doc_id in doc_ids}) for doc_ids, in to_tuples(sequences_df)
    ] == [1] * 8


def test_document_shares_window_with_global_nearest_neighbour(
    table, tokenizer, either_size
):
    words = "cat dog horse sheep red green blue yellow iron gold silver copper rain snow wind fog".split()
    docs_df = table(
        [(doc_id, f"the {words[doc_id % 16]} and") for doc_id in range(32)],
        DOCUMENTS_SCHEMA,
    )
    sequences = to_tuples(
        pack_documents(docs_df, tokenizer, 8, shard_tokens=16).select(
            "sequence_id", "pieces.doc_id"
        )
    )
    assert len({sequence_id >> 32 for sequence_id, _ in sequences}) == 8
    assert sorted(list(doc_ids) for _, doc_ids in sequences) == [
        [doc_id, doc_id + 16] for doc_id in range(16)
    ]


def test_nearest_neighbours_match_brute_force_across_blocks_and_shards(table):
    rng = np.random.default_rng(2)
    documents = [
        (rng.zipf(1.2, 150) % 3000 + i % 3 * 2900).astype("<u2") for i in range(300)
    ]
    documents += [documents[5], documents[5], np.array([8999], "<u2")]
    bm25 = Bm25(rng.uniform(0.1, 3, 9000), mean_length=150)
    keys = np.arange(len(documents))
    scores = brute_force_bm25_scores(documents, bm25).round(9)
    np.fill_diagonal(scores, -1)
    expected = dict(enumerate(scores.argmax(axis=1)))

    index = build_index_blocks(keys, documents, bm25, size=64)
    assert {
        key: hit
        for seeds in index
        for key, hit in zip(seeds.keys, best_hits(seeds, index)[0])
    } == expected
    rows = [(key, ids.tobytes(), key) for key, ids in enumerate(documents)]
    encoded_df = table(rows, "key bigint, ids binary, number bigint")
    neighbours_df = find_nearest_neighbours(
        encoded_df, np.dtype("<u2"), bm25, len(rows), index_tokens=20_000
    )
    assert dict(to_tuples(neighbours_df.select("key", "neighbour"))) == expected


def test_duplicate_texts_are_balanced_across_shards_and_duplicate_rows_are_preserved(
    table, tokenizer
):
    rows = [(doc_id, "the same text") for doc_id in range(300)] + [
        (7, "the same text"),
        (None, None),
    ]
    pieces = explode_sequence_pieces(
        pack_documents(table(rows, DOCUMENTS_SCHEMA), tokenizer, 16, shard_tokens=200)
    ).collect()
    tokens_per_doc = defaultdict(int)
    shard_sizes = Counter()
    for piece in pieces:
        tokens_per_doc[piece.doc_id] += piece.length
        shard_sizes[piece.sequence_id >> 32] += piece.length
    assert tokens_per_doc == dict.fromkeys(range(300), 4) | {7: 8, None: 1}
    assert len(shard_sizes) == 7 and max(shard_sizes.values()) < 300


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_shards(table, tokenizer, doc_id):
    rows = [(other_id, "one other text") for other_id in range(10, 410)] + [
        (doc_id, "the same text")
    ] * 200
    pieces_df = explode_sequence_pieces(
        pack_documents(table(rows, DOCUMENTS_SCHEMA), tokenizer, 16, shard_tokens=200)
    )
    shard_sizes = dict(
        to_tuples(pieces_df.groupBy(F.shiftright("sequence_id", 32)).sum("length"))
    )
    assert (
        sum(shard_sizes.values()) == 4 * len(rows)
        and len(shard_sizes) == 12
        and max(shard_sizes.values()) < 300
    )


def test_index_scores_match_bm25_and_neighbours_are_ranked_by_score():
    rng = np.random.default_rng(0)
    documents = [
        rng.integers(30, size=size).astype(np.uint16)
        for size in rng.integers(1, 20, size=12)
    ]
    idf = rng.uniform(0.1, 3, 30)
    index = InvertedIndex(documents, Bm25(idf, mean_length=10))

    def score(ids):
        tf = Counter(ids.tolist())
        length_norm = 1.2 * (0.25 + 0.75 * len(ids) / 10)
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in set(documents[0].tolist())
        )

    np.testing.assert_allclose(index.scores(0), list(map(score, documents)), rtol=1e-6)
    (window,) = fill_windows(list(map(len, documents)), index, 1000)
    assert [piece[0] for piece in window] == [
        0,
        *sorted(range(1, 12), key=lambda i: -score(documents[i])),
    ]


def test_ranking_uses_all_terms_of_long_seed_document():
    rng = np.random.default_rng(1)
    documents = [
        rng.integers(2000, size=size).astype(np.uint16)
        for size in rng.integers(200, 600, size=30)
    ]
    bm25 = Bm25(rng.uniform(0.1, 3, 2000), mean_length=400)
    index = InvertedIndex(documents, bm25)
    expected = brute_force_bm25_scores(documents, bm25)
    np.testing.assert_allclose(
        [index.scores(seed) for seed in range(30)], expected, rtol=1e-6
    )
    (window,) = fill_windows(list(map(len, documents)), index, 20_000)
    assert [piece[0] for piece in window] == [
        0,
        *sorted(range(1, 30), key=lambda i: -expected[0, i]),
    ]


def test_token_ids_match_reference_tokenizer_on_random_latin_text(table, tokenizer):
    rng = random.Random(0)
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    chars = [*map(chr, range(0x200)), *"  .,!'s\u0301" * 10]
    texts = ["".join(rng.choices(chars, k=300)) for _ in range(300)]
    encoded_df = table(zip(texts), "text string").select(
        "text", tokenizer.encode(F.col("text"), 1)
    )
    for text, ids in to_tuples(encoded_df):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, tokenizer.id_type).tolist() == [*expected, 1]


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(spark, get_tokenizer_path("byte_bpe_50k.json"))


def test_each_task_indexes_only_a_fraction_of_a_shard(table, monkeypatch):
    partition_counts = []

    def spy_materialize(df):
        if "keys" in df.columns:
            partition_counts.extend(
                to_tuples(
                    df.groupBy(F.spark_partition_id()).agg(
                        F.sum(F.octet_length("keys") / 8)
                    )
                )
            )
        return materialize(df)

    monkeypatch.setattr("quintrel.llm.bm25.materialize", spy_materialize)
    rows = [(key, np.arange(10, dtype="<u2").tobytes(), key) for key in range(400)]
    encoded_df = table(rows, "key bigint, ids binary, number bigint")
    find_nearest_neighbours(
        encoded_df,
        np.dtype("<u2"),
        Bm25(np.ones(10), mean_length=10),
        len(rows),
        index_tokens=2000,
    )
    docs_per_partition = dict(partition_counts).values()
    assert sum(docs_per_partition) == 400 and max(docs_per_partition) <= 60
