import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quintrel.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    SegmentTrees,
    Vocabulary,
    read_ranks,
)
from quintrel.llm.queries import BYTE_RANKS, byte_bpe_round_trip, get_tokenizer_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    load_rows,
    to_tuples,
    sample_folder,
    save_rows,
)


def build_tiktoken_encoder(name):
    ranks = read_ranks(get_tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(name):
    vocabulary = Vocabulary(read_ranks(get_tokenizer_path(name)))
    reference_encode = build_tiktoken_encoder(name)
    assigned_chars = st.characters(exclude_categories=["Cs", "Cn"])

    @settings(max_examples=40, deadline=None)
    @given(
        st.lists(
            st.text(assigned_chars) | st.text("ab =\n's1", max_size=80),
            min_size=1,
            max_size=20,
        )
    )
    def check_round_trip(texts):
        ids = vocabulary.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(reference_encode, texts))
        assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_round_trip()


def test_segment_trees_return_leftmost_minimum_after_updates():
    rng = np.random.default_rng(0)
    ranks = rng.integers(4, size=(5, 16))
    rows = np.arange(5)
    trees = SegmentTrees(ranks)
    for _ in range(100):
        positions = rng.integers(16, size=5)
        new_ranks = rng.integers(6, size=5)
        ranks[rows, positions] = new_ranks
        trees.update(rows * 16 + positions, new_ranks)
        np.testing.assert_array_equal(
            trees.least(rows), [ranks.min(axis=1), rows * 16 + ranks.argmin(axis=1)]
        )


def test_report_matches_tiktoken_on_sample_and_edge_cases(spark, tmp_path):
    texts = [
        row["text"] for row in load_rows(sample_folder("sf0.001"), "documents")
    ] + EDGE_CASE_TEXTS
    rows = [(doc_id, text, "clash") for doc_id, text in enumerate(texts)] + [
        (None, "twice", None)
    ] * 2
    save_rows(tmp_path / "documents.parquet", rows, f"{DOCUMENTS_SCHEMA}, ids string")
    encode = build_tiktoken_encoder(BYTE_RANKS)
    expected = []
    for doc_id, text, _ in rows:
        ids = encode(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(byte_bpe_round_trip(spark, str(tmp_path)), expected)


def test_unknown_ids_decode_to_null_and_partial_characters_to_raw_bytes(table):
    ids_df = table(
        [([31373],), ([],), (None,), ([1, None],), ([50256],), ([-1],), ([127],)],
        "ids array<int>",
    )
    decoded_df = ids_df.select(
        BytePairCodec(get_tokenizer_path(BYTE_RANKS)).decode(F.col("ids"))
    )
    assert [value for value, in to_tuples(decoded_df)] == [
        b"hello",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]
