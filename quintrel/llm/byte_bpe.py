"""Byte-level BPE: pre-tokenize text with a regex, then merge the lowest-ranked pair in each piece until none remain.

A segment tree over a piece's byte positions keeps the leftmost minimum-rank pair at its root. Each merge updates three
leaves: the merged token, the removed right token and the preceding live token. A piece of n bytes therefore costs
O(n log n) in the worst case. Merges are vectorized across the distinct pieces of a batch, with one tree per piece.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quintrel.llm.documents import iter_slices, sanitise_text

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Nodes pack the rank into the high bits and the position into the low bits, so the minimum is the leftmost best pair.
_POSITION_BITS = 32
_NO_RANK = 2**31 - 1
_BYTES_PER_BATCH = 8 * 2**20
_LEAVES_PER_BATCH = 2**16
_IDS_PER_BATCH = 2**20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


class Vocabulary:
    """Lookup tables built from a rank file for batched BPE merging. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self.pair_keys, self.pair_ranks = np.array(
            [*pairs, (2**63 - 1, _NO_RANK)], np.int64
        ).T.copy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(self.pattern).findall
        piece_to_index = defaultdict(count().__next__)
        indices = [
            np.fromiter(
                map(piece_to_index.__getitem__, pretokenize(text.as_py())), np.int32
            )
            for text in texts
        ]
        pieces = self._encode_pieces(pa.array(list(piece_to_index), pa.binary())).take(
            np.concatenate(indices)
        )
        return pa.ListArray.from_arrays(
            pieces.offsets.take(np.cumsum([0, *map(len, indices)])), pieces.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces as token ids. In-vocabulary pieces map directly; the rest merge in batches by tree depth."""
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        depths = np.where(vocab_ids < 0, np.frexp(lengths)[1], 0)
        piece_indices = [np.flatnonzero(vocab_ids >= 0)]
        ids = [vocab_ids[vocab_ids >= 0]]
        for depth in np.unique(depths[depths > 0]).tolist():
            bucket = np.flatnonzero(depths == depth)
            batch_size = max(_LEAVES_PER_BATCH >> depth, 1)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                batch_ids = np.full((len(batch), 1 << depth), -1, np.int64)
                data = np.frombuffer(
                    pieces.take(batch).buffers()[2], np.uint8, lengths[batch].sum()
                )
                batch_ids[np.arange(1 << depth) < lengths[batch, None]] = self.byte_ids[
                    data
                ]
                self._merge(batch_ids)
                piece_indices.append(np.repeat(batch, (batch_ids >= 0).sum(axis=1)))
                ids.append(batch_ids[batch_ids >= 0])
        piece_indices = np.concatenate(piece_indices)
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(piece_indices, minlength=len(pieces)))]
        )
        ordered_ids = np.concatenate(ids)[np.argsort(piece_indices, kind="stable")]
        return pa.ListArray.from_arrays(offsets, ordered_ids.astype(np.int32))

    def _merge(self, rows: np.ndarray) -> None:
        """Apply BPE merges to each row of ids in place. -1 marks removed tokens and the padding that ends every row."""
        ids = rows.reshape(-1)
        next_pos = np.arange(1, ids.size + 1)
        prev_pos = np.arange(-1, ids.size - 1)
        trees = SegmentTrees(self._rank(ids, np.roll(ids, -1)).reshape(rows.shape))
        active_rows = np.arange(len(rows))
        while len(active_rows):
            ranks, left = trees.least(active_rows)
            mergeable = ranks != _NO_RANK
            active_rows = active_rows[mergeable]
            ranks = ranks[mergeable]
            left = left[mergeable]
            right = next_pos[left]
            after, before = next_pos[right], prev_pos[left]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                ranks,
                -1,
                after,
                left,
            )
            trees.update(right, _NO_RANK)
            trees.update(left, self._rank(ranks, ids[after]))
            has_prev = ids[before] >= 0
            trees.update(
                before[has_prev], self._rank(ids[before[has_prev]], ranks[has_prev])
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_RANK
        )


class SegmentTrees:
    """One min segment tree per row of ranks. Row width must be a power of two; positions index the flattened rows."""

    def __init__(self, ranks: np.ndarray):
        self.width = width = ranks.shape[1]
        self.shifts = np.arange(width.bit_length())[:, None]
        nodes = np.zeros((len(ranks), 2 * width), np.int64)
        nodes[:, width:] = ranks << _POSITION_BITS | np.arange(ranks.size).reshape(
            ranks.shape
        )
        while width > 1:
            children = nodes[:, width : 2 * width]
            nodes[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2
        self.nodes = nodes.reshape(-1)

    def least(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each of the given rows."""
        roots = self.nodes[rows * 2 * self.width + 1]
        return roots >> _POSITION_BITS, roots & (1 << _POSITION_BITS) - 1

    def update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update at most one leaf per row. Ancestors become the running minimum of the leaf and its path's siblings."""
        rows, leaves = np.divmod(positions, self.width)
        path = rows * 2 * self.width + (leaves + self.width >> self.shifts)
        candidates = np.vstack(
            [ranks << _POSITION_BITS | positions, self.nodes[path[:-1] ^ 1]]
        )
        self.nodes[path] = np.minimum.accumulate(candidates)


class BytePairCodec:
    """Column functions for BPE encoding and decoding. The rank file is read on the driver.

    Both work row by row without a shuffle, so duplicate rows, other columns and empty tables need no special handling.
    """

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        self._vocabulary = Vocabulary(read_ranks(rank_file), pattern)

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array."""
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from map(vocabulary.encode, iter_slices(texts, _BYTES_PER_BATCH))

        return encode(sanitise_text(text))

    def decode(self, ids: Column) -> Column:
        """Decode ids to bytes, which may end mid-character. Return null for a null array or any null or unknown id."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                yield from map(vocabulary.decode, iter_slices(id_lists, _IDS_PER_BATCH))

        return decode(ids)
