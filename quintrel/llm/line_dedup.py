"""Remove exact and near-duplicate lines across a corpus.

Near duplicates are found with a partition-based similarity join (Li, Deng, Wang and Feng 2011). If a line is split
into `max_edits + 1` segments, `max_edits` edits leave at least one segment unchanged and close to its original
position. Each line is therefore indexed by its segments, and probes the index for lines of equal or slightly shorter
length using the few substrings that could match a segment. Candidates that share a join key are verified with a
banded bit-parallel edit distance.

Lines generated from the same template share their boilerplate segments, which creates hot keys. The guarantee above
holds for any segment boundaries, so these lines are joined again with boundaries that spread the variable text
across all segments.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.llm.documents import document_key, unpack_row, pack_row, sanitise_text
from quintrel.llm.linking import GroupSplitter, TileSize, cluster_by_similarity
from quintrel.operators.joins import bloom_prefilter
from quintrel.runtime.sizing import repartition_if_small
from quintrel.runtime.workspace import materialize, release, short_lived_shuffles

MAX_EDITS = 2
# Shorter lines, such as 'Yes.' and 'No.', are deduplicated by exact match only.
MIN_CHARS = 20
_HISTOGRAM_BINS = 128
# Resegmenting is worth another join only if less than this fraction of a group's pairs still share a key.
_MAX_SPLIT_COST_RATIO = 0.25
_MAX_RESEGMENTATIONS = 3

# Maps (line length, segment index) to the segment's start offset. One past the last segment maps to the line's end.
SegmentBoundaryFn = Callable[[Column, int], Column]


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (the count before deduplication) and `n_removed`.

    Lines are split on '\\n'. Two lines are duplicates if they are equal, or if both have at least `min_chars`
    characters and their Levenshtein distance is at most `max_edits`. Duplicates are clustered transitively, and the
    first line of each cluster is kept, ordered by `doc_id` and then position. Blank lines are always kept and are
    not counted.

    Every input row is returned. Null text stays null and has no lines; a null `doc_id` sorts last. Duplicate rows
    count as one document and get the same result. Other columns pass through, but existing `n_lines` and
    `n_removed` columns are overwritten.
    """
    with short_lived_shuffles(docs.sparkSession):
        retained = _find_retained_lines(docs, max_edits, min_chars)
    packed_docs = docs.select(
        pack_row(), document_key().alias("doc"), _split_lines().alias("lines")
    )
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(~_is_non_blank(line), index))
    )
    joined = packed_docs.join(retained, "doc", "left").select(
        "row",
        "lines",
        blank_indices.alias("blank"),
        F.coalesce("numbers", F.array()).alias("numbers"),
    )
    output_lines = F.transform(
        F.sort_array(F.concat("numbers", "blank")), lambda index: F.col("lines")[index]
    )
    line_count = (F.size("lines") - F.size("blank")).cast("long")
    text = F.when(F.col("row.text").isNotNull(), F.array_join(output_lines, "\n"))
    removed_count = line_count - F.size("numbers")
    return joined.select(
        unpack_row(docs, text=text, n_lines=line_count, n_removed=removed_count)
    )


def _split_lines() -> Column:
    return F.split(sanitise_text(), "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _find_retained_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the line positions to keep as `(doc, numbers)`. Exact duplicates are combined before the first shuffle."""
    keyed = repartition_if_small(docs.select("doc_id", "text")).select(
        document_key().alias("doc"), _split_lines().alias("lines")
    )
    occurrences = keyed.select(
        "doc", F.posexplode("lines").alias("number", "line")
    ).filter(_is_non_blank(F.col("line")))
    distinct_lines = occurrences.groupBy("line").agg(
        F.min(F.struct("doc", "number")).alias("place")
    )
    distinct_lines = materialize(
        distinct_lines.withColumn("node", F.monotonically_increasing_id())
    )

    clusters = cluster_by_edit_distance(
        distinct_lines.filter(F.length("line") >= min_chars), max_edits
    )
    first_per_cluster = (
        distinct_lines.join(clusters, "node", "left")
        .groupBy(F.coalesce("root", "node"))
        .agg(F.min("place").alias("at"))
    )
    retained = materialize(
        first_per_cluster.groupBy("at.doc").agg(
            F.collect_list("at.number").alias("numbers")
        )
    )
    release(distinct_lines)
    return retained


def cluster_by_edit_distance(
    lines: DataFrame, max_edits: int = MAX_EDITS, tile_size: TileSize = TileSize()
) -> DataFrame:
    """Return `(node, root)` for each `(node, line)` row within `max_edits` of another; `root` is the cluster ID."""

    def uniform_boundary(length: Column, segment: int) -> Column:
        return (length * segment / (max_edits + 1)).cast("int")

    lines = lines.select("node", F.col("line").alias("payload"))
    matches = _segment_join(
        lines.withColumn("group", F.lit(0)), uniform_boundary, max_edits
    )
    candidates = _get_candidate_members(matches)
    members = candidates.join(bloom_prefilter(lines, candidates, "node"), "node")
    matcher = partial(_make_edit_distance_matcher, max_edits=max_edits)
    clusters = cluster_by_similarity(
        members, matcher, tile_size, template_splitter(max_edits)
    )
    release(matches)
    return clusters


def template_splitter(max_edits: int) -> GroupSplitter:
    """Build a splitter that resegments and rejoins the lines of a hot key.

    A plan lists the segment start offsets. The last segment extends to the end of the line.
    """

    def plan_boundaries(lines: list[str], num_blocks: int) -> list[int] | None:
        """Choose boundaries that give each segment roughly equal entropy, or None if splitting is not worthwhile."""
        if len(lines) < 2:
            return None
        min_length = min(map(len, lines))
        chars = np.array(
            [
                np.frombuffer(line[:min_length].encode("utf-32-le"), np.int32)
                for line in lines
            ]
        )
        char_matches = chars[1:] == chars[:-1]
        cumulative_entropy = np.append(
            0, np.cumsum(-np.log(np.maximum(char_matches.mean(axis=0), 1 / len(chars))))
        )
        entropy_targets = (
            cumulative_entropy[-1] * np.arange(max_edits + 1) / (max_edits + 1)
        )
        starts = (
            np.abs(cumulative_entropy - entropy_targets[:, None])
            .argmin(axis=1)
            .tolist()
        )
        collision_rate = sum(
            char_matches[:, start:end].all(axis=1).mean()
            for start, end in pairwise([*starts, min_length])
        )
        return starts if collision_rate < _MAX_SPLIT_COST_RATIO else None

    def planned_boundary(length: Column, segment: int) -> Column:
        return F.least(F.get("plan", segment), length).cast("int")

    return GroupSplitter(
        plan_boundaries,
        lambda members: _get_candidate_members(
            _segment_join(members, planned_boundary, max_edits)
        ),
        _MAX_RESEGMENTATIONS,
    )


def _segment_join(
    lines: DataFrame, boundary_fn: SegmentBoundaryFn, max_edits: int
) -> DataFrame:
    """Join probes to the segment index and materialize `(group, node, owner)`, excluding self-matches.

    `owner` is the smallest node indexed under the join key.
    """
    index_positions = [(0, segment, 0) for segment in range(max_edits + 1)]
    index = materialize(
        _build_join_keys(lines, index_positions, boundary_fn)
        .groupBy("group")
        .agg(F.min("node").alias("owner"))
    )
    # The index has one row per key, so the join cannot fan out, and AQE splits the probes of a hot key.
    # Each line also probes its own segments, which picks up the non-owner lines indexed under a key.
    probes = _build_join_keys(lines, _probe_positions(max_edits), boundary_fn)
    matches = materialize(
        probes.join(index, "group").filter(F.col("node") != F.col("owner"))
    )
    release(index)
    return matches


def _get_candidate_members(matches: DataFrame) -> DataFrame:
    return matches.select(
        "group", F.explode(F.array("node", "owner")).alias("node")
    ).distinct()


def _probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """List the `(length_diff, segment, shift)` probes that can match a line `length_diff` characters shorter.

    At least one unchanged segment has no more edits than segments before it, and likewise after it. Both
    conditions bound the shift.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _build_join_keys(
    lines: DataFrame,
    positions: Sequence[tuple[int, int, int]],
    boundary_fn: SegmentBoundaryFn,
) -> DataFrame:
    """Return `(group, node)`, where `group` hashes the parent group, indexed length, segment index and substring."""

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        length = F.col("length") - length_diff
        start = boundary_fn(length, segment)
        end = boundary_fn(length, segment + 1)
        return F.xxhash64(
            "group",
            length,
            F.lit(segment),
            F.substring("payload", start + shift + 1, end - start),
        )

    with_length = lines.withColumn("length", F.length("payload").cast("long"))
    keyed = with_length.select(
        "node", F.array(*[build_key(*position) for position in positions]).alias("keys")
    )
    return keyed.select(F.explode_outer("keys").alias("group"), "node")


def _make_edit_distance_matcher(
    lines: Sequence[str], max_edits: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an edit distance predicate with a character histogram prefilter.

    An edit changes at most two character counts, which rules out most pairs before computing their distance.
    """
    binned_lines = (
        np.frombuffer(line.encode("utf-32-le"), np.int32) % _HISTOGRAM_BINS
        for line in lines
    )
    histograms = np.array(
        [np.bincount(line, minlength=_HISTOGRAM_BINS) for line in binned_lines],
        np.int32,
    )

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        mask = (
            np.abs(histograms[candidates] - histograms[index]).sum(axis=1)
            <= 2 * max_edits
        )
        mask[mask] = [
            is_within_edit_distance(lines[index], lines[candidate], max_edits)
            for candidate in candidates[mask]
        ]
        return mask

    return is_similar


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits` (Myers 1999, in the banded form of Hyyrö 2003).

    Bit vectors hold the vertical deltas of the `2 * max_edits + 1` diagonals around the main diagonal, shifting down
    one row per column. Values never decrease along the diagonal that ends in the result, which allows an early exit.
    """
    common_length = len(commonprefix([first, second]))
    first = first[common_length:][::-1]
    second = second[common_length:][::-1]
    common_length = len(commonprefix([first, second]))
    shorter, longer = sorted((first[common_length:], second[common_length:]), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False

    band_mask = (1 << 2 * max_edits + 1) - 1
    result_bit = 1 << max_edits + distance
    vertical_pos = band_mask >> max_edits << max_edits
    vertical_neg = 0
    for column, char in enumerate(shorter):
        rows = range(
            max(column - max_edits, 0), min(column + max_edits + 1, len(longer))
        )
        match_mask = sum(
            1 << row - column + max_edits for row in rows if longer[row] == char
        )
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & result_bit
        if distance > max_edits:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True
