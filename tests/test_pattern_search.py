"""Tests that prefiltering values by a regex's required literals never drops a match."""

import random

import pyarrow as pa
import pyarrow.compute as pc

from quintrel.plans.restaurants.directory import PatternSearch, required_literals
from tests.support import assert_same_rows


def filter_by_pattern(pattern, texts):
    mask = pc.match_substring_regex(
        [text.lower() for text in texts], pattern, ignore_case=True
    )
    return pa.array(texts).filter(mask).to_pylist()


def test_extracts_required_literals():
    cases = {
        "Quorl No. 9": ["Quorl No"],
        "^(noodle|grill) houses?$": [" house"],
        "caf[eé]|bistro": ["caf", "bistro"],
        "cafe|b": [],
        r"\x41bcd": [],
        ".*": [],
    }
    assert {pattern: required_literals(pattern) for pattern in cases} == cases


def test_random_pattern_matches_contain_a_required_literal():
    rng = random.Random(0)
    fragments = ["a", "b", "aba", "bba"] * 5 + [
        *".*+?|()[]^${}\\",
        "{0}",
        "{0,2}",
        "(?i)",
        "(a|b)",
        "[]a]",
        r"\w",
        r"\Q\E",
    ]
    texts = ["".join(rng.choices("aaabbb]|(", k=rng.randint(0, 9))) for _ in range(200)]
    for pattern in (
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(10_000)
    ):
        try:
            matches = filter_by_pattern(pattern, texts)
        except pa.ArrowInvalid:
            continue
        literals = required_literals(pattern) or [""]
        assert all(
            any(literal in text for literal in literals) for text in matches
        ), pattern


def test_pattern_search_matches_brute_force(table, either_size):
    names = [
        "Quorl No. 9",
        "Quorl Nox 9",
        "Quorl No 9",
        "Café Bistro",
        "CAFÉ",
        "ΟΔΟΣ 1",
        "Gaſthaus",
        "Straße",
    ]
    patterns = [
        "QUORL NO. 9",
        "café|bistro",
        "^café$",
        "οδοσ .",
        "gast.aus",
        "STRAẞE",
        "(Quorl) Nox?",
        ".*",
    ]
    schema = "oid string, name string, cuisine string, borough string"
    searches_df = table(
        [("name", pattern) for pattern in patterns], "field string, pattern string"
    )
    actual_df = (
        PatternSearch(table(zip(names, names), schema), searches_df)
        .matches()
        .select("pattern", "name", "matches")
    )
    expected = {pattern: filter_by_pattern(pattern, names) for pattern in patterns}
    assert_same_rows(
        actual_df,
        [
            (pattern, name, len(matches))
            for pattern, matches in expected.items()
            for name in matches
        ],
    )
