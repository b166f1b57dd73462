"""Tokenization, character n-grams, case handling and regex matching. Lengths and offsets are in code points."""

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's lookbehind treats a surrogate pair as one character only if the pattern itself contains one. U+10000 is
# already a letter, so including it has no other effect.
_WORD_CHARACTER = "[\\p{L}\\p{Nd}_\U00010000]"
_NEVER_MATCH_PATTERN = "(?!)"


def tokens(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def char_ngrams(text: Column, size: int) -> Column:
    """Return all character n-grams of length `size` in order, or an empty array if the text is too short."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def word_ngrams(word: Column, max_size: int) -> Column:
    """Return the character n-grams of length 1 to `max_size` for a word padded with one space on each side."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    return F.concat(*[char_ngrams(padded, size) for size in range(1, max_size + 1)])


def split_field(text: Column, separator: str, index: int) -> Column:
    """Split `text` on a literal separator and return the field at zero-based `index`, or null if out of range."""
    return F.get(F.split(text, escape_regex(separator)), index)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_digits(token: Column) -> Column:
    return token.rlike(r"\A[0-9]+\z")


def is_lower(token: Column) -> Column:
    return token.rlike(r"\p{Ll}") & ~token.rlike(r"\p{Lu}")


def is_upper(token: Column) -> Column:
    return token.rlike(r"\p{Lu}") & ~token.rlike(r"\p{Ll}")


def is_title(token: Column) -> Column:
    """Check for title case: the token has cased letters, and each run of them is one capital followed by lowercase."""
    violation_pattern = r"[\p{Lu}\p{Ll}]\p{Lu}|(?:\A|[^\p{Lu}\p{Ll}\p{Cs}])\p{Ll}"
    return token.rlike(r"\p{Lu}") & ~token.rlike(violation_pattern)


def parse_list_item(line: Column) -> Column:
    """Extract the text after a leading '- ', trimming spaces from both line and item. Return null for other lines."""
    trimmed = F.trim(line)
    return F.when(trimmed.startswith("- "), F.trim(F.substr(trimmed, F.lit(3))))


def escape_regex(literal: str) -> str:
    """Escape `literal` for use in a regular expression."""
    return "".join(
        f"\\{char}" if char.isascii() and not char.isalnum() else char
        for char in literal
    )


def build_terms_regex(terms: Iterable[str]) -> str:
    """Build a Unicode case-insensitive regex for the literal `terms`, preferring the longest match.

    The regex is structured as a trie, so matching cost scales with term length rather than the number of terms.
    """
    folded = sorted({"".join(map(_fold_case, term)) for term in terms})
    return f"(?iu:{_build_trie_regex(folded)})" if folded else _NEVER_MATCH_PATTERN


def _fold_case(char: str) -> str:
    """Return the canonical form of `char` under Java's case-insensitive matching."""
    return (char.upper() if len(char.upper()) == 1 else char).lower()[0]


def _build_trie_regex(terms: list[str]) -> str:
    prefix = commonprefix(terms)
    suffixes = [term[len(prefix) :] for term in terms if term != prefix]
    branches = "|".join(
        _build_trie_regex(list(group)) for _, group in groupby(suffixes, itemgetter(0))
    )
    return escape_regex(prefix) + (
        f"(?:{branches}){'?' if prefix in terms else ''}" if suffixes else ""
    )


def with_word_boundaries(pattern: str) -> str:
    """Wrap `pattern` so that it matches only when not adjacent to a letter, digit or underscore."""
    return f"(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})"


def find_matches_with_offsets(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the matches of `pattern` from left to right as `array<struct<start, value>>`.

    `value` is the given capture group. `start` is its zero-based offset in the text after every match has been
    replaced by its value. For group 0, this is the offset in the original text.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), group)
    segments = F.zip_with(
        F.split(text, pattern),
        values,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )

    def append_match(acc: Column, segment: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        start = (
            F.coalesce(previous["start"] + F.length(previous["value"]), F.lit(0))
            + segment["gap"]
        )
        return F.array_append(
            acc, F.struct(start.alias("start"), segment["value"].alias("value"))
        )

    empty_array = F.array().cast("array<struct<start:int,value:string>>")
    matches = F.aggregate(
        F.filter(segments, lambda segment: segment["value"].isNotNull()),
        empty_array,
        append_match,
    )
    return F.when(text.rlike(pattern), matches).otherwise(empty_array)
