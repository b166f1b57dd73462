"""Restaurant lookup and search by exact name, name substring, cuisine or borough."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.functions.numbers import format_plain_decimal
from quintrel.operators.joins import containment_join, lookup_join
from quintrel.operators.tiling import TILE_COLUMNS, compare_in_tiles
from quintrel.runtime.workspace import materialize

RESTAURANT_FIELDS = (
    "restaurant_id string, name string, borough string, cuisine string, "
    "address struct<building: string, coord: array<double>, street: string, zipcode: string>, "
    "reviews array<struct<score: int, body: string, date_review: string, name: string>>, max_availability int"
)
SEARCH_FIELDS = ("cuisine", "borough")
_PLAIN_TEXT = r"\A[A-Za-z0-9 ,&'/-]+\z"
_MIN_LITERAL_LENGTH = 3
_ESCAPE_OR_CLASS = re.compile(r"\\.|\[\^?+\]?+(?:\\.|[^\]\\])*+\]", re.DOTALL)
# Multi-character escape sequences and POSIX character classes.
_COMPLEX_REGEX_SYNTAX = re.compile(r"\\[0-9xpPQ]|\[:")


def flatten_restaurants(restaurants: DataFrame) -> DataFrame:
    """Flatten each document into one row, with a formatted address and a map query built from its coordinates."""
    street, zipcode, building = (
        F.col("address")[field] for field in ("street", "zipcode", "building")
    )
    flattened = restaurants.select(
        "oid",
        "restaurant_id",
        "name",
        "borough",
        "cuisine",
        building.alias("building"),
        street.alias("street"),
        zipcode.alias("zipcode"),
        F.get("address.coord", 0).alias("longitude"),
        F.get("address.coord", 1).alias("latitude"),
        F.concat(street, F.lit(", "), zipcode, F.lit(", in building "), building).alias(
            "address_line"
        ),
        "reviews",
    )
    map_query = F.concat(
        format_plain_decimal(F.col("latitude")),
        F.lit("%2C"),
        format_plain_decimal(F.col("longitude")),
    )
    review_count = F.zeroifnull(F.array_size("reviews"))
    return flattened.withColumns(
        {"map_query": map_query, "review_count": review_count}
    ).drop("reviews")


def cuisine_counts(restaurants: DataFrame) -> DataFrame:
    return (
        restaurants.dropna(subset="cuisine")
        .groupBy("cuisine")
        .agg(F.count("*").alias("restaurants"))
    )


def with_name_key(restaurants: DataFrame) -> DataFrame:
    """Drop restaurants with a null name and add `name_key`, the lowercase name used for guest lookups."""
    return restaurants.filter(F.col("name").isNotNull()).withColumn(
        "name_key", F.lower("name")
    )


def registered_names(restaurants: DataFrame) -> DataFrame:
    return with_name_key(restaurants).select("name_key").distinct()


def first_by_name(restaurants: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `(name_key, branches, restaurant)`: each name's branch count and `columns` from its lowest-`oid` row."""
    return (
        with_name_key(restaurants)
        .groupBy("name_key")
        .agg(
            F.count("*").alias("branches"),
            F.min_by(F.struct(*columns), "oid").alias("restaurant"),
        )
    )


def resolve_fragments(restaurants: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the match count and first matching restaurant for each distinct lowercase name `fragment`."""
    names = first_by_name(restaurants, ["oid", "restaurant_id", "name"])
    matches = (
        containment_join(names, "name_key", fragments, "fragment")
        .groupBy("fragment")
        .agg(
            F.sum("branches").alias("matches"), F.min("restaurant").alias("restaurant")
        )
    )
    return fragments.join(matches, "fragment", "left").select(
        "fragment", F.zeroifnull("matches").alias("matches"), "restaurant.*"
    )


def filter_restaurants(
    restaurants: DataFrame, field: str, text: str, is_pattern: bool = False
) -> DataFrame:
    """Filter restaurants by a case-insensitive substring match on `field`, or a regex match if `is_pattern` is set."""
    is_match = (
        F.col(field).rlike(f"(?iu){text}")
        if is_pattern
        else F.lower(field).contains(F.lower(F.lit(text)))
    )
    return restaurants.filter(is_match)


class TermSearch:
    """Case-insensitive substring search over `fields`, given distinct `(field, term)` rows with lowercase terms.

    Terms are matched only against a field's distinct values, regardless of how many restaurants share each value.
    """

    fields = SEARCH_FIELDS

    def __init__(self, restaurants: DataFrame, terms: DataFrame):
        structs = [
            F.struct(F.lit(field).alias("field"), F.lower(field).alias("value"))
            for field in self.fields
        ]
        self._values = restaurants.select("oid", "name", F.inline(F.array(*structs)))
        distinct = self._values.groupBy("field", "value").agg(
            F.count("*").alias("holders"), F.min("oid").alias("oid")
        )
        self._hits = materialize(self._find(distinct, terms))

    def _find(self, values: DataFrame, terms: DataFrame) -> DataFrame:
        return containment_join(values, "value", terms, "term", on=["field"])

    def totals(self) -> DataFrame:
        """Return `(field, term, matches, first_oid)` for each term with at least one match."""
        by_term = self._hits.groupBy("field", "term")
        return by_term.agg(
            F.sum("holders").alias("matches"), F.min("oid").alias("first_oid")
        )

    def matches(self) -> DataFrame:
        """Return `(field, term, oid, name, matches)` for every matching restaurant."""
        hits = lookup_join(
            self._hits.select("field", "value", "term"),
            self.totals(),
            ["field", "term"],
        )
        matched = lookup_join(self._values, hits, ["field", "value"], "inner")
        return matched.select("field", "term", "oid", "name", "matches")


class PatternSearch(TermSearch):
    """Case-insensitive regex search for distinct `(field, pattern)` rows. Also supports the `name` field.

    Patterns are user input, so they run on RE2, which guarantees linear-time matching. Patterns that RE2 rejects
    are listed in `malformed`. Plain-text patterns use the same equi-join as the substring search. Patterns with
    required literals use that join as a prefilter, so the regex runs only on candidate values. The remaining
    patterns are compared with every distinct value of their field, in tiles.
    """

    fields = (*SEARCH_FIELDS, "name")

    def __init__(self, restaurants: DataFrame, patterns: DataFrame):
        @F.arrow_udf("boolean")
        def is_valid_pattern(regexes: pa.Array) -> pa.Array:
            return pa.array(map(_is_valid_regex, regexes.to_pylist()), pa.bool_())

        validated = materialize(
            patterns.withColumn("valid", is_valid_pattern("pattern"))
        )
        self.malformed = validated.filter("NOT valid").drop("valid")
        super().__init__(
            restaurants,
            validated.filter("valid").selectExpr("field", "pattern AS term"),
        )

    def _find(self, values: DataFrame, terms: DataFrame) -> DataFrame:
        @F.arrow_udf("array<string>")
        def extract_literals(regexes: pa.Array) -> pa.Array:
            return pa.array(
                map(required_literals, regexes.to_pylist()), pa.list_(pa.string())
            )

        values = materialize(values.dropna(subset="value"))
        is_plain = F.col("term").rlike(_PLAIN_TEXT)
        plain_terms = terms.filter(is_plain).withColumn("literal", F.lower("term"))
        literal_hits = containment_join(
            values, "value", plain_terms, "literal", on=["field"]
        ).drop("literal")
        literals = F.transform(
            extract_literals("term"), lambda literal: F.lower(literal)
        )
        patterns = materialize(terms.filter(~is_plain).withColumn("literals", literals))
        full_scan_patterns = patterns.filter(F.size("literals") == 0).drop("literals")
        inputs = full_scan_patterns.withColumn("id", F.col("term")), values.withColumn(
            "id", F.col("value")
        )
        hits = compare_in_tiles(
            *inputs,
            "field",
            _match_tile,
            f"{values.schema.toNullable().toDDL()}, term string",
        )
        return literal_hits.unionByName(
            _match_by_literals(values, patterns)
        ).unionByName(hits)

    def matches(self) -> DataFrame:
        """Return `(field, pattern, oid, name, matches)` for every matching restaurant."""
        return super().matches().withColumnRenamed("term", "pattern")


def required_literals(pattern: str) -> list[str]:
    """Extract literals from a valid regex such that every match contains at least one of them, ignoring case.

    Groups, character classes, escapes and quantified characters are masked, leaving only the required text of each
    alternative. Returns an empty list if no such literals can be determined.
    """
    if _COMPLEX_REGEX_SYNTAX.search(pattern):
        return []
    masked, changed = _ESCAPE_OR_CLASS.sub(".", pattern), True
    while changed:
        masked, changed = re.subn(r"\([^()]*\)|\{[0-9,]*\}", "?", masked)
    literals = [
        max(re.split(r"(?s).?[?*+]|[.^$]", branch), key=len)
        for branch in masked.split("|")
    ]
    return literals if min(map(len, literals)) >= _MIN_LITERAL_LENGTH else []


def _match_by_literals(values: DataFrame, patterns: DataFrame) -> DataFrame:
    @F.arrow_udf("boolean")
    def regex_matches(terms: pa.Array, texts: pa.Array) -> pa.Array:
        encoded = terms.dictionary_encode()
        is_match = np.zeros(len(terms), bool)
        term_ids = encoded.indices.to_numpy()
        for term, row_indices in zip(
            encoded.dictionary,
            np.split(term_ids.argsort(), np.bincount(term_ids).cumsum()),
        ):
            is_match[row_indices] = pc.match_substring_regex(
                texts.take(row_indices), term.as_py(), ignore_case=True
            )
        return pa.array(is_match)

    # Compare in uppercase so that equivalent lowercase letters, such as the two forms of sigma, match.
    literals = patterns.select("field", "term", F.explode("literals").alias("literal"))
    literals = literals.withColumn("literal", F.upper("literal"))
    pairs = containment_join(
        values.withColumn("folded", F.upper("value")),
        "folded",
        literals,
        "literal",
        on=["field"],
    )
    return (
        pairs.filter(regex_matches("term", "value"))
        .select(*values.columns, "term")
        .distinct()
    )


def _is_valid_regex(pattern: str) -> bool:
    try:
        pc.match_substring_regex([""], pattern)
    except pa.ArrowInvalid:
        return False
    return True


def _match_tile(patterns: pa.Table, values: pa.Table) -> pa.Table:
    def match_pattern(term: pa.Scalar) -> pa.Table:
        rows = values.filter(
            pc.match_substring_regex(values["value"], term.as_py(), ignore_case=True)
        )
        return rows.drop_columns(["id", *TILE_COLUMNS]).append_column(
            "term", pa.repeat(term, len(rows))
        )

    return pa.concat_tables(map(match_pattern, patterns["term"]))
