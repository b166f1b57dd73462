"""Extract times, dates, numbers, boroughs and cuisines from messages using regexes and lookup lists."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.text import (
    build_terms_regex,
    with_word_boundaries,
    find_matches_with_offsets,
)
from quintrel.operators.joins import lookup_join
from quintrel.plans.assistant.training_data import block_items, synonyms
from quintrel.runtime.sizing import collect_bounded

# Entities recognised by format alone.
SHAPE_PATTERNS = {
    "time": with_word_boundaries(r"\d{2}:\d{2}"),
    "date": with_word_boundaries(
        r"\d{4}-\d{2}-\d{2}|\d{8}|\d{4}/\d{2}/\d{2}|\d{2}-\d{2}-\d{4}|\d{2}/\d{2}/\d{4}"
    ),
    "integer_number": r"\A\d{1,3}\z",
    "phone_number": r"\d{10}",
}
LOOKUP_ENTITIES = ("borough", "cuisine")
MAX_LOOKUP_TERMS = 100_000


def entity_patterns(blocks: DataFrame) -> dict[str, str]:
    """Return a regex for each entity. Patterns for `LOOKUP_ENTITIES` are built from the hand-written lookup blocks."""
    items = (
        block_items(blocks, "lookup")
        .filter(F.col("name").isin(*LOOKUP_ENTITIES))
        .select("name", "item")
    )
    terms = collect_bounded(items, MAX_LOOKUP_TERMS, "lookup terms")
    lookup_patterns = {
        entity: with_word_boundaries(
            build_terms_regex(item for name, item in terms if name == entity)
        )
        for entity in LOOKUP_ENTITIES
    }
    return SHAPE_PATTERNS | lookup_patterns


def pattern_flags(messages: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return `event_id` and a boolean `has_<entity>` column for each pattern."""
    flags = [
        F.col("text").rlike(pattern).alias(f"has_{entity}")
        for entity, pattern in patterns.items()
    ]
    return messages.select("event_id", *flags)


def pattern_matches(patterns: Mapping[str, str]) -> Column:
    """Return a sorted array of `(start, entity, value)` for all pattern matches in the `text` column."""

    def match_entity(entity: str, pattern: str) -> Column:
        def tag_match(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.lit(entity).alias("entity"),
                match["value"].alias("value"),
            )

        return F.transform(find_matches_with_offsets(F.col("text"), pattern), tag_match)

    return F.sort_array(F.concat(*[match_entity(*entry) for entry in patterns.items()]))


def find_entities(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Extract `(ordinal, entity, start, value, canonical)` per match, or one row of nulls for an unmatched message.

    Different entities may overlap. `ordinal` numbers a message's matches by `start`, then `entity`.
    """
    matches = messages.select(
        "*",
        F.posexplode_outer(pattern_matches(entity_patterns(blocks))).alias(
            "index", "match"
        ),
    )
    return lookup_join(
        matches.withColumn("variant", F.lower("match.value")),
        synonyms(blocks),
        "variant",
    ).select(
        *messages.drop("text").columns,
        (F.col("index") + 1).alias("ordinal"),
        "match.entity",
        "match.start",
        "match.value",
        F.coalesce("canonical", "match.value").alias("canonical"),
    )
