"""Extract training examples and terms from the assistant's definition blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.functions.text import parse_list_item, find_matches_with_offsets

# An annotated entity in a training example: [value](entity).
ENTITY_MARKUP_PATTERN = r"\[([^\[\]]+)\]\(([A-Za-z0-9_]+)\)"


def block_items(blocks: DataFrame, kind: str) -> DataFrame:
    """Return `(block_id, name, line_number, item)` for each list item in the blocks of the given kind."""
    lines = blocks.filter(F.col("kind") == kind).select(
        "block_id", "name", F.posexplode(F.split("examples", "\n"))
    )
    items = lines.withColumns(
        {"line_number": F.col("pos") + 1, "item": parse_list_item(F.col("col"))}
    )
    return items.drop("pos", "col").dropna(subset="item")


def training_examples(blocks: DataFrame) -> DataFrame:
    """Return `(block_id, line_number, intent, text, entities)`, with markup stripped and parsed into `entities`."""
    item = F.col("item")
    entities = F.zip_with(
        F.regexp_extract_all(item, F.lit(ENTITY_MARKUP_PATTERN), 2),
        find_matches_with_offsets(item, ENTITY_MARKUP_PATTERN, group=1),
        lambda entity, match: F.struct(
            entity.alias("entity"),
            match["value"].alias("value"),
            match["start"].alias("start"),
        ),
    )
    return block_items(blocks, "intent").select(
        "block_id",
        "line_number",
        F.col("name").alias("intent"),
        F.regexp_replace(item, ENTITY_MARKUP_PATTERN, "$1").alias("text"),
        entities.alias("entities"),
    )


def synonyms(blocks: DataFrame) -> DataFrame:
    """Return `(variant, canonical)` with lower-cased variants. If several blocks list a variant, use the first."""
    variants = block_items(blocks, "synonym").groupBy(F.lower("item").alias("variant"))
    return variants.agg(F.min_by("name", "block_id").alias("canonical"))
