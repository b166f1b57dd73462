"""A BIO entity tagger: each token is classified as beginning, inside or outside an entity.

Features come from the token's characters, its neighbours, and the patterns and term lists that match it, so the
tagger also detects entities that can only be recognised from context.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quintrel.functions.text import find_matches_with_offsets
from quintrel.operators.joins import lookup_join
from quintrel.operators.learning.term_classifier import TermClassifier
from quintrel.plans.assistant.entities import pattern_matches
from quintrel.runtime.sizing import create_local_dataframe, repartition_if_small
from quintrel.runtime.workspace import materialize
from quintrel.sources.tables import write_table

# A token is a word, a number, or any other single non-whitespace character.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+|\S"
BEGINS, INSIDE, OUTSIDE = "B-", "I-", "O"
NUM_HASH_FEATURES = 2**13


def _token_tags(spans_col: str, start: Column) -> Column:
    """Return a BIO tag for each `(start, entity, value)` span in `spans_col` that covers the token at `start`."""

    def tag_for_span(span: Column) -> Column:
        is_inside = start.between(
            span["start"], span["start"] + F.length(span["value"]) - 1
        )
        return F.concat(
            F.when(span["start"] == start, BEGINS).when(is_inside, INSIDE),
            span["entity"],
        )

    return F.array_compact(F.transform(spans_col, tag_for_span))


def _token_shape(token: Column) -> Column:
    """Return the token's shape, e.g. 'Aa' for a capitalised word or 'A' for an upper-case one."""
    return F.regexp_replace(F.regexp_replace(token, r"\p{Ll}+", "a"), r"\p{Lu}+", "A")


def _token_rows(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Explode `text` into one row per token, with its `start` and `end` offsets and feature `terms`."""

    def token_at(offset: int) -> Column:
        """Return the token at a relative offset, masking digits as 9: a number's value does not indicate its type."""
        token = F.get("tokens", F.col("position") + offset)["value"]
        return F.translate(F.coalesce(token, F.lit("")), digits, "9" * len(digits))

    word = F.lower(token_at(0))
    start = F.col("token.start")
    features = {"prefix": F.left(word, F.lit(3)), "suffix": F.right(word, F.lit(3))}
    features |= {f"word{offset}": F.lower(token_at(offset)) for offset in range(-2, 3)}
    features |= {
        f"shape{offset}": _token_shape(token_at(offset)) for offset in range(-1, 2)
    }
    lexical_terms = F.array(
        *[F.concat(F.lit(f"{name}:"), value) for name, value in features.items()]
    )
    tokens = find_matches_with_offsets(F.col("text"), TOKEN_PATTERN)
    tokenised = texts.withColumns(
        {"tokens": tokens, "matches": pattern_matches(patterns)}
    )
    return tokenised.select(
        "*", F.posexplode("tokens").alias("position", "token")
    ).select(
        *texts.columns,
        start.alias("start"),
        (start + F.length("token.value")).alias("end"),
        F.concat(lexical_terms, _token_tags("matches", start)).alias("terms"),
    )


@dataclass(frozen=True)
class EntityTagger:
    """A token classifier whose labels encode the entity types, together with the patterns it uses as features."""

    classifier: TermClassifier
    patterns: Mapping[str, str]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        patterns: Mapping[str, str],
        slots: int = NUM_HASH_FEATURES,
    ) -> "EntityTagger":
        """Fit on `(text, entities)`. A featureless `OUTSIDE` row is added, so a model with no examples tags nothing."""
        tag = F.coalesce(
            F.get(_token_tags("entities", F.col("start")), 0), F.lit(OUTSIDE)
        )
        tokens = _token_rows(
            repartition_if_small(examples.select("text", "entities")), patterns
        ).select("terms", tag.alias("label"))
        placeholder = create_local_dataframe(
            examples.sparkSession, [([], OUTSIDE)], "terms array<string>, label string"
        )
        weighted = (
            tokens.union(placeholder)
            .groupBy("terms", "label")
            .agg(F.count("*").alias("weight"))
        )
        return cls(TermClassifier.fit(weighted, slots), dict(patterns))

    def save(self, spark: SparkSession, path: str) -> None:
        self.classifier.save(path)
        write_table(
            create_local_dataframe(
                spark, self.patterns.items(), "entity string, pattern string"
            ),
            f"{path}/patterns",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EntityTagger":
        return cls(
            TermClassifier.load(spark, path),
            dict(spark.read.parquet(f"{path}/patterns").collect()),
        )

    def tag(self, messages: DataFrame, synonyms: DataFrame) -> DataFrame:
        """Replace `text` with its `entities` `(entity, start, value, canonical)`. Each distinct text is tagged once."""
        distinct_texts = repartition_if_small(messages.select("text").distinct())
        texts = materialize(
            distinct_texts.withColumn("id", F.monotonically_increasing_id())
        )
        ranked = self.classifier.rank(_token_rows(texts, self.patterns).drop("text"))
        spans = _merge_entity_spans(
            ranked.select(
                "id", "start", "end", F.col("guesses")[0]["label"].alias("tag")
            )
        ).join(texts, "id")
        spans = spans.withColumn(
            "value",
            F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")),
        )
        resolved_spans = lookup_join(
            spans.withColumn("variant", F.lower("value")), synonyms, "variant"
        )
        entity = F.struct(
            "entity",
            "start",
            "value",
            F.coalesce("canonical", "value").alias("canonical"),
        )
        sorted_entities = F.sort_array(
            F.collect_list(F.struct("start", entity.alias("entity")))
        )["entity"]
        tagged = lookup_join(
            messages,
            resolved_spans.groupBy("text").agg(sorted_entities.alias("entities")),
            "text",
        )
        return tagged.select(
            *messages.drop("text").columns,
            F.coalesce("entities", F.array()).alias("entities"),
        )


def _merge_entity_spans(tagged_tokens: DataFrame) -> DataFrame:
    """Merge tokens into `(id, entity, start, end)` spans. Only an `INSIDE` tag of the same type extends a span."""
    text_window = Window.partitionBy("id").orderBy("start")
    typed_tokens = tagged_tokens.withColumn(
        "entity", F.substr("tag", F.lit(len(BEGINS) + 1))
    )
    continues_span = F.col("tag").startswith(INSIDE) & F.lag("entity").over(
        text_window
    ).eqNullSafe(F.col("entity"))
    with_span_starts = typed_tokens.withColumn(
        "opening", F.when(~continues_span, F.col("start"))
    )
    return (
        with_span_starts.withColumn("first", F.max("opening").over(text_window))
        .filter(F.col("tag") != OUTSIDE)
        .groupBy("id", "entity", F.col("first").alias("start"))
        .agg(F.max("end").alias("end"))
    )
