"""An intent classifier: multinomial logistic regression over words, character n-grams, shapes and pattern flags."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.functions.text import is_digits, tokens
from quintrel.operators.joins import lookup_join
from quintrel.operators.learning.term_classifier import TermClassifier
from quintrel.plans.assistant.logged_intents import fallback_reason
from quintrel.plans.assistant.wording import LETTER_CASES, ngrams, words
from quintrel.runtime.sizing import (
    create_local_dataframe,
    num_shuffle_partitions,
    repartition_if_small,
)
from quintrel.runtime.workspace import materialize
from quintrel.sources.tables import write_table


def _feature_terms(patterns: Mapping[str, str]) -> Column:
    """Return the features of `text` as strings. Prefixes are longer than any n-gram, so feature types never collide."""
    text = F.col("text")
    shape_predicates = LETTER_CASES | {"digit": is_digits}

    def shape_feature(token: Column) -> Column:
        candidates = [
            F.when(predicate(token), f"shape:{name}")
            for name, predicate in shape_predicates.items()
        ]
        return F.coalesce(*candidates, F.lit("shape:other"))

    return F.concat(
        ngrams(text),
        F.transform(words(text), lambda word: F.concat(F.lit("word:"), word)),
        F.transform(tokens(text), shape_feature),
        F.array(
            *[
                F.concat(F.lit(f"{entity}:"), text.rlike(pattern))
                for entity, pattern in patterns.items()
            ]
        ),
    )


@dataclass(frozen=True)
class IntentModel:
    """A classifier holding the intent labels and vocabulary, together with the entity patterns it uses as features."""

    classifier: TermClassifier
    patterns: Mapping[str, str]

    @classmethod
    def fit(
        cls, examples: DataFrame, patterns: Mapping[str, str], **fit_params
    ) -> "IntentModel":
        """Fit on `(text, intent)`, passing `fit_params` to `TermClassifier.fit`. Duplicates become one weighted row."""
        weighted = repartition_if_small(examples.groupBy("text", "intent").count())
        training = weighted.select(_feature_terms(patterns), "intent", "count").toDF(
            "terms", "label", "weight"
        )
        return cls(TermClassifier.fit(training, **fit_params), dict(patterns))

    def save(self, spark: SparkSession, path: str) -> None:
        self.classifier.save(path)
        write_table(
            create_local_dataframe(
                spark, self.patterns.items(), "entity string, pattern string"
            ),
            f"{path}/patterns",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IntentModel":
        return cls(
            TermClassifier.load(spark, path),
            dict(spark.read.parquet(f"{path}/patterns").collect()),
        )

    def score(self, messages: DataFrame) -> DataFrame:
        """Replace `text` with the top two intents, their confidences, and a fallback flag.

        Feature extraction is far more expensive than a join, so each distinct text is scored once.
        """
        texts = (
            messages.select("text")
            .distinct()
            .repartition(num_shuffle_partitions(messages.sparkSession))
        )
        return lookup_join(
            messages, materialize(self._score_texts(texts)), "text"
        ).drop("text")

    def _score_texts(self, texts: DataFrame) -> DataFrame:
        scored = self.classifier.rank(
            texts.withColumn("terms", _feature_terms(self.patterns))
        )
        top = F.get("guesses", 0)
        runner_up = F.get("guesses", 1)
        reason = fallback_reason(
            top["confidence"], top["confidence"] - runner_up["confidence"]
        )
        return scored.select(
            "text",
            top["label"].alias("intent"),
            top["confidence"].alias("confidence"),
            runner_up["label"].alias("runner_up"),
            runner_up["confidence"].alias("runner_up_confidence"),
            reason.isNotNull().alias("fallback"),
        )
