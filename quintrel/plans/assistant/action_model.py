"""Predict the assistant's next action from the active form and the preceding turns.

The model counts the actions that follow each context suffix, from five turns down to zero. It predicts from the
suffix whose most frequent action has the highest confidence, so it uses a long context when there are enough
observations and backs off to a shorter one otherwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join
from quintrel.operators.ordering import with_preceding_values
from quintrel.operators.sessions import assign_sessions
from quintrel.plans.assistant.dialogue import SESSION, as_turn, numbered_turns
from quintrel.plans.assistant.events import SESSION_GAP, is_event
from quintrel.runtime.workspace import materialize

CONTEXT_TURNS = 5
# Smoothing pseudocount for actions not yet observed after a suffix. Prevents overconfidence on rare suffixes.
UNSEEN_WEIGHT = 1.0


def logged_actions(events: DataFrame) -> DataFrame:
    """Return `(event_id, sender_id, action, form, turns)`: each action, its active form and recent session turns."""
    turns = assign_sessions(numbered_turns(events), events, "sender_id", SESSION_GAP)
    actions = with_preceding_values(
        turns, SESSION, "turn", as_turn(), CONTEXT_TURNS, "turns"
    ).filter(is_event("action"))
    return actions.selectExpr(
        "event_id", "sender_id", "name AS action", "form", "turns"
    )


def story_actions(blocks: DataFrame) -> DataFrame:
    """Return `(action, form, turns)` for each story action step, treating each story as a separate conversation."""
    steps = blocks.filter(F.col("kind") == "story").select(
        "steps", F.posexplode("steps").alias("earlier", "step")
    )
    preceding_steps = F.slice("steps", 1, F.col("earlier"))
    loop_steps = F.filter(preceding_steps, lambda step: step["event"] == "active_loop")
    turns = _suffix(
        F.filter(preceding_steps, lambda step: step["event"].isin("user", "action")),
        CONTEXT_TURNS,
    )
    form = F.try_element_at(loop_steps, F.lit(-1))["name"]
    return (
        steps.filter(F.col("step.event") == "action")
        .select("step.name", form, turns)
        .toDF("action", "form", "turns")
    )


def _suffix(turns: Column, length: int) -> Column:
    return F.slice(turns, F.greatest(F.size(turns) - length + 1, F.lit(1)), length)


def _context_suffixes() -> Column:
    """Explode a context into its suffixes, with and without the form. The empty suffix with no form always matches."""
    forms = F.array("form"), F.array().cast("array<string>")
    turn_suffixes = [
        _suffix(F.col("turns"), length) for length in range(CONTEXT_TURNS + 1)
    ]
    suffixes = [
        F.struct(form.alias("form"), turns.alias("turns"))
        for form in forms
        for turns in turn_suffixes
    ]
    return F.explode(F.array_distinct(F.array(*suffixes))).alias("ending")


@dataclass(frozen=True)
class ActionModel:
    """Next-action model. `choices` holds the most likely action and its probability per observed suffix (`ending`)."""

    choices: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "ActionModel":
        """Fit on `(action, form, turns)`. Null actions are ignored, and ties go to the name that sorts last."""
        contexts = (
            examples.dropna(subset="action").groupBy("action", "form", "turns").count()
        )
        counts = (
            contexts.select(_context_suffixes(), "action", "count")
            .groupBy("ending", "action")
            .sum("count")
        )
        frequency = F.col("sum(count)")
        prediction = F.max(F.struct(frequency, "action"))["action"].alias("prediction")
        confidence = (F.max(frequency) / (F.sum(frequency) + UNSEEN_WEIGHT)).alias(
            "confidence"
        )
        return cls(counts.groupBy("ending").agg(prediction, confidence))

    def save(self, path: str) -> None:
        self.choices.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ActionModel":
        return cls(spark.read.parquet(path))

    def predict(self, actions: DataFrame) -> DataFrame:
        """Replace `form` and `turns` with `prediction` and `confidence`, which are null only for an empty model."""
        # Use a struct as the join key: unlike plain columns, its fields are compared with null-safe equality.
        keyed = actions.withColumn("context", F.struct("form", "turns"))
        suffixes = (
            keyed.select("context", "form", "turns")
            .distinct()
            .select("context", _context_suffixes())
        )
        candidates = lookup_join(materialize(suffixes), self.choices, "ending", "inner")
        predictions = candidates.groupBy("context").agg(
            F.max(F.struct("confidence", "prediction")).alias("best")
        )
        other_cols = actions.drop("form", "turns").columns
        return lookup_join(keyed, predictions, "context").select(
            *other_cols, "best.prediction", "best.confidence"
        )
