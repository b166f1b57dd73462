"""The intent predictions that the production model logged with each message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.rankings import sort_by_confidence, deduplicate_by_name
from quintrel.plans.assistant.events import distinct_events, is_event

# Minimum confidence and margin over the runner-up required for the assistant to act on a prediction.
MIN_CONFIDENCE = 0.3
MIN_MARGIN = 0.1
FALLBACK_INTENT = "nlu_fallback"


def fallback_reason(confidence: Column, margin: Column) -> Column:
    """Return why the top prediction is rejected ('unranked', 'low' or 'ambiguous'), or null if it is accepted."""
    return (
        F.when(confidence.isNull(), "unranked")
        .when(confidence < MIN_CONFIDENCE, "low")
        .when(margin < MIN_MARGIN, "ambiguous")
    )


def fallback_decisions(events: DataFrame) -> DataFrame:
    """Return each user event's top logged prediction and its final intent after applying the fallback thresholds."""
    top = F.get("ranking", 0)
    runner_up = F.get("ranking", 1)
    return (
        distinct_events(
            events,
            is_event("user"),
            sort_by_confidence(F.col("intent_ranking")).alias("ranking"),
        )
        .select(
            "event_id",
            top["name"].alias("top_intent"),
            top["confidence"].alias("confidence"),
            (top["confidence"] - runner_up["confidence"]).alias("margin"),
        )
        .withColumn("reason", fallback_reason(F.col("confidence"), F.col("margin")))
        .withColumn(
            "intent",
            F.when(F.col("reason").isNull(), F.col("top_intent")).otherwise(
                FALLBACK_INTENT
            ),
        )
    )


def labelled_cases(events: DataFrame) -> DataFrame:
    """Return `(actual, predicted, ranking)` for the user events that have a label and a valid prediction."""
    is_labelled = is_event("user") & F.col("name").isNotNull()
    ranked = distinct_events(
        events,
        is_labelled,
        "name",
        sort_by_confidence(F.col("intent_ranking")).alias("ranking"),
    )
    return ranked.filter(F.size("ranking") > 0).select(
        F.col("name").alias("actual"),
        F.get("ranking", 0)["name"].alias("predicted"),
        deduplicate_by_name(F.col("ranking")).alias("ranking"),
    )
