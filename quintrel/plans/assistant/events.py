"""Schema and helpers for the chat event log.

Delivery is at-least-once, so rows with the same `event_id` are duplicates, and rows may arrive late. `EVENT_ORDER`
orders each sender's events. All anonymous visitors share one `sender_id`, which skews that key, so no step may sort
all of a sender's events in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.operators.sessions import activity_spans, merge_spans
from quintrel.runtime.sizing import repartition_if_small

EVENT_SCHEMA = (
    "event_id bigint, sender_id string, ts timestamp_ntz, event string, name string, text string, "
    "intent_ranking array<struct<name: string, confidence: double>>"
)
EVENT_ORDER = ("ts", "event_id")
SESSION_GAP = timedelta(minutes=60)


def is_event(event_type: str, *names: str) -> Column:
    """Return a predicate matching events of `event_type`, restricted to `names` if any are given."""
    matches_type = F.col("event") == event_type
    return matches_type & F.col("name").isin(*names) if names else matches_type


def distinct_events(
    events: DataFrame, condition: Column, *columns: str | Column
) -> DataFrame:
    """Filter events by `condition` and deduplicate them. Only `event_id` and `columns` are shuffled and returned."""
    return repartition_if_small(
        events.filter(condition).select("event_id", *columns), "event_id"
    ).distinct()


def user_messages(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Return `(event_id, text)` and `columns` for the deduplicated user events with non-null text."""
    return distinct_events(
        events, is_event("user") & F.col("text").isNotNull(), "text", *columns
    )


def slot_change(slot: str, value_col: str) -> Column:
    """Return a struct holding `value_col` if the event sets `slot`, a struct holding null on a reset, else null."""
    sets_slot = is_event("slot", slot)
    return F.when(
        sets_slot | is_event("reset_slots"),
        F.struct(F.when(sets_slot, F.col(value_col)).alias("value")),
    )


def partial_sessions(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into partial sessions: `(sender_id, first_ts, last_ts, events, messages)`."""
    count_conditions = {"events": F.lit(True), "messages": is_event("user")}
    return activity_spans(events, "sender_id", SESSION_GAP, count_conditions).drop(
        "slot"
    )


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge the output of `partial_sessions` into `(sender_id, session_start, session_end, events, messages)`."""
    return merge_spans(spans, "sender_id", SESSION_GAP, ["events", "messages"])
