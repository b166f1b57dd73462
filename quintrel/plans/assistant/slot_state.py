"""The form state of every conversation: filled slots, active form and the next slot to ask for.

A sender's state depends only on the latest event for each slot and the latest event of each other type. Selecting
these is order-independent and idempotent, and runs as a partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join
from quintrel.plans.assistant.events import EVENT_ORDER, is_event

STATE_SCHEMA = (
    "sender_id string, slots array<struct<slot: string, value: string>>, active_form string, next_slot string, "
    "last_ts timestamp_ntz, "
    "latest array<struct<ts: timestamp_ntz, event_id: bigint, event: string, name: string, value: string>>"
)


def required_slots(blocks: DataFrame) -> DataFrame:
    """Return `(active_form, required)`: each form's slots in prompt order, taken from its first definition."""
    forms = blocks.filter(F.col("kind") == "form").groupBy(
        F.col("name").alias("active_form")
    )
    return forms.agg(F.min_by("steps.name", "block_id").alias("required"))


def latest_events(events: DataFrame) -> DataFrame:
    """Return `(sender_id, latest)`: the latest event for each slot and each other event type, newest first.

    `events` must have a validated `value` column.
    """
    return (
        events.groupBy("sender_id", "event", F.when(is_event("slot"), F.col("name")))
        .agg(F.max(F.struct(*EVENT_ORDER, "event", "name", "value")).alias("last"))
        .groupBy("sender_id")
        .agg(F.sort_array(F.collect_list("last"), asc=False).alias("latest"))
    )


def form_state(latest_by_sender: DataFrame, forms: DataFrame) -> DataFrame:
    """Build `STATE_SCHEMA` rows from the outputs of `latest_events` and `required_slots`."""
    latest = F.col("latest")

    def index_of(event_type: str) -> Column:
        return (
            F.nullifzero(F.array_position(latest["event"], event_type)).cast("int") - 1
        )

    since_reset = F.slice(
        latest, 1, F.coalesce(index_of("reset_slots"), F.size(latest))
    )
    filled = F.filter(
        since_reset,
        lambda event: event["name"].isNotNull() & event["value"].isNotNull(),
    )
    slots = F.transform(
        filled,
        lambda event: F.struct(
            event["name"].alias("slot"), event["value"].alias("value")
        ),
    )
    state = latest_by_sender.withColumns(
        {
            "slots": F.sort_array(slots),
            "active_form": F.get(latest, index_of("active_loop"))["name"],
            "last_ts": F.get(latest, 0)["ts"],
        }
    )
    missing_slots = F.array_except("required", "slots.slot")
    return lookup_join(state, forms, "active_form").select(
        "sender_id",
        "slots",
        "active_form",
        F.get(missing_slots, 0).alias("next_slot"),
        "last_ts",
        "latest",
    )
