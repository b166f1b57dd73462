"""Validate the slot values that guests enter, and collect the slots of each submitted form."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.functions.validation import (
    valid_date,
    valid_length,
    valid_positive_int,
    valid_score,
    valid_time,
)
from quintrel.operators.joins import lookup_join
from quintrel.operators.ordering import with_running_aggregates
from quintrel.plans.assistant.events import (
    EVENT_ORDER,
    distinct_events,
    is_event,
    slot_change,
)
from quintrel.plans.restaurants.directory import first_by_name, registered_names
from quintrel.plans.restaurants.reviews import POSTED_DATE

RESTAURANT_SLOT_PREFIX = "restaurant_name"
PHONE_LENGTH = 10


@dataclass(frozen=True)
class Form:
    """A form definition: the `action` that submits it, and its required restaurant name and detail slots."""

    action: str
    restaurant_slot: str
    details: tuple[str, ...]

    @property
    def slots(self) -> tuple[str, ...]:
        return (self.restaurant_slot, *self.details)


BOOKING_FORM = Form(
    "action_reserve_table",
    "restaurant_name_reservation",
    ("people_number", "date", "time", "allergies", "name", "phone_number"),
)
REVIEW_FORM = Form(
    "action_review_restaurant",
    "restaurant_name_review",
    ("name_review", "score_review", "review_body"),
)


def with_slot_value(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add `value`: a slot event's validated, normalised text, or null. Slots without a rule accept any text."""
    slot, text = F.col("name"), F.col("text")
    is_restaurant_slot = slot.startswith(RESTAURANT_SLOT_PREFIX)
    value = (
        F.when(is_restaurant_slot, F.when(F.col("registered"), text))
        .when(slot == "people_number", valid_positive_int(text))
        .when(slot == "phone_number", valid_length(text, PHONE_LENGTH))
        .when(slot == "time", valid_time(text))
        .when(slot == "date", valid_date(text, F.col("ts").cast("date")))
        .when(slot == "score_review", valid_score(text))
        .otherwise(text)
    )
    keyed_events = events.withColumn(
        "name_key", F.when(is_restaurant_slot, F.lower(text))
    )
    name_lookup = registered_names(restaurants).withColumn("registered", F.lit(True))
    return lookup_join(keyed_events, name_lookup, "name_key").select(
        *events.columns, F.when(is_event("slot"), value).alias("value")
    )


def slot_outcomes(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return `(event_id, slot, value, outcome)` per slot event, where `outcome` is 'cleared', 'valid' or 'invalid'."""
    slot_events = with_slot_value(
        distinct_events(events, is_event("slot"), "ts", "event", "name", "text"),
        restaurants,
    )
    outcome = (
        F.when(F.col("text").isNull(), "cleared")
        .when(F.col("value").isNull(), "invalid")
        .otherwise("valid")
    )
    return slot_events.select(
        "event_id", F.col("name").alias("slot"), "value", outcome.alias("outcome")
    )


def form_events(events: DataFrame, restaurants: DataFrame, form: Form) -> DataFrame:
    """Return the deduplicated events that fill, reset or submit a form, with a validated `value` replacing `text`."""
    is_form_event = (
        is_event("slot", *form.slots)
        | is_event("reset_slots")
        | is_event("action", form.action)
    )
    filtered_events = distinct_events(
        events, is_form_event, "sender_id", "ts", "event", "name", "text"
    )
    return with_slot_value(filtered_events, restaurants).drop("text")


def build_submissions(
    history: DataFrame, restaurants: DataFrame, form: Form
) -> DataFrame:
    """Build one row per submit action in the output of `form_events`, with the slot values as of that action.

    `missing` lists the empty slots and `complete` is true if there are none. `restaurant` is the first match by name.
    """
    changes = {f"slot_{slot}": slot_change(slot, "value") for slot in form.slots}
    submissions = (
        with_running_aggregates(history, ["sender_id"], EVENT_ORDER, latest=changes)
        .filter(is_event("action"))
        .select(
            *EVENT_ORDER,
            "sender_id",
            *[F.col(f"slot_{slot}.value").alias(slot) for slot in form.slots],
        )
        .withColumn(
            "missing",
            F.array_compact(
                F.array(*[F.when(F.col(slot).isNull(), slot) for slot in form.slots])
            ),
        )
        .withColumns(
            {
                "complete": F.size("missing") == 0,
                "name_key": F.lower(form.restaurant_slot),
            }
        )
    )
    return lookup_join(
        submissions,
        first_by_name(restaurants, ["oid", "restaurant_id", "name"]),
        "name_key",
    ).drop("name_key", "branches")


def to_reservations(submissions: DataFrame) -> DataFrame:
    """Map booking submissions to reservation columns. `stored` flags the complete ones, which become reservations."""
    return submissions.select(
        "event_id",
        F.col("complete").alias("stored"),
        "missing",
        "restaurant.restaurant_id",
        F.col("restaurant.name").alias("restaurant_name"),
        *BOOKING_FORM.details,
    )


def to_reviews(submissions: DataFrame) -> DataFrame:
    """Return `(oid, review)` and the `EVENT_ORDER` sort keys for each complete review submission."""
    review = F.struct(
        F.col("score_review").cast("int").alias("score"),
        F.col("review_body").alias("body"),
        F.date_format(F.col("ts").cast("date"), POSTED_DATE).alias("date_review"),
        F.col("name_review").alias("name"),
    )
    return submissions.filter("complete").select(
        "restaurant.oid", *EVENT_ORDER, review.alias("review")
    )
