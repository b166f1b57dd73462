"""Answer all logged requests in batch by joining them with the restaurant and reservation tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join
from quintrel.operators.ordering import with_running_aggregates
from quintrel.plans.assistant.entities import SHAPE_PATTERNS, find_entities
from quintrel.plans.assistant.events import (
    EVENT_ORDER,
    distinct_events,
    is_event,
    slot_change,
)
from quintrel.plans.assistant.forms import RESTAURANT_SLOT_PREFIX
from quintrel.plans.assistant.training_data import block_items
from quintrel.plans.restaurants.directory import (
    SEARCH_FIELDS,
    TermSearch,
    first_by_name,
    flatten_restaurants,
)
from quintrel.plans.restaurants.reservations import count_bookings
from quintrel.plans.restaurants.reviews import latest_reviews
from quintrel.runtime.workspace import materialize

# Intents, slots and actions that identify a request in the event log.
SEARCH_INTENTS = {"search_cuisine": "cuisine", "search_borough": "borough"}
INFO_SLOT = "restaurant_name_info"
REVIEW_LIST_SLOT = "restaurant_name_review_list"
BOOKING_ACTIONS = {
    "action_get_active_reservations": "active",
    "action_get_past_reservations": "past",
}
REMEMBERED_PHONE_SLOT = "cache_phone_number"


def _lookup_terms(blocks: DataFrame) -> DataFrame:
    return (
        block_items(blocks, "lookup")
        .filter(F.col("name").isin(*SEARCH_FIELDS))
        .selectExpr("name AS field", "item")
    )


def _filter_name_slot_events(events: DataFrame) -> DataFrame:
    return events.filter(
        is_event("slot")
        & F.col("name").startswith(RESTAURANT_SLOT_PREFIX)
        & (F.col("text") != "")
    )


def known_search_terms(blocks: DataFrame) -> DataFrame:
    """Return the distinct lowercased `(field, term)` pairs from the cuisine and borough lookups."""
    return (
        _lookup_terms(blocks).select("field", F.lower("item").alias("term")).distinct()
    )


def requested_name_fragments(events: DataFrame) -> DataFrame:
    """Return each distinct lowercased `fragment` that a user entered as a restaurant name."""
    return (
        _filter_name_slot_events(events)
        .select(F.lower("text").alias("fragment"))
        .distinct()
    )


def search_patterns(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return `(field, pattern)` for lookup terms and user-entered names, without normalization."""
    return (
        _lookup_terms(blocks)
        .union(_filter_name_slot_events(events).select(F.lit("name"), "text"))
        .toDF("field", "pattern")
    )


def search_answers(
    events: DataFrame, blocks: DataFrame, restaurants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the outcome of each cuisine or borough request, and the matching restaurants per distinct field and term.

    The search term is the first entity in the message, regardless of its type.
    """
    search_events = distinct_events(
        events, is_event("user", *SEARCH_INTENTS), F.col("name").alias("field"), "text"
    )
    requests = materialize(
        find_entities(search_events.replace(SEARCH_INTENTS, subset="field"), blocks)
        .filter(F.coalesce("ordinal", F.lit(1)) == 1)
        .select("event_id", "field", "canonical", F.lower("canonical").alias("term"))
    )
    search = TermSearch(restaurants, requests.select("field", "term").distinct())
    has_term = F.col("term").isNotNull()
    outcome = (
        F.when(~has_term, "not_understood")
        .when(F.col("matches").isNull(), "none")
        .otherwise("found")
    )
    answers = lookup_join(requests, search.totals(), ["field", "term"]).select(
        "event_id",
        "field",
        F.col("canonical").alias("term"),
        outcome.alias("outcome"),
        F.when(has_term, F.zeroifnull("matches")).alias("matches"),
        "first_oid",
    )
    return answers, search.matches()


def _restaurant_name_requests(events: DataFrame, slot: str) -> DataFrame:
    is_slot_set = is_event("slot", slot) & F.col("text").isNotNull()
    return distinct_events(events, is_slot_set, F.lower("text").alias("name_key"))


def info_answers(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return details of the first restaurant, if any, that exactly matches each requested name, ignoring case."""
    detail_cols = [
        "oid",
        "name",
        "borough",
        "cuisine",
        "address_line",
        "longitude",
        "latitude",
    ]
    answers = lookup_join(
        _restaurant_name_requests(events, INFO_SLOT),
        first_by_name(flatten_restaurants(restaurants), detail_cols),
        "name_key",
    )
    return answers.select(
        "event_id", F.col("restaurant").isNotNull().alias("registered"), "restaurant.*"
    )


def review_answers(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the latest reviews across all branches for each requested restaurant name."""
    requests = _restaurant_name_requests(events, REVIEW_LIST_SLOT)
    return lookup_join(requests, latest_reviews(restaurants), "name_key", "inner").drop(
        "name_key"
    )


def booking_answers(events: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return the count and date range of active or past bookings as of each request's timestamp.

    The phone number comes from the sender's latest message. Requests for past bookings fall back to the
    number cached by the assistant.
    """
    is_phone_slot = is_event("slot", REMEMBERED_PHONE_SLOT)
    event_filter = (
        is_event("action", *BOOKING_ACTIONS)
        | is_event("user")
        | is_phone_slot
        | is_event("reset_slots")
    )
    phone = F.when(is_phone_slot, F.col("text")).otherwise(
        F.regexp_substr("text", F.lit(SHAPE_PATTERNS["phone_number"]))
    )
    history = distinct_events(
        events, event_filter, "sender_id", "ts", "event", "name", phone.alias("phone")
    )
    latest = {
        "typed": F.when(is_event("user"), F.struct("phone")),
        "kept": slot_change(REMEMBERED_PHONE_SLOT, "phone"),
    }
    phone_number = F.coalesce(
        "typed.phone", F.when(F.col("name") == "past", F.col("kept.value"))
    )
    requests = materialize(
        with_running_aggregates(history, ["sender_id"], EVENT_ORDER, latest=latest)
        .filter(is_event("action"))
        .replace(BOOKING_ACTIONS, subset="name")
        .select(
            "event_id",
            "ts",
            F.col("name").alias("status"),
            phone_number.alias("phone_number"),
        )
    )
    return count_bookings(requests, reservations).select(
        "event_id", "status", "phone_number", "bookings", "first_date", "last_date"
    )
