"""Assistant reports over a folder with the tables `chat_events`, `bot_blocks`, `restaurants` and `reservations`.

Reports that run a job write its output to the session's scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quintrel.plans.assistant import (
    answers,
    dialogue,
    entities,
    forms,
    jobs,
    slot_state,
    wording,
)
from quintrel.plans.assistant.events import (
    partial_sessions,
    distinct_events,
    user_messages,
    merge_sessions,
)
from quintrel.plans.assistant.logged_intents import fallback_decisions, labelled_cases
from quintrel.plans.restaurants.directory import TermSearch, resolve_fragments
from quintrel.plans.restaurants.reviews import (
    latest_reviews_containing,
    review_pages_containing,
)
from quintrel.runtime.workspace import scratch_path
from quintrel.sources.tables import read_table, table_path
from quintrel.streaming.bookings import take_bookings
from quintrel.streaming.ranking import follow_ranking
from quintrel.streaming.sessions import follow_sessions
from quintrel.streaming.slots import follow_slots

EVENTS = "chat_events"
BLOCKS = "bot_blocks"
RESTAURANTS = "restaurants"
RESERVATIONS = "reservations"
DEFAULT_SEARCH_PATTERNS = (
    "cuisine=^(noodle|grill) *$",
    "borough=^tessel$",
    "name=caf[eé]$",
)


def _read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def _job_paths(spark: SparkSession, folder: str, *names: str) -> list[str]:
    """Return the paths of a job's input tables, followed by a new scratch path for its output."""
    return [
        *(table_path(folder, name) for name in names),
        scratch_path(spark, "assistant"),
    ]


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return user_messages(read_table(spark, folder, EVENTS))


def _read_labelled_cases(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_cases(read_table(spark, folder, EVENTS))


def pattern_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each message contains a time, date, small integer, phone number, known borough or known cuisine."""
    return entities.pattern_flags(
        _read_messages(spark, folder),
        entities.entity_patterns(read_table(spark, folder, BLOCKS)),
    )


def extract_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the entities from each message, with their offsets and canonical values."""
    return entities.find_entities(
        _read_messages(spark, folder), read_table(spark, folder, BLOCKS)
    ).dropna(subset="ordinal")


def tag_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tagger and tag the entities in each message, including those that match no pattern or term list."""
    return jobs.train_entity_tagger(spark, *_job_paths(spark, folder, EVENTS, BLOCKS))


def lexical_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's tokens with their position, digit and case flags, and their neighbours' case flags."""
    return wording.token_shapes(_read_messages(spark, folder))


def message_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message as a lower-cased bag of words, with each word's document frequency."""
    return wording.word_counts(_read_messages(spark, folder))


def message_char_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Build the vocabulary of within-word character 1- to 4-grams across all messages."""
    return jobs.count_message_ngrams(spark, *_job_paths(spark, folder, EVENTS))


def classify_intents(spark: SparkSession, folder: str) -> DataFrame:
    """Train an intent model and predict the top two intents for each message."""
    return jobs.train_intents(spark, *_job_paths(spark, folder, EVENTS, BLOCKS))


def flag_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return all messages, flagging those whose logged intent scores are too low or too close to act on."""
    return fallback_decisions(read_table(spark, folder, EVENTS))


def validate_slot_values(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and normalise each value that a guest entered in a form."""
    return forms.slot_outcomes(*_read_tables(spark, folder, EVENTS, RESTAURANTS))


def search_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Find the restaurants that match each cuisine or borough term known to the assistant."""
    restaurants, blocks = _read_tables(spark, folder, RESTAURANTS, BLOCKS)
    return TermSearch(restaurants, answers.known_search_terms(blocks)).matches()


def search_restaurants_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Find the restaurants that match each known term, user-entered name and default pattern, treated as a regex."""
    return jobs.search_by_patterns(
        spark,
        *_job_paths(spark, folder, EVENTS, BLOCKS, RESTAURANTS),
        DEFAULT_SEARCH_PATTERNS
    )


def find_restaurant_by_fragment(spark: SparkSession, folder: str) -> DataFrame:
    """For each full or partial name that guests entered, find the first restaurant whose name contains it."""
    restaurants, events = _read_tables(spark, folder, RESTAURANTS, EVENTS)
    return resolve_fragments(restaurants, answers.requested_name_fragments(events))


def latest_reviews_by_fragment(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested name fragment, return the five latest reviews across restaurants whose name contains it."""
    restaurants, events = _read_tables(spark, folder, RESTAURANTS, EVENTS)
    return latest_reviews_containing(
        restaurants, answers.requested_name_fragments(events)
    )


def all_reviews_by_fragment(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested name fragment, return all reviews across restaurants whose name contains it, newest first."""
    restaurants, events = _read_tables(spark, folder, RESTAURANTS, EVENTS)
    return review_pages_containing(
        restaurants, answers.requested_name_fragments(events)
    )


def answer_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the search term and match count for each cuisine or borough search request."""
    return jobs.answer_searches(
        spark, *_job_paths(spark, folder, EVENTS, BLOCKS, RESTAURANTS)
    )


def answer_info_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each info request with the restaurant's details, if its name is registered."""
    return answers.info_answers(*_read_tables(spark, folder, EVENTS, RESTAURANTS))


def answer_review_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each review request with the restaurant's five latest reviews."""
    return answers.review_answers(*_read_tables(spark, folder, EVENTS, RESTAURANTS))


def answer_booking_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each request with the active or past bookings for its phone number, as of the request time."""
    return answers.booking_answers(*_read_tables(spark, folder, EVENTS, RESERVATIONS))


def post_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's reviews after appending those submitted in chat."""
    return jobs.store_reviews(
        spark, *_job_paths(spark, folder, EVENTS, RESTAURANTS)
    ).select("oid", "added", "reviews")


def replace_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's reviews after overwriting them with those submitted in chat, if it has any."""
    merged = jobs.store_reviews(
        spark, *_job_paths(spark, folder, EVENTS, RESTAURANTS), replace=True
    )
    return merged.select("oid", "replaced", "dropped", "reviews")


def rule_expected_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each logged action with the action expected by the dialogue rules."""
    return dialogue.evaluate_rules(*_read_tables(spark, folder, EVENTS, BLOCKS))


def story_expected_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each logged action with the action expected by a training story with the same history."""
    return dialogue.evaluate_stories(*_read_tables(spark, folder, EVENTS, BLOCKS))


def predict_next_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Train a next-action model and compare each logged action with its prediction from the previous five turns."""
    return jobs.train_action_model(spark, *_job_paths(spark, folder, EVENTS, BLOCKS))


def dialogue_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare logged sessions with the test dialogues that have the same intents, and report where they diverge."""
    return dialogue.evaluate_conformance(*_read_tables(spark, folder, EVENTS, BLOCKS))


def chat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise the full event log by sender in a single batch, for backfills."""
    events = distinct_events(
        read_table(spark, folder, EVENTS), F.lit(True), "sender_id", "ts", "event"
    )
    return merge_sessions(partial_sessions(events))


def conversation_states(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sender's filled slots, active form and next slot from the full event log in a single batch."""
    events, blocks, restaurants = _read_tables(
        spark, folder, EVENTS, BLOCKS, RESTAURANTS
    )
    latest_by_sender = slot_state.latest_events(
        forms.with_slot_value(events.drop("intent_ranking"), restaurants)
    )
    return slot_state.form_state(
        latest_by_sender, slot_state.required_slots(blocks)
    ).drop("latest")


def booking_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Build all booking submissions from the full event log in a single batch, without storing them."""
    events, restaurants = _read_tables(spark, folder, EVENTS, RESTAURANTS)
    history = forms.form_events(events, restaurants, forms.BOOKING_FORM)
    return forms.to_reservations(
        forms.build_submissions(history, restaurants, forms.BOOKING_FORM)
    )


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sender's sessions once the event stream has caught up."""
    return follow_sessions(spark, *_job_paths(spark, folder, EVENTS))


def stream_slot_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sender's filled slots, active form and next slot once the event stream has caught up."""
    return follow_slots(spark, *_job_paths(spark, folder, EVENTS, BLOCKS, RESTAURANTS))


def stream_restaurant_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranking of restaurant names, including chat reviews, once the event stream has caught up."""
    return follow_ranking(spark, *_job_paths(spark, folder, EVENTS, RESTAURANTS))


def book_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all booking submissions, stored or rejected, once the event stream has caught up."""
    return take_bookings(
        spark, *_job_paths(spark, folder, EVENTS, RESTAURANTS, RESERVATIONS)
    )
