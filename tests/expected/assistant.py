"""Row-by-row reference implementations for entity extraction, searches and training examples."""

import re
from collections import defaultdict
from contextlib import suppress
from functools import cache
from statistics import fmean

import pytest

from tests.expected.domains import is_held_out
from tests.support import assert_same_rows, load_rows, to_tuples

ENTITY_MARKUP_PATTERN = re.compile(r"\[([^\[\]]+)\]\((\w+)\)", re.ASCII)
# Entity detection rates are only checked on logs with more than this many messages.
MIN_MESSAGES = 4000


@cache
def user_events(folder):
    return {
        row["event_id"]: row
        for row in load_rows(folder, "chat_events")
        if row["event"] == "user"
    }


def block_items(folder, kind):
    """Return `(block_id, line_number, name, item)` for each list item in blocks of `kind`, in block order."""
    return sorted(
        (block["block_id"], line_number, block["name"], line.strip(" ")[2:].strip(" "))
        for block in load_rows(folder, "bot_blocks")
        if block["kind"] == kind
        for line_number, line in enumerate((block["examples"] or "").split("\n"), 1)
        if line.strip(" ").startswith("- ")
    )


@cache
def entities_of(folder):
    """Map each user event ID to its sorted `(start, entity, value, canonical)` tuples."""
    formats = {
        "time": "99:99",
        "date": "9999-99-99|99999999|9999/99/99|99-99-9999|99/99/9999",
    }
    whole_word_regexes = {
        entity: fmt.replace("9", "[0-9]") for entity, fmt in formats.items()
    }
    for entity in ("borough", "cuisine"):
        terms = [
            item for _, _, name, item in block_items(folder, "lookup") if name == entity
        ]
        whole_word_regexes[entity] = (
            "|".join(map(re.escape, sorted(terms, key=len, reverse=True))) or "(?!)"
        )
    patterns = {
        entity: re.compile(rf"(?<!\w)(?:{regex})(?!\w)", re.IGNORECASE)
        for entity, regex in whole_word_regexes.items()
    }
    patterns |= {
        "integer_number": re.compile(r"\A[0-9]{1,3}\Z"),
        "phone_number": re.compile("[0-9]{10}"),
    }
    synonyms = {
        item.lower(): name
        for _, _, name, item in reversed(block_items(folder, "synonym"))
    }
    return {
        event_id: sorted(
            (match.start(), entity, match[0], synonyms.get(match[0].lower(), match[0]))
            for entity, pattern in patterns.items()
            for match in pattern.finditer(event["text"] or "")
        )
        for event_id, event in user_events(folder).items()
    }


def check_extract_entities(result, folder):
    expected = [
        (event_id, ordinal, entity, start, value, canonical)
        for event_id, entities in entities_of(folder).items()
        for ordinal, (start, entity, value, canonical) in enumerate(entities, 1)
    ]
    assert_same_rows(result, expected)


def check_answer_search_requests(result, folder):
    restaurants = load_rows(folder, "restaurants")
    expected = []
    for event_id, event in user_events(folder).items():
        if event["name"] in ("search_cuisine", "search_borough"):
            field, entities = (
                event["name"].removeprefix("search_"),
                entities_of(folder)[event_id],
            )
            if entities:
                term = entities[0][-1]
                oids = [
                    row["oid"]
                    for row in restaurants
                    if term.lower() in (row[field] or "").lower()
                ]
                answer = (
                    term,
                    "found" if oids else "none",
                    len(oids),
                    min(oids, default=None),
                )
            else:
                answer = None, "not_understood", None, None
            expected.append((event_id, field, *answer))
    assert_same_rows(result, expected)


def check_parse_training_examples(result, folder):
    expected = []
    for block_id, line_number, intent, item in block_items(folder, "intent"):
        entities = [
            (
                match[2],
                match[1],
                len(ENTITY_MARKUP_PATTERN.sub(r"\1", item[: match.start()])),
            )
            for match in ENTITY_MARKUP_PATTERN.finditer(item)
        ]
        expected.append(
            (
                block_id,
                line_number,
                intent,
                ENTITY_MARKUP_PATTERN.sub(r"\1", item),
                entities,
            )
        )
    assert_same_rows(result, expected)


def _messages(folder):
    return {
        event_id: event
        for event_id, event in user_events(folder).items()
        if event["text"] is not None
    }


def _held_out_labels(folder):
    return {
        event_id: event["name"]
        for event_id, event in _messages(folder).items()
        if event["name"] and is_held_out(event_id)
    }


def check_classify_intents(result, folder):
    messages = _messages(folder)
    rows = result.to_pylist()
    predictions_by_text = defaultdict(set)
    assert sorted(row["event_id"] for row in rows) == sorted(messages)
    for row in rows:
        confidence = row["confidence"]
        runner_up_confidence = row["runner_up_confidence"]
        assert (
            row["held_out"] == is_held_out(row["event_id"])
            and row["intent"] != row["runner_up"]
        )
        assert (
            0 <= runner_up_confidence <= confidence
            and confidence + runner_up_confidence <= 1 + 1e-12
        )
        assert row["fallback"] == (
            confidence < 0.3 or confidence - runner_up_confidence < 0.1
        )
        predictions_by_text[messages[row["event_id"]]["text"]].add(
            (row["intent"], confidence)
        )
    assert all(len(predictions) == 1 for predictions in predictions_by_text.values())
    labels = _held_out_labels(folder)
    num_correct = sum(row["intent"] == labels.get(row["event_id"]) for row in rows)
    assert num_correct >= (0.85 if len(labels) > 400 else 0.75) * len(labels)


def check_intent_model_report(result, folder):
    labels = list(_held_out_labels(folder).values())
    rows = result.to_pylist()
    class_rows = [row for row in rows if row["scope"] == "class"]
    assert all(row["support"] == labels.count(row["label"]) for row in class_rows)
    (overall,) = [row for row in rows if row["scope"] == "accuracy"]
    assert overall["support"] == len(labels) and overall["f1"] >= 0.75
    assert overall["f1"] == pytest.approx(
        sum(row["recall"] * row["support"] for row in class_rows) / len(labels)
    )


def check_tag_entities(result, folder):
    messages = _messages(folder)
    entities_by_event = dict(to_tuples(result))
    predictions_by_text = defaultdict(set)
    annotations = [
        (intent, match[2])
        for *_, intent, item in block_items(folder, "intent")
        for match in ENTITY_MARKUP_PATTERN.finditer(item)
    ]
    synonyms = {
        item.lower(): name
        for _, _, name, item in reversed(block_items(folder, "synonym"))
    }
    assert (
        result.num_rows == len(entities_by_event)
        and entities_by_event.keys() == messages.keys()
    )
    assert {
        entity for entities in entities_by_event.values() for entity, *_ in entities
    } <= {entity for _, entity in annotations}
    for event_id, entities in entities_by_event.items():
        text, previous_end = messages[event_id]["text"], 0
        predictions_by_text[text].add(entities)
        for _, start, value, canonical in entities:
            assert value and start >= previous_end and text.startswith(value, start)
            assert canonical == synonyms.get(value.lower(), value)
            previous_end = start + len(value)
    assert all(len(predictions) == 1 for predictions in predictions_by_text.values())

    if len(messages) > MIN_MESSAGES:
        intents = {
            key: event["name"]
            for key, event in messages.items()
            if event["text"] and event["name"]
        }
        expected_entities = [
            (key, (entity_type, start, *rest))
            for key in intents
            for start, entity_type, *rest in entities_of(folder)[key]
        ]
        assert (
            fmean(entity in entities_by_event[key] for key, entity in expected_entities)
            >= 0.85
        )
        help_topic_entity_types = [
            [entity for entity, *_ in entities_by_event[key]]
            for key in intents
            if intents[key] == "pick_help_topic"
        ]
        assert (
            fmean(
                "help_category" in entity_types
                for entity_types in help_topic_entity_types
            )
            >= 0.8
        )
        annotated_intents = dict(annotations)
        assert (
            fmean(
                bool(entities_by_event[key])
                for key in intents
                if intents[key] not in annotated_intents
            )
            <= 0.05
        )


def check_predict_next_actions(result, folder):
    actions = {
        row["event_id"]: row
        for row in load_rows(folder, "chat_events")
        if row["event"] == "action"
    }
    expected = [
        (event_id, is_held_out(row["sender_id"]), row["name"])
        for event_id, row in actions.items()
    ]
    assert_same_rows(result.select(["event_id", "held_out", "logged_action"]), expected)
    assert all(
        prediction and 0 < confidence <= 1
        for *_, prediction, confidence in to_tuples(result)
    )
    is_correct = [
        logged_action == prediction
        for _, held_out, logged_action, prediction, _ in to_tuples(result)
        if held_out
    ]
    assert len(is_correct) <= 400 or fmean(is_correct) >= 0.85


def check_search_restaurants_by_pattern(result, folder):
    searches = {
        (name, item)
        for *_, name, item in block_items(folder, "lookup")
        if name in ("cuisine", "borough")
    }
    slot_events = [
        row
        for row in load_rows(folder, "chat_events")
        if row["event"] == "slot" and row["text"]
    ]
    searches |= {
        ("name", row["text"])
        for row in slot_events
        if (row["name"] or "").startswith("restaurant_name")
    }
    searches |= {
        ("cuisine", "^(noodle|grill) *$"),
        ("borough", "^tessel$"),
        ("name", "caf[eé]$"),
    }
    restaurants = load_rows(folder, "restaurants")
    expected = []
    for field, pattern in searches:
        with suppress(re.error):
            search = re.compile(pattern, re.IGNORECASE).search
            matches = [
                row
                for row in restaurants
                if row[field] is not None and search(row[field])
            ]
            expected += [
                (field, pattern, row["oid"], row["name"], len(matches))
                for row in matches
            ]
    assert_same_rows(result, expected)
