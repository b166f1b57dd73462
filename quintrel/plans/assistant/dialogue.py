"""Validate the assistant's logged actions against its rules, stories and test dialogues.

A turn is a user or action event represented as `struct<event, name>`. Histories and definitions are both converted
to arrays of turns and matched with an equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join
from quintrel.operators.ordering import (
    with_running_aggregates,
    top_n_per_group,
    with_preceding_values,
)
from quintrel.operators.sessions import assign_sessions
from quintrel.plans.assistant.events import (
    EVENT_ORDER,
    SESSION_GAP,
    distinct_events,
    is_event,
)
from quintrel.runtime.sizing import num_partitions_for_rows
from quintrel.runtime.workspace import materialize
from quintrel.sources.definitions import NO_ACTIVE_FORM

SESSION = ("sender_id", "session_start")


def _is_turn() -> Column:
    return is_event("user") | is_event("action")


def as_turn() -> Column:
    return F.struct("event", "name")


def numbered_turns(events: DataFrame) -> DataFrame:
    """Return deduplicated turns with a per-sender sequence number (`turn`) and the active form's name (`form`)."""
    timeline = with_running_aggregates(
        distinct_events(
            events,
            _is_turn() | is_event("active_loop"),
            "sender_id",
            "ts",
            "event",
            "name",
        ),
        ["sender_id"],
        EVENT_ORDER,
        sums={"turn": _is_turn().cast("int")},
        latest={"form": F.when(is_event("active_loop"), F.struct("name"))},
    )
    return timeline.filter(_is_turn()).withColumn("form", F.col("form.name"))


def _definitions_with_step_bound(blocks: DataFrame, kind: str) -> tuple[DataFrame, int]:
    """Return the blocks of the given kind and an upper bound on their step count."""
    definitions = blocks.filter(F.col("kind") == kind)
    return definitions, definitions.agg(F.max(F.array_size("steps"))).first()[0] or 1


def _has_no_null_names(turns: Column) -> Column:
    """Check that all turns are named. Joins treat nulls inside arrays as equal, but unnamed steps must not match."""
    return F.forall(turns, lambda turn: turn["name"].isNotNull())


def _expected_actions(definitions: DataFrame) -> DataFrame:
    """Return `(history, block_id, active_loop, expected_action)` for each action step that has preceding steps."""
    steps = definitions.select("*", F.posexplode("steps").alias("length", "step"))
    return (
        steps.filter((F.col("length") > 0) & (F.col("step.event") == "action"))
        .select(
            F.slice("steps", 1, F.col("length")).alias("history"),
            "block_id",
            "active_loop",
            F.col("step.name").alias("expected_action"),
        )
        .filter(_has_no_null_names(F.col("history")))
    )


def _compare_with_expected(actions: DataFrame) -> DataFrame:
    matches_expected = F.coalesce(
        F.col("name") == F.col("best.expected_action"), F.lit(False)
    )
    return actions.select(
        "event_id",
        F.col("name").alias("logged_action"),
        "best.block_id",
        "best.expected_action",
        F.when(F.col("best").isNotNull(), matches_expected).alias("conforms"),
    )


def evaluate_rules(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Check each action against the rule that matches the active form and the longest suffix of preceding turns."""
    rules, max_steps = _definitions_with_step_bound(blocks, "rule")
    recent_turns = F.col("recent")
    suffixes = F.transform(
        recent_turns, lambda _, start: F.slice(recent_turns, start + 1, max_steps)
    )
    num_tasks = num_partitions_for_rows(events.sparkSession, events.count() * max_steps)
    action_contexts = (
        with_preceding_values(
            numbered_turns(events),
            ["sender_id"],
            "turn",
            as_turn(),
            max_steps,
            "recent",
            tasks=num_tasks,
        )
        .filter(is_event("action"))
        .select("event_id", "name", "form", F.explode_outer(suffixes).alias("history"))
    )
    rule_form = F.col("active_loop")
    form = F.col("form")
    form_matches = (
        F.when(rule_form.isNull(), True)
        .when(rule_form == NO_ACTIVE_FORM, form.isNull())
        .otherwise(rule_form == form)
    )
    # Compute the length on the rule side of the join so `history` is pruned before the matches are sorted.
    rule_actions = _expected_actions(rules).withColumn("order", -F.size("history"))
    candidate = F.struct("order", "block_id", "expected_action")
    return _compare_with_expected(
        lookup_join(action_contexts, rule_actions, "history")
        .groupBy("event_id", "name")
        .agg(
            F.min(
                F.when(F.col("block_id").isNotNull() & form_matches, candidate)
            ).alias("best")
        )
    )


def _session_turns(events: DataFrame) -> DataFrame:
    turns = distinct_events(events, _is_turn(), "sender_id", "ts", "event", "name")
    return materialize(assign_sessions(turns, events, "sender_id", SESSION_GAP))


def evaluate_stories(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Check each action against the first story that has the session's preceding turns as an exact prefix.

    A story cannot match beyond its own length, so only the first `max_steps` turns of each session are sorted.
    """
    stories, max_steps = _definitions_with_step_bound(blocks, "story")
    first_story = F.min(F.struct("block_id", "expected_action"))
    story_by_history = (
        _expected_actions(stories).groupBy("history").agg(first_story.alias("best"))
    )
    turns = _session_turns(events)
    history_window = (
        Window.partitionBy(*SESSION)
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    session_prefixes = top_n_per_group(turns, SESSION, EVENT_ORDER, max_steps).select(
        "event_id", F.collect_list(as_turn()).over(history_window).alias("history")
    )
    story_matches = lookup_join(
        session_prefixes, story_by_history, "history", "inner"
    ).drop("history")
    return _compare_with_expected(
        turns.filter(is_event("action")).join(story_matches, "event_id", "left")
    )


def _collect_first_turns(turns: DataFrame, limit: int, output_col: str) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("rank", as_turn().alias("turn")))
    )["turn"]
    return (
        top_n_per_group(turns, SESSION, EVENT_ORDER, limit)
        .groupBy(*SESSION)
        .agg(sorted_turns.alias(output_col))
    )


def evaluate_conformance(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compare each session to every test dialogue with the same user intents and report the first mismatch.

    Comparisons need at most one turn more than the longest test, so longer sessions are not collected in full.
    """
    tests, max_steps = _definitions_with_step_bound(blocks, "test")
    test_cases = tests.select(
        "block_id",
        F.col("name").alias("test"),
        "steps",
        F.filter("steps", lambda step: step["event"] == "user").alias("intents"),
    ).filter(_has_no_null_names(F.col("intents")))
    turns = _session_turns(events)
    session_intents = _collect_first_turns(
        turns.filter(is_event("user")), max_steps + 1, "intents"
    )
    candidates = lookup_join(session_intents, test_cases, "intents", "inner")
    step_matches = F.zip_with(
        "steps",
        "turns",
        lambda step, turn: step["name"].isNotNull() & step.eqNullSafe(turn),
    )
    first_mismatch = F.col("first_miss")
    return (
        candidates.join(
            _collect_first_turns(turns, max_steps + 1, "turns"), list(SESSION)
        )
        .withColumn(
            "first_miss",
            F.nullifzero(F.array_position(step_matches, False)).cast("int"),
        )
        .select(
            *SESSION,
            "block_id",
            "test",
            first_mismatch.isNull().alias("passed"),
            first_mismatch,
            F.get("steps", first_mismatch - 1)["name"].alias("expected"),
            F.get("turns", first_mismatch - 1)["name"].alias("logged"),
        )
    )
