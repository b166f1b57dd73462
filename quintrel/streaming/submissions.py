"""Streaming form submissions, including updates to already submitted forms caused by late events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join
from quintrel.plans.assistant.events import EVENT_ORDER, is_event
from quintrel.plans.assistant.forms import Form, form_events, build_submissions
from quintrel.runtime.concurrency import run_concurrently
from quintrel.runtime.workspace import materialize
from quintrel.streaming.batches import KeyedTable, by_bucket, by_week

_FORM_EVENT_SCHEMA = "event_id bigint, sender_id string, ts timestamp_ntz, event string, name string, value string, day date"
_DAILY_SLOT_KEYS = ["sender_id", "day", "event", "name"]


def changed_submissions(
    batch: DataFrame, batch_id: int, restaurants: DataFrame, form: Form, state_dir: str
) -> DataFrame:
    """Return the `build_submissions` rows that a batch adds or may have changed.

    Maintains two tables under `state_dir`: a log of the form's events by date, and daily snapshots of each slot's
    latest event by sender. Each sender's events are replayed from the date of its earliest new event. The snapshots
    provide the slot state at the start of that date and the dates to read from the log (usually just one).
    """
    spark = batch.sparkSession
    event_log = KeyedTable(
        spark,
        f"{state_dir}/journal",
        _FORM_EVENT_SCHEMA,
        ["sender_id", "day", "event_id"],
        by_week("day"),
    )
    daily_snapshots = KeyedTable(
        spark,
        f"{state_dir}/closings",
        _FORM_EVENT_SCHEMA,
        _DAILY_SLOT_KEYS,
        by_bucket("sender_id"),
    )
    new_events = materialize(
        form_events(batch, restaurants, form).withColumn(
            "day", F.col("ts").cast("date")
        )
    )
    replay_events = history = new_events
    if batch_id > 0:
        start_dates = new_events.groupBy("sender_id").agg(F.min("day").alias("since"))
        stored_snapshots = materialize(
            lookup_join(
                daily_snapshots.read(before=batch_id, keys=start_dates),
                start_dates,
                "sender_id",
            )
        )
        replay_keys = stored_snapshots.filter(F.col("day") >= F.col("since")).select(
            "sender_id", "day"
        )
        replay_events = materialize(
            new_events.unionByName(
                event_log.read(before=batch_id, keys=replay_keys)
            ).distinct()
        )
        prior_state = stored_snapshots.filter(
            (F.col("day") < F.col("since")) & ~is_event("action")
        )
        history = replay_events.unionByName(prior_state.drop("since"))

    latest_per_day = replay_events.groupBy(_DAILY_SLOT_KEYS).agg(
        F.max(F.struct(*EVENT_ORDER, "value")).alias("last")
    )
    submissions, *_ = run_concurrently(
        spark,
        lambda: materialize(build_submissions(history, restaurants, form)),
        lambda: event_log.update(batch_id, new_events),
        lambda: daily_snapshots.update(
            batch_id, latest_per_day.select(*_DAILY_SLOT_KEYS, "last.*")
        ),
    )
    return submissions
