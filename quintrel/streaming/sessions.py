"""Streaming sessionization of chat events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.plans.assistant.events import (
    EVENT_SCHEMA,
    SESSION_GAP,
    partial_sessions,
    merge_sessions,
)
from quintrel.runtime.concurrency import run_concurrently
from quintrel.runtime.workspace import materialize, release
from quintrel.sources.tables import stream_table
from quintrel.streaming.batches import KeyedTable, by_week, catch_up

SESSION_SCHEMA = "sender_id string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, messages bigint"


def _daily_sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sessions table, with one row per day a session spans so batches can look it up by event date."""
    key_columns = ["sender_id", "day", "session_start"]
    return KeyedTable(
        spark,
        f"{output}/sessions",
        f"{SESSION_SCHEMA}, day date",
        key_columns,
        by_week("day"),
    )


def _explode_days(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias("day")


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions that `follow_sessions` has written so far."""
    return (
        _daily_sessions_table(spark, output)
        .read()
        .filter(F.col("day") == F.col("session_start").cast("date"))
        .drop("day")
    )


def follow_sessions(
    spark: SparkSession, events: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Sessionize each sender's events with a 60-minute inactivity gap and return the current sessions.

    Each batch is deduplicated against the event IDs stored for its dates to drop redelivered events. New events
    are merged into the stored sessions for those dates. An event can therefore arrive arbitrarily late and merge
    two sessions, and a batch never reads or rewrites unaffected dates of a high-volume sender.
    """
    sessions = _daily_sessions_table(spark, output)
    seen_events = KeyedTable(
        spark,
        f"{output}/seen",
        "event_id bigint, day date",
        ["day", "event_id"],
        by_week("day"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_events = materialize(
            batch.distinct().withColumn("day", F.col("ts").cast("date"))
        )
        new_events = batch_events.join(
            seen_events.read(before=batch_id, keys=batch_events),
            "event_id",
            "left_anti",
        )
        lookup_keys = batch_events.select(
            "sender_id",
            _explode_days(F.col("ts") - SESSION_GAP, F.col("ts") + SESSION_GAP),
        )
        stored_sessions = (
            sessions.read(before=batch_id, keys=lookup_keys).drop("day").distinct()
        )
        merged_sessions, stale_sessions = (
            df.select("*", _explode_days(F.col("session_start"), F.col("session_end")))
            for df in (
                merge_sessions(partial_sessions(new_events).union(stored_sessions)),
                stored_sessions,
            )
        )
        run_concurrently(
            spark,
            lambda: sessions.update(batch_id, merged_sessions, stale_sessions),
            lambda: seen_events.update(batch_id, new_events),
        )
        release(batch_events)

    stream = stream_table(spark, events, EVENT_SCHEMA, files_per_batch).select(
        "event_id", "sender_id", "ts", "event"
    )
    catch_up(stream, process_batch, output)
    return read_sessions(spark, output)
