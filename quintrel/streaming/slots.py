"""Per-conversation form state, updated incrementally from the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.plans.assistant.events import EVENT_SCHEMA
from quintrel.plans.assistant.forms import with_slot_value
from quintrel.plans.assistant.slot_state import (
    STATE_SCHEMA,
    form_state,
    latest_events,
    required_slots,
)
from quintrel.runtime.sizing import repartition_if_small
from quintrel.sources.tables import stream_table
from quintrel.streaming.batches import KeyedTable, by_bucket, catch_up


def state_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/state", STATE_SCHEMA, ["sender_id"], by_bucket("sender_id")
    )


def follow_slots(
    spark: SparkSession,
    events: str,
    blocks: str,
    restaurants: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one row per sender with its filled slots, active form and next slot to request."""
    state = state_table(spark, output)
    form_slots = required_slots(spark.read.parquet(blocks))
    restaurants_df = spark.read.parquet(restaurants)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = with_slot_value(
            repartition_if_small(batch, "event_id"), restaurants_df
        ).drop("text")
        stored_events = state.read(before=batch_id, keys=batch).select(
            "sender_id", F.inline("latest")
        )
        state.update(
            batch_id,
            form_state(
                latest_events(new_events.unionByName(stored_events)), form_slots
            ),
        )

    catch_up(
        stream_table(spark, events, EVENT_SCHEMA, files_per_batch).drop(
            "intent_ranking"
        ),
        process_batch,
        output,
    )
    return state.read().drop("latest")
