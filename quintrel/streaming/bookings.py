"""Streaming job that creates reservations from the booking forms that guests confirm in the chat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.plans.assistant.events import EVENT_SCHEMA
from quintrel.plans.assistant.forms import BOOKING_FORM, to_reservations
from quintrel.plans.restaurants.reservations import RESERVATION_FIELDS
from quintrel.runtime.concurrency import run_concurrently
from quintrel.sources.tables import stream_table
from quintrel.streaming.batches import INITIAL_LOAD, KeyedTable, by_bucket, catch_up
from quintrel.streaming.submissions import changed_submissions

# Imported documents have hexadecimal ids, so ids with this prefix cannot collide with them.
CHAT_OID_PREFIX = "chat-"


def reservation_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of all reservations. Chat reservations have the `event_id` of the action that submitted them."""
    schema = f"oid string, {RESERVATION_FIELDS}, event_id bigint"
    return KeyedTable(
        spark, f"{output}/reservations", schema, ["oid"], by_bucket("oid")
    )


def incomplete_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of incomplete submissions and their missing slots."""
    schema = f"event_id bigint, missing array<string>, {RESERVATION_FIELDS}"
    return KeyedTable(
        spark, f"{output}/incomplete", schema, ["event_id"], by_bucket("event_id")
    )


def take_bookings(
    spark: SparkSession,
    events: str,
    restaurants: str,
    reservations: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert confirmed bookings into a copy of the reservations, quarantine incomplete ones, and return both.

    A late event can complete or invalidate an earlier submission, which then moves from one table to the other.
    """
    bookings = reservation_table(spark, output)
    incomplete = incomplete_table(spark, output)
    bookings.update(
        INITIAL_LOAD,
        spark.read.parquet(reservations).withColumn(
            "event_id", F.lit(None).cast("bigint")
        ),
    )
    directory = spark.read.parquet(restaurants)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        changed = to_reservations(
            changed_submissions(
                batch, batch_id, directory, BOOKING_FORM, f"{output}/form_events"
            )
        )
        changed = changed.withColumn(
            "oid", F.concat(F.lit(CHAT_OID_PREFIX), "event_id")
        )
        accepted = changed.filter("stored")
        rejected = changed.filter(~F.col("stored"))
        run_concurrently(
            spark,
            lambda: bookings.update(
                batch_id,
                accepted,
                removed=bookings.read(before=batch_id, keys=rejected),
            ),
            lambda: incomplete.update(
                batch_id,
                rejected,
                removed=incomplete.read(before=batch_id, keys=accepted),
            ),
        )

    catch_up(
        stream_table(spark, events, EVENT_SCHEMA, files_per_batch).drop(
            "intent_ranking"
        ),
        upsert_batch,
        output,
    )
    chat_bookings = (
        bookings.read()
        .dropna(subset="event_id")
        .withColumn("missing", F.array().cast("array<string>"))
    )
    submitted = (
        chat_bookings.drop("oid")
        .unionByName(incomplete.read())
        .withColumn("stored", F.size("missing") == 0)
    )
    return submitted.select(
        "event_id",
        "stored",
        "missing",
        "restaurant_id",
        "restaurant_name",
        *BOOKING_FORM.details,
    )
