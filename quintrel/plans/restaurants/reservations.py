"""Booking statuses and counts. A booking is active up to and including 00:00 on its booking date."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintrel.functions.dates import ceil_to_date, parse_date
from quintrel.functions.numbers import digits_to_int
from quintrel.operators.joins import lookup_join

RESERVATION_FIELDS = (
    "people_number string, restaurant_name string, restaurant_id string, date string, time string, "
    "allergies string, name string, phone_number string"
)


def _booking_date() -> Column:
    return parse_date(F.col("date"), "yyyy-MM-dd")


def with_status(reservations: DataFrame, now: datetime) -> DataFrame:
    """Label bookings 'active', 'past' or 'undated', adding a count per phone number and status and a display line."""
    booking_date = F.col("booking_date")
    party_size = F.col("people")
    cutoff_date = ceil_to_date(F.lit(now.isoformat()).cast("timestamp_ntz"))
    status = (
        F.when(booking_date.isNull(), "undated")
        .when(booking_date >= cutoff_date, "active")
        .otherwise("past")
    )
    bookings = reservations.withColumns(
        {
            "booking_date": _booking_date(),
            "people": digits_to_int(F.col("people_number")),
        }
    ).withColumn("status", status)
    status_counts = bookings.groupBy("phone_number", "status").agg(
        F.count("*").alias("same_status")
    )
    party_text = F.concat(
        party_size, F.when(party_size > 1, " people").otherwise(" person")
    )
    datetime_text = F.concat(F.lit(", on "), "date", F.lit(" at "), "time")
    restaurant_text = F.concat(
        F.lit(" at the '"), "restaurant_name", F.lit("' restaurant")
    )
    line = F.concat(
        "name", F.lit(" reserved for "), party_text, datetime_text, restaurant_text
    )
    return lookup_join(bookings, status_counts, ["phone_number", "status"]).select(
        "oid",
        "phone_number",
        "booking_date",
        "status",
        "same_status",
        "people",
        line.alias("line"),
    )


def count_bookings(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Add `bookings`, `first_date` and `last_date` to each `(phone_number, status, ts)` request, as of its `ts`.

    To avoid a many-to-many join, requests and bookings are unioned and aggregated to one row per phone number and
    day. Each request then looks up the running totals for its day.
    """
    dated_requests = requests.withColumn("day", ceil_to_date(F.col("ts")))
    bookings = reservations.select(
        "phone_number", _booking_date().alias("day"), F.lit(1).alias("booked")
    )
    daily_counts = (
        bookings.unionByName(
            dated_requests.select("phone_number", "day", F.lit(0).alias("booked"))
        )
        .dropna()
        .groupBy("phone_number", "day")
        .agg(F.sum("booked").alias("booked"))
    )
    phone_window = Window.partitionBy("phone_number")
    windows = {
        "active": phone_window.orderBy(F.desc("day")).rowsBetween(
            Window.unboundedPreceding, 0
        ),
        "past": phone_window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1),
    }
    booked_day = F.when(F.col("booked") > 0, F.col("day"))
    totals = daily_counts.withColumns(
        {
            status: F.struct(
                F.lit(status).alias("status"),
                F.sum("booked").over(window).alias("bookings"),
                F.min(booked_day).over(window).alias("first_date"),
                F.max(booked_day).over(window).alias("last_date"),
            )
            for status, window in windows.items()
        }
    ).select("phone_number", "day", F.inline(F.array(*windows)))
    return (
        lookup_join(dated_requests, totals, ["phone_number", "day", "status"])
        .fillna({"bookings": 0})
        .drop("day")
    )
