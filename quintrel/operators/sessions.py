"""Sessionization: split each key's events into sessions wherever inactivity exceeds a gap.

Events are pre-aggregated into one span per gap-sized time bucket, since inactivity within a bucket cannot exceed the
gap. Only the spans are sorted, and a key has at most one span per bucket regardless of its event count.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintrel.operators.joins import lookup_join


def _time_bucket(gap: timedelta) -> Column:
    seconds = (F.col("ts") - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    )
    return F.floor(seconds / int(gap.total_seconds()))


def activity_spans(
    events: DataFrame,
    key: str,
    gap: timedelta,
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each key's events into `(slot, first_ts, last_ts)` spans.

    Each entry in `count_conditions` adds a count of the matching events. `ts` must be a timestamp without time zone.
    """
    return events.groupBy(key, _time_bucket(gap).alias("slot")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in (count_conditions or {}).items()
        ],
    )


def _with_session_start(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    window = Window.partitionBy(key).orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_ts = F.when(
        prev_end_ts.isNull() | (F.col("first_ts") - prev_end_ts > F.lit(gap)),
        F.col("first_ts"),
    )
    return spans.withColumn("session_start", start_ts).withColumn(
        "session_start", F.max("session_start").over(window)
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge spans into `(session_start, session_end)` sessions, summing `count_cols`.

    Spans may overlap, so existing sessions can be merged again.
    """
    return (
        _with_session_start(spans, key, gap)
        .groupBy(key, "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )


def assign_sessions(
    df: DataFrame, events: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Add `session_start` to `df`, which must be a subset of the `events` that define the sessions."""
    starts_df = _with_session_start(activity_spans(events, key, gap), key, gap).select(
        key, "slot", "session_start"
    )
    return lookup_join(
        df.withColumn("slot", _time_bucket(gap)), starts_df, [key, "slot"]
    ).drop("slot")
