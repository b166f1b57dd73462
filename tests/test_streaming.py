"""Streaming output must match the batch result regardless of micro-batch boundaries or restarts."""

from datetime import datetime, timedelta

import pytest
from quintrel.plans.assistant.events import EVENT_SCHEMA
from quintrel.plans.assistant.forms import BOOKING_FORM
from quintrel.sources.tables import read_table
from quintrel.streaming.sessions import follow_sessions
from tests.odd_tables import START, chat_events
from tests.support import assert_same_rows, delete_checkpoint_commit, save_rows


def run_with_restart(spark, tmp_path, job, *tables):
    """Run the job on shuffled events in three micro-batches, deleting the second commit to force a replay."""
    events = chat_events()
    job_args = (f"{tmp_path}/events", *tables, f"{tmp_path}/output")
    for batch_id in (0, 1):
        save_rows(
            tmp_path / "events" / f"{batch_id}.parquet",
            events[batch_id::3],
            EVENT_SCHEMA,
        )
    job(spark, *job_args, files_per_batch=1)
    delete_checkpoint_commit(tmp_path / "output", batch_id=1)
    save_rows(tmp_path / "events" / "2.parquet", events[2::3], EVENT_SCHEMA)
    return job(spark, *job_args, files_per_batch=1).toArrow()


def deliver(tmp_path, *events):
    """Write synthetic events to a new Parquet file and return the stream's input directory."""
    save_rows(
        tmp_path / "events" / f"{len(list(tmp_path.glob('events/*')))}.parquet",
        events,
        EVENT_SCHEMA,
    )
    return f"{tmp_path}/events"


def test_late_event_merges_sessions_across_midnight_and_updates_only_its_week_partition(
    spark, tmp_path
):
    midnight = datetime(2023, 5, 10)
    gap = timedelta(minutes=60)
    initial_events = [
        (1, "guest", midnight - gap, "user"),
        (2, "guest", midnight + gap, "action"),
    ]
    input_path = deliver(tmp_path, *initial_events, (3, "guest", START, "user"))
    output_path = f"{tmp_path}/output"
    assert follow_sessions(spark, input_path, output_path).count() == 3
    sessions = follow_sessions(
        spark,
        deliver(tmp_path, initial_events[0], (4, "guest", midnight, "user")),
        output_path,
    )
    assert_same_rows(
        sessions,
        [
            ("guest", midnight - gap, midnight + gap, 3, 2),
            ("guest", START, START, 1, 1),
        ],
    )
    assert {
        partition_dir.name
        for partition_dir in tmp_path.glob("output/*/changes/batch=1/part=*")
    } == {"part=20230508"}


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        follow_sessions(spark, f"{tmp_path}/misspelt", f"{tmp_path}/output")
