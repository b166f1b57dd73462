"""Tests for scratch storage, size checks and query plan properties that matter at scale."""

import re
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from quintrel.runtime.concurrency import map_concurrently, locked_cached_property
from quintrel.runtime.sizing import collect_bounded
from quintrel.runtime.workspace import (
    checkpoint,
    clear_scratch,
    materialize,
    shared_folder,
)


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "other.txt").write_text("not ours")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert (
        all(str(tmp_path) in file for file in materialized_df.inputFiles())
        and materialized_df.count() == 3
    )
    clear_scratch(session)
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "other.txt")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_locked_cached_property_is_computed_once_across_threads(spark):
    class SlowResource:
        @locked_cached_property
        def value(self):
            time.sleep(0.05)
            return object()

    resource = SlowResource()
    assert len(set(map_concurrently(spark, lambda _: resource.value, range(4)))) == 1
