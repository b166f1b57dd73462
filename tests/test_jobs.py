"""End-to-end job tests, from raw files to written output. Jobs with no useful return value run through the CLI."""

import json
import os

import pytest

from quintrel import cli
from quintrel.plans.assistant import jobs as assistant
from quintrel.plans.assistant.training_data import training_examples
from quintrel.plans.markets.jobs import study_indices
from quintrel.sources.tables import read_table
from tests.support import to_tuples


@pytest.fixture
def command(spark, monkeypatch):
    """Run the CLI in the shared session, skipping cleanup because other tests still need its scratch tables."""
    monkeypatch.setattr(cli, "clear_scratch", lambda spark: None)

    def run_cli(*args, **options):
        cli.main(
            [
                *args,
                *[
                    arg
                    for name, value in options.items()
                    for arg in (f"--{name}", str(value))
                ],
            ]
        )

    return run_cli


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def written(spark, output):
    return lambda table_name: spark.read.parquet(f"{output}/{table_name}")


def test_training_files_are_parsed_into_examples_without_markup(
    spark, tmp_path, output
):
    # This example is synthetic test data.
    lines = [
        "nlu:",
        "- intent: search",
        "  examples: |",
        "    - [Thai](food) in [Elm](place) [x]",
    ]
    (tmp_path / "data.yml").write_text("\n".join(lines))
    examples_df = training_examples(
        assistant.load_definitions(spark, str(tmp_path), output)
    )
    assert to_tuples(examples_df) == [
        (1, 1, "search", "Thai in Elm [x]", (("food", "Thai", 0), ("place", "Elm", 8)))
    ]
