"""Reader for the YAML files that define a chat assistant: training examples, term lists, forms, rules and stories."""

import itertools
import posixpath
from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quintrel.operators.ordering import with_row_number

EXAMPLE_KINDS = ("intent", "lookup", "synonym", "regex")
NO_ACTIVE_FORM = "none"

_BLOCK_SCHEMA = (
    "position int, path string, kind string, name string, examples string, active_loop string, "
    "steps array<struct<event: string, name: string>>"
)


def read_definitions(
    spark: SparkSession, root: str, file_pattern: str = "*.{yml,yaml}"
) -> DataFrame:
    """Read the YAML files under `root` into one row per top-level block, with `block_id` ordered by path and position.

    Stories in files named `test_*` have kind 'test'. A dialogue with `or` steps expands to one block per combination.
    """
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                blocks = _parse_blocks(
                    file["value"],
                    is_test=posixpath.basename(file["path"]).startswith("test_"),
                )
                rows = [
                    {"position": position, "path": file["path"], **block}
                    for position, block in enumerate(blocks)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    yaml_files = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=file_pattern
    )
    blocks = yaml_files.select(
        F.col("_metadata.file_path").alias("path"), "value"
    ).mapInArrow(parse_batches, schema)
    return with_row_number(blocks, [], ["path", "position"], "block_id").select(
        "block_id", *schema.names[1:]
    )


def _parse_blocks(text: str, is_test: bool) -> Iterator[dict]:
    # BaseLoader parses every scalar as a string, so an intent named "no" does not become a boolean.
    document = yaml.load(text, Loader=yaml.BaseLoader) or {}
    for block in document.get("nlu") or []:
        for kind in EXAMPLE_KINDS:
            if kind in block:
                yield {
                    "kind": kind,
                    "name": block[kind],
                    "examples": block.get("examples"),
                }
    for name, form in (document.get("forms") or {}).items():
        slots = (form or {}).get("required_slots") or []
        yield {
            "kind": "form",
            "name": name,
            "steps": [{"event": "slot", "name": slot} for slot in slots],
        }
    for rule in document.get("rules") or []:
        for steps in _expand_dialogues(rule):
            yield {
                "kind": "rule",
                "name": rule["rule"],
                "active_loop": _required_form(rule),
                "steps": steps,
            }
    for story in document.get("stories") or []:
        for steps in _expand_dialogues(story):
            yield {
                "kind": "test" if is_test else "story",
                "name": story["story"],
                "steps": steps,
            }


def _expand_dialogues(block: dict) -> Iterator[list[dict]]:
    choices = [
        [turn for option in step.get("or", [step]) if (turn := _parse_turn(option))]
        for step in block["steps"]
    ]
    return map(list, itertools.product(*filter(None, choices)))


def _parse_turn(step: dict) -> dict | None:
    if "intent" in step:
        return {"event": "user", "name": step["intent"]}
    if "action" in step:
        return {"event": "action", "name": step["action"]}
    return None


def _required_form(rule: dict) -> str | None:
    for condition in rule.get("condition") or []:
        if "active_loop" in condition:
            form = condition["active_loop"]
            return NO_ACTIVE_FORM if form in ("", "~", "null") else form
    return None
