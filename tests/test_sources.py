"""Read and write tests for each file format. Malformed inputs and dialogue files are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from quintrel.sources.definitions import read_definitions
from quintrel.sources.documents import read_documents
from quintrel.sources.tables import write_once, write_table
from quintrel.sources.vectors import read_vectors, write_vectors
from tests.support import assert_same_rows, to_tuples

ONE_LINE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\",
    '\\"',
    "#note",
    "null",
    "é😀",
    "a",
]


@pytest.mark.parametrize("mixed", [[], ["people"]])
def test_read_documents_preserves_numeric_strings_and_casts_numbers(
    spark, tmp_path, mixed
):
    documents = [
        '{"_id": {"$oid": "0a"}, "people": 4, "zip": "007"}',
        '{"_id": {"$oid": "0b"}, "people": "10"}',
    ]
    documents.append('{"_id": {"$oid": "0c"}, "people": null}')
    (tmp_path / "array.json").write_text("[\n" + ",\n".join(documents) + "\n]")
    (tmp_path / "lines.json").write_text("\n".join(documents))
    for name, json_lines in (("array", False), ("lines", True)):
        loaded = read_documents(
            spark,
            f"{tmp_path}/{name}.json",
            "people string, zip string",
            json_lines,
            mixed,
        )
        assert to_tuples(loaded) == [
            ("0a", "4", "007"),
            ("0b", "10", None),
            ("0c", None, None),
        ]


def test_read_documents_raises_on_truncated_json(spark, tmp_path):
    (tmp_path / "cut.json").write_text('[{"_id": {"$oid": "0a"}, "zip": "0')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_documents(spark, str(tmp_path), "zip string").collect()


@pytest.mark.parametrize(
    "spaced, header", [([], "4 3\n"), (["a ", "!\t"], "6 3 url-encoded\n")]
)
def test_vectors_round_trip_losslessly(
    spark, table, tmp_path, either_size, spaced, header
):
    rows = [
        ("a+", [0.1, -2e-30, 3.4e38]),
        ("a␠", [1.0, 2.0, 3.0]),
        ("%2", [0.0, 0.0, 1 / 3]),
        ("😀é", [1.0] * 3),
    ]
    vectors = table(
        rows + [(token, [4.0] * 3) for token in spaced],
        "token string, vector array<float>",
    )
    write_vectors(vectors, 3, f"{tmp_path}/vectors")
    assert_same_rows(
        read_vectors(spark, f"{tmp_path}/vectors", 3), vectors, tolerance=0
    )
    assert "".join(
        part_file.read_text() for part_file in sorted(tmp_path.glob("vectors/part-*"))
    ).startswith(header)


TRAINING_FILE = """
nlu:
- intent: no
  examples: |
    - no thanks
forms:
  booking_form:
    required_slots: [date, time]
rules:
- rule: outside forms
  condition:
  - active_loop: null
  steps:
  - or:
    - intent: greet
    - intent: no
  - slot_was_set: [date]
  - action: hello
"""
TEST_FILE = """
stories:
- story: greeting
  steps:
  - {user: hi, intent: greet}
  - action: hello
"""


def test_read_definitions_parses_blocks_in_file_order(spark, tmp_path):
    (tmp_path / "data.yml").write_text(TRAINING_FILE)
    (tmp_path / "test_dialogues.yaml").write_text(TEST_FILE)
    (tmp_path / "notes.txt").write_text("not: [yaml")
    assert sorted(to_tuples(read_definitions(spark, str(tmp_path)).drop("path"))) == [
        (1, "intent", "no", "- no thanks\n", None, None),
        (2, "form", "booking_form", None, None, (("slot", "date"), ("slot", "time"))),
        (
            3,
            "rule",
            "outside forms",
            None,
            "none",
            (("user", "greet"), ("action", "hello")),
        ),
        (
            4,
            "rule",
            "outside forms",
            None,
            "none",
            (("user", "no"), ("action", "hello")),
        ),
        (5, "test", "greeting", None, None, (("user", "greet"), ("action", "hello"))),
    ]


def test_existing_tables_are_not_overwritten(spark, tmp_path):
    write_table(spark.range(2), f"{tmp_path}/table")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), f"{tmp_path}/table")
    assert write_once(spark.range(5), f"{tmp_path}/table").count() == 2


def test_failed_write_leaves_no_partial_table(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        write_once(
            spark.range(5).select(F.raise_error("stopped").cast("bigint").alias("id")),
            f"{tmp_path}/table",
        )
    assert write_once(spark.range(5), f"{tmp_path}/table").count() == 5
