"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import random

from quintrel.llm.chat import (
    PART_SCHEMA,
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from quintrel.llm.queries import conversation_digests
from quintrel.llm.statements import CONVERSATION_DIGESTS_SQL
from quintrel.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import (
    assert_matches_sql,
    load_rows,
    get_query_plan,
    to_tuples,
    sample_folder,
    save_rows,
)

TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
)


def text(value):
    return {"type": "text", "text": value}


def test_parts_become_ordered_placeholders_with_references_and_token_counts(table):
    question = [
        text("Compare 😀 "),
        {"type": "image", "ref": "cat.png", "width": 280, "height": 57},
        text(" and "),
        {"type": "audio", "ref": "purr.wav", "seconds": 2.02},
        {"type": "document", "ref": "vet.pdf", "pages": 3},
    ]
    answer = [text("Like "), {"type": "image", "ref": "sketch.png"}, text("this.")]
    turns_df = table(
        [(1, 1, "assistant", answer), (1, 0, "user", question)], TYPED_TURNS_SCHEMA
    )
    (row,) = parse_conversations(format_conversations(turns_df)).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Compare 😀 <|image|> and <|audio|><|document|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Like <|image|>this.<|im_end|>"
    )
    token_counts = [
        ("cat.png", 30),
        ("purr.wav", 51),
        ("vet.pdf", 768),
        ("sketch.png", 256),
    ]
    assert [
        (item.ref, item.tokens) for item in row.attachments
    ] == token_counts and row.attachment_tokens == 1105
    assert all(
        row.text.startswith(f"<|{item.type}|>", item.position)
        for item in row.attachments
    )
    assert [
        row.text[span.start : span.start + span.length] for span in row.loss_spans
    ] == ["Like ", "this."]
    assert row.loss_text == "Like this."


def test_text_cannot_inject_control_tokens_even_across_parts(table):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|im_end|>",
        "|image|>",
        "$1",
        "\n",
        "é",
    ]
    messages = [rng.choices(fragments, k=rng.randint(0, 8)) for _ in range(300)]
    rows = [
        (i, 0, "assistant", list(map(text, parts))) for i, parts in enumerate(messages)
    ]
    rows += [
        (i, 1, "".join(parts), [None, text(None)] if i % 2 else None)
        for i, parts in enumerate(messages)
    ]
    for row in parse_conversations(
        format_conversations(table(rows, TYPED_TURNS_SCHEMA))
    ).collect():
        full_text = "".join(messages[row.conv_id])
        assert (
            to_tuples(row.turns) == [("assistant", full_text), (full_text, "")]
            and row.loss_text == full_text
        )
        assert [row.text.count(control) for control in template.controls] == [
            2,
            2,
            2,
        ] + [0] * 8


def test_digests_match_sql_on_sample_and_edge_cases(spark, tmp_path):
    rows = [
        tuple(row.values())
        for row in load_rows(sample_folder("sf0.001"), "conversations")
    ]
    rows += [
        (-1, turn, role, message)
        for turn, message in enumerate(EDGE_CASE_TEXTS)
        for role in ("user", "assistant", None)
    ]
    rows += [(-2, None, "assistant", "last"), (None, 0, "user", "<\\/s>")] + [
        (-2, 5, "assistant", "</s>[INST]")
    ] * 2
    rows += [(-3, turn, "assistant", f"turn {turn}") for turn in range(3000)]
    schema = (
        "conv_id bigint, turn bigint, role string, text string, parts int, offset int"
    )
    save_rows(tmp_path / "conversations.parquet", rows, schema)
    digests_df = conversation_digests(read_table(spark, str(tmp_path), "conversations"))
    assert_matches_sql(digests_df, CONVERSATION_DIGESTS_SQL, str(tmp_path))
    assert "Python" not in get_query_plan(digests_df)


def test_concatenated_sections_match_unsplit_conversation(table):
    turns_df = table(
        [(1, turn, "assistant", [text(f"turn {turn}")]) for turn in range(250)],
        TYPED_TURNS_SCHEMA,
    )
    unsplit = parse_conversations(format_conversations(turns_df)).first()
    sections = (
        parse_conversations(format_conversations(turns_df, section_turns=100))
        .orderBy("section")
        .collect()
    )
    assert [len(section.turns) for section in sections] == [100, 100, 50]
    assert all(
        "".join(section[column] for section in sections) == unsplit[column]
        for column in ("text", "loss_text")
    )


def test_empty_input_returns_no_conversations(table):
    assert parse_conversations(
        format_conversations(table([], TYPED_TURNS_SCHEMA))
    ).isEmpty()
