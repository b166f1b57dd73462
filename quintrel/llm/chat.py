"""Rendering conversations whose turns hold typed content parts, with SQL functions only.

A visitor folds over the parts of a turn. Text is escaped and written out. An image, audio clip or document becomes
a placeholder, and its reference, position and the number of tokens that it will expand to are recorded in order.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintrel.functions.binding import let

PART_SCHEMA = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
_ATTACHMENTS_SCHEMA = (
    "array<struct<type: string, ref: string, position: bigint, tokens: bigint>>"
)
_SPANS_SCHEMA = "array<struct<start: bigint, length: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn_start`, its role, `content_start`, its parts and `turn_end`.

    `reserved` lists further strings that a tokenizer would read as control tokens. No control string may contain
    the first character of one anywhere but at its start.
    """

    turn_start: str = "<|im_start|>"
    content_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    @property
    def placeholders(self) -> dict[str, str]:
        return {"image": self.image, "audio": self.audio, "document": self.document}

    @property
    def controls(self) -> list[str]:
        return [
            self.turn_start,
            self.content_start,
            self.turn_end,
            *self.placeholders.values(),
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        """Add a backslash after the first character of a control string, also where backslashes already stand."""
        return F.regexp_replace(text, self._openings(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._openings()})\\", "$1")

    def _openings(self) -> str:
        rests: dict[str, list[str]] = {}
        for control in self.controls:
            rests.setdefault(control[0], []).append(control[1:])
        return "|".join(
            rf"{_build_alternation_regex([first])}(?=\\*+{_build_alternation_regex(rest)})"
            for first, rest in rests.items()
        )


@dataclass(frozen=True)
class TokenCosts:
    """What an attachment expands to. One whose size is not given takes `unknown_size` tokens."""

    patch_pixels: int = 28
    per_second: int = 25
    per_page: int = 256
    unknown_size: int = 256

    def of(self, kind: str, part: Column) -> Column:
        tokens = {
            "image": F.ceil(part["width"] / self.patch_pixels)
            * F.ceil(part["height"] / self.patch_pixels),
            "audio": F.ceil(part["seconds"] * self.per_second),
            "document": part["pages"].cast("long") * self.per_page,
        }[kind]
        return F.when(tokens > 0, tokens).otherwise(self.unknown_size)


def text_to_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


def render_parts(
    parts: Column,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
) -> Column:
    """`(content, text_spans, attachments)` for an array of `PART`, with positions in code points of the content.

    Neighbouring text parts are escaped together, so they cannot spell a control string between them. A part of any
    other type than the three attachments is text. Null arrays, parts and texts are empty.
    """

    def state(
        content: Column, spans: Column, attachments: Column, pending: Column
    ) -> Column:
        fields = {
            "content": content,
            "text_spans": spans,
            "attachments": attachments,
            "pending": pending,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def flush(done: Column) -> Column:
        def write(text: Column) -> Column:
            span = F.array(F.struct(F.length(done["content"]), F.length(text))).cast(
                _SPANS_SCHEMA
            )
            spans = F.when(text == "", done["text_spans"]).otherwise(
                F.concat(done["text_spans"], span)
            )
            return state(
                F.concat(done["content"], text), spans, done["attachments"], F.lit("")
            )

        return let(template.escape(done["pending"]), write)

    def visit_text(done: Column, part: Column) -> Column:
        return done.withField("pending", F.concat_ws("", done["pending"], part["text"]))

    def visit_attachment(kind: str, part: Column) -> Callable[[Column], Column]:
        def write(done: Column) -> Column:
            record = F.struct(
                F.lit(kind),
                part["ref"],
                F.length(done["content"]),
                costs.of(kind, part),
            )
            attachments = F.concat(
                done["attachments"], F.array(record).cast(_ATTACHMENTS_SCHEMA)
            )
            content = F.concat(done["content"], F.lit(template.placeholders[kind]))
            return state(content, done["text_spans"], attachments, done["pending"])

        return write

    def visit(done: Column, part: Column) -> Column:
        visited = visit_text(done, part)
        for kind in template.placeholders:
            visited = F.when(
                part["type"] == kind, let(flush(done), visit_attachment(kind, part))
            ).otherwise(visited)
        return visited

    empty = state(
        F.lit(""),
        F.array().cast(_SPANS_SCHEMA),
        F.array().cast(_ATTACHMENTS_SCHEMA),
        F.lit(""),
    )
    return F.aggregate(F.coalesce(parts, F.array()), empty, visit, flush).dropFields(
        "pending"
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
) -> DataFrame:
    """Each row `(conv_id, turn, role, parts)` by itself as `(conv_id, turn, text, loss_spans, attachments)`."""
    role = template.escape(F.coalesce("role", F.lit("")))
    visited = turns.select(
        "conv_id",
        "turn",
        F.col("role").eqNullSafe(template.trained_role).alias("trained"),
        F.concat(F.lit(template.turn_start), role, F.lit(template.content_start)).alias(
            "header"
        ),
        F.inline(F.array(render_parts(F.col("parts"), template, costs))),
    )
    spans = F.filter("text_spans", lambda _: F.col("trained"))
    return visited.select(
        "conv_id",
        "turn",
        F.concat("header", "content", F.lit(template.turn_end)).alias("text"),
        _shift_offsets(spans, "start", F.length("header")).alias("loss_spans"),
        _shift_offsets(F.col("attachments"), "position", F.length("header")).alias(
            "attachments"
        ),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    section_turns: int = 0,
) -> DataFrame:
    """One row `(conv_id, text, turn_starts, loss_spans, attachments, attachment_tokens)` for each conversation.

    Positions count code points of `text` from 0. `loss_spans` `(start, length, turn)` cover the assistant's text and
    nothing else; `turn` indexes `turn_starts`. `attachments` `(type, ref, position, tokens)` follow the placeholders.
    With `section_turns`, a conversation gives one row for every `section` of so many turn numbers instead, which
    bounds the rows and spreads a huge conversation over tasks.

    Turns are in order of `turn`, a null one last, and ties in order of their rendered text. Repeated rows are
    repeated turns. A null role is empty, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and an empty table gives no rows.
    """
    rendered = format_turns(turns, template, costs)
    keys = ["conv_id"]
    if section_turns:
        rendered = rendered.withColumn(
            "section", F.floor(F.col("turn") / section_turns)
        )
        keys = [*keys, "section"]
    in_order = Window.partitionBy(keys).orderBy(F.col("turn").asc_nulls_last(), "text")
    earlier = F.sum(F.length("text")).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rendered.withColumns(
        {"number": F.row_number().over(in_order) - 1, "offset": F.zeroifnull(earlier)}
    )
    spans = F.transform(
        "loss_spans", lambda span: span.withField("turn", F.col("number"))
    )
    turn = F.struct(
        "offset",
        "text",
        _shift_offsets(spans, "start", F.col("offset")).alias("loss_spans"),
        _shift_offsets(F.col("attachments"), "position", F.col("offset")).alias(
            "attachments"
        ),
    )
    gathered = placed.groupBy(keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return gathered.select(
        *keys,
        F.concat_ws("", "turns.text").alias("text"),
        F.col("turns.offset").alias("turn_starts"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b),
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add what the output of `format_conversations` says, unescaped: `turns` `(role, text)` and the `loss_text`."""

    def parse(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, template.content_start, 1),
            F.lit(len(template.turn_start) + 1),
        )
        content = F.substring_index(turn, template.content_start, -1)
        runs = F.split(
            content, _build_alternation_regex(list(template.placeholders.values()))
        )
        text = F.concat_ws("", F.transform(runs, template.unescape))
        return F.struct(template.unescape(role).alias("role"), text.alias("text"))

    def masked(rendered: Column) -> Column:
        # Cutting a span from its own turn, and not from the whole text, keeps long conversations linear.
        def cut(span: Column) -> Column:
            start = span["start"] - F.col("turn_starts")[span["turn"]]
            return F.substring(
                rendered[span["turn"]],
                (start + 1).cast("int"),
                span["length"].cast("int"),
            )

        return F.concat_ws(
            "", F.transform("loss_spans", lambda span: template.unescape(cut(span)))
        )

    rendered = F.array_remove(
        F.split("text", _build_alternation_regex([template.turn_end])), ""
    )
    return formatted.withColumns(
        {"turns": F.transform(rendered, parse), "loss_text": let(rendered, masked)}
    )


def _build_alternation_regex(literals: list[str]) -> str:
    return "(?:" + "|".join(rf"\Q{literal}\E" for literal in literals) + ")"


def _shift_offsets(records: Column, field: str, distance: Column) -> Column:
    return F.transform(
        records, lambda record: record.withField(field, record[field] + distance)
    )
