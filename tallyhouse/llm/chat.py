"""Chat formatting with round-trip validation. No Python runs on executors.

The chat template follows this grammar, where text must not contain a control token::

    conversation = "<s>" turn*
    turn         = "[SYS]" text "[/SYS]" | "[INST]" text "[/INST]" | "[ANS]" text "</s>"
                 | "[ROLE]" name "\\n" text "[/ROLE]"

Each turn is rendered unescaped, parsed, and compared with its input. On a mismatch, it is retried
at the next escape level. This preserves safe text byte for byte and prevents text from injecting
a turn.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    forall,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.functions.columns import let, look_up, evaluate_once
from tallyhouse.operators.columns import require_columns

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
# Entries are unescaped in this order, so the ampersand must come last.
ESCAPES = {"<": "&lt;", "[": "&#91;", "\n": "&#10;", "&": "&amp;"}

_CONTROL_TOKENS = [
    BOS_TOKEN,
    *(
        marker
        for pair in (*ROLE_MARKERS.values(), OTHER_ROLE_MARKERS)
        for marker in pair
    ),
]
# Each level escapes the first character of its listed strings. The last level always round-trips.
_ESCAPE_LEVELS = ([], _CONTROL_TOKENS, [*reversed(ESCAPES.values()), *_CONTROL_TOKENS])
_TURN_FIELDS = ("role", "text")


def render_turns(turns: DataFrame) -> DataFrame:
    """Render each turn and validate that it round-trips, without a shuffle.

    A rendered turn is ``opened`` followed by ``closer``; ``level`` is the escape level used. A
    conversation is ``BOS_TOKEN`` followed by its rendered turns in order, so conversations too
    large for a single row can be written directly from this output.
    """
    require_columns(turns, ["conv_id", "turn", *_TURN_FIELDS], "the conversations")
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in _TURN_FIELDS
    )
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    ).select(
        "conv_id",
        "turn",
        "role",
        inline(array(_render_with_minimal_escaping(*map(col, _TURN_FIELDS)))),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``formatted`` text, ``loss_spans`` and ``n_escaped`` turn count per ``conv_id``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Loss spans locate the assistant texts by ``start`` and ``length`` in UTF-8 bytes. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Every row
    is a turn, including duplicates. Null turn numbers sort last, and ties are broken by role and
    text. Texts are never truncated, and empty input yields no rows. Each conversation is collected
    into one row, so it must fit in a single task's memory.
    """
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(asc_nulls_last("turn"), "role", "opened")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn_bytes = octet_length("opened") + F.length("closer")
    prefix_bytes = len(ROLE_MARKERS[ASSISTANT][0])

    def build_loss_span(turn: Column) -> Column:
        start = turn.start + prefix_bytes
        length = octet_length(turn.opened) - prefix_bytes
        return struct(start.cast("int").alias("start"), length.alias("length"))

    turn_texts = transform("turns", lambda turn: concat(turn.opened, turn.closer))
    assistant_turns = F.filter("turns", lambda turn: turn.role == ASSISTANT)
    turn_struct = struct("start", "role", "opened", "closer")
    return (
        render_turns(turns)
        .withColumn(
            "start",
            len(BOS_TOKEN) + F.sum(turn_bytes).over(running_window) - turn_bytes,
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            count_if(col("level") > 0).alias("n_escaped"),
        )
        .select(
            "conv_id",
            concat(lit(BOS_TOKEN), array_join(turn_texts, "")).alias("formatted"),
            transform(assistant_turns, build_loss_span).alias("loss_spans"),
            "n_escaped",
        )
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted chats and compute counts and SHA-256 digests of their turns and loss text."""
    text, newline = col("formatted"), lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return (
        conversations.withColumn("formatted", evaluate_once(text))
        .withColumn("turns", evaluate_once(parse_conversation(text)))
        .withColumn(
            "loss",
            evaluate_once(array_join(extract_loss_texts(text, col("loss_spans")), "")),
        )
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            F.length(text).cast("long").alias("formatted_chars"),
            "n_escaped",
        )
    )


def parse_conversation(formatted: Column) -> Column:
    """Parse a formatted chat into (``role``, ``text``) turns, or return null if it is malformed."""
    turns = _parse_turns(substring(formatted, len(BOS_TOKEN) + 1, 2**31 - 1))
    return when(formatted.startswith(BOS_TOKEN), turns)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text of each loss span."""

    def extract_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda span: unescape(
                substring(data, span.start + 1, span.length).cast("string")
            ),
        )

    return let(formatted.cast("binary"), extract_spans)


def unescape(text: Column) -> Column:
    for character, escape in ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return text


def _render_with_minimal_escaping(role: Column, text: Column) -> Column:
    """Render a turn at the lowest escape ``level`` that round-trips."""

    def try_render(level: int) -> Column:
        def validate_round_trip(turn: Column) -> Column:
            parsed = _parse_turns(concat(turn.opened, turn.closer))
            matches_input = parsed == array(struct(role, text))
            return when(matches_input, turn.withField("level", lit(level)))

        return let(_render_turn(role, text, _ESCAPE_LEVELS[level]), validate_round_trip)

    failure = raise_error(lit("a turn does not parse back at any level of escaping"))
    return coalesce(*map(try_render, range(len(_ESCAPE_LEVELS))), failure)


def _render_turn(role: Column, text: Column, tokens_to_escape: list[str]) -> Column:
    """Render a turn as ``opened`` (role prefix plus text) and ``closer`` (closing marker)."""

    def escape(value: Column) -> Column:
        for token in tokens_to_escape:
            value = replace(value, lit(token), lit(ESCAPES[token[0]] + token[1:]))
        return value

    escaped_role = replace(escape(role), lit("\n"), lit(ESCAPES["\n"]))
    custom_prefix = concat(lit(OTHER_ROLE_MARKERS[0]), escaped_role, lit("\n"))
    prefix = look_up(
        role, {name: pair[0] for name, pair in ROLE_MARKERS.items()}, custom_prefix
    )
    suffix = look_up(
        role,
        {name: pair[1] for name, pair in ROLE_MARKERS.items()},
        OTHER_ROLE_MARKERS[1],
    )
    return struct(concat(prefix, escape(text)).alias("opened"), suffix.alias("closer"))


def _parse_turns(text: Column) -> Column:
    """Parse turns by splitting before each control token.

    Return null unless the segments form (opening marker plus text, closing marker) pairs.
    """

    def parse_turn(segment: Column, suffix: Column) -> Column:
        def match_markers(markers: tuple[str, str], parse_body) -> Column:
            body = substring(segment, len(markers[0]) + 1, 2**31 - 1)
            role, content = parse_body(body)
            is_match = (
                segment.startswith(markers[0])
                & (suffix == markers[1])
                & content.isNotNull()
            )
            return when(
                is_match, struct(role.alias("role"), unescape(content).alias("text"))
            )

        def parse_custom_role(body: Column) -> tuple[Column, Column]:
            return unescape(split(body, "\n", 2)[0]), get(split(body, "\n", 2), 1)

        known_role_matches = [
            match_markers(pair, lambda body, role=role: (lit(role), body))
            for role, pair in ROLE_MARKERS.items()
        ]
        return coalesce(
            *known_role_matches, match_markers(OTHER_ROLE_MARKERS, parse_custom_role)
        )

    def parse_segments(segments: Column) -> Column:
        opening_segments = F.filter(segments, lambda _, i: i % 2 == 0)
        turns = transform(
            opening_segments,
            lambda segment, i: parse_turn(segment, get(segments, 2 * i + 1)),
        )
        return let(
            turns, lambda parsed: when(forall(parsed, lambda t: t.isNotNull()), parsed)
        )

    split_pattern = f"(?={'|'.join(map(re.escape, _CONTROL_TOKENS))})"
    return let(array_remove(split(text, split_pattern), ""), parse_segments)
