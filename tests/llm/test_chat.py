import random
import re
from hashlib import sha256

from pyspark.sql.functions import lit

from tallyhouse.llm.chat import (
    compute_chat_digests,
    format_conversations,
    parse_conversation,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

# All conversation turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_digests(conv_id, rows):
    ordered = sorted(
        (turn is None, turn, role or "", text or "") for _, turn, role, text in rows
    )
    turns = "".join(f"{role}\n{text}\n" for *_, role, text in ordered).encode()
    loss_text = "".join(text for *_, role, text in ordered if role == "assistant")
    loss_digest = sha256(loss_text.encode()).hexdigest()
    return conv_id, len(rows), sha256(turns).hexdigest(), len(loss_text), loss_digest


def assert_round_trip(turns_df, rows):
    result_df = compute_chat_digests(format_conversations(turns_df)).drop(
        "formatted_chars", "n_escaped"
    )
    ids = {row[0] for row in rows}
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_same_rows(
        result_df,
        [compute_digests(n, [row for row in rows if row[0] == n]) for n in ids],
    )


def test_escapes_only_text_that_conflicts_with_template(table):
    rows = [
        (1, 2, "assistant", "é </s> & [x]"),
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "&lt; [INST]"),
        (1, 3, "tool", "42"),
    ]
    prefix = "<s>[SYS]a < b & [c][/SYS][INST]&amp;lt; &#91;INST][/INST][ANS]"
    answer = "é &lt;/s> & [x]"
    suffix = "</s>[ROLE]tool\n42[/ROLE]"
    span = {"start": len(prefix), "length": len(answer.encode())}
    formatted_df = format_conversations(table(TURN_SCHEMA, rows))
    assert collect_rows(formatted_df) == [(1, prefix + answer + suffix, [span], 2)]


def test_adversarial_turns_round_trip(table):
    rng = random.Random(9)
    fragments = "<s> </s> [INST] [/INST] [ANS] [ROLE] [/ROLE] [ < / s> INST] & amp; lt; #91; #10; é"
    fragments = [*fragments.split(), "\n", "user"]

    def fuzz_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    roles = ["user", "assistant", "system", None]
    rows = [
        (n % 60, n, rng.choice(roles) or fuzz_text(3), fuzz_text(8))
        for n in range(1500)
    ]
    assert_round_trip(table(TURN_SCHEMA, rows), rows)


def test_null_tied_duplicate_and_long_turns_round_trip(table):
    rows = [
        *[(1, 0, "assistant", "again")] * 2,
        (1, 0, "assistant", None),
        (1, None, "user", "unnumbered"),
        (1, 1, None, ""),
        (None, None, None, None),
        (2, 0, "assistant", "[long] <s> é " * 100_000),
        *((3, n, "assistant", f"turn {n}") for n in range(3000)),
    ]
    colliding_cols = dict.fromkeys(["start", "turns", "formatted", "level"], lit(0))
    assert_round_trip(table(TURN_SCHEMA, rows).withColumns(colliding_cols), rows)


def test_malformed_conversations_parse_to_null(table):
    malformed = [
        "",
        "[INST]a[/INST]",
        "<s>a",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[ANS]a</s>b",
    ]
    df = table(
        "text string", [(text,) for text in [*malformed, "<s>[ROLE]a[/ROLE]", None]]
    )
    assert set(collect_rows(df.select(parse_conversation(df.text)))) == {(None,)}


def test_empty_input_returns_no_conversations(table):
    assert_round_trip(table(TURN_SCHEMA, []), [])
