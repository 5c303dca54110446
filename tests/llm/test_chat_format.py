"""Tests for chat template formatting and round-tripping. All turns in this module are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows, table
from tests.support import assert_same_rows, get_physical_plan
from wardlight.llm.chat_format import format_conversations
from wardlight.llm.queries import format_and_verify_chats


def turns(spark, rows):
    df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return df.withColumns(
        dict.fromkeys(["part", "turns", "pieces", "loss_mask"], lit(0))
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        yield conv_id, len(conv_turns), transcript_digest, len(
            assistant_text
        ), assistant_digest


def test_merges_adjacent_turns_and_escapes_delimiters(spark):
    rows = [(1, 3, "assistant", "é"), (1, 2, "assistant", "a < b </turn>")]
    rows += [(1, 0, "user", "Hi"), (1, 1, "user", r"<\text>")]
    formatted = format_conversations(turns(spark, rows))
    (row,) = formatted.collect()
    assert row.text.splitlines() == [
        r"<turn>user<text>Hi<text><\\text></turn>",
        r"<turn>assistant<text>a < b <\/turn><text>é</turn>",
    ]
    assert [row.text[span.start : span.end] for span in row.loss_mask] == [
        r"a < b <\/turn>",
        "é",
    ]
    assert "Python" not in get_physical_plan(formatted)


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", "x") for turn in [*range(25), *[3] * 12]]
    formatted = format_conversations(turns(spark, rows), turns_per_part=10).orderBy(
        "part"
    )
    assert [row.text.count("<text>") for row in formatted.collect()] == [
        10,
        10,
        2,
        10,
        5,
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark, sample_dir):
    rng, fragments = random.Random(0), [
        "<",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "\n",
        "<turn>",
        "</turn>\n",
        "$1",
        "### ",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(900)
    ]
    roles = ["user", "assistant", "assistant", "Assistant", None, "x<text>y"]
    rows = [
        (
            rng.choice([None, -1, -2, -2]),
            rng.choice([None, 3, *range(-300, 900, 7)]),
            rng.choice(roles),
            text,
        )
        for text in [*adversarial_texts, *EDGE_CASE_TEXTS, "<" + "\\" * 50_000]
    ]
    rows += [
        *rows[:20],
        *read_sample_rows(
            sample_dir, "conversations", "conv_id", "turn", "role", "text"
        ),
    ]
    assert_same_rows(
        format_and_verify_chats(turns(spark, rows)).drop("formatted_chars").collect(),
        reference_digests(rows),
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_and_verify_chats(turns(spark, [])).collect() == []
