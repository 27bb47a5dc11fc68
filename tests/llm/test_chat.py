"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart.llm.chat import (
    format_conversations,
    formatted_text,
    filter_valid_conversations,
)
from starmart.llm.chat_audit import audit_conversations
from starmart.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    START_STATE,
    Role,
    ChatTemplate,
)
from starmart.llm.tables import CONVERSATIONS
from starmart.runtime import session_settings
from starmart.sources.parquet import read_table
from tests.comparing import NO_BROADCAST_OR_COALESCE_CONF, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, table, with_clashing_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def make_turns_df(spark, rows):
    schema_ddl = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(table(spark, schema_ddl, rows))


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_loss_mask_covers_only_escaped_assistant_text(spark):
    turns = make_turns_df(
        spark, [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST] hi")]
    )
    assert format_conversations(turns).first().segments == [
        ("<s>", False),
        ("[INST]", False),
        ("[\\INST] hi", False),
        ("[/INST]", False),
        ("[ANSWER]", False),
        ("a\\\\b<\\/s>", True),
        ("</s>", False),
    ]


@pytest.mark.parametrize("stretch_turns", [2, 1024])
def test_arbitrary_turns_round_trip_through_formatted_text(
    spark, data_dir, stretch_turns
):
    rng = random.Random(0)
    fragments = [*INSTRUCT_TEMPLATE.markers, *"\\<[/>]\n$😀", "s>", "INST]"]
    roles = [*ROLES.values(), None, "[TEXT]"]
    rows = [tuple(row) for row in read_table(spark, data_dir, CONVERSATIONS).collect()]
    rows += [
        (-1, n, "assistant", text) for n, (_, text) in enumerate(EDGE_CASE_ROWS)
    ] * 2
    for _ in range(600):
        conv_id = rng.choice([None, *range(-40, -1)])
        turn = rng.choice([None, *range(-3, 12)])
        text = "".join(rng.choices(fragments, k=rng.randrange(6)))
        rows.append((conv_id, turn, rng.choice(roles), text))
    formatted = format_conversations(
        make_turns_df(spark, rows), stretch_turns=stretch_turns
    )
    digests = audit_conversations(formatted).drop("formatted_chars", "fault")
    assert_rows_equal(digests, reference_digests(rows))


@pytest.mark.parametrize("stretch_turns", [1, 1024])
def test_state_machine_reports_first_validation_error(spark, stretch_turns):
    faults = {
        "ua": None,
        "suauattaua": None,
        "a": "out_of_order",
        "uuax": "out_of_order",
        "uasua": "out_of_order",
        "uaxu": "unknown_role",
        "uau": "unfinished",
    }
    rows = [
        (n, t, ROLES[r], "")
        for n, role_codes in enumerate(faults)
        for t, r in enumerate(role_codes)
    ]
    rows += [(7, 0, "user", "")] * 2 + [(8, 0, "user", ""), (8, None, "assistant", "")]
    formatted = format_conversations(
        make_turns_df(spark, rows), stretch_turns=stretch_turns
    )
    expected = enumerate([*faults.values(), "repeated", "unnumbered"])
    assert_rows_equal(
        audit_conversations(formatted).select("conv_id", "fault"), expected
    )
    assert_rows_equal(
        filter_valid_conversations(formatted).groupBy("conv_id").sum("n_turns"),
        [(0, 2), (1, 10)],
    )


def test_long_conversation_does_not_skew_partitions(spark):
    turns = make_turns_df(
        spark, ((1, n, ROLES["ua"[n % 2]], "more") for n in range(6000))
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        formatted = format_conversations(turns, stretch_turns=16)
        rows = formatted.select(F.spark_partition_id(), "fault").collect()
    assert {fault for _, fault in rows} == {None}
    assert max(Counter(rows).values()) < 0.2 * len(rows)


def test_custom_template_is_applied_and_validated(spark):
    question = Role("<|q|>", "<|end|>", after=(START_STATE,))
    answer = Role(
        "<|a|>", "<|end|>", after=("q",), final=True, loss=True, loss_on_closing=True
    )
    template = ChatTemplate("<|go|>", {"q": question, "a": answer})
    turns = make_turns_df(spark, [(1, 0, "q", "<|a|>"), (1, 1, "a", "no")])
    formatted = format_conversations(turns, template).select(
        formatted_text(), "segments.loss"
    )
    expected = "<|go|><|q|><\\|a|><|end|><|a|>no<|end|>"
    assert_rows_equal(formatted, [(expected, [False] * 5 + [True] * 2)])
    with pytest.raises(ValueError, match="overlap"):
        replace(template, begin="##")


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )
