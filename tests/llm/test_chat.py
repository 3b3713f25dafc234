"""Test that chat windows fit the token budget and preserve every turn. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorlake.llm import queries
from motorlake.llm.chat import WindowBudget, audit_windows, format_conversations
from motorlake.llm.chat_template import escape, parse_turns, render_turn
from motorlake.sources.tables import create_literal_df
from tests.helpers import sort_rows, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
CONTROL_TOKENS = ["<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"]
adversarial_text = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<>|\\[]/s\n", "INST]", "/s>"]), max_size=8
).map("".join)


@pytest.fixture(params=[2**30, 0], ids=["whole", "spread"])
def whole_bytes(request) -> int:
    return request.param


def reference_digests(turns: list[tuple]) -> list[tuple]:
    def sort_key(turn):
        return (
            turn[0] is None,
            turn[0],
            turn[1] is None,
            turn[1],
            turn[2] or "",
            turn[3] or "",
        )

    results = []
    for conv_id, conv_turns in groupby(
        sorted(turns, key=sort_key), lambda turn: turn[0]
    ):
        messages = [(role or "", text or "") for *_, role, text in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        targets = "".join(text for role, text in messages if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
        )
        results.append(
            (conv_id, len(messages), turns_digest, len(targets), loss_digest)
        )
    return sort_rows(results)


@settings(max_examples=1_000)
@given(st.lists(st.tuples(adversarial_text, adversarial_text), max_size=3))
def test_escaping_prevents_turn_injection(turns):
    assert parse_turns("".join(render_turn(*turn) for turn in turns)) == turns
    assert not any(
        token in escape(text) for token in CONTROL_TOKENS for _, text in turns
    )


def test_windows_keep_the_system_turn_and_mask_repeated_targets(spark):
    messages = [
        ("system", "s"),
        *(("assistant" if n % 2 else "user", f"t{n}") for n in range(6)),
    ]
    turns_df = create_literal_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    windows = format_conversations(
        turns_df, lambda text: F.lit(10), WindowBudget(tokens=45, history_tokens=15)
    )
    actual = [
        (
            [text for _, text in parse_turns(window)],
            n_context,
            [window[span["start"] : span["end"]] for span in spans],
        )
        for _, window, n_context, spans in rows(
            windows, "first_turn", "text", "n_context_turns", "loss_spans"
        )
    ]
    assert actual == [
        (["s", "t0", "t1", "t2"], 0, ["t1"]),
        (["s", "t2", "t3", "t4"], 2, ["t3"]),
        (["s", "t4", "t5"], 2, ["t5"]),
    ]


def test_large_conversation_preserves_history_across_sections(
    spark, at_any_size, whole_bytes
):
    rng = random.Random(2)
    turns = [(0, 0, "system", "rules")]
    for n in range(1, 6_000):
        turns.append(
            (
                n % 3 and n // 20,
                n,
                rng.choice(["user", "assistant"]),
                f"{n} " + "é" * rng.randrange(40),
            )
        )
    budget = WindowBudget(
        tokens=400, history_tokens=150, history_turns=2, windows_per_section=3
    )
    windows = format_conversations(
        create_literal_df(spark, turns, TURNS_SCHEMA), F.length, budget, whole_bytes
    )
    assert rows(audit_windows(windows), *DIGEST_COLUMNS) == reference_digests(turns)
    messages = [turn[2:] for turn in turns if turn[0] == 0]
    later_windows = windows.filter("conv_id = 0 AND first_turn > 0")
    for first_turn, n_turns, n_tokens, text in rows(
        later_windows, "first_turn", "n_turns", "n_tokens", "text"
    ):
        assert n_tokens == len(text) <= budget.tokens
        assert parse_turns(text) == [
            messages[0],
            *messages[first_turn - 2 : first_turn + n_turns],
        ]


def test_windows_and_audits_are_independent_of_partitioning(spark):
    rng = random.Random(5)
    roles = ["system", "user", "assistant"]
    turns = [
        (
            rng.choice([None, rng.randrange(60)]),
            n // 3,
            rng.choice(roles),
            "x" * rng.choice([0, 9, 30, 70, 900]),
        )
        for n in range(2_500)
    ]
    df = create_literal_df(spark, turns, TURNS_SCHEMA)
    budget = WindowBudget(300, 120, 3, windows_per_section=2)
    unsplit, mixed, split = (
        format_conversations(df, F.length, budget, limit) for limit in (2**30, 5_000, 0)
    )
    assert (
        sorted(unsplit.toJSON().collect())
        == sorted(mixed.toJSON().collect())
        == sorted(split.toJSON().collect())
    )
    assert rows(
        audit_windows(unsplit.repartition(5)), *DIGEST_COLUMNS
    ) == reference_digests(turns)
    assert (
        unsplit._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_edge_case_turns_round_trip(spark, whole_bytes):
    turns = [
        *[
            (1, 0, "system", "alone"),
            (2, 0, "system", "x" * 5_000),
            (2, 1, "assistant", "a"),
            (2, 2, "system", "late"),
        ],
        *[
            (3, 0, "assistant", "🙂" * 300_000),
            (3, 1, "assistant", None),
            (3, None, None, "last"),
            (3, 5, "tool", ""),
        ],
        *[
            (4, 0, "assistant", "b"),
            (4, 0, "assistant", "b"),
            (4, 0, "assistant", "b "),
            (4, 0, "user", "a"),
        ],
        *[
            (None, 0, "system", "s"),
            (None, 1, "user", "y" * 200_000),
            (None, 2, "assistant", "</s>\n<|user|>\n<\\/s>"),
        ],
    ]
    df = create_literal_df(spark, turns, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["tokens", "section", "number"], F.lit("x"))
    )
    windows = format_conversations(df, F.length, whole_bytes=whole_bytes)
    assert rows(audit_windows(windows), *DIGEST_COLUMNS) == reference_digests(turns)
    assert rows(windows.filter("over_budget"), "conv_id", "first_turn") == [
        (None, 0),
        (2, 0),
        (2, 2),
        (3, 0),
    ]
    assert windows.filter(
        "conv_id IS NULL AND NOT startswith(text, '<|system|>')"
    ).isEmpty()
    assert audit_windows(format_conversations(df.limit(0), F.length)).isEmpty()


def test_sample_conversations_round_trip(spark, data_dir, sample):
    audit_df = queries.chat_window_audit(
        queries.read_table(spark, data_dir, "conversations")
    )
    assert rows(audit_df, *DIGEST_COLUMNS) == reference_digests(
        [tuple(turn.values()) for turn in sample("conversations")]
    )
