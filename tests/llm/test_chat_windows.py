"""Tests for chat windowing, using hand-computed cases and a lossless round trip. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from milepost.llm.chat_template import extract_spans, parse_turns
from milepost.llm.chat_windows import WindowBudget, format_conversations
from tests.llm.support import make_documents_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "</turn>\n",
    '<turn role="assistant">',
    "&",
    "lt;",
    "&amp;",
    "quot;",
    "<",
    "turn",
    "\\",
    '"',
    "😀",
    " word",
]


def collect_windows(spark, rows, *format_args):
    windows_df = format_conversations(
        make_documents_df(spark, rows, TURNS_SCHEMA), *format_args
    )
    parsed_columns = {
        "turns": parse_turns(F.col("text")),
        "targets": extract_spans(F.col("text"), F.col("loss_spans")),
    }
    windows_by_conv = defaultdict(list)
    for window in sorted(
        windows_df.withColumns(parsed_columns).collect(),
        key=lambda window: window.first_turn,
    ):
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def test_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    texts = ["s##", "a###", "b###", "c##", "d####", "e#", "f###########", "g#", "h#"]
    roles = ["system", *["user", "assistant"] * 4]
    rows = [
        (1, turn, role, text) for turn, (role, text) in enumerate(zip(roles, texts))
    ]
    windows = collect_windows(
        spark,
        rows,
        WindowBudget(11, 2, 5),
        lambda text: F.regexp_count(text, F.lit("#")),
    )[1]
    assert ["".join(turn.text[0] for turn in window.turns) for window in windows] == [
        "sab",
        "sbcd",
        "sde",
        "sf",
        "sgh",
    ]
    assert ["".join(target[0] for target in window.targets) for window in windows] == [
        "b",
        "d",
        "",
        "f",
        "h",
    ]
    assert [window.n_tokens for window in windows] == [8, 11, 7, 13, 4]
    assert [window.over_budget for window in windows] == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert (
        windows[3].text
        == '<turn role="system">s##</turn>\n<turn role="assistant">f###########</turn>\n'
    )


def test_round_trip_recovers_each_turn_and_target_exactly_once(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, 'to"ol></turn>']

    def random_text():
        return rng.choice(
            [
                None,
                "",
                *["".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(12)))] * 6,
            ]
        )

    rows = [
        (conv_id, rng.choice([None, *range(-2, 6)]), rng.choice(roles), random_text())
        for conv_id in [1, 2, 3, None] * 12
    ]
    rows += [(4, -9000, "system", "Be brief.")]
    rows += [
        (4, 37 * turn, rng.choice(roles), random_text()) for turn in range(-99, 200)
    ]
    rows += [
        *rows[:5],
        (5, 0, "system", "alone"),
        (6, 0, "assistant", "very long " * 50_000),
    ]
    budget = WindowBudget(tokens=150, history_tokens=70, chunk_turns=7)

    windows_by_conv = collect_windows(spark, rows, budget)
    assert windows_by_conv.keys() == {row[0] for row in rows}
    for conv_id, windows in windows_by_conv.items():
        conv_rows = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        )
        turns = [row[2:] for row in conv_rows]
        assert [
            tuple(turn)
            for window in windows
            for turn in window.turns[window.n_repeated :]
        ] == turns
        expected_targets = [text for role, text in turns if role == "assistant"]
        assert [
            text for window in windows for text in window.targets
        ] == expected_targets
        for window in windows:
            system_turns = (
                turns[:1] if turns[0][0] == "system" and window.first_turn else []
            )
            history = turns[
                window.first_turn
                - window.n_repeated
                + len(system_turns) : window.first_turn
            ]
            assert (
                list(map(tuple, window.turns[: window.n_repeated]))
                == system_turns + history
            )
            assert len(history) <= budget.history_turns
            assert window.n_tokens <= budget.tokens or (
                window.n_new == 1 and not history
            )
    assert any(
        window.first_turn % budget.chunk_turns == 0 and window.n_repeated > 1
        for window in windows_by_conv[4]
    )


def test_handles_empty_input_and_rejects_invalid_budget(spark):
    assert format_conversations(make_documents_df(spark, [], TURNS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="history_turns"):
        WindowBudget(history_turns=8, chunk_turns=8)
