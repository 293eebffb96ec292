"""Check preference formatting against hand-computed examples. All conversations are synthetic."""

import random

import pytest

from tests.building import make_df
from tests.llm.corpora import collect_sorted_by_id
from tractwise.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = (
    "conv_id bigint, turn int, role string, text string, chosen string, side int"
)
TEMPLATE = ChatTemplate("[", ":", "]", trained_roles=["a"])


def make_conversation(conv_id: int, *turns: str) -> list[tuple]:
    return [(conv_id, index, *turn.split(":")) for index, turn in enumerate(turns)]


@pytest.fixture
def examples(spark):
    def format_examples(chosen, rejected, template=TEMPLATE):
        shuffled_sides = (
            random.Random(0).sample(rows, len(rows)) for rows in (chosen, rejected)
        )
        result = format_preferences(
            *(make_df(spark, TURNS_SCHEMA, rows) for rows in shuffled_sides), template
        )
        return collect_sorted_by_id(result, "conv_id")

    return format_examples


def test_prompt_is_common_prefix_and_loss_mask_covers_only_responses(examples):
    prompt_turns = ["s:hi", "u:q", "a:x", "u:more"]
    (row,) = examples(
        make_conversation(1, *prompt_turns, "a:é🙂", "u:ok", "a:bye"),
        make_conversation(1, *prompt_turns, "a:é", "u:ok"),
    )
    assert (row.n_prompt_turns, row.prompt, row.status) == (
        4,
        "[s:hi][u:q][a:x][u:more]",
        "ready",
    )
    assert (row.chosen, row.chosen_mask) == (
        "[a:é🙂][u:ok][a:bye]",
        "0001110000000001111",
    )
    assert (row.rejected, row.rejected_mask) == ("[a:é][u:ok]", "00011000000")


def test_status_reports_why_a_pair_is_unusable(examples):
    cases = [
        (["a:x"], ["a:y"], 0, "ready"),
        (["u:q", "a:x"], ["u:q", "a:x"], 2, "identical"),
        (["u:q", "a:x"], ["u:q"], 1, "nothing_to_learn"),
        (["u:q", "a:x"], ["u:q", "u:x"], 1, "nothing_to_learn"),
        (["u:q][a", "a:x"], ["u:q][a", "a:y"], 1, "marker_in_text"),
        ([], ["u:q", "a:x"], 0, "one_sided"),
    ]
    sides = (
        [t for i, case in enumerate(cases) for t in make_conversation(i, *case[s])]
        for s in (0, 1)
    )
    assert [(r.n_prompt_turns, r.status) for r in examples(*sides)] == [
        c[2:] for c in cases
    ]


def test_handles_nulls_ties_and_duplicate_rows(examples):
    shared_turns = [
        (1, None, None, None),
        (1, 5, "u", "b"),
        (1, 5, "u", "a"),
        (None, 0, "u", "lost"),
    ]
    (row,) = examples(
        [*shared_turns, *shared_turns, (1, 9, "a", "")],
        [*shared_turns, (1, 70, "a", "no")],
    )
    assert row[1:5] == (3, "[unknown:][u:a][u:b]", "[a:]", "[a:no]")
    assert examples([], []) == []


def test_default_template_renders_long_conversations_without_truncation(examples):
    prompt_turns = [f"user:{index}" for index in range(5000)]
    response = "word " * 200_000
    (row,) = examples(
        make_conversation(1, *prompt_turns, f"assistant:{response}"),
        make_conversation(1, *prompt_turns, "assistant:no"),
        ChatTemplate(),
    )
    assert row.prompt == "".join(
        f"<|im_start|>user\n{n}<|im_end|>\n" for n in range(5000)
    )
    loss_chars = [
        char
        for char, flag in zip(row.chosen, row.chosen_mask, strict=True)
        if flag == "1"
    ]
    assert "".join(loss_chars) == f"{response}<|im_end|>\n"
