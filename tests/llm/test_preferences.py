"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

from ebbwatch.llm.preferences import ChatTemplate, format_preferences
from ebbwatch.runtime import create_local_df
from tests.llm.corpus import add_clashing_columns

TEMPLATE = ChatTemplate(start="<s>", end="</s>")
PROMPT_MESSAGES = [("system", "Be brief."), ("user", "Hi 🍎")]


def make_turns_df(spark, rows):
    schema = "conv_id long, turn int, role string, text string"
    return add_clashing_columns(create_local_df(spark, rows, schema))


def make_conversation_rows(conv_id, messages):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)][::-1]


def render_messages(messages) -> str:
    return "".join(f"<s>{role}\n{text}</s>\n" for role, text in messages)


def get_loss_mask_spans(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def collect_formatted_pairs(spark, chosen, rejected, **options):
    pairs_df = format_preferences(
        make_turns_df(spark, chosen),
        make_turns_df(spark, rejected),
        TEMPLATE,
        **options,
    )
    return sorted(pairs_df.collect())


def test_common_prefix_becomes_prompt_and_loss_applies_only_to_responses(spark):
    chosen = [("assistant", "Hello 🍎"), ("user", "Bye"), ("assistant", "x" * 200_000)]
    rejected = [("assistant", "Hello"), ("user", "Bye")]
    (row,) = collect_formatted_pairs(
        spark,
        make_conversation_rows(1, PROMPT_MESSAGES + chosen),
        make_conversation_rows(1, PROMPT_MESSAGES + rejected),
    )
    assert (row.n_prompt_turns, row.prompt, row.trainable) == (
        2,
        render_messages(PROMPT_MESSAGES),
        True,
    )
    assert (row.chosen, row.rejected) == (
        render_messages(chosen),
        render_messages(rejected),
    )
    assert get_loss_mask_spans(row, "chosen") == [
        "Hello 🍎</s>",
        "x" * 200_000 + "</s>",
    ]
    assert get_loss_mask_spans(row, "rejected") == ["Hello</s>"]


def test_pairs_without_two_responses_are_not_trainable(spark):
    response = [("assistant", "Yes")]
    chosen = [
        row
        for n in (1, 2, 3, 4)
        for row in make_conversation_rows(n, PROMPT_MESSAGES + response)
    ]
    rejected = [
        *make_conversation_rows(1, PROMPT_MESSAGES + response),
        *make_conversation_rows(2, PROMPT_MESSAGES),
        *make_conversation_rows(4, [("user", "Be brief."), *response]),
    ]
    actual = [
        (row.n_prompt_turns, row.trainable)
        for row in collect_formatted_pairs(spark, chosen, rejected)
    ]
    assert actual == [(3, False), (2, False), (0, False), (0, True)]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    shared_turns = [(1, None, None, "first"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    chosen = [
        *shared_turns,
        *shared_turns,
        (1, 1, "assistant", None),
        (None, 0, "user", "no pair"),
    ]
    (row,) = collect_formatted_pairs(
        spark, chosen, [*shared_turns, (1, 5, "assistant", "</s><s>user")]
    )
    assert row.prompt == render_messages(
        [("unknown", "first"), ("user", "a"), ("user", "b")]
    )
    assert get_loss_mask_spans(row, "chosen") == ["</s>"]
    assert row.rejected.count("<s>") == row.rejected.count("</s>") == 1


def test_parts_of_long_pair_concatenate_to_full_text(spark):
    chosen = [(("user", "assistant")[turn % 2], str(turn)) for turn in range(11)]
    rejected = [*chosen[:5], ("assistant", "other"), *chosen[6:]]
    parts = collect_formatted_pairs(
        spark,
        make_conversation_rows(1, chosen),
        make_conversation_rows(1, rejected),
        turns_per_part=4,
    )
    concatenated = [
        "".join(part[name] for part in parts)
        for name in ("prompt", "chosen", "rejected")
    ]
    assert [part.n_prompt_turns for part in parts] == [4, 1, 0]
    assert concatenated == [
        render_messages(chosen[:5]),
        render_messages(chosen[5:]),
        render_messages(rejected[5:]),
    ]


def test_empty_tables(spark):
    assert collect_formatted_pairs(spark, [], []) == []
