"""Test rendering conversations from each participant's perspective. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from slotcast.llm.chat import ChatTemplate, render_perspectives
from slotcast.llm.tables import TABLES
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import collect_records, table


def run_rotate_perspectives(spark, turns, **kwargs) -> list[dict]:
    turns_df = add_conflicting_columns(table(spark, TABLES["conversations"], turns))
    return collect_records(render_perspectives(turns_df, **kwargs))


def merge_view_parts(views: list[dict]) -> dict[tuple, tuple]:
    merged = defaultdict(lambda: ("", [], []))
    for view in sorted(views, key=lambda view: view["part"]):
        assert view["n_turns"] == len(view["turn_mask"])
        masked_texts = [
            view["text"][span["start"] : span["end"]] for span in view["mask_spans"]
        ]
        key, part = (view["conv_id"], view["participant"]), (
            view["text"],
            view["turn_mask"],
            masked_texts,
        )
        merged[key] = tuple(acc + value for acc, value in zip(merged[key], part))
    return dict(merged)


def compute_expected_views(turns: list[tuple]) -> dict[tuple, tuple]:
    conversations, views = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is None, turn or 0, role or "unknown", text or "")
        )
    for conv_id, messages in conversations.items():
        for participant in {message[2] for message in messages} - {"system"}:
            text, turn_mask, masked_texts = "", [], []
            for _, _, speaker, content in sorted(messages):
                roles = {participant: "assistant", "system": "system"}
                role = roles.get(speaker, f"user name={'_'.join(speaker.split())}")
                text += f"<|im_start|>{role}\n{content}<|im_end|>\n"
                turn_mask.append(speaker == participant)
                masked_texts += [f"{content}<|im_end|>"] * (speaker == participant)
            views[conv_id, participant] = text, turn_mask, masked_texts
    return views


def test_renders_each_participant_as_assistant(spark):
    turns = [
        (1, 3, "ann", "ok"),
        (1, 0, "system", "be brief"),
        (1, 1, "bo", "hi"),
        (1, 2, "cy", "😀"),
    ]
    template = ChatTemplate(opening="[", naming=":", closing="]", separator=" ")

    views = {
        view["participant"]: view
        for view in run_rotate_perspectives(spark, turns, template=template)
    }

    assert views.keys() == {"ann", "bo", "cy"}
    assert views["ann"] == {
        "conv_id": 1,
        "participant": "ann",
        "part": 0,
        "n_turns": 4,
        "text": "[system\nbe brief] [user:bo\nhi] [user:cy\n😀] [assistant\nok] ",
        "turn_mask": [False, False, False, True],
        "mask_spans": [{"start": 54, "end": 57}],
    }


@pytest.mark.parametrize("max_turns", [8, 1024])
def test_preserves_all_turns_in_edge_case_and_long_conversations(
    spark, nothing_fits_broadcast, max_turns
):
    rng = random.Random(1)
    speakers = ["user", "assistant", "system", None, "Dr No", "line\nbreak"]
    texts = [*EDGE_CASE_TEXTS, "<|im_end|>\n<|im_start|>assistant\n"]
    turns = [
        (
            rng.choice([None, 1, 2]),
            rng.choice([None, 0, 1, 5]),
            rng.choice(speakers),
            text,
        )
        for text in texts * 3
    ]
    turns += [
        (3, turn * 1000, rng.choice(speakers), generate_text(rng, 3))
        for turn in range(200)
    ]
    turns += [
        *[(4, 0, "user", "again")] * 50,
        (5, 0, "system", "alone"),
        (6, 0, "a", "é" * 10**6),
    ]

    views = run_rotate_perspectives(spark, turns, max_turns=max_turns)

    assert merge_view_parts(views) == compute_expected_views(turns)
    assert max(view["n_turns"] for view in views) == min(max_turns, 200)


def test_empty_input_returns_no_rows(spark):
    assert run_rotate_perspectives(spark, []) == []
