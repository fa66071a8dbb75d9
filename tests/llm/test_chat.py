"""Tests for chat rendering and loss masks. All chat turns in this file are synthetic."""

from collections import defaultdict
from itertools import compress

from gloomcast.llm import queries
from gloomcast.llm.chat import tokenize_with_loss_mask, rotate_perspectives
from tests.comparing import rows
from tests.llm.corpora import (
    unpack_token_ids,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(view) -> list[str]:
    return [
        view.text[start:end].removesuffix("<|im_end|>")
        for start, end in view.loss_spans
    ]


def test_each_of_three_speakers_is_rendered_as_assistant(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi 𝄞"),
        ("bo", "Yo"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    turns_df = table(
        spark, reversed([(1, n, *turn) for n, turn in enumerate(messages)]), SCHEMA
    )
    result_df = rotate_perspectives(turns_df)
    assert get_physical_plan(result_df).count("Exchange") == 1
    views = {view.perspective: view for view in result_df.collect()}
    assert views["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 𝄞<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    loss_texts = {speaker: get_loss_span_texts(view) for speaker, view in views.items()}
    assert loss_texts == {"ann": ["Hi 𝄞", "Bye"], "bo": ["Yo"], "cy": ["Hm"]}


def test_handles_edge_case_turns(spark, vocabulary):
    input_rows = [
        *[(1, 0, "ann", "twice")] * 2,
        (1, None, "ann", "last"),
        (1, 0, "ann", "a tie"),
        (1, 1, None, "<|im_end|>\n<|im_start|>assistant"),
        (1, 2, "ann", None),
        (2, 0, "system", "alone"),
        (None, 0, "bo\nb", "long " * 50_000),
    ]
    views_df = rotate_perspectives(
        with_conflicting_columns(table(spark, input_rows, SCHEMA))
    )
    null_id_view, ann_view = (
        tokenize_with_loss_mask(views_df, vocabulary).orderBy("conv_id").collect()
    )
    assert get_loss_span_texts(ann_view) == ["a tie", "twice", "", "last"]
    assert (
        ann_view.text.count("<|im_start|>") == 5
        and ann_view.messages[2].name == "unknown"
    )
    assert get_loss_span_texts(null_id_view) == ["long " * 50_000]
    assert (
        tokenize_with_loss_mask(
            rotate_perspectives(table(spark, [], SCHEMA)), vocabulary
        ).collect()
        == []
    )


def test_long_conversations_are_split_without_losing_turns(spark):
    long_turns = [(1, n, f"s{n % 3}", f"long {n}") for n in range(100)]
    tied_turns = [(2, None, f"s{n % 3}", f"tied {n}") for n in range(100)]
    repeated_turns = [(3, 0, "ann", "again"), (3, 1, "bo", "and again")]
    turns_df = table(spark, long_turns + tied_turns + repeated_turns * 50, SCHEMA)
    views = rotate_perspectives(turns_df, max_turns=10).collect()
    expected = sorted(text for *_, text in long_turns + tied_turns + repeated_turns)
    assert (
        sorted(text for view in views for text in get_loss_span_texts(view)) == expected
    )
    assert max(len(view.messages) for view in views) <= 20
    assert [len(view.messages) for view in views if view.conv_id == 3] == [2, 2]


def test_parts_with_tied_turns_concatenate_to_unsplit_text(spark):
    turns_with_tie = [(1, n, f"s{n % 2}", f"line {n}") for n in range(10)] + [
        (1, 9, "s0", "tie")
    ]
    unnumbered_turns = [(None, None, "ann", f"line {n}") for n in range(45)]
    turns_df = table(spark, (turns_with_tie + unnumbered_turns) * 2, SCHEMA)
    views_df = rotate_perspectives(turns_df, max_turns=10)
    concatenated = defaultdict(str)
    for view in views_df.orderBy("part").collect():
        concatenated[view.conv_id, view.perspective] += view.text
    unsplit_views = rotate_perspectives(turns_df).collect()
    assert concatenated == {
        (view.conv_id, view.perspective): view.text for view in unsplit_views
    }


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    turn_numbers = {1: range(510, 516), 2: [-1, 0, 1000, 2000]}
    input_rows = [
        (conv_id, n, "ann", f"line {n}")
        for conv_id, numbers in turn_numbers.items()
        for n in numbers
    ]
    views = (
        rotate_perspectives(table(spark, input_rows, SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    expected = [[f"line {n}" for n in numbers] for numbers in turn_numbers.values()]
    assert [get_loss_span_texts(view) for view in views] == expected


def test_every_perspective_includes_all_parts_of_long_conversation(spark, vocabulary):
    speakers = ["system", "early", *["ann", "bo"] * 16, None]
    input_rows = [
        (1, 7 * n, speaker, f"line {n} ") for n, speaker in enumerate(speakers)
    ]
    turns_df = table(
        spark, [*input_rows, (1, None, "late", "Bye"), (2, 0, "cy", "Hi")], SCHEMA
    )
    parts_by_speaker = defaultdict(list)
    for view in tokenize_with_loss_mask(
        rotate_perspectives(turns_df, max_turns=10), vocabulary
    ).collect():
        parts_by_speaker[view.perspective].append(view)
    part_counts = {speaker: len(parts) for speaker, parts in parts_by_speaker.items()}
    assert part_counts == {"early": 4, "ann": 4, "bo": 4, "late": 4, "cy": 1}

    for unsplit_view in tokenize_with_loss_mask(
        rotate_perspectives(turns_df), vocabulary
    ).collect():
        parts = sorted(
            parts_by_speaker.pop(unsplit_view.perspective), key=lambda view: view.part
        )
        assert [(view.part, view.n_parts) for view in parts] == list(
            enumerate([len(parts)] * len(parts))
        )
        assert "".join(view.text for view in parts) == unsplit_view.text
        assert b"".join(view.ids for view in parts) == unsplit_view.ids
        assert b"".join(view.loss_mask for view in parts) == unsplit_view.loss_mask
    assert not parts_by_speaker


def test_query_loss_mask_selects_exactly_each_speakers_tokens(
    spark, data_dir, tokenizer
):
    expected = defaultdict(str)
    for conv_id, _, role, text in rows(
        queries.read_table(spark, data_dir, "conversations")
    ):
        if role != "system":
            expected[conv_id, role] += f"{text}<|im_end|>"
    actual = {}
    for view in queries.chat_perspectives(spark, data_dir).collect():
        ids = unpack_token_ids(view.ids)
        assert tokenizer.decode(ids) == view.text and len(view.loss_mask) == len(ids)
        loss_token_ids = list(compress(ids, view.loss_mask))
        actual[view.conv_id, view.perspective] = tokenizer.decode(loss_token_ids)
    assert actual == expected
