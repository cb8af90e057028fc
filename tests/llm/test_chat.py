"""Tests for chat formatting. All conversations built here are synthetic."""

import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from starsift.llm import queries
from starsift.llm.chat import PARTS_PER_BUCKET, format_conversations, trace_template
from starsift.llm.chat_template import (
    CONTROL_TOKEN_PATTERN,
    Turn,
    parse,
    render,
    unescape,
)
from tests.llm.corpus import generate_text, write_corpus
from tests.support import frame, as_dicts, read_table_records

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            "<s>",
            "</s>",
            "[INST]",
            " [/INST]",
            " [/ROLE] ",
            "\\",
            "<",
            "0",
            "1",
            " ",
            "\n",
        ]
    )
).map("".join)
TURN_STRATEGY = st.builds(
    Turn,
    st.sampled_from(["system", "user", "assistant"]) | EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
DIALOGUE = [
    Turn("user", "a"),
    Turn("assistant", "<think>hm</think>a"),
    Turn("user", ""),
    Turn("assistant", "<think>so</think>b"),
]


def forgetful(turns):
    history = [
        Turn(role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
    ]
    return "".join(f"<{role}>{text}<end>" for role, text in [*history, turns[-1]])


def numbering(turns):
    return "".join(f"<{i}>{text}<end>" for i, (_, text) in enumerate(turns))


def headed_when_long(turns):
    return "<long>" * (len(turns) > 130) + render(turns)


def make_single_role_turns_df(spark, texts):
    turns = [(7, i, "assistant", text) for i, text in enumerate(texts)]
    return frame(spark, turns, "conv_id long, turn long, role string, text string")


def get_span_texts(trace):
    return [trace.formatted[span.text_start : span.text_end] for span in trace.spans]


def assert_round_trip(result, turns):
    expected = defaultdict(list)
    formatted = defaultdict(str)
    loss_texts = defaultdict(list)
    normalized_turns = [
        (row["conv_id"], row["turn"], Turn(row["role"] or "", row["text"] or ""))
        for row in turns
    ]
    for conv_id, _, turn in sorted(
        normalized_turns, key=lambda row: (row[1] is None, row[1] or 0, row[2])
    ):
        expected[conv_id].append(turn)
    for row in sorted(result, key=lambda row: (row["part"], row["section"])):
        text = row["formatted"]
        formatted[row["conv_id"]] += text
        loss_texts[row["conv_id"]] += [
            unescape(text[span["start"] : span["end"]]) for span in row["loss_mask"]
        ]
        assert not row["rewrites_history"]
        assert row["is_whole"] == (len(row["turns"]) == len(expected[row["conv_id"]]))
    assert formatted == {
        conv_id: render(conv_turns) for conv_id, conv_turns in expected.items()
    }
    for conv_id, conv_turns in expected.items():
        assert loss_texts[conv_id] == [
            text for role, text in conv_turns if role == "assistant"
        ]


def test_sample_conversations(spark, any_corpus):
    result = as_dicts(queries.formatted_conversations(spark, any_corpus))
    assert_round_trip(result, read_table_records(any_corpus, "conversations"))


def test_nulls_ties_and_long_texts(spark, tmp_path):
    turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
    ]
    turns += [
        (None, 1, "assistant", generate_text(0, 50_000)),
        (None, 500, "assistant", None),
        (2, -70, "tool", ""),
    ]
    tables = write_corpus(tmp_path, conversations=turns)
    result = as_dicts(queries.formatted_conversations(spark, tables))
    assert_round_trip(result, read_table_records(tables, "conversations"))


def test_long_conversation_is_split_into_bounded_parts(unbroadcast):
    turns = [
        (7, min(i, 200), ["user", "assistant"][i % 2], f"t{i}") for i in range(300)
    ]
    df = frame(unbroadcast, turns, "conv_id long, turn long, role string, text string")
    result = as_dicts(format_conversations(df, turns_per_part=8))
    assert max(len(row["turns"]) for row in result) <= 16
    assert_round_trip(result, as_dicts(df))


def test_parts_concatenate_across_bucket_boundaries_and_gaps(unbroadcast):
    boundary = 2 * PARTS_PER_BUCKET
    turn_numbers = [
        -3 * boundary,
        -1,
        0,
        boundary - 3,
        boundary - 1,
        boundary,
        boundary + 2,
        5 * boundary,
        9 * boundary,
        None,
    ]
    turns = [
        (conv_id, turn_no, "assistant", f"t{turn_no}")
        for conv_id in (None, 7)
        for turn_no in turn_numbers
    ]
    df = frame(unbroadcast, turns, "conv_id long, turn long, role string, text string")
    result = as_dicts(format_conversations(df, turns_per_part=2).orderBy("part"))
    expected = render([Turn("assistant", f"t{turn_no}") for turn_no in turn_numbers])
    for conv_id in (None, 7):
        assert (
            "".join(row["formatted"] for row in result if row["conv_id"] == conv_id)
            == expected
        )
    assert not any(row["is_whole"] for row in result)


@pytest.mark.parametrize("template", [forgetful, numbering, headed_when_long])
def test_long_conversation_is_not_split_for_custom_templates(unbroadcast, template):
    texts = [f"<think>hm</think>t{i}" for i in range(140)]
    row, *extra_rows = as_dicts(
        format_conversations(make_single_role_turns_df(unbroadcast, texts), template)
    )
    assert row["formatted"] == template([Turn("assistant", text) for text in texts])
    assert row["is_whole"] and not extra_rows
    assert row["rewrites_history"] == (template is not numbering)
    expected_texts = (
        [*(f"t{i}" for i in range(139)), texts[-1]] if template is forgetful else texts
    )
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_mask"]
    ] == expected_texts


def test_divisible_template_formats_in_parts_unless_it_rewrites_history(spark):
    df = make_single_role_turns_df(spark, ["<think>hm</think>a"] * 6)
    split_options = {"turns_per_part": 2, "is_divisible": True}
    result = as_dicts(
        format_conversations(df, lambda turns: render(turns), **split_options)
    )
    assert len(result) == 3
    assert_round_trip(result, as_dicts(df))
    with pytest.raises(PythonException, match="not divisible"):
        format_conversations(df, forgetful, **split_options).collect()


@settings(deadline=None, database=None)
@given(st.lists(TURN_STRATEGY, min_size=1, max_size=5))
def test_escaping_prevents_turn_injection(turns):
    trace = trace_template(render, turns)
    assert list(parse(trace.formatted)) == turns
    assert [unescape(text) for text in get_span_texts(trace)] == [
        turn.text for turn in turns
    ]
    assert not any(
        re.search(CONTROL_TOKEN_PATTERN, text) for text in get_span_texts(trace)
    )
    assert (
        "".join(trace.formatted[span.start : span.end] for span in trace.spans)
        == trace.formatted
    )


def test_detects_template_that_drops_earlier_reasoning():
    trace = trace_template(forgetful, DIALOGUE)
    assert trace.rewrites_history
    assert get_span_texts(trace) == ["a", "a", "", "<think>so</think>b"]


def test_detects_template_that_reorders_turns():
    trace = trace_template(
        lambda turns: "|".join(text for _, text in [*turns[1:], turns[0]]), DIALOGUE
    )
    assert trace.rewrites_history
    assert get_span_texts(trace) == [text for _, text in DIALOGUE]


def test_turn_omitted_by_template_has_empty_span():
    trace = trace_template(
        lambda turns: "".join(f"{text};" for role, text in turns if role == "user"),
        DIALOGUE,
    )
    assert not trace.rewrites_history
    assert get_span_texts(trace) == ["a", "", "", ""]
