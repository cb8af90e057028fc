"""Apply any chat template to conversations and locate each turn's span in the output.

The template is treated as a black box that maps a list of turns to a string. It is applied to
successive prefixes of a conversation, and the text appended at each step is that turn's span. If an
output doesn't start with the previous one, the template rewrites history, for example by dropping
earlier reasoning or moving the system prompt. This is flagged, and the spans are located in the
final output instead.
"""

import sys
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    posexplode,
    when,
)

from starsift.llm import chat_template
from starsift.llm.chat_template import Turn
from starsift.llm.tasks import map_rows
from starsift.sources.scratch import materialize

Template = Callable[[Sequence[Turn]], str]

# Rendering every prefix is quadratic in the number of turns, so long conversations are split into
# parts when the template allows it.
TURNS_PER_PART = 64
# Maximum number of parts of one conversation sorted in a single window partition.
PARTS_PER_BUCKET = 4096
# Placeholders for a turn's text. Their rendered outputs differ exactly where the text is inserted.
PROBE_TEXTS = ("0", "1")

SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
TURN_SPAN = pa.struct(
    {
        "role": pa.string(),
        **dict.fromkeys(["start", "end", "text_start", "text_end"], pa.int64()),
    }
)
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "section": pa.int64(),
        "is_whole": pa.bool_(),
        "formatted": pa.string(),
        "turns": pa.list_(TURN_SPAN),
        "loss_mask": pa.list_(SPAN),
        "rewrites_history": pa.bool_(),
    }
)


class TurnSpan(NamedTuple):
    """Code point offsets of a turn, both with its delimiters and for its text alone."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class TemplateTrace(NamedTuple):
    formatted: str
    spans: list[TurnSpan]
    rewrites_history: bool


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    is_divisible: bool | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` conversations.

    In the output, ``turns`` holds each turn's span and ``loss_mask`` holds the text spans for
    ``trained_roles``. Turns are ordered by number (nulls last), then role and text. Duplicate rows
    are kept. Null roles and texts are treated as empty strings, and rows with a null ``conv_id``
    form a single conversation.

    Set ``is_divisible`` if the template is append-only and each turn's output depends only on that
    turn and the previous one. By default, this is assumed only for the built-in template. With a
    non-divisible template, each conversation is rendered from its full prefixes in a single task,
    in time quadratic in the number of turns, and produces one row with ``is_whole`` set.

    The same applies to a divisible template if all turn numbers fall in one ``turns_per_part``
    range. Longer conversations are split across tasks. Each output row is rendered with the
    preceding turns as context, so concatenating rows by ``part`` and ``section`` gives the full
    conversation. An error is raised if the template rewrites history in a split conversation.
    """
    if is_divisible is None:
        is_divisible = template is chat_template.render
    turn_number = coalesce(col("turn").cast("long"), lit((1 << 63) - 1))
    rows = turns.select(
        col("conv_id").cast("long"),
        call_function("div", turn_number, lit(turns_per_part)).alias("part"),
        turn_number.alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    if is_divisible:
        prepared_df = _add_context_turns(rows)
        limit = 2 * turns_per_part
    else:
        single_part_columns = {
            "part": lit(0),
            "is_lead_in": lit(0),
            "is_last": lit(True),
        }
        prepared_df = rows.withColumns(single_part_columns)
        limit = sys.maxsize
    sorted_df = prepared_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", desc("is_lead_in"), "turn", "role", "text"
    )
    format_parts = partial(
        _format_parts, template=template, trained_roles=trained_roles, limit=limit
    )
    return map_rows(sorted_df, format_parts, FORMATTED_SCHEMA)


def trace_template(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> TemplateTrace:
    """Render ``turns`` after the ``context`` turns and return the added text and turn spans."""
    all_turns = [*context, *turns]
    turn_indices = range(len(context), len(context) + len(turns))
    output = context_output = template(list(context)) if context else ""
    ends, text_spans, rewrites_history = [], [], False
    for index in turn_indices:
        previous_output, output = output, template(all_turns[: index + 1])
        rewrites_history |= not output.startswith(previous_output)
        ends.append(len(output))
        text_spans.append(
            _find_text_span(template, all_turns[: index + 1], index, output)
        )
    if rewrites_history:
        text_spans = [
            _find_text_span(template, all_turns, index, output)
            for index in turn_indices
        ]
        ends = [end for _, end in text_spans[:-1]] + [len(output)]

    spans = []
    start = base_offset = _common_prefix_length(context_output, output)
    for turn, end, (text_start, text_end) in zip(turns, ends, text_spans):
        end = max(start, end)
        if text_start < base_offset or text_end <= base_offset:
            text_start = text_end = start
        offsets = (start, end, text_start, text_end)
        spans.append(TurnSpan(turn.role, *(offset - base_offset for offset in offsets)))
        start = end
    return TemplateTrace(output[base_offset:], spans, rewrites_history)


def _add_context_turns(rows: DataFrame) -> DataFrame:
    """Copy each part's turns into the next part as context, flagged with ``is_lead_in``."""
    links_df = _link_next_parts(rows.select("conv_id", "part").distinct())
    next_parts_df = materialize(links_df.toDF("_conv_id", "_part", "next"), "sequels")
    join_condition = col("conv_id").eqNullSafe(col("_conv_id")) & (
        col("part") == col("_part")
    )
    target_parts = when(col("next").isNull(), array("part")).otherwise(
        array("part", "next")
    )
    return rows.join(next_parts_df, join_condition, "left").select(
        "conv_id",
        "turn",
        "role",
        "text",
        col("next").isNull().alias("is_last"),
        posexplode(target_parts).alias("is_lead_in", "part"),
    )


def _link_next_parts(parts_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``part`` and the ``next`` part for every part that has a successor.

    Parts are bucketed to bound the window partition size. Only the first and last part of each
    bucket go through the conversation-wide window.
    """
    bucket = call_function("div", col("part"), lit(PARTS_PER_BUCKET))
    bucket_window = Window.partitionBy("conv_id", bucket).orderBy("part")
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    bucket_links_df = parts_df.withColumns(
        {
            "next": lead("part").over(bucket_window),
            "previous": lag("part").over(bucket_window),
        }
    )
    is_last = col("next").isNull()
    boundary_links_df = bucket_links_df.filter(
        is_last | col("previous").isNull()
    ).withColumn("next", when(is_last, lead("part").over(conversation_window)))
    return (
        bucket_links_df.unionByName(boundary_links_df)
        .dropna(subset="next")
        .drop("previous")
    )


def _find_text_span(
    template: Template, turns: list[Turn], index: int, output: str
) -> tuple[int, int]:
    """Return the span of a turn's text in the output, or (0, 0) if the template omits it."""
    output_a, output_b = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in PROBE_TEXTS
    )
    prefix_len = _common_prefix_length(output_a, output_b)
    suffix_len = _common_suffix_length(output_a, output_b)
    affixes_match = output.startswith(output_a[:prefix_len]) and output.endswith(
        output_a[len(output_a) - suffix_len :]
    )
    if (
        output_a == output_b
        or not affixes_match
        or prefix_len + suffix_len > len(output)
    ):
        return 0, 0
    return prefix_len, len(output) - suffix_len


def _common_prefix_length(left: str, right: str) -> int:
    lengths = range(1, len(right) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not left.startswith(right[:length])
    )


def _common_suffix_length(left: str, right: str) -> int:
    lengths = range(1, len(right) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not left.endswith(right[-length:])
    )


def _format_parts(
    rows: Iterator[dict], template: Template, trained_roles: Collection[str], limit: int
) -> Iterator[dict]:
    for (conv_id, part), part_rows in groupby(rows, itemgetter("conv_id", "part")):
        for section, (context, turns, is_last) in enumerate(
            _split_sections(part_rows, limit)
        ):
            trace, is_whole = (
                trace_template(template, turns, context),
                is_last and not context,
            )
            if trace.rewrites_history and not is_whole:
                raise ValueError(
                    f"The template is not divisible: it rewrites history in conversation {conv_id}"
                )
            loss_spans = [span for span in trace.spans if span.role in trained_roles]
            yield {
                "conv_id": conv_id,
                "part": part,
                "section": section,
                "is_whole": is_whole,
                "formatted": trace.formatted,
                "turns": trace.spans,
                "loss_mask": [(span.text_start, span.text_end) for span in loss_spans],
                "rewrites_history": trace.rewrites_history,
            }


def _split_sections(
    rows: Iterator[dict], limit: int
) -> Iterator[tuple[list[Turn], list[Turn], bool]]:
    """Split a part into sections of at most ``limit`` turns.

    A part can only exceed the limit if it contains duplicate turn numbers.
    """
    context, turns, is_last = [], [], True
    for row in rows:
        if len(turns) == limit:
            yield context, turns, False
            context, turns = turns, []
        (context if row["is_lead_in"] else turns).append(Turn(row["role"], row["text"]))
        del context[:-limit]
        is_last = row["is_last"]
    yield context, turns, is_last
