"""Format chosen/rejected conversation pairs for preference training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ebbwatch.llm.frames import text_or_empty
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.runtime import materialize_as_parquet

_SIDES = ("chosen", "rejected")
_WORD_JOINER = "\N{WORD JOINER}"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, role, newline, text, `end`, newline.

    The loss covers the text and end marker of each `trained_role` turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Insert a zero-width character into any markers in the text to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(
                text, lit(marker), lit(marker[:1] + _WORD_JOINER + marker[1:])
            )
        return text

    def render(self, turns: Column) -> Column:
        """Render an array of (role, text) turns as a single string."""

        def render_turn(turn: Column) -> Column:
            suffix = lit(f"{self.end}\n")
            return concat(lit(self.start), turn.role, lit("\n"), turn.text, suffix)

        return array_join(transform(turns, render_turn), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the (start, end) offsets of each loss span in `render(turns)`, in code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.length + len(self.start) + length(turn.role) + 1
            end = start + length(turn.text) + len(self.end)
            appended = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, appended).otherwise(acc.spans)
            return struct((end + 1).alias("length"), spans.alias("spans"))

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Build preference pairs from two (conv_id, turn, role, text) tables, matched on `conv_id`.

    The longest common prefix of turns, compared by role and text, is rendered once as `prompt` and
    counted in `n_prompt_turns`. The remaining turns become `chosen` and `rejected`, with their loss
    spans in `chosen_mask` and `rejected_mask` (end offsets are exclusive). A pair is `trainable` if
    both sides have a loss span, which excludes identical and one-sided pairs.

    Turns are numbered from 0, and a pair normally produces one row with `part` 0. Longer pairs are
    split into one row per `turns_per_part` turn numbers, so no task has to hold the entire pair.
    Concatenating the rows in `part` order reconstructs the full prompt and completions.

    Null text is treated as empty and a null role as `unknown`. Null turn numbers sort first, ties
    are broken by role and then text, and duplicate rows are removed. Rows with a null `conv_id` are
    dropped. Other columns are ignored, and empty inputs produce no rows.
    """
    turns = _prepare_turns(chosen, "chosen", template).unionByName(
        _prepare_turns(rejected, "rejected", template)
    )
    part = floor(greatest("message.turn", lit(0)) / turns_per_part)
    turns = turns.withColumn("part", part)
    parts = _parts(turns)

    multipart_ids = materialize_as_parquet(
        turns.filter("part > 0").select("conv_id").distinct()
    )
    if not multipart_ids.isEmpty():
        divergence_points = (
            _parts(turns.join(broadcast_if_small(multipart_ids), "conv_id", "semi"))
            .filter("n_common < greatest(size(chosen), size(rejected))")
            .groupBy("conv_id")
            .agg(F.min("part").alias("fork"))
        )
        parts = parts.join(
            broadcast_if_small(materialize_as_parquet(divergence_points)),
            "conv_id",
            "left",
        ).withColumn("n_common", expr("IF(part > fork, 0, n_common)"))

    n_common = col("n_common")
    split_df = parts.select(
        "conv_id",
        "part",
        n_common.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, n_common)).alias("prompt"),
        *(F.slice(side, n_common + 1, size(side)).alias(side) for side in _SIDES),
    )
    rendered_df = split_df.withColumns(
        {side: template.render(col(side)) for side in _SIDES}
        | {f"{side}_mask": template.loss_spans(col(side)) for side in _SIDES}
    )
    is_trainable = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return rendered_df.withColumn("trainable", is_trainable)


def _prepare_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    message = struct(
        col("turn").cast("long").alias("turn"),
        template.escape(coalesce("role", lit("unknown"))).alias("role"),
        template.escape(text_or_empty()).alias("text"),
    )
    valid_turns = conversations.filter(isnotnull("conv_id"))
    return valid_turns.select(
        "conv_id", lit(side).alias("side"), message.alias("message")
    )


def _parts(turns: DataFrame) -> DataFrame:
    """Collect each part's sides into sorted arrays, with their common prefix length `n_common`."""
    side_arrays = [
        sort_array(collect_set(when(col("side") == side, col("message")))).alias(side)
        for side in _SIDES
    ]
    matches = zip_with(
        *_SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    n_common = array_position(array_append(matches, False), False).cast("int") - 1
    return (
        turns.groupBy("conv_id", "part")
        .agg(*side_arrays)
        .withColumn("n_common", n_common)
    )
