"""Convert multi-party conversations into one training example per participant."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    from_json,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from orderlake.llm.tables import broadcast_if_small, column
from orderlake.operators.joins import lookup_join
from orderlake.operators.ordering import add_window_columns

# Fixed overhead per turn, so that empty turns also count toward the part size.
_TURN_OVERHEAD_CHARS = 32
_ZERO_WIDTH_SPACE = "\u200b"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers (ChatML by default) and labels for system and null speakers.

    Neither system nor null speakers get a perspective of their own.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    unnamed: str = "unknown"


def rotate_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 18,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each conversation with each participant as the assistant and the rest as named users.

    Returns the conversation ID, `perspective`, `part`, `n_turns`, `text`, `loss_spans` and
    `n_loss_chars`. The spans define the loss mask: `start` and `end` (exclusive) character offsets
    in `text` covering each assistant turn and its end marker. System turns keep their role.

    Conversations are split into a new zero-based `part` every `part_chars` characters, so long
    ones are distributed across tasks. Individual turns are never split. Turns are sorted by `order`
    (nulls last), then speaker and text, and exact duplicates are dropped. Null text is treated as
    empty, a null speaker is an unnamed user without a perspective, and null IDs form a single
    conversation. Markers inside the text are escaped with a zero-width space to prevent turn
    injection. Other columns are ignored. Empty input and conversations without participants
    produce no rows.
    """
    if part_chars < 1:
        raise ValueError("part_chars must be at least 1")
    turn = struct(
        column(order).isNull().alias("unordered"),
        column(order).alias("order"),
        column(speaker).cast("string").alias("speaker"),
        coalesce(column(text), lit("")).alias("text"),
    )
    turns_df = turns_df.select(column(conversation).alias("id"), turn.alias("turn"))
    blocks = transform(
        "turns", lambda turn: _render_turn(turn, col("perspective"), template)
    )
    perspectives_df = _build_perspectives(turns_df, template, part_chars).withColumn(
        "blocks", blocks
    )
    return perspectives_df.select(
        col("id").alias(conversation),
        "perspective",
        "part",
        size("blocks").alias("n_turns"),
        expr(
            r"array_join(transform(blocks, it -> it.head || it.body || '\n'), '') AS text"
        ),
        _loss_spans(col("blocks")).alias("loss_spans"),
        aggregate("blocks", lit(0).cast("bigint"), _add_assistant_length).alias(
            "n_loss_chars"
        ),
    )


def _build_perspectives(
    turns_df: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Return the sorted `turns` for each conversation, `part` and `perspective`.

    Most conversations fit in one part and need one shuffle. Only longer ones need a running sum.
    """
    turn_size = length("turn.text").cast("bigint") + _TURN_OVERHEAD_CHARS
    sizes_df = turns_df.groupBy("id").agg(F.sum(turn_size).alias("size"))
    long_ids_df = broadcast_if_small(
        sizes_df.filter(col("size") > part_chars).select("id")
    )
    short_df, long_df = (
        lookup_join(turns_df, long_ids_df, ["id"], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    sorted_turns = sort_array(collect_set("turn")).alias("turns")
    speakers = explode(array_distinct("turns.speaker")).alias("perspective")
    single_part_df = short_df.groupBy("id", lit(0).cast("bigint").alias("part")).agg(
        sorted_turns
    )

    cumulative_df = add_window_columns(
        long_df.distinct(), ["id"], ["turn"], {"through": turn_size}
    )
    part = floor((col("through") - turn_size) / part_chars).alias("part")
    speakers_df = long_df.select(
        "id", col("turn.speaker").alias("perspective")
    ).distinct()
    parts_df = cumulative_df.groupBy("id", part).agg(sorted_turns)
    parts_df = lookup_join(parts_df, speakers_df, ["id"], "inner", nulls_match=True)
    perspectives_df = single_part_df.select("*", speakers).unionByName(parts_df)
    return perspectives_df.filter(col("perspective") != template.system)


def _render_turn(turn: Column, perspective: Column, template: ChatTemplate) -> Column:
    """Render a turn as a struct of `head`, `body` and `own` (true for assistant turns)."""
    speaker = turn["speaker"]
    is_assistant = speaker.eqNullSafe(perspective)
    name = regexp_replace(coalesce(speaker, lit(template.unnamed)), r"\s", "_")
    role = (
        when(is_assistant, "assistant")
        .when(speaker == template.system, "system")
        .otherwise(concat(lit("user name="), _escape_markers(name, template)))
    )
    return struct(
        concat(lit(template.start), role, lit("\n")).alias("head"),
        concat(_escape_markers(turn["text"], template), lit(template.end)).alias(
            "body"
        ),
        is_assistant.alias("own"),
    )


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        text = replace(
            text, lit(marker), lit(marker[:1] + _ZERO_WIDTH_SPACE + marker[1:])
        )
    return text


def _add_assistant_length(so_far: Column, block: Column) -> Column:
    return so_far + when(block["own"], length(block["body"])).otherwise(0)


def _loss_spans(blocks: Column) -> Column:
    def accumulate_spans(so_far: Column, block: Column) -> Column:
        start = so_far["length"] + length(block["head"])
        end = start + length(block["body"])
        span = struct(start.alias("start"), end.alias("end"))
        extended_spans = array_append(so_far["spans"], span)
        spans = when(block["own"], extended_spans).otherwise(so_far["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial_state = from_json(
        lit('{"length": 0, "spans": []}'),
        "length int, spans array<struct<start: int, end: int>>",
    )
    return aggregate(blocks, initial_state, accumulate_spans)["spans"]
