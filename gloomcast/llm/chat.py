"""Convert multi-speaker conversations into one training example per participant."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from gloomcast.llm.arrays import (
    batched_arrow_udf,
    concatenate_groups,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from gloomcast.llm.bpe import ID_TYPE, Encoder
from gloomcast.llm.frames import let, unique_column_name, text_or_empty
from gloomcast.llm.vocabulary import Vocabulary
from gloomcast.operators.relational import lookup_join
from gloomcast.runtime import broadcast_if_small, materialize, repartition_for_fanout

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end markers that delimit a message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    max_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Other speakers become named users, and ``system`` turns keep their role. Each output row has
    the conversation ID, a zero-based ``part`` out of ``n_parts``, the participant as
    ``perspective``, the ``messages`` (role, name, content), the rendered ``text``, and the
    ``loss_spans`` to train on. Spans cover the participant's own messages and their end markers,
    as end-exclusive code point offsets.

    Each perspective is a single row unless the conversation exceeds ``max_turns`` messages. Longer
    conversations are split into parts of that size to bound task memory, and every participant
    gets every part. Parts are not standalone examples: concatenate their messages and texts (or
    their IDs and masks from ``tokenize_with_loss_mask``) in order to get the full example. Span
    offsets are relative to the start of their part.

    Duplicate rows are dropped. Ties on turn are broken by speaker and text, and null turns sort
    last. Null text is treated as empty. A turn with a null speaker becomes a user named
    ``unknown`` and is never trained on, so a conversation with only null-speaker or system turns
    produces no rows. Rows with a null conversation ID are grouped into one conversation.
    """
    turn_struct = struct(
        isnull(turn).alias("unplaced"),
        col(turn).alias("turn"),
        col(speaker).cast("string").alias("speaker"),
        template.defused(text_or_empty(text)).alias("content"),
    )
    # Wrap the conversation ID in a struct to make the join key null-safe.
    conversation_key = struct(col(conversation).alias("id"))
    examples = _build_perspectives(
        turns.select(conversation_key.alias("dialogue"), turn_struct.alias("said")),
        max_turns,
    )
    examples = examples.withColumn(
        "messages", _build_messages(col("said"), col("perspective"), template)
    )
    return examples.select(
        col("dialogue.id").alias(conversation),
        "part",
        "n_parts",
        "perspective",
        "messages",
        _render_messages(col("messages"), template).alias("text"),
        _loss_spans(col("messages"), template).alias("loss_spans"),
    )


def tokenize_with_loss_mask(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token ``ids`` and a ``loss_mask`` with one byte per token (1 = included in the loss).

    The rendered text is split at span boundaries before encoding, so no token crosses a boundary.
    """

    def make_batch_encoder():
        encoder = Encoder(vocabulary)

        def encode_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
            segments, loss_flags = [], []
            for text, row_spans in zip(
                texts.to_pylist(), spans.to_pylist(), strict=True
            ):
                offsets = [
                    0,
                    *(span[bound] for span in row_spans for bound in ("start", "end")),
                    len(text),
                ]
                segments += [text[start:end] for start, end in pairwise(offsets)]
                loss_flags += [0, 1] * len(row_spans) + [0]
            row_offsets = lengths_to_offsets(2 * spans.value_lengths().to_numpy() + 1)
            ids = encoder.encode(pa.array(segments, pa.string()))
            offsets = from_binary(ids)[1] // ID_TYPE.itemsize
            mask = to_binary(
                np.repeat(np.array(loss_flags, np.uint8), np.diff(offsets)),
                offsets[row_offsets],
            )
            fields = [concatenate_groups(ids, row_offsets), mask]
            return pa.StructArray.from_arrays(fields, ["ids", "loss_mask"])

        return encode_batch

    tokens_col = unique_column_name(examples, "tokens")
    encode_udf = batched_arrow_udf(
        make_batch_encoder, "struct<ids: binary, loss_mask: binary>"
    )
    encoded = examples.withColumn(tokens_col, encode_udf("text", "loss_spans"))
    return encoded.withColumns(
        {name: col(tokens_col)[name] for name in ("ids", "loss_mask")}
    ).drop(tokens_col)


def _build_perspectives(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect sorted turns into ``said``, with one row per conversation part and participant."""
    sorted_turns = sort_array(collect_set("said")).alias("said")

    def build_single_part(df: DataFrame) -> DataFrame:
        participants = array_distinct(
            F.filter("said.speaker", lambda name: name != SYSTEM)
        )
        part_cols = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
        conversations = df.groupBy("dialogue").agg(sorted_turns).withColumns(part_cols)
        return conversations.withColumn("perspective", explode(participants))

    oversized = materialize(
        turns.groupBy("dialogue").count().filter(col("count") > max_turns)
    )
    if oversized.isEmpty():
        return build_single_part(turns)
    oversized = broadcast_if_small(oversized)
    ranked = _rank_turns(lookup_join(turns, oversized, ["dialogue"], "semi"))
    part = floor(col("rank") / max_turns).alias("part")
    n_parts = ceil(col("total") / max_turns).alias("n_parts")
    parts = ranked.groupBy("dialogue", part, n_parts).agg(sorted_turns)

    speakers = ranked.select("dialogue", col("said.speaker").alias("perspective"))
    speakers = materialize(speakers.filter(col("perspective") != SYSTEM).distinct())
    perspectives = lookup_join(parts, broadcast_if_small(speakers), ["dialogue"])
    return build_single_part(
        lookup_join(turns, oversized, ["dialogue"], "anti")
    ).unionByName(perspectives)


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add a zero-based ``rank`` and ``total`` count per conversation.

    A window over the turns would put each conversation in a single task. Instead, turns are
    range-partitioned and sorted, and the running sum is computed over per-partition counts only.
    """
    sorted_turns = repartition_for_fanout(
        turns.distinct(), "dialogue", "said"
    ).sortWithinPartitions("dialogue", "said")
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_turns = materialize(sorted_turns.withColumns(position_cols))

    partition_stats = sorted_turns.groupBy("dialogue", "range")
    partition_stats = partition_stats.agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    window = Window.partitionBy("dialogue")
    count_cols = {
        "earlier": F.sum("size").over(window.orderBy("range")) - col("size"),
        "total": F.sum("size").over(window),
    }
    partition_stats = materialize(partition_stats.withColumns(count_cols))
    joined = lookup_join(
        sorted_turns, broadcast_if_small(partition_stats), ["dialogue", "range"]
    )
    rank = col("earlier") + col("place") - col("first")
    return joined.select("dialogue", "said", rank.alias("rank"), "total")


def _build_messages(
    turns: Column, perspective: Column, template: ChatTemplate
) -> Column:
    def to_message(turn: Column) -> Column:
        speaker = turn["speaker"]
        role = when(speaker == perspective, "assistant").when(speaker == SYSTEM, SYSTEM)
        name = regexp_replace(coalesce(speaker, lit(UNKNOWN_SPEAKER)), r"\s+", " ")
        return struct(
            role.otherwise("user").alias("role"),
            when(role.isNull(), template.defused(name)).alias("name"),
            turn["content"].alias("content"),
        )

    return transform(turns, to_message)


def _render_header(message: Column, template: ChatTemplate) -> Column:
    sender = concat_ws(" name=", message["role"], message["name"])
    return concat(lit(template.start), sender, lit("\n"))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        return concat(
            _render_header(message, template),
            message["content"],
            lit(f"{template.end}\n"),
        )

    return array_join(transform(messages, render_message), "")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(_render_header(message, template))
        end = start + length(message["content"]) + len(template.end)

        def update_state(span: Column) -> Column:
            new_spans = when(message["role"] == "assistant", array(span)).otherwise(
                array()
            )
            spans = concat(acc["spans"], new_spans)
            return struct((span["end"] + 1).alias("at"), spans.alias("spans"))

        return let(struct(start.alias("start"), end.alias("end")), update_state)

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans)["spans"]
